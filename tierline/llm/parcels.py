"""Shuffle many small records efficiently by packing each bucket into a compressed row (parcel)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard

from tierline.llm.arrays import lengths_to_offsets, runs
from tierline.llm.texts import TextBuffer

PARCEL_SCHEMA = "bucket long, sender long, records binary, texts binary"


def make_records(dtype: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array. The first field must be an array; omitted fields default to 0."""
    records = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) % np.uint64(num_buckets)).astype(np.int64)


def pack_parcels(
    bucket_ids: np.ndarray,
    records: np.ndarray,
    *,
    sender: int = 0,
    texts: TextBuffer | None = None,
) -> pa.Table:
    """Compress records and their optional texts into one row per bucket, preserving input order."""
    # Downcast the bucket ids, since NumPy uses radix sort for narrow integer types.
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    run_starts, counts = runs(bucket_ids[order])
    bounds = lengths_to_offsets(counts)
    sorted_records = np.take(records, order, axis=0)
    compressed_texts = pa.nulls(len(run_starts), pa.binary())
    if texts is not None:
        texts = TextBuffer.of(texts.to_arrow().take(order))
        compressed_texts = _compress_segments(texts.data, texts.offsets[bounds])
    return pa.table(
        {
            "bucket": bucket_ids[order[run_starts]].astype(np.int64),
            "sender": np.full(len(run_starts), sender, np.int64),
            "records": _compress_segments(
                sorted_records.ravel().view(np.uint8),
                bounds * sorted_records[:1].nbytes,
            ),
            "texts": compressed_texts,
        }
    )


def unpack_parcels(
    column: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decompress a parcel column and return the concatenated items and the count per parcel."""
    decompress = zstandard.ZstdDecompressor().decompress
    parts = [decompress(part) for part in column.to_pylist()]
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    return np.frombuffer(b"".join(parts), dtype), sizes // np.dtype(dtype).itemsize


def _compress_segments(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    compress = zstandard.ZstdCompressor(level=1).compress
    view = memoryview(data)
    bounds = zip(offsets[:-1].tolist(), offsets[1:].tolist())
    return pa.array([compress(view[start:end]) for start, end in bounds], pa.binary())
