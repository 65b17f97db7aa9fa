"""Pack tokenised documents into training sequences using Karmarkar-Karp multiway differencing.

A document longer than the context window is split into full windows, and its remainder into a short
piece and a very short filler, which differencing needs to balance the loads. The short pieces of a
few thousand documents are distributed evenly over the fewest windows that fit them. Packing runs
within each input partition, so there is no shuffle.

Some length distributions cannot be packed tightly, such as many copies of a text just over half a
window long. Only then are shorter documents split: those in the least-loaded windows are used to
fill the gaps in the others.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm import arrays
from tierline.llm.corpus import limit_arrow_batch_size, get_task_bytes
from tierline.llm.texts import SLICE_BYTES, TextBuffer, rebatch_by_bytes
from tierline.llm.tokenizing import EncodedTexts, TextEncoder

PIECE_SCHEMA = """doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,
    ids binary"""

_ID_BYTES = 4
_SEQUENCES_PER_PARTITION = 1 << 33
_MIN_GROWTH_RATE = 0.005
_FILLERS_PER_WINDOW = 8


def pack_documents(
    documents: DataFrame,
    encoder: TextEncoder,
    capacity: int = 1024,
    separator: int = 0,
    max_padding: float = 0.02,
) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most ``capacity`` tokens.

    Returns one ``PIECE_SCHEMA`` row per contiguous span of a document's tokens in a sequence. A
    document is encoded as its full ``text`` followed by ``separator``; ``doc_tokens`` counts both.
    ``start`` is the piece's position in its document and ``offset`` its position in its sequence,
    which has no gaps. ``ids`` are unsigned 32-bit, little-endian. Sequence ids aren't consecutive,
    and which pieces share a sequence depends on the input partitioning.

    max_padding: the fraction of padding allowed before documents that fit in one sequence are
        split. Each packed batch exceeds this limit by less than one sequence. Set it to 1 to never
        split such documents.

    A null or empty text encodes to just the separator. Every row is packed as a separate document,
    even with a null or duplicate id. Ties in length are broken by document id. Other columns are
    ignored, and empty input returns no rows.
    """
    if capacity < 1 or not 0 <= max_padding <= 1:
        raise ValueError(
            "A sequence must hold at least one id, and the padding lie in [0, 1]"
        )
    batch_bytes = get_task_bytes(documents.sparkSession)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = 0
        for batch in rebatch_by_bytes(batches, batch_bytes):
            encoded = encoder.encode(batch["text"])
            token_counts = encoded.counts() + 1
            doc_indices, pieces = _place_pieces(token_counts, capacity, max_padding)
            pieces["sequence_id"] += next_sequence_id
            next_sequence_id = int(pieces["sequence_id"].max()) + 1
            doc_ids = batch["doc_id"].combine_chunks().take(doc_indices)
            piece_batch = pa.record_batch({"doc_id": doc_ids, **pieces})
            yield from _with_token_ids(
                piece_batch, doc_indices, encoded, token_counts, separator
            )

    texts = documents.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    # Sort so that a retried task produces the same sequences regardless of input row order.
    texts = limit_arrow_batch_size(texts).sortWithinPartitions("doc_id", "text")
    sequence_id = F.spark_partition_id() * _SEQUENCES_PER_PARTITION + F.col(
        "sequence_id"
    )
    return texts.mapInArrow(pack_partition, PIECE_SCHEMA).withColumn(
        "sequence_id", sequence_id
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_token_id: int = 0
) -> DataFrame:
    """Return ``sequence_id, length, ids``, padded to capacity unless length is a power of two."""
    sorted_ids = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    concatenated = F.aggregate(
        sorted_ids, F.lit(b""), lambda acc, x: F.concat(acc, x)
    ).alias("ids")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), concatenated
    )
    pad_bytes = F.lit(pad_token_id.to_bytes(_ID_BYTES, "little"))
    padded = F.rpad("ids", _ID_BYTES * capacity, pad_bytes)
    is_power_of_two = F.bit_count("length") == 1
    return sequences.withColumn(
        "ids", F.when(is_power_of_two, F.col("ids")).otherwise(padded)
    )


def assign_windows(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each item to a window, adding windows until none exceeds the capacity."""
    num_windows = max(
        ceil(lengths.sum() / capacity), int((2 * lengths > capacity).sum())
    )
    while True:
        assignment = karmarkar_karp_partition(lengths, num_windows)
        excess = np.maximum(np.bincount(assignment, lengths) - capacity, 0).sum()
        if not excess:
            return assignment
        num_windows += ceil(max(excess / capacity, _MIN_GROWTH_RATE * num_windows))


def karmarkar_karp_partition(lengths: np.ndarray, num_windows: int) -> np.ndarray:
    """Assign each item to one of at most ``num_windows`` windows with near-equal loads.

    Each item starts as its own partial partition. The two most imbalanced partitions are merged,
    pairing the most-loaded windows of one with the least-loaded of the other, until one remains.
    A partition stores only its non-empty windows, as a heap of ``(load, root item)``.
    """
    parents = np.arange(len(lengths))
    partitions = [
        (-size, item, size, [(size, item)])
        for item, size in enumerate(lengths.tolist())
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, tiebreaker, max_load, large = heapq.heappop(partitions)
        _, _, other_max_load, small = heapq.heappop(partitions)
        if len(large) < len(small):
            large, small = small, large
        small.sort(reverse=True)
        for i in range(num_windows - len(large), len(small)):
            (load, item), (root_load, root) = small[i], heapq.heappop(large)
            small[i], parents[item] = (load + root_load, root), root
        for window in small:
            heapq.heappush(large, window)
        max_load = max(max_load, other_max_load, max(small)[0])
        min_load = large[0][0] if len(large) == num_windows else 0
        heapq.heappush(partitions, (min_load - max_load, tiebreaker, max_load, large))

    while (parents[parents] != parents).any():
        parents = parents[parents]
    return arrays.dense_ranks(parents)


def reduce_padding(
    lengths: np.ndarray, window_ids: np.ndarray, capacity: int, max_padding: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Redistribute items from the least-loaded windows into the largest remaining gaps.

    Stops once padding is within ``max_padding`` or no more windows can be removed. Items are split
    at gap boundaries. Returns the item index, length and window id of each part, in item order.
    """
    loads = np.bincount(window_ids, lengths).astype(np.int64)
    total_capacity = capacity * np.arange(len(loads), 0, -1)
    padding = total_capacity - loads.sum()
    num_removed = np.count_nonzero(
        (padding > max_padding * total_capacity) & (padding >= capacity)
    )
    source_windows, target_windows = np.split(
        np.argsort(loads, kind="stable"), [num_removed]
    )

    is_moved = np.isin(window_ids, source_windows)
    moved = np.flatnonzero(is_moved)
    unmoved = np.flatnonzero(~is_moved)
    item_ends = np.cumsum(lengths[moved])
    gap_ends = np.cumsum(capacity - loads[target_windows])
    ends = np.union1d(item_ends, gap_ends[gap_ends < loads[source_windows].sum()])

    items = np.append(unmoved, moved[np.searchsorted(item_ends, ends)])
    lengths = np.append(lengths[unmoved], np.diff(ends, prepend=0))
    window_ids = np.append(
        window_ids[unmoved], target_windows[np.searchsorted(gap_ends, ends)]
    )
    order = np.argsort(items, kind="stable")
    return items[order], lengths[order], arrays.dense_ranks(window_ids[order])


def _split_documents(
    token_counts: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split documents into pieces and return each piece's document index and length."""
    filler_limit = ceil(capacity / _FILLERS_PER_WINDOW)
    filler_lengths = np.where(
        token_counts > capacity, token_counts % capacity % filler_limit, 0
    )
    pieces_per_doc = -((filler_lengths - token_counts) // capacity) + (
        filler_lengths > 0
    )
    doc_indices = arrays.segment_ids(pieces_per_doc)
    starts = np.minimum(
        capacity * arrays.ranges(0, pieces_per_doc),
        (token_counts - filler_lengths)[doc_indices],
    )
    offsets = arrays.lengths_to_offsets(token_counts)
    return doc_indices, np.diff(offsets[doc_indices] + starts, append=offsets[-1])


def _place_pieces(
    token_counts: np.ndarray, capacity: int, max_padding: float
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return each piece's document index and output columns, with sequence ids starting at 0."""
    doc_indices, lengths = _split_documents(token_counts, capacity)
    is_full = lengths == capacity
    sequence_ids = np.cumsum(is_full) - 1
    sequence_ids[~is_full] = is_full.sum() + assign_windows(lengths[~is_full], capacity)
    piece_indices, lengths, sequence_ids = reduce_padding(
        lengths, sequence_ids, capacity, max_padding
    )
    doc_indices = doc_indices[piece_indices]

    order = np.argsort(sequence_ids, kind="stable")
    packed_offsets = np.empty_like(lengths)
    packed_offsets[order] = arrays.lengths_to_offsets(lengths[order])[:-1]
    return doc_indices, {
        "start": arrays.lengths_to_offsets(lengths)[:-1]
        - arrays.lengths_to_offsets(token_counts)[doc_indices],
        "length": lengths,
        "doc_tokens": token_counts[doc_indices],
        "sequence_id": sequence_ids,
        "offset": packed_offsets - arrays.min_in_group(sequence_ids, packed_offsets),
    }


def _with_token_ids(
    pieces: pa.RecordBatch,
    doc_indices: np.ndarray,
    encoded: EncodedTexts,
    token_counts: np.ndarray,
    separator: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the pieces with their token ``ids`` appended, a few documents at a time."""
    for rows in arrays.batch_slices(token_counts, SLICE_BYTES // _ID_BYTES):
        ids = np.insert(
            encoded.ids(rows), np.cumsum(token_counts[rows] - 1), separator
        ).astype("<u4")
        batch = pieces[
            slice(*np.searchsorted(doc_indices, [rows.start, rows.stop]).tolist())
        ]
        offsets = _ID_BYTES * arrays.lengths_to_offsets(batch["length"].to_numpy())
        yield batch.append_column(
            "ids", TextBuffer(ids.view(np.uint8), offsets).to_arrow()
        )
