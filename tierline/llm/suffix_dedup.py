"""Deduplicate exact substrings across a corpus with a distributed suffix array.

Sorting shuffles tens of bytes per suffix, so the corpus is first pruned to the suffixes that need
comparing. Each substring of the target length has an anchor (a minimizer): its window with the
smallest hash, two thirds as long. Consecutive substrings with the same anchor form a piece.

- Among identical pieces, only the first occurrence is sorted. The rest are known duplicates.
- If no different piece has the same anchor, none can share a substring, so the piece isn't sorted.

Pieces are compared by 96 hash bits; suffixes are compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tierline.llm import arrays
from tierline.llm.corpus import Corpus, bucket_count, freeing_shuffles, get_task_bytes
from tierline.llm.parcels import (
    PARCEL_SCHEMA,
    hash_to_bucket,
    unpack_parcels,
    pack_parcels,
    make_records,
)
from tierline.llm.spans import (
    meet_documents,
    merge_spans_by_row,
    rewrite_documents,
    pack_span_parcels,
)
from tierline.llm.suffix_array import BLOCK_SCHEMA, TARGET_SPANS_SCHEMA, SuffixSorter
from tierline.llm.texts import TextBuffer, iter_document_batches
from tierline.operators.unions import empty_dataframe
from tierline.staging import materialize

_ALONE, _CONTESTED, _COPY = range(3)
_PIECE_DTYPE = np.dtype(
    [
        ("anchor", "<u4"),
        ("digest", "<u8"),
        ("doc_id", "<i8"),
        ("start", "<u4"),
        ("strings", "<u2"),
        ("state", "u1"),
    ]
)
_MAX_LENGTH = np.iinfo(_PIECE_DTYPE["strings"]).max
# Span parcels flagged as holding either known duplicates or candidates to sort, never both.
_CLASSIFIED_SCHEMA = f"{PARCEL_SCHEMA}, copied boolean"

# Bytes of working memory needed per byte of text in a block.
_WORKING_BYTES = 32
# Hashing makes many passes over eight bytes per input byte, so a batch should fit in the CPU cache.
_HASH_BATCH_SIZE = 32 << 10


def remove_repeated_strings(
    documents: DataFrame, length: int = 100, condense: bool = True
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that also occurs earlier in the corpus.

    An earlier occurrence has a smaller document id, or a smaller offset in the same text; the two
    may overlap. Matches are found in the original input and never cross documents. Adds or replaces
    the columns ``n_bytes``, ``n_removed``, ``kept_bytes`` and ``removed_spans`` (zero-based,
    end-exclusive byte ranges). ``text`` keeps only the characters that remain complete.

    Null text stays null and, like empty text, counts as zero bytes. Texts are never truncated.
    Among identical texts, the one with the smallest id keeps its bytes. Rows with a null id are
    dropped, and only the greatest text is used for a duplicate id. Empty input returns no rows.

    condense: prune suffixes before sorting. If false, all are sorted; the result is the same.
    """
    if not 1 <= length <= _MAX_LENGTH:
        raise ValueError(f"The length must be from 1 to {_MAX_LENGTH} bytes")
    corpus = Corpus.of(documents)
    spark = corpus.spark
    num_doc_buckets = bucket_count(spark, 2 * corpus.size)
    block_bytes = max(get_task_bytes(spark) // _WORKING_BYTES, length)

    def build_blocks(bucket_id: int, table: pa.Table, spans: np.ndarray) -> pa.Table:
        doc_ids = table["doc_id"].to_numpy()
        texts = TextBuffer.of(table["text"])
        text_spans = suffix_spans = _full_text_spans(texts)
        if condense:
            text_spans = merge_spans_by_row(doc_ids, spans)
            # Overlapping pieces share bytes, but the substrings between them aren't candidates.
            candidates = spans.copy()
            candidates["end"] -= length - 1
            suffix_spans = merge_spans_by_row(doc_ids, candidates)
        parts = list(_blocks(texts, text_spans, length, block_bytes))
        target_spans = [_clip_spans_to_block(suffix_spans, *part) for part in parts]
        int_list_type = pa.list_(pa.int64())
        return pa.table(
            {
                "block": bucket_id + num_doc_buckets * np.arange(len(parts)),
                "doc_ids": pa.array(
                    [doc_ids[rows] for rows, _, _ in parts], int_list_type
                ),
                "starts": pa.array([starts for _, starts, _ in parts], int_list_type),
                "lengths": pa.array(
                    [part.lengths for _, _, part in parts], int_list_type
                ),
                "text": pa.array(
                    [part.data.tobytes() for _, _, part in parts], pa.binary()
                ),
                "wanted_starts": pa.array(
                    [starts for starts, _ in target_spans], int_list_type
                ),
                "wanted_ends": pa.array(
                    [ends for _, ends in target_spans], int_list_type
                ),
            }
        )

    with freeing_shuffles(spark):
        pieces = empty_dataframe(spark, _CLASSIFIED_SCHEMA)
        if condense:
            pieces = materialize(_find_candidate_spans(corpus, length, num_doc_buckets))
        candidate_spans = pieces.filter("NOT copied").drop("copied")
        blocks = meet_documents(
            corpus.texts,
            candidate_spans,
            num_doc_buckets,
            build_blocks,
            f"{BLOCK_SCHEMA}, {TARGET_SPANS_SCHEMA}",
        )
        repeated_spans = SuffixSorter(blocks, length).repeated_spans(num_doc_buckets)
    duplicate_pieces = pieces.filter("copied").drop("copied")
    added_schema = "n_bytes long, n_removed long, kept_bytes binary"
    return rewrite_documents(
        corpus.documents,
        repeated_spans.union(duplicate_pieces),
        num_doc_buckets,
        _remove_byte_spans,
        added_schema,
    )


def _full_text_spans(texts: TextBuffer) -> tuple[np.ndarray, ...]:
    return np.arange(len(texts)), np.zeros(len(texts), np.int64), texts.lengths


def _blocks(
    texts: TextBuffer, spans: tuple[np.ndarray, ...], length: int, block_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray, TextBuffer]]:
    """Batch ``rows, starts, ends`` spans into blocks, yielding each block's rows, starts and bytes.

    Long spans are split with an overlap, so each ``length``-byte substring is in exactly one part.
    """
    rows, starts, ends = spans
    part_counts = -(-np.maximum(ends - starts - length + 1, 0) // block_bytes)
    rows = np.repeat(rows, part_counts)
    starts = np.repeat(starts, part_counts) + block_bytes * arrays.ranges(
        0, part_counts
    )
    ends = np.minimum(np.repeat(ends, part_counts), starts + block_bytes + length - 1)
    for block in arrays.batch_slices(ends - starts, block_bytes):
        base = texts.offsets[rows[block]]
        yield rows[block], starts[block], texts.excerpts(
            base + starts[block], base + ends[block]
        )


def _clip_spans_to_block(
    spans: tuple[np.ndarray, ...],
    rows: np.ndarray,
    starts: np.ndarray,
    block: TextBuffer,
) -> tuple[np.ndarray, np.ndarray]:
    """Clip sorted, disjoint spans to a block and return their block-relative starts and ends."""
    span_rows, span_starts, span_ends = spans
    span_starts = (span_rows << 32) + span_starts
    span_ends = (span_rows << 32) + span_ends
    starts = (rows << 32) + starts
    first_span_ids = np.searchsorted(span_ends, starts, side="right")
    counts = np.searchsorted(span_starts, starts + block.lengths) - first_span_ids
    span_ids = arrays.ranges(first_span_ids, counts)
    segment_ids = arrays.segment_ids(counts)

    def to_block_offsets(bounds: np.ndarray) -> np.ndarray:
        clipped = np.clip(
            bounds[span_ids] - starts[segment_ids], 0, block.lengths[segment_ids]
        )
        return block.offsets[segment_ids] + clipped

    return to_block_offsets(span_starts), to_block_offsets(span_ends)


def _find_candidate_spans(
    corpus: Corpus, length: int, num_doc_buckets: int
) -> DataFrame:
    """Return span parcels for duplicate pieces (marked ``certain``) and for candidates to sort."""
    anchor = ceil(2 * length / 3)
    pieces_per_byte = 2 / (length - anchor + 2)
    num_buckets = bucket_count(
        corpus.spark, 2 * corpus.size * pieces_per_byte * _PIECE_DTYPE.itemsize
    )
    slice_bytes = get_task_bytes(corpus.spark) // 4

    def emit_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in iter_document_batches(batches, slice_bytes):
            for rows, starts, part in _blocks(
                texts, _full_text_spans(texts), length, 2 * slice_bytes
            ):
                blocks = _blocks(part, _full_text_spans(part), length, _HASH_BATCH_SIZE)
                splits = [
                    _split_at_anchors(
                        doc_ids[rows[indices]],
                        starts[indices] + offsets,
                        block,
                        length,
                        anchor,
                    )
                    for indices, offsets, block in blocks
                ]
                anchors, pieces = map(np.concatenate, zip(*splits))
                yield from _route_pieces(anchors, pieces, num_buckets).to_batches()

    def to_span_parcels(pieces: np.ndarray, is_duplicate: bool) -> pa.Table:
        spans = pack_span_parcels(
            num_doc_buckets,
            doc_id=pieces["doc_id"],
            start=pieces["start"],
            end=pieces["start"] + pieces["strings"] + (length - 1),
            certain=is_duplicate,
        )
        return spans.append_column("copied", pa.repeat(is_duplicate, len(spans)))

    def classify_pieces(bucket: pa.Table) -> pa.Table:
        pieces, _ = unpack_parcels(bucket["records"], _PIECE_DTYPE)
        states = _update_states(arrays.dense_ranks(pieces["anchor"]), pieces)
        duplicates = pieces[states == _COPY]
        candidates = pieces[states == _CONTESTED]
        return pa.concat_tables(
            [
                to_span_parcels(duplicates, is_duplicate=True),
                to_span_parcels(candidates, is_duplicate=False),
            ]
        )

    parcels = corpus.texts_in_order.mapInArrow(emit_pieces, PARCEL_SCHEMA)
    return parcels.groupBy("bucket").applyInArrow(classify_pieces, _CLASSIFIED_SCHEMA)


def _split_at_anchors(
    doc_ids: np.ndarray, starts: np.ndarray, texts: TextBuffer, length: int, anchor: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split the texts into pieces and return the anchor hash and record of each piece."""
    prefix_hashes = texts.leading_hashes(slice(None), anchor)
    hashes = arrays.window_hashes(prefix_hashes, anchor, min(anchor, 8))
    low_mask = np.uint64(0xFFFFFFFF)
    indexed_hashes = hashes & ~low_mask | np.arange(len(hashes), dtype=np.uint64)
    minimizers = arrays.sliding_min(indexed_hashes, length - anchor + 1)

    is_piece_start = arrays.changes(minimizers)
    is_piece_start[texts.offsets[:-1]] = True
    piece_starts = np.flatnonzero(is_piece_start)
    rows = np.searchsorted(texts.offsets, piece_starts, side="right") - 1
    limits = np.minimum(
        np.append(piece_starts[1:], len(minimizers)),
        texts.offsets[rows + 1] - length + 1,
    )
    is_nonempty = limits > piece_starts
    piece_starts, rows, substring_counts = (
        piece_starts[is_nonempty],
        rows[is_nonempty],
        (limits - piece_starts)[is_nonempty],
    )

    # A piece is at most two anchors long, so its first and last window hashes cover all of it.
    head = hashes[piece_starts]
    tail = hashes[piece_starts + substring_counts - 1 + length - anchor]
    anchors = arrays.mix_bits(hashes[minimizers[piece_starts] & low_mask])
    return anchors, make_records(
        _PIECE_DTYPE,
        anchor=anchors & low_mask,
        digest=arrays.mix_bits(head + substring_counts.view(np.uint64)) + tail,
        doc_id=doc_ids[rows],
        start=starts[rows] + piece_starts - texts.offsets[rows],
        strings=substring_counts,
    )


def _route_pieces(
    anchors: np.ndarray, pieces: np.ndarray, num_buckets: int
) -> pa.Table:
    """Classify a batch of pieces map-side and route one per anchor to that anchor's bucket.

    The rest are already marked as duplicates or candidates, so they are salted to avoid skew.
    """
    anchor_ids = arrays.dense_ranks(anchors)
    pieces["state"] = _update_states(anchor_ids, pieces)
    ranks = np.arange(len(pieces)) + len(pieces) * (pieces["state"] == _COPY)
    is_representative = ranks == arrays.min_in_group(anchor_ids, ranks)
    salted_anchors = arrays.mix_bits(anchors + ranks.view(np.uint64))
    return pack_parcels(
        hash_to_bucket(
            np.where(is_representative, anchors, salted_anchors), num_buckets
        ),
        pieces,
    )


def _update_states(anchor_ids: np.ndarray, pieces: np.ndarray) -> np.ndarray:
    """Return piece states, promoted to candidate or duplicate by comparing within each anchor."""
    states = pieces["state"].copy()
    rows = np.flatnonzero(np.bincount(anchor_ids)[anchor_ids] > 1)
    colliding = pieces[rows]
    anchor_ids = anchor_ids[rows]
    digest_differs = colliding["digest"] != arrays.min_in_group(
        anchor_ids, colliding["digest"]
    )
    is_candidate = arrays.any_in_group(
        anchor_ids, digest_differs | (colliding["state"] == _CONTESTED)
    )
    states[rows[is_candidate & (colliding["state"] == _ALONE)]] = _CONTESTED
    content_ids = arrays.dense_ranks(
        anchor_ids << 32 | arrays.dense_ranks(colliding["digest"])
    )
    positions = arrays.dense_ranks(colliding["doc_id"]) << 32 | colliding["start"]
    states[rows[positions > arrays.min_in_group(content_ids, positions)]] = _COPY
    return states


def _remove_byte_spans(
    column: pa.ChunkedArray, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> dict[str, pa.Array]:
    texts = TextBuffer.of(column)
    starts = texts.offsets[rows] + starts
    ends = texts.offsets[rows] + ends
    remaining_bytes = texts.without(starts, ends)
    remaining_chars = texts.without(*texts.whole_characters(starts, ends))
    return {
        "text": pc.if_else(
            column.is_valid(), remaining_chars.to_arrow().view(pa.string()), None
        ),
        "n_bytes": pa.array(texts.lengths),
        "n_removed": pa.array(texts.lengths - remaining_bytes.lengths),
        "kept_bytes": remaining_bytes.to_arrow(),
    }
