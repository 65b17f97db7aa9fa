"""Remove passages that also occur in an earlier document, using super-k-mer partitioning.

The minimiser of a word window is the smallest hash among its n-grams. Identical windows have the
same minimiser, so partitioning by minimiser puts all copies of a window in one bucket. Adjacent
windows usually share a minimiser and are shuffled together as one string, a super-k-mer. This
replicates the text about 3x instead of 50x. Hashes are only used for partitioning; each bucket
compares the actual words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm import arrays
from tierline.llm.corpus import Corpus, bucket_count, freeing_shuffles, get_task_bytes
from tierline.llm.parcels import (
    PARCEL_SCHEMA,
    hash_to_bucket,
    unpack_parcels,
    pack_parcels,
    make_records,
)
from tierline.llm.spans import rewrite_documents, pack_span_parcels
from tierline.llm.texts import TextBuffer, iter_document_batches
from tierline.staging import materialize

# Maximum number of hot minimisers to spread across buckets, largest first. Doesn't affect results.
MAX_HOT_MINIMISERS = 1_000_000

# A ``size`` of 0 marks a duplicate of another document's super-k-mer, shuffled without its text.
_SUPER_K_MER_DTYPE = np.dtype(
    [
        ("minimiser", "<u8"),
        ("doc_id", "<i8"),
        ("start", "<u4"),
        ("windows", "<u4"),
        ("size", "<u4"),
    ]
)


def remove_repeated_passages(
    documents: DataFrame, window: int = 50, minimiser_length: int = 8
) -> DataFrame:
    """Remove every run of ``window`` words that also occurs in a document with a smaller id.

    Windows are matched against the original input, and repeats within a single document are kept.
    ``text`` is replaced by the remaining words, joined by single spaces. Adds or overwrites
    ``n_words``, ``n_removed`` and ``removed_spans`` (zero-based word offsets, end-exclusive).

    Null text stays null and, like empty text, has no words. Long texts are never truncated. Among
    identical texts, the one with the smallest id keeps its words. Rows with a null id are dropped,
    and rows sharing an id are deduplicated to the greatest text. Empty input returns no rows.

    minimiser_length: number of words per minimiser. Affects shuffle size, not the result.
    """
    if window < 1 or minimiser_length < 1:
        raise ValueError("A window and a minimiser need at least one word")
    corpus = Corpus.of(documents)
    spark, splitter = corpus.spark, _SuperKMerSplitter(
        window, min(minimiser_length, window)
    )
    batch_bytes = get_task_bytes(spark) // 4
    num_buckets = bucket_count(spark, splitter.expansion * corpus.size)
    num_doc_buckets = bucket_count(spark, 2 * corpus.size)

    def partition_super_k_mers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in iter_document_batches(batches, batch_bytes):
            records, packed = splitter.super_k_mers(doc_ids, texts)
            id_hashes = arrays.mix_bits(records["doc_id"].astype(np.uint64))
            shuffle_keys = np.where(
                records["size"] > 0, records["minimiser"], id_hashes
            )
            yield from pack_parcels(
                hash_to_bucket(shuffle_keys, num_buckets), records, texts=packed
            ).to_batches()

    def search_bucket(bucket: pa.Table) -> pa.Table:
        return _find_repeated_spans(bucket, window, num_doc_buckets)

    with freeing_shuffles(spark):
        splitter = replace(
            splitter, hot=_find_hot_minimisers(corpus, splitter, batch_bytes)
        )
        parcels = corpus.texts_in_order.mapInArrow(
            partition_super_k_mers, PARCEL_SCHEMA
        )
        spans = materialize(
            parcels.groupBy("bucket").applyInArrow(search_bucket, PARCEL_SCHEMA)
        )
    return rewrite_documents(
        corpus.documents,
        spans,
        num_doc_buckets,
        _remove_word_spans,
        "n_words long, n_removed long",
    )


@dataclass(frozen=True)
class _SuperKMerSplitter:
    """Splits texts into super-k-mers.

    To limit skew, a window with a ``hot`` minimiser is partitioned by its own hash instead.
    """

    window: int
    minimiser: int
    hot: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))

    @property
    def choices(self) -> int:
        return self.window - self.minimiser + 1

    @property
    def expansion(self) -> float:
        """Average number of times each word is replicated in the shuffle."""
        return 1 + 2 * (self.window - 1) / (self.choices + 1)

    def super_k_mers(
        self, doc_ids: np.ndarray, texts: TextBuffer
    ) -> tuple[np.ndarray, TextBuffer]:
        words = texts.words()
        starts, rows = arrays.window_starts(words.offsets, self.window)
        minimisers = self._minimisers(texts.hashes(words), starts)

        # Periodic text can keep the same minimiser indefinitely, so split long runs too.
        run_starts, run_lengths = arrays.runs(minimisers, rows)
        num_chunks = -(-run_lengths // self.choices)
        first_idx = np.repeat(run_starts, num_chunks) + self.choices * arrays.ranges(
            0, num_chunks
        )
        window_counts = np.diff(first_idx, append=len(starts))
        starts, rows = starts[first_idx], rows[first_idx]

        spaced = texts.spaced(words)
        byte_starts = spaced.offsets[starts]
        byte_ends = spaced.offsets[starts + window_counts + self.window - 1]
        text_ids = (
            spaced.excerpts(byte_starts, byte_ends)
            .to_arrow()
            .dictionary_encode()
            .indices.to_numpy()
        )
        is_duplicate = doc_ids[rows] > arrays.min_in_group(text_ids, doc_ids[rows])
        packed = spaced.excerpts(
            byte_starts, np.where(is_duplicate, byte_starts, byte_ends)
        )
        records = make_records(
            _SUPER_K_MER_DTYPE,
            minimiser=minimisers[first_idx],
            doc_id=doc_ids[rows],
            start=starts - words.offsets[rows],
            windows=window_counts,
            size=packed.lengths,
        )
        return records, packed

    def _minimisers(self, word_hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        ngram_hashes = arrays.window_hashes(word_hashes, self.minimiser)
        minimisers = arrays.mix_bits(
            arrays.sliding_min(ngram_hashes, self.choices)[starts]
        )
        if not len(self.hot):
            return minimisers
        run_starts, run_lengths = arrays.runs(minimisers)
        nearest_hot = self.hot.take(
            np.searchsorted(self.hot, minimisers[run_starts]), mode="clip"
        )
        is_hot = np.repeat(nearest_hot == minimisers[run_starts], run_lengths)
        window_hashes = arrays.window_hashes(ngram_hashes, self.window, self.minimiser)
        minimisers[is_hot] = window_hashes[starts[is_hot]]
        return minimisers


def _find_hot_minimisers(
    corpus: Corpus, splitter: _SuperKMerSplitter, batch_bytes: int
) -> np.ndarray:
    """Return the sorted minimisers with over ``batch_bytes`` of text, e.g. from boilerplate."""

    def compute_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in iter_document_batches(batches, batch_bytes):
            records, packed = splitter.super_k_mers(doc_ids, texts)
            minimisers = records["minimiser"].astype(np.int64)
            yield pa.record_batch({"minimiser": minimisers, "size": packed.lengths})

    sizes = corpus.texts.mapInArrow(compute_sizes, "minimiser long, size long")
    totals = sizes.groupBy("minimiser").agg(F.sum("size").alias("size"))
    hot = (
        totals.filter(F.col("size") > batch_bytes)
        .orderBy(F.desc("size"))
        .limit(MAX_HOT_MINIMISERS)
    )
    return np.sort(hot.toArrow()["minimiser"].to_numpy().astype(np.uint64))


def _find_repeated_spans(
    bucket: pa.Table, window: int, num_doc_buckets: int
) -> pa.Table:
    """Return the word spans whose windows also occur in a document with a smaller id."""
    records, _ = unpack_parcels(bucket["records"], _SUPER_K_MER_DTYPE)
    packed = TextBuffer(
        unpack_parcels(bucket["texts"], np.uint8)[0],
        arrays.lengths_to_offsets(records["size"]),
    )
    duplicates = records[records["size"] == 0]
    minimiser_ids = arrays.dense_ranks(records["minimiser"])
    is_later_doc = records["doc_id"] > arrays.min_in_group(
        minimiser_ids, records["doc_id"]
    )
    is_candidate = arrays.any_in_group(minimiser_ids, is_later_doc) & (
        records["size"] > 0
    )
    records = records[is_candidate]

    window_counts = records["windows"].astype(np.int64)
    ranks = _window_ranks(packed.to_arrow().filter(is_candidate), window_counts, window)
    record_idx = arrays.segment_ids(window_counts)
    doc_ids = records["doc_id"][record_idx]
    starts = arrays.ranges(records["start"], window_counts)
    is_repeat = doc_ids > arrays.min_in_group(ranks, doc_ids)

    run_starts, run_lengths = arrays.runs(record_idx, is_repeat)
    run_starts, run_lengths = (
        run_starts[is_repeat[run_starts]],
        run_lengths[is_repeat[run_starts]],
    )
    starts = np.concatenate([starts[run_starts], duplicates["start"]])
    return pack_span_parcels(
        num_doc_buckets,
        doc_id=np.concatenate([doc_ids[run_starts], duplicates["doc_id"]]),
        start=starts,
        end=starts + np.concatenate([run_lengths, duplicates["windows"]]) + window - 1,
        certain=True,
    )


def _window_ranks(
    packed: pa.Array, window_counts: np.ndarray, window: int
) -> np.ndarray:
    """Rank every window of the strings so that ranks are equal if and only if the words are.

    Uses prefix doubling: each sort on a pair of ranks doubles the number of words a rank covers.
    """
    encoded = packed.dictionary_encode()
    distinct = TextBuffer.of(encoded.dictionary)
    words = distinct.words()
    tokens = TextBuffer(
        distinct.data, np.append(words.starts, len(distinct.data))
    ).to_arrow()
    ranks = tokens.dictionary_encode().indices.to_numpy().astype(np.int64)
    prefix_len = 1
    while prefix_len < window:
        step = min(prefix_len, window - prefix_len)
        ranks = arrays.dense_ranks(ranks[:-step] << 32 | ranks[step:])
        prefix_len = prefix_len + step
    return ranks[
        arrays.ranges(words.offsets[encoded.indices.to_numpy()], window_counts)
    ]


def _remove_word_spans(
    column: pa.ChunkedArray, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> dict[str, pa.Array]:
    texts = TextBuffer.of(column)
    words = texts.words()
    first_word = words.offsets[rows]
    is_removed = arrays.spans_to_mask(
        first_word + starts, first_word + ends, len(words.starts)
    )
    n_words = np.diff(words.offsets)
    n_removed = arrays.segment_counts(is_removed, words.offsets)
    kept_words = TextBuffer.of(texts.spaced(words).to_arrow().filter(~is_removed))
    bounds = kept_words.offsets[arrays.lengths_to_offsets(n_words - n_removed)]
    joined = kept_words.excerpts(bounds[:-1], np.maximum(bounds[1:] - 1, bounds[:-1]))
    return {
        "text": pc.if_else(
            column.is_valid(), joined.to_arrow().view(pa.string()), None
        ),
        "n_words": pa.array(n_words),
        "n_removed": pa.array(n_removed),
    }
