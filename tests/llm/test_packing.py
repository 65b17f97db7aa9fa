from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.frames import get_query_plan
from tests.llm.corpora import documents, prose, make_repetitive_texts, read_texts
from tierline.llm import queries
from tierline.llm.packing import (
    assemble_sequences,
    reduce_padding,
    karmarkar_karp_partition,
    assign_windows,
    pack_documents,
)


def loads(lengths: list[int], num_windows: int) -> list[int]:
    return sorted(
        np.bincount(
            karmarkar_karp_partition(np.array(lengths), num_windows), lengths
        ).tolist()
    )


def sequence_lengths(segments) -> Counter:
    """Return each sequence's length, asserting that its segments are contiguous from offset 0."""
    lengths = Counter()
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == lengths[segment.sequence_id]
        lengths[segment.sequence_id] += segment.length
    return lengths


def test_karmarkar_karp_matches_known_partitions():
    assert loads([8, 7, 6, 5, 4], 2) == [14, 16]
    assert loads([8, 7, 6, 5, 4], 3) == [8, 11, 11]
    assert loads([5, 5, 5, 4, 4, 3, 3, 1], 3) == [9, 10, 11]


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_assign_windows_respects_capacity(lengths):
    windows = assign_windows(np.array(lengths, np.int64), 20)
    assert len(windows) == len(lengths)
    assert all(0 < load <= 20 for load in np.bincount(windows, lengths))


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 20), min_size=1, max_size=60),
    st.sampled_from([0, 0.02, 0.3, 1]),
)
def test_reduce_padding_preserves_items_and_bounds_padding(lengths, max_padding):
    initial_windows = assign_windows(np.array(lengths), 20)
    items, segment_lengths, windows = reduce_padding(
        np.array(lengths), initial_windows, 20, max_padding
    )
    assert items.tolist() == sorted(items) and segment_lengths.min() > 0
    assert np.bincount(items, segment_lengths).tolist() == lengths
    window_loads = np.bincount(windows, segment_lengths)
    padding = (20 - window_loads).sum()
    assert all(0 < load <= 20 for load in window_loads)
    assert padding < 20 or padding <= max_padding * (20 * len(window_loads))
    if max_padding == 1:
        assert windows.tolist() == initial_windows.tolist()


def test_splits_documents_over_half_capacity_unless_padding_is_allowed(
    spark, encoder, plain_ids
):
    text = prose(1, 100)
    doc_tokens = len(plain_ids(text)) + 1
    capacity = doc_tokens * 5 // 3
    input_df = documents(spark, dict.fromkeys(range(300), text)).coalesce(1)
    dense_segments = pack_documents(input_df, encoder, capacity).collect()
    lengths = sequence_lengths(dense_segments)
    assert 300 * doc_tokens == lengths.total() >= 0.98 * capacity * len(lengths)
    assert sum(segment.length == doc_tokens for segment in dense_segments) == len(
        lengths
    )
    unsplit_segments = pack_documents(
        input_df, encoder, capacity, max_padding=1
    ).collect()
    assert list(sequence_lengths(unsplit_segments).values()) == [doc_tokens] * 300


@pytest.mark.parametrize("max_padding", [0, 0.02, 1])
def test_token_ids_round_trip_through_packing(
    spark, tiny_tasks, encoder, plain_ids, max_padding
):
    corpus = make_repetitive_texts() | {999: prose(1, 20_000)}
    input_df = documents(spark, corpus).withColumns(
        {"sequence_id": F.lit(0), "ids": F.lit("own")}
    )
    packed_df = pack_documents(
        input_df, encoder, capacity=96, separator=7, max_padding=max_padding
    )
    segments = packed_df.collect()
    lengths = sequence_lengths(segments)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 96, 5).collect()
    }
    assert {
        sequence_id: row.length for sequence_id, row in sequences.items()
    } == lengths

    unpacked = {doc_id: [] for doc_id in corpus}
    for segment in sorted(segments, key=lambda segment: segment.start):
        assert segment.start == len(unpacked[segment.doc_id])
        token_ids = np.frombuffer(sequences[segment.sequence_id].ids, "<u4")
        unpacked[segment.doc_id] += token_ids[
            segment.offset : segment.offset + segment.length
        ].tolist()
    assert unpacked == {
        doc_id: [*plain_ids(text), 7] for doc_id, text in corpus.items()
    }
    for row in sequences.values():
        padding = [] if row.length.bit_count() == 1 else [5] * (96 - row.length)
        assert (
            row.length <= 96
            and np.frombuffer(row.ids, "<u4")[row.length :].tolist() == padding
        )


def test_packs_rows_with_duplicate_or_null_ids(spark, encoder):
    input_df = documents(spark, [(1, "hello"), (1, "hello"), (None, None)]).coalesce(1)
    packed_df = pack_documents(input_df, encoder).select(
        "doc_id", "length", "sequence_id", "offset"
    )
    assert_same_rows(packed_df, [(None, 1, 0, 0), (1, 2, 0, 1), (1, 2, 0, 3)])
    assert pack_documents(documents(spark, {}), encoder).isEmpty()


def test_query_packs_all_tokens_densely_without_shuffle(
    spark, sample_folder, plain_ids
):
    result_df = queries.packed_sequences(spark, sample_folder)
    segments = result_df.collect()
    token_ids = {
        doc_id: [*plain_ids(text), 0]
        for doc_id, text in read_texts(sample_folder).items()
    }
    for segment in segments:
        expected_ids = np.array(
            token_ids[segment.doc_id][segment.start : segment.start + segment.length],
            "<u4",
        )
        assert (segment.ids_crc32, segment.doc_tokens) == (
            zlib.crc32(expected_ids),
            len(token_ids[segment.doc_id]),
        )
    lengths = sequence_lengths(segments)
    assert (
        lengths.total() == sum(map(len, token_ids.values()))
        and max(lengths.values()) <= 1024
    )
    assert lengths.total() > 0.97 * 1024 * len(lengths)
    assert all(
        segment.length == segment.doc_tokens
        for segment in segments
        if segment.doc_tokens <= 1024
    )
    assert "Exchange" not in get_query_plan(result_df)
