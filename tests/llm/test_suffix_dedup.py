from __future__ import annotations

import hashlib
import random
import re
from itertools import pairwise

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.frames import frame, get_query_plan
from tests.llm.corpora import (
    TextsById,
    documents,
    apply_random_edits,
    prose,
    make_repetitive_texts,
    mask_to_spans,
    read_texts,
)
from tierline.llm import queries, suffix_array, suffix_dedup
from tierline.llm.parcels import unpack_parcels
from tierline.llm.sample_sort import sort_and_answer
from tierline.llm.spans import SPAN_DTYPE
from tierline.llm.suffix_array import BLOCK_SCHEMA, TARGET_SPANS_SCHEMA, SuffixSorter
from tierline.llm.suffix_dedup import remove_repeated_strings

RESULT_COLUMNS = ["doc_id", "n_bytes", "n_removed", "removed_spans", "kept_bytes"]


def brute_force_dedup(corpus: TextsById, length: int) -> list[tuple]:
    seen, rows = set(), []
    for doc_id, text in sorted(corpus.items()):
        data = (text or "").encode()
        removed = [False] * len(data)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed[start : start + length] = [True] * length
            seen.add(data[start : start + length])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed) if not is_removed
        )
        rows.append(
            (doc_id, len(data), sum(removed), mask_to_spans(removed), kept_bytes)
        )
    return rows


@pytest.fixture
def sorts(monkeypatch) -> list[DataFrame]:
    """Capture the result of every distributed sort started by the test."""
    results = []

    def sort_spy(*args, **kwargs) -> DataFrame:
        results.append(sort_and_answer(*args, **kwargs))
        return results[-1]

    monkeypatch.setattr(suffix_array, "sort_and_answer", sort_spy)
    return results


@pytest.mark.parametrize(
    "length, condense", [(100, True), (100, False), (23, True), (3, True)]
)
def test_dedup_matches_brute_force(spark, tiny_tasks, length, condense):
    corpus = make_repetitive_texts()
    result = remove_repeated_strings(documents(spark, corpus), length, condense)
    assert_same_rows(result.select(RESULT_COLUMNS), brute_force_dedup(corpus, length))


def test_sorts_all_variants_split_across_tasks(spark, tiny_tasks):
    rng = random.Random(2)
    originals = [prose(seed, 12) for seed in range(150)]
    corpus = {
        n: apply_random_edits(rng.choice(originals), n, rng.randrange(3))
        for n in range(700)
    }
    result = remove_repeated_strings(documents(spark, corpus), length=15)
    assert_same_rows(result.select(RESULT_COLUMNS), brute_force_dedup(corpus, 15))


def test_query_matches_brute_force(spark, sample_folder):
    expected = [
        (doc_id, n_bytes, n_removed, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for doc_id, n_bytes, n_removed, spans, kept_bytes in brute_force_dedup(
            read_texts(sample_folder), 100
        )
    ]
    assert_same_rows(queries.repeated_strings(spark, sample_folder), expected)


def test_suffixes_are_ranked_in_lexicographic_byte_order(spark, tiny_tasks):
    depth, rng = 48, random.Random(5)
    segments = [
        bytes(rng.choices(b"\x00a\xff", [1, 40, 1], k=400 + n)) for n in range(8)
    ]
    blocks = [
        (n, [n, n + 1], [0, 0], [400 + n, 401 + n], segments[n] + segments[n + 1])
        for n in range(0, 8, 2)
    ]
    ranks = SuffixSorter(frame(spark, BLOCK_SCHEMA, blocks), depth).ranks().collect()
    ranked = sorted(
        (rank, segments[doc][start : start + depth]) for doc, start, rank in ranks
    )
    assert len(ranked) == sum(len(segment) - depth + 1 for segment in segments)
    for (rank, prefix), (next_rank, next_prefix) in pairwise(ranked):
        assert prefix == next_prefix if rank == next_rank else prefix < next_prefix


@pytest.mark.parametrize("depth", [4, 100, 130])
def test_ranks_only_suffixes_in_target_spans(spark, tiny_tasks, depth):
    rng = random.Random(depth)
    texts = [bytes(rng.choices(b"\x00a\xff", [1, 90, 1], k=600)) for _ in range(9)]
    target_spans = [
        [(n, n + 1), (40 + n, 42 + n), (100, 160 + n), (450, 600)] for n in range(8)
    ] + [[]]
    blocks = [
        (
            n,
            [n],
            [0],
            [600],
            texts[n],
            [start for start, _ in spans],
            [end for _, end in spans],
        )
        for n, spans in enumerate(target_spans)
    ]
    ranks = (
        SuffixSorter(
            frame(spark, f"{BLOCK_SCHEMA}, {TARGET_SPANS_SCHEMA}", blocks), depth
        )
        .ranks()
        .collect()
    )
    assert sorted((doc, start) for doc, start, _ in ranks) == [
        (n, offset)
        for n, spans in enumerate(target_spans)
        for start, end in spans
        for offset in range(start, min(end, 600 - depth + 1))
    ]
    ranked = sorted(
        (rank, texts[doc][start : start + depth]) for doc, start, rank in ranks
    )
    for (rank, prefix), (next_rank, next_prefix) in pairwise(ranked):
        assert prefix == next_prefix if rank == next_rank else prefix < next_prefix


def test_skips_sorting_substrings_between_candidate_spans(
    spark, tiny_tasks, monkeypatch
):
    captured_blocks = []

    def sorter_spy(blocks, depth):
        captured_blocks.append(blocks)
        return SuffixSorter(blocks, depth)

    monkeypatch.setattr(suffix_dedup, "SuffixSorter", sorter_spy)
    article = prose(1, 3_000)
    corpus = {
        1: None,
        2: article,
        3: "",
        4: apply_random_edits(article, 1, 250),
        5: "short",
        6: None,
    }
    rows = [
        *corpus.items(),
        (None, article),
        (4, corpus[4]),
        (2, article[:500]),
        (5, None),
    ]
    result = remove_repeated_strings(documents(spark, rows))
    assert_same_rows(result.select(RESULT_COLUMNS), brute_force_dedup(corpus, 100))

    (blocks,) = captured_blocks
    substring_count = sum(
        size - 99 for block in blocks.collect() for size in block.lengths
    )
    assert 0 < SuffixSorter(blocks, 100).ranks().count() < 0.75 * substring_count


@pytest.mark.parametrize("length, expected", [(10, 1), (100, 4), (107, 6)])
def test_recursion_stops_when_next_level_would_shuffle_more(
    spark, sorts, length, expected
):
    corpus = make_repetitive_texts()
    result = remove_repeated_strings(documents(spark, corpus), length, condense=False)
    assert_same_rows(result.select(RESULT_COLUMNS), brute_force_dedup(corpus, length))
    assert len(sorts) == expected


def test_block_shuffle_prunes_columns_used_only_for_sort_keys(spark, sorts):
    remove_repeated_strings(documents(spark, make_repetitive_texts()))
    exchange_pattern = re.compile(
        r"Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning\(block#"
    )
    shuffled = [
        set(re.findall(r"(\w+)#", exchange_pattern.search(get_query_plan(df))[1]))
        for df in sorts
    ]
    assert all(
        "lengths" in columns and not columns & {"names_2", "ranks"}
        for columns in shuffled
    )
    assert "text" not in shuffled[-1]


@pytest.mark.parametrize(
    "step, certain", [("meet_documents", False), ("rewrite_documents", True)]
)
def test_each_step_joins_documents_only_to_required_spans(
    spark, monkeypatch, step, certain
):
    certain_flags = []
    original_step = getattr(suffix_dedup, step)

    def step_spy(texts, spans, *args):
        certain_flags.extend(
            unpack_parcels(spans.toArrow()["records"], SPAN_DTYPE)[0]["certain"]
        )
        return original_step(texts, spans, *args)

    monkeypatch.setattr(suffix_dedup, step, step_spy)
    remove_repeated_strings(documents(spark, make_repetitive_texts()), length=10)
    assert set(certain_flags) == {certain}


def test_100_byte_threshold_applies_at_end_of_long_text(spark):
    long_text = prose(1, 200_000).encode("ascii", "ignore").decode()
    corpus = {1: long_text, 2: "!" + long_text[-100:], 3: "?" + long_text[-99:]}
    result = remove_repeated_strings(documents(spark, corpus))
    assert_same_rows(result.select("doc_id", "n_removed"), [(1, 0), (2, 100), (3, 0)])


def test_handles_partial_utf8_duplicate_and_null_ids_and_column_name_collisions(spark):
    rows = [
        (1, "abcé"),
        (2, "xabcè!"),
        (2, "xabcè!"),
        (3, None),
        (4, ""),
        (None, "abcd"),
    ]
    extra_columns = {"home": F.lit("kept"), "n_bytes": F.lit("old")}
    result = remove_repeated_strings(
        documents(spark, rows).withColumns(extra_columns), length=4
    )
    assert_same_rows(
        result.select("doc_id", "text", "kept_bytes", "n_bytes", "home"),
        [
            (1, "abcé", "abcé".encode(), 5, "kept"),
            (2, "x!", b"x\xa8!", 7, "kept"),
            (3, None, b"", 0, "kept"),
            (4, "", b"", 0, "kept"),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        remove_repeated_strings(documents(spark, {})).select(RESULT_COLUMNS).isEmpty()
    )
