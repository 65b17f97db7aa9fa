from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    TextsById,
    documents,
    prose,
    make_repetitive_texts,
    mask_to_spans,
    split_words,
)
from tierline.llm import queries, substring_dedup, texts
from tierline.llm.corpus import Corpus
from tierline.llm.substring_dedup import remove_repeated_passages

RESULT_COLUMNS = ["doc_id", "text", "n_words", "n_removed", "removed_spans"]


def brute_force_dedup(corpus: TextsById, window: int) -> list[tuple]:
    seen, rows = set(), []
    for doc_id, text in sorted(corpus.items()):
        words = split_words(text)
        windows = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed = [False] * len(words)
        for start, passage in enumerate(windows):
            if passage in seen:
                removed[start : start + window] = [True] * window
        seen.update(windows)
        deduped_text = " ".join(
            word for word, is_removed in zip(words, removed) if not is_removed
        )
        rows.append(
            (
                doc_id,
                text and deduped_text,
                len(words),
                sum(removed),
                mask_to_spans(removed),
            )
        )
    return rows


@pytest.mark.parametrize("window, minimiser", [(50, 8), (16, 3), (1, 8)])
def test_dedup_matches_brute_force(spark, tiny_tasks, window, minimiser):
    corpus = make_repetitive_texts()
    result = remove_repeated_passages(documents(spark, corpus), window, minimiser)
    assert_same_rows(result.select(RESULT_COLUMNS), brute_force_dedup(corpus, window))


def test_query_matches_reference_sql(spark, sample_folder):
    result = queries.repeated_passages(spark, sample_folder)
    assert_matches_sql(result, queries.REPEATED_PASSAGES_SQL, sample_folder)


def test_50_word_threshold_applies_at_end_of_long_text(spark):
    long_text = prose(1, 150_000)
    suffix = split_words(long_text)[-50:]
    corpus = {
        1: long_text,
        2: " ".join(["new", *suffix]),
        3: " ".join(["other", *suffix[1:]]),
    }
    result = remove_repeated_passages(documents(spark, corpus))
    assert_same_rows(result.select("doc_id", "n_removed"), [(1, 0), (2, 50), (3, 0)])


def test_hot_minimiser_handling_reduces_boilerplate_skew(spark):
    corpus = {
        n: f"{prose(n, 5)} {prose(0, 18)} {prose(n + 500, 5)}" for n in range(1, 301)
    }
    args = np.array(list(corpus)), texts.TextBuffer.of(pa.array(corpus.values()))

    def max_minimiser_count(splitter) -> int:
        records, _ = splitter.super_k_mers(*args)
        return np.unique_counts(records["minimiser"]).counts.max()

    baseline = substring_dedup._SuperKMerSplitter(20, 3)
    hot_keys = substring_dedup._find_hot_minimisers(
        Corpus.of(documents(spark, corpus)), baseline, 2_000
    )
    assert max_minimiser_count(baseline) > 200
    assert max_minimiser_count(substring_dedup._SuperKMerSplitter(20, 3, hot_keys)) < 15


def test_handles_duplicate_and_null_ids_and_column_name_collisions(spark):
    rows = [
        (1, "a b"),
        (2, "a b c"),
        (2, "a b c"),
        (3, "a"),
        (3, "z a b"),
        (None, "c d"),
    ]
    extra_columns = {
        "home": F.lit("kept"),
        "bucket": F.lit(7),
        "N_WORDS": F.lit("old"),
        "a.b": F.lit(1),
    }
    result = remove_repeated_passages(
        documents(spark, rows).withColumns(extra_columns), window=2
    )
    assert_same_rows(
        result.select("doc_id", "text", "home", "bucket", "n_words", "`a.b`"),
        [
            (1, "a b", "kept", 7, 2, 1),
            (2, "c", "kept", 7, 3, 1),
            (3, "z", "kept", 7, 3, 1),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        remove_repeated_passages(documents(spark, {})).select(RESULT_COLUMNS).isEmpty()
    )
