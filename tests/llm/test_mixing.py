from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.frames import get_query_plan
from tests.llm.corpora import documents, split_words
from tests.settings import overridden
from tierline.llm import queries
from tierline.llm.mixing import mix_sources, permute_index


def compute_expected_targets(sizes: dict, weights: dict, max_epochs: int = 3) -> dict:
    targets, budget = {}, sum(sizes.values())
    while remaining := [source for source in sizes if source not in targets]:
        rate = (budget - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        capped = [
            source
            for source in remaining
            if rate * weights[source] > max_epochs * sizes[source]
        ]
        targets |= {source: max_epochs * sizes[source] for source in capped}
        if not capped:
            targets |= {source: rate * weights[source] for source in remaining}
    return targets


def make_numbered_corpus(spark):
    """Build a corpus in which each word encodes its document id and position."""
    doc_sizes = {
        "a": [7] * 3,
        "B": [40] * 50,
        "c": [9_000],
        "é": [11] * 30,
        None: [25] * 90,
        "z": [0],
    }
    doc_specs = [
        (source, size) for source, sizes in doc_sizes.items() for size in sizes
    ]
    rows = [
        (
            doc_id,
            "\t" + " \n".join(f"{doc_id}:{pos}" for pos in range(size)),
            None,
            source,
        )
        for doc_id, (source, size) in enumerate(doc_specs)
    ]
    edge_case_rows = [rows[0], (-1, None, None, "a"), (None, "no id", None, "a")]
    source_sizes = {source: sum(sizes) for source, sizes in doc_sizes.items()}
    return documents(spark, rows + edge_case_rows), rows, source_sizes


def test_permute_index_is_bijective(spark):
    counts_df = spark.range(1, 70).select(F.col("id").alias("count"))
    indexes_df = counts_df.withColumn(
        "index", F.explode(F.sequence(F.lit(0), F.col("count") - 1))
    )
    permuted_df = indexes_df.withColumn(
        "image", permute_index(F.col("index"), F.col("count"), F.lit(1))
    )
    assert_same_rows(permuted_df.select("count", "image"), indexes_df)
    assert permuted_df.where("image = index").count() < 140


def test_sampled_word_counts_match_capped_source_targets(spark):
    input_df, rows, sizes = make_numbered_corpus(spark)
    input_df = input_df.withColumns(
        {name: F.lit("own") for name in ("size", "runs", "origin", "epoch")}
    )
    mix = mix_sources(input_df, [5, 2, 1], block_words=16, shard_blocks=50)
    targets = compute_expected_targets(
        sizes, {"B": 5, "a": 2, "c": 1, "z": 5, "é": 2, None: 1}
    )
    source_by_doc = {doc_id: source for doc_id, _, _, source in rows} | {-1: "a"}

    usage = mix.usage().collect()
    sampled_by_source = Counter()
    assert sorted(row.doc_id for row in usage) == sorted(source_by_doc)
    for row in usage:
        source = source_by_doc[row.doc_id]
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        sampled_by_source[source] += row.taken
    assert sampled_by_source == Counter(
        {source: round(target) for source, target in targets.items()}
    )

    sampled_df = mix.documents()
    assert sampled_df.columns == input_df.columns
    word_counts = Counter(
        word for row in sampled_df.collect() for word in split_words(row.text)
    )
    sampled_by_doc = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert max(word_counts.values()) == 3
    assert sampled_by_doc == Counter({row.doc_id: row.taken for row in usage})
    assert_same_rows(
        sampled_df.where("doc_id = 0").select("text", "runs"), [(rows[0][1], "own")] * 3
    )


def test_shards_are_full_and_follow_source_weights(spark):
    input_df, *_ = make_numbered_corpus(spark)
    mix = mix_sources(input_df, {"c": 3, None: 1}, block_words=4, shard_blocks=400)
    slots_df = mix.pieces.select("shard", "position", "origin.source").distinct()
    shard_counts = (
        slots_df.groupBy("shard")
        .agg(F.count("*"), F.count("source"))
        .orderBy("shard")
        .collect()
    )
    assert {total for _, total, _ in shard_counts[:-1]} == {400}
    source_c_counts = [count for *_, count in shard_counts[:-1]]
    assert 260 < min(source_c_counts) < max(source_c_counts) < 340


def test_mix_depends_on_seed_but_not_partitioning(spark):
    input_df, *_ = make_numbered_corpus(spark)
    baseline = mix_sources(input_df, [1], block_words=16).pieces.toArrow()
    with overridden(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(
            mix_sources(input_df.repartition(5), [1], block_words=16).pieces, baseline
        )
    with pytest.raises(AssertionError):
        assert_same_rows(
            mix_sources(input_df, [1], block_words=16, seed=1).pieces, baseline
        )


def test_slots_use_sort_merge_join_instead_of_broadcast(spark):
    input_df, *_ = make_numbered_corpus(spark)
    assert "SortMergeJoin" in get_query_plan(mix_sources(input_df, [1]).pieces)


def test_empty_input_or_blank_texts_yield_empty_mix(spark):
    assert mix_sources(documents(spark, {}), [1]).usage().isEmpty()
    empty_mix = mix_sources(documents(spark, {1: None, 2: " "}), [1])
    assert_same_rows(empty_mix.usage(), [(1, 0, 0, 0.0, 0), (2, 0, 0, 0.0, 0)])
    assert empty_mix.documents().isEmpty()


def test_query_preserves_total_word_count_without_python_udfs(spark, larger_folder):
    usage_df = queries.source_mix(spark, larger_folder)
    total_words, sampled_words = usage_df.agg(F.sum("size"), F.sum("taken")).first()
    assert (
        abs(total_words - sampled_words) <= 10
        and usage_df.where("taken > 3 * size").isEmpty()
    )
    assert not any(
        op in get_query_plan(usage_df)
        for op in ("Python", "Arrow", "Pandas", "Cartesian")
    )
