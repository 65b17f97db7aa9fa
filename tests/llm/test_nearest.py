from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql, assert_same_rows
from tests.frames import frame, get_query_plan
from tests.settings import overridden
from tierline.llm import queries
from tierline.llm.nearest import top_k_inner_products

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(
    vectors: dict[int, list[float]], query_ids, k: int
) -> list[tuple]:
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in vectors.items()
    }
    rows = []
    for query_id in query_ids:
        ranked = sorted(
            (-sum(a * b for a, b in zip(quantized[query_id], vector)), vec_id)
            for vec_id, vector in quantized.items()
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return rows


def make_tied_vectors(count: int) -> dict[int, list[float]]:
    rng = random.Random(3)
    return {
        vec_id: rng.choices([-0.3, 0.0, 0.5], k=3) for vec_id in range(-10, count - 10)
    }


def test_top_k_across_blocks_and_shards_matches_brute_force(spark):
    vectors = make_tied_vectors(900)
    vectors_df = frame(spark, VECTOR_SCHEMA, vectors.items())
    with overridden(spark, {"spark.tierline.taskBytes": "800"}):
        result_df = top_k_inner_products(
            vectors_df.filter("vec_id < 60"), vectors_df, k=4
        )
    assert_same_rows(result_df, brute_force_top_k(vectors, range(-10, 60), 4))
    assert "Cartesian" not in get_query_plan(
        result_df
    ) and "Broadcast" not in get_query_plan(result_df)


def test_breaks_ties_across_tiles_by_smallest_id(spark):
    vectors = make_tied_vectors(20_000) | {19_000: [9.0, 9.0, 9.0]}
    vectors_df = frame(spark, VECTOR_SCHEMA, vectors.items())
    result_df = top_k_inner_products(vectors_df.filter("vec_id < 0"), vectors_df)
    assert_same_rows(result_df, brute_force_top_k(vectors, range(-10, 0), 5))


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    valid = {
        1: [1.0, -0.001],
        2: [0.5],
        3: [],
        4: [3e6 + 1 / 256, 1.0, 2.0],
        5: [3e6 + 1 / 256],
    }
    invalid = [
        (6, None),
        (7, [1.0, None]),
        (8, [math.nan]),
        (9, [-math.inf]),
        (None, [1.0]),
    ]
    vectors_df = frame(
        spark, VECTOR_SCHEMA, [*valid.items(), *invalid, (2, [0.5]), (2, [0.25])]
    )
    vectors_df = vectors_df.withColumns(
        {"score": F.lit("own"), "shard": F.lit("own"), "vector": F.lit(1)}
    )
    assert_same_rows(
        top_k_inner_products(vectors_df, vectors_df), brute_force_top_k(valid, valid, 5)
    )


def test_scores_are_clamped_to_long_range(spark):
    vectors_df = frame(spark, VECTOR_SCHEMA, [(1, [1e30]), (2, [1e12]), (3, [-1e12])])
    result_df = top_k_inner_products(vectors_df.filter("vec_id = 1"), vectors_df)
    assert_same_rows(result_df, [(1, 1, 2, 2**63 - 1), (1, 2, 3, 1 - 2**63)])


def test_empty_queries_or_candidates_return_no_rows(spark):
    df = frame(spark, VECTOR_SCHEMA, [(1, [1.0])])
    empty_df = frame(spark, VECTOR_SCHEMA, [])
    assert (
        top_k_inner_products(empty_df, df).isEmpty()
        and top_k_inner_products(df, empty_df).isEmpty()
    )


def test_query_matches_reference_sql(spark, larger_folder):
    result_df = queries.nearest_vectors(spark, larger_folder)
    assert_matches_sql(result_df, queries.NEAREST_VECTORS_SQL, larger_folder)
