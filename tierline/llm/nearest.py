"""Exact top-k inner product search using tiled matrix multiplication.

Queries are hash-partitioned into blocks and candidates into shards. Each task multiplies one block
by one shard, tile by tile, and selects each query's top k without sorting the tile. The per-shard
lists are then merged by tree aggregation, so no task holds more than a few lists per query.

Vectors are quantised to integers first, so scores and ties are identical on any cluster.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm import arrays
from tierline.llm.corpus import bucket_count, get_task_bytes
from tierline.session import shuffle_partitions

MERGE_FAN_IN = 16

_TILE_QUERIES, _TILE_CANDIDATES = 256, 4096
_EXACT_IN_DOUBLES, _LONG_LIMIT = 2.0**52, 2.0**63
_BYTES_PER_COMPONENT = 8
_LONGS = np.iinfo(np.int64)
_NO_CANDIDATE = _LONGS.min

_Vectors = tuple[np.ndarray, np.ndarray]


def top_k_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int = 5, scale: float = 256.0
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for up to ``k`` top candidates per query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Each component ``x``
    is quantised to ``floor(scale * x)``, and the score is the inner product of those integers,
    clamped to the range of a long. Ties go to the smaller id. Self-matches are excluded.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors, including empty ones, are zero-padded. Duplicate ids keep only the greatest vector.
    The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = candidates.sparkSession
    num_blocks = max(1, ceil(_estimate_vector_bytes(queries) / get_task_bytes(spark)))
    num_shards = bucket_count(spark, _estimate_vector_bytes(candidates))

    def partition_and_replicate(
        vectors: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        bucketed = _filter_valid_vectors(vectors).withColumn(
            bucket_col, F.pmod(F.xxhash64("vec_id"), num_buckets).cast("int")
        )
        replicated = bucketed.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        # These partitions are compute-heavy for their size, so they must not be coalesced.
        return replicated.repartition(shuffle_partitions(spark), "block", "shard")

    def search_shard(key: tuple, block: pa.Table, shard: pa.Table) -> pa.Table:
        shard_top_k = _top_k_in_shard(
            _quantize_vectors(block, scale), _quantize_vectors(shard, scale), k
        )
        return shard_top_k.append_column("shard", pa.repeat(key[1], len(shard_top_k)))

    query_groups = partition_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    ).groupBy("block", "shard")
    candidate_groups = partition_and_replicate(
        candidates, "shard", num_shards, "block", num_blocks
    ).groupBy("block", "shard")
    hits = query_groups.cogroup(candidate_groups).applyInArrow(
        search_shard, "query_id long, vec_id long, score long, shard int"
    )
    hit = F.struct((-F.col("score")).alias("loss"), "vec_id")
    top_k = hits.select("query_id", "shard", F.array(hit).alias("best"))
    merged = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias(
        "best"
    )
    while True:
        parent = F.floor(F.col("shard") / MERGE_FAN_IN).alias("shard")
        top_k = top_k.groupBy("query_id", parent).agg(merged)
        num_shards = ceil(num_shards / MERGE_FAN_IN)
        if num_shards == 1:
            break
    ranked = top_k.select("query_id", F.posexplode("best"))
    return ranked.selectExpr(
        "query_id", "pos + 1 AS rank", "col.vec_id", "-col.loss AS score"
    )


def _estimate_vector_bytes(vectors: DataFrame) -> int:
    ((num_values,),) = vectors.select(F.sum(F.array_size("embedding") + 1)).collect()
    return _BYTES_PER_COMPONENT * (num_values or 0)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda component: F.abs(component) < float("inf"))
    valid_vectors = vectors.filter(F.col("vec_id").isNotNull() & is_finite)
    # Both sides may derive from the same DataFrame, and cogroup drops the columns they share.
    return valid_vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").alias("vector")
    )


def _quantize_vectors(vectors: pa.Table, scale: float) -> _Vectors:
    """Return the sorted distinct ids and a zero-padded matrix of their quantised vectors."""
    ids = vectors["vec_id"].to_numpy()
    lengths = pc.list_value_length(vectors["vector"]).to_numpy()
    components = pc.list_flatten(vectors["vector"]).to_numpy().astype(np.float64)
    matrix = np.zeros((len(ids), lengths.max(initial=0)), np.int64)
    scaled = np.floor(scale * components).clip(
        -_LONG_LIMIT, np.nextafter(_LONG_LIMIT, 0)
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = scaled

    order = np.argsort(ids)
    if not arrays.changes(ids[order]).all():
        order = np.lexsort([*~matrix.T[::-1], ids])
        order = order[arrays.changes(ids[order])]
    return ids[order], matrix[order]


def _top_k_in_shard(block: _Vectors, shard: _Vectors, k: int) -> pa.Table:
    (query_ids, queries), (candidate_ids, candidates) = block, shard
    num_dims = min(queries.shape[1], candidates.shape[1])
    queries = queries[:, :num_dims]
    candidates = candidates[:, :num_dims]

    top_ids, top_scores = np.full((2, len(queries), k), _NO_CANDIDATE)
    for row in range(0, len(queries), _TILE_QUERIES):
        rows = slice(row, row + _TILE_QUERIES)
        for column in range(0, len(candidates), _TILE_CANDIDATES):
            columns = slice(column, column + _TILE_CANDIDATES)
            tile = _inner_products(queries[rows], candidates[columns])
            tile[query_ids[rows, None] == candidate_ids[columns]] = _NO_CANDIDATE
            top_indices = _top_k_indices(tile, k)
            merged_scores = np.hstack(
                [top_scores[rows], np.take_along_axis(tile, top_indices, 1)]
            )
            merged_ids = np.hstack([top_ids[rows], candidate_ids[columns][top_indices]])
            top_indices = _top_k_indices(merged_scores, k)
            top_scores[rows] = np.take_along_axis(merged_scores, top_indices, 1)
            top_ids[rows] = np.take_along_axis(merged_ids, top_indices, 1)
    found = top_scores != _NO_CANDIDATE
    query_ids = np.repeat(query_ids, found.sum(axis=1))
    return pa.table(
        {"query_id": query_ids, "vec_id": top_ids[found], "score": top_scores[found]}
    )


def _inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using the much faster float64 path when it is lossless."""
    left = queries.astype(np.float64)
    right = candidates.astype(np.float64)
    float_scores = left @ right.T
    bound = np.abs(left).sum(axis=1).max() * np.abs(right).max(initial=0)
    if bound < _EXACT_IN_DOUBLES:
        return float_scores.astype(np.int64)
    int_scores = queries @ candidates.T
    overflows = (np.abs(float_scores - int_scores) > _LONG_LIMIT) | (
        int_scores == _NO_CANDIDATE
    )
    return np.where(
        overflows, np.where(float_scores > 0, _LONGS.max, -_LONGS.max), int_scores
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted column indices of each row's top ``k``. Ties go to the lower index."""
    k = min(k, scores.shape[1])
    kth_score = np.partition(scores, -k, axis=1)[:, -k, None]
    is_above = scores > kth_score
    is_tied = scores == kth_score
    ties_needed = k - is_above.sum(axis=1, keepdims=True)
    is_selected = is_above | is_tied & (
        np.cumsum(is_tied, axis=1, dtype=np.int32) <= ties_needed
    )
    return np.nonzero(is_selected)[1].reshape(-1, k)
