"""Iterative graph algorithms built on joins and aggregations, with state in shared storage."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.operators.skew import HotKeys, lookup_join, salted_join
from tierline.operators.unions import union_all
from tierline.session import run_concurrently
from tierline.staging import materialize, materialize_and_count, release

HOPS_PER_JOB = 10


def connected_components(edges: DataFrame, max_remainder: int = 10_000) -> DataFrame:
    """Return ``node, component`` for each 64-bit node linked to another by an edge ``a, b``.

    The component id is that of an arbitrary member. Each iteration contracts the graph by merging
    every node into the first-ranked node among itself and its neighbours. The ranking alternates
    between node id, which tends to put long-lived hubs first, and a reseeded hash, which contracts
    even a long chain in a logarithmic number of iterations. Once at most ``max_remainder`` edges
    remain, they are resolved on the driver.
    """
    merge_history: list[tuple[DataFrame, int]] = []
    edges = materialize(_simplify_edges(edges))
    while True:
        merges, node_count = materialize_and_count(
            _choose_merge_targets(edges, len(merge_history))
        )
        contracted, edge_count = materialize_and_count(
            _simplify_edges(_contract_edges(edges, merges, node_count))
        )
        release(edges)
        edges = contracted
        merge_history.append((merges, node_count))
        if edge_count <= max_remainder:
            break

    components = _resolve_remainder(edges)
    node_count = 2 * edge_count
    for merges, member_count in reversed(merge_history):
        members = merges.toDF("member", "node")
        joined = lookup_join(
            members,
            components,
            ["node"],
            "left",
            scatter_by=["member"],
            lookup_rows=node_count,
        )
        components = joined.select("member", F.coalesce("component", "node"))
        components = components.toDF("node", "component")
        node_count = member_count
    return components


def _resolve_remainder(edges: DataFrame) -> DataFrame:
    """Run union-find on the driver. The edges must be known to be few enough to collect."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for a, b in edges.collect():
        parents[find_root(a)] = find_root(b)
    columns = {
        "node": list(parents),
        "component": [find_root(node) for node in parents],
    }
    schema = pa.schema(dict.fromkeys(columns, pa.int64()))
    return edges.sparkSession.createDataFrame(pa.table(columns, schema))


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and duplicate undirected edges."""
    undirected = edges.select(F.least("a", "b"), F.greatest("a", "b")).toDF("a", "b")
    return undirected.filter("a != b").distinct()


def _choose_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    """Return ``node, component``, mapping each node to the node it merges into."""

    def rank(node_col: str) -> Column:
        return (
            F.xxhash64(F.lit(iteration), node_col) if iteration % 2 else F.col(node_col)
        )

    min_endpoint = F.when(rank("a") < rank("b"), F.col("a")).otherwise(F.col("b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", rank("offer")).alias("component")
    )


def _contract_edges(edges: DataFrame, merges: DataFrame, node_count: int) -> DataFrame:
    contracted = edges
    for endpoint, other in (("a", "b"), ("b", "a")):
        targets = merges.toDF(endpoint, "component")
        contracted = lookup_join(
            contracted,
            targets,
            [endpoint],
            scatter_by=[other],
            skewed_like=edges,
            lookup_rows=node_count,
        ).select(F.col("component").alias(endpoint), other)
    return contracted


def pagerank(
    nodes: DataFrame,
    node_count: int,
    hops: Sequence[DataFrame],
    iterations: int,
    damping: float,
) -> DataFrame:
    """Return the PageRank ``node, score`` for each row of ``node, has_links``.

    Scores start uniform and sum to 1. Each iteration applies all ``hops`` in order. A hop has edges
    ``node, target, weight``, and together the hops must propagate the full score of every node that
    has links. Nodes must not be null.

    The uniformly distributed score is held in a virtual teleport node, whose edges are the mean of
    all other nodes' edges. This avoids a global sum per iteration, so several can run as one job.
    """
    spark = nodes.sparkSession
    teleport_node = F.lit(None)
    first_hop, *later_hops = hops
    to_teleport = nodes.select(
        "node", teleport_node, 1 - damping * F.col("has_links").cast("int")
    )
    first_hop = first_hop.withColumn("weight", damping * F.col("weight")).union(
        to_teleport
    )
    from_teleport = first_hop.groupBy("target").agg(
        (F.sum("weight") / node_count).alias("weight")
    )
    self_loop = spark.range(1).select(teleport_node, teleport_node, F.lit(1.0))
    augmented = [
        union_all([first_hop, from_teleport]),
        *(edges.union(self_loop) for edges in later_hops),
    ]
    prepared = run_concurrently(
        spark, *(partial(_prepare_edges, edges) for edges in augmented)
    )

    # All score starts in the teleport node, so the first hop only follows that node's edges.
    (initial_edges, _), *steps = prepared * iterations
    scores = (
        initial_edges.filter("node.id IS NULL")
        .select("target", "weight")
        .toDF("node", "score")
    )
    incoming_score = F.sum(F.col("score") * F.col("weight"))
    for batch in batched(steps, HOPS_PER_JOB):
        previous_scores = scores
        for edges, hot_keys in batch:
            contributions = salted_join(edges, scores, ["node"], hot_keys, ["target"])
            scores = (
                contributions.groupBy("target")
                .agg(incoming_score)
                .toDF("node", "score")
            )
        scores = materialize(scores)
        release(previous_scores)
    if steps:
        release(*(edges for edges, _ in prepared))

    scores = scores.select("node.id", "score").toDF("node", "score")
    teleport_score = (
        scores.filter("node IS NULL").select(F.sum("score") / node_count).scalar()
    )
    link_scores = nodes.join(scores, "node", "left").fillna(0, "score")
    return link_scores.select("node", (F.col("score") + teleport_score).alias("score"))


def _prepare_edges(edges: DataFrame) -> tuple[DataFrame, HotKeys]:
    """Materialize the edges for reuse across iterations and find nodes with a high out-degree."""
    endpoints = {name: _null_safe_key(F.col(name)) for name in ("node", "target")}
    materialized = materialize(edges.withColumns(endpoints))
    return materialized, HotKeys.find(materialized, ["node"])


def _null_safe_key(node: Column) -> Column:
    """Wrap a join key in a struct, since structs compare equal even with null fields."""
    return F.struct(node.alias("id"))
