"""Tests for physical plan properties that only matter at scale."""

from __future__ import annotations

import re

import pytest

from tests.frames import get_query_plan, posts
from tests.settings import overridden
from tierline.operators.graph import connected_components
from tierline.queries import gold, history, monitoring, silver
from tierline.schemas import POST_SCHEMA
from tierline.sources.data_folder import DataFolder
from tierline.sources.responses import ParsedResponses, filter_by_table
from tierline.streaming import layers
from tierline.streaming.sinks import SinkConfig


@pytest.fixture(autouse=True)
def no_automatic_broadcast(spark):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_endpoint_filter_is_pushed_down_to_scan(spark, sample_folder):
    responses_df = filter_by_table(DataFolder(spark, sample_folder).responses, "posts")
    plan = get_query_plan(ParsedResponses(responses_df, POST_SCHEMA).records())
    assert "EqualTo(table_name,posts)" in plan
    assert "url:string" not in plan


def test_as_of_query_prunes_later_partitions(spark, sample_folder):
    plan = get_query_plan(history.clean_posts_as_of(spark, sample_folder))
    assert re.search(r"PartitionFilters: .*<= 2025-03-31", plan)


def test_superseded_rows_are_dropped_before_shuffle(spark, sample_folder):
    operators = extract_operators(
        get_query_plan(gold.comments_per_post(spark, sample_folder))
    )
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


@pytest.mark.parametrize(
    "query, shuffles",
    [
        (gold.user_engagement, 4),
        (gold.user_scorecard, 4),
        (history.post_changes, 1),
        (history.post_versions, 1),
        (history.quarantine_spells, 1),
        (history.resubmitted_comments, 1),
        (monitoring.failure_incidents, 1),
        (monitoring.overlapping_runs, 1),
        (monitoring.task_order, 1),
    ],
)
def test_reports_have_expected_shuffle_count(spark, sample_folder, query, shuffles):
    operators = extract_operators(get_query_plan(query(spark, sample_folder)))
    assert operators.count("Exchange") == shuffles
    assert not [
        op for op in operators if re.search("Cartesian|NestedLoop|Python|Pandas", op)
    ]


@pytest.mark.parametrize("query", [silver.configured_jobs])
def test_report_plan_does_not_grow_with_table_count(spark, sample_folder, query):
    assert "Union" not in extract_operators(get_query_plan(query(spark, sample_folder)))


@pytest.mark.parametrize("query", [gold.engagement_ranking, history.post_versions])
def test_no_broadcast_without_size_check(spark, odd_folder, as_if_large, query):
    assert "BroadcastExchange" not in extract_operators(
        get_query_plan(query(spark, odd_folder))
    )


def test_resend_deduplication_uses_partial_aggregation_without_python_udfs(
    spark, lake, monkeypatch
):
    plans = []
    materialize = layers.materialize_and_count
    monkeypatch.setattr(
        SinkConfig, "for_each_batch", lambda _, df, __, handler: handler(df, "batch")
    )
    monkeypatch.setattr(
        layers,
        "materialize_and_count",
        lambda df: plans.append(get_query_plan(df)) or materialize(df),
    )
    layers.drop_resends(
        lake, "versions", posts(spark, (1, 7, "", "", 1)), SinkConfig("unused")
    )
    assert "partial_first" in plans[0] and not re.search("Python|Arrow", plans[0])


def test_graph_contraction_keeps_only_latest_staged_edges(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tierline.staging.shared_folder", lambda _: str(tmp_path))
    edges_df = spark.range(40).selectExpr("id AS a", "id + 1 AS b")
    assert connected_components(edges_df, max_remainder=5).count() == 41
    staged_columns = [
        spark.read.parquet(str(folder)).columns for folder in tmp_path.glob("*/stage-*")
    ]
    assert len(staged_columns) > 3 and staged_columns.count(["a", "b"]) == 1
