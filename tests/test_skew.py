"""Tests for correct results and bounded partition sizes when a hot key has a third of all rows."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.frames import get_query_plan, max_partition_rows
from tests.settings import overridden
from tierline.operators.dedup import mark_latest
from tierline.operators.skew import HotKeys, lookup_join, with_key_aggregates

NUM_ROWS = 3_000


@pytest.fixture(params=["7", "NULL"])
def skewed(spark, as_if_large, request):
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield spark.range(NUM_ROWS, numPartitions=16).selectExpr(
            f"if(id % 3 = 0, {request.param}, id div 2) AS key",
            "id AS value",
            "timestamp_seconds(id % 5) AS ingestion_time",
        )


def test_detects_hot_key_with_few_false_positives(skewed):
    hot_keys = HotKeys.find(skewed, ["key"])
    assert len(hot_keys.pieces_by_slot) == 1
    assert NUM_ROWS / 3 <= skewed.filter(hot_keys.is_hot).count() < NUM_ROWS / 3 + 50
    assert not HotKeys.find(skewed, ["value"])


def test_mark_latest_distributes_exact_duplicates_across_partitions(spark, skewed):
    duplicates_df = skewed.selectExpr("key", "timestamp_seconds(0) AS ingestion_time")
    marked_df = mark_latest(duplicates_df, ["key"], "is_latest")
    assert_same_rows(
        marked_df.filter("is_latest").select("key"),
        duplicates_df.select("key").distinct(),
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "true"}):
        assert (
            max_partition_rows(marked_df.filter("key = 7 OR key IS NULL"))
            < NUM_ROWS / 6
        )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_standard_join(spark, skewed, how):
    lookup_df = spark.range(1, 900, 2).selectExpr("id AS key", "-id AS found")
    joined_df = lookup_join(skewed, lookup_df, ["key"], how, scatter_by=["value"])
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))
    assert max_partition_rows(joined_df) < NUM_ROWS / 4


def test_key_aggregates_match_window_aggregation(skewed):
    actual_df = with_key_aggregates(
        skewed, ["key"], scatter_by=["value"], total=F.sum("value")
    )
    expected_df = skewed.withColumn(
        "total", F.sum("value").over(Window.partitionBy("key"))
    )
    assert_same_rows(actual_df, expected_df)
    assert max_partition_rows(actual_df) < NUM_ROWS / 4


@pytest.mark.parametrize(
    "counted, broadcasts", [(10, True), (11, False), (None, False)]
)
def test_lookup_is_broadcast_only_if_row_count_is_known_and_within_threshold(
    spark, as_if_large, counted, broadcasts
):
    with overridden(spark, {"spark.tierline.maxBroadcastRows": "10"}):
        df, lookup_df = spark.range(100), spark.range(10)
        joined_df = lookup_join(
            df, lookup_df, ["id"], scatter_by=["id"], lookup_rows=counted
        )
    assert ("Broadcast" in get_query_plan(joined_df)) == broadcasts
