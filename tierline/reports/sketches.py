"""Approximate aggregations using bounded-size, single-pass sketches."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.names import quote_identifier
from tierline.functions.runs import has_valid_duration, run_seconds
from tierline.functions.text import commenter

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
HYPERLOGLOG_BITS = 14
# The relative rank error of each quantile is at most 1/2000.
QUANTILE_ACCURACY = 2_000
MERGE_GROUPS = 256


def daily_commenter_sketches(comment_history: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of commenters per day, with an exact count of their rows."""
    return (
        comment_history.select("ingestion_date", commenter("email").alias("commenter"))
        .groupBy("ingestion_date")
        .agg(
            F.count("commenter").alias("row_count"),
            F.hll_sketch_agg("commenter", HYPERLOGLOG_BITS).alias("sketch"),
        )
        .filter("row_count > 0")
    )


def commenters_per_period(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct commenters per day, per week and overall by merging the daily sketches."""
    periods = """stack(3, 'day', ingestion_date,
                          'week', trunc(ingestion_date, 'week'),
                          'all', CAST(NULL AS DATE)) AS (grain, period_start)"""
    return (
        daily_sketches.selectExpr(periods, "row_count", "sketch")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("commenters"),
        )
    )


def heavy_hitters(df: DataFrame, column: str, min_support: float = 0.01) -> DataFrame:
    """Return all values that make up at least a ``min_support`` fraction of the non-null rows.

    Values below half that threshold are never returned. The frequent-items sketch is sized to keep
    the error under a tenth of the threshold. Sketches are merged in two stages so that no task
    receives one from every input partition. The second stage groups by a constant because empty
    input produces no sketch to merge.
    """
    quoted_column = quote_identifier(column)
    max_items_tracked = F.lit(ceil(30 / min_support))
    top_k = F.lit(ceil(2 / min_support))
    sketch = F.call_function(
        "approx_top_k_accumulate", quoted_column, max_items_tracked
    )
    merged_sketch = F.call_function("approx_top_k_combine", "sketch", max_items_tracked)
    frequent_items = F.call_function("approx_top_k_estimate", "sketch", top_k)
    return (
        df.filter(F.isnotnull(quoted_column))
        .select(
            quoted_column,
            F.pmod(F.spark_partition_id(), MERGE_GROUPS).alias("merge_group"),
        )
        .groupBy("merge_group")
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        .groupBy(F.lit(True))
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("total_rows"))
        .select(F.inline(frequent_items).alias(column, "estimated_rows"), "total_rows")
        .filter(F.col("estimated_rows") >= 0.75 * min_support * F.col("total_rows"))
    )


def duration_quantiles(runs: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 run duration per layer and status."""
    quantiles = F.percentile_approx(run_seconds(), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        runs.filter(has_valid_duration())
        .groupBy("layer", "status")
        .agg(F.count("*").alias("runs"), quantiles.alias("seconds"))
        .selectExpr(
            "layer",
            "status",
            "runs",
            "seconds[0] AS p50_seconds",
            "seconds[1] AS p90_seconds",
            "seconds[2] AS p99_seconds",
        )
    )
