"""Streaming monitors for data quality and run failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierline.functions.names import quote_identifier
from tierline.functions.rows import all_not_null
from tierline.functions.runs import SOURCE_KEYS, failed
from tierline.functions.times import MICROS_PER_HOUR, micros_between
from tierline.lakehouse import Lakehouse
from tierline.plans.silver import set_aside
from tierline.schemas import INGESTION_TIME, source_columns
from tierline.session import run_concurrently
from tierline.sources.keyed_tables import KeyedTable, get_or_journal_changes
from tierline.streaming.sinks import SinkConfig

FAILURE_BURSTS = "failure_bursts"
FAILURE_ALERTS = "failure_alerts"
ALERT_FAILURES = 3


def watch_quality(
    lake: Lakehouse,
    table_name: str,
    rows: DataFrame,
    sinks: SinkConfig,
    key: str = "id",
    length: str = "24 hours",
    slide: str = "6 hours",
) -> StreamingQuery:
    """Track total and invalid row counts per sliding window in the gold table ``<table>_quality``.

    There is no watermark, so late rows are still counted. State is a few counters per window, so
    it grows with the time range rather than the data volume. Spark opens one state store per
    shuffle partition, so run this job in a session with few shuffle partitions.
    """
    quality_table = lake.gold(f"{table_name}_quality")

    def write_metrics(all_windows: DataFrame, _: str) -> None:
        quality_table.overwrite(all_windows)

    metrics_df = (
        rows.groupBy(F.window(INGESTION_TIME, length, slide))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(~all_not_null(source_columns(rows.columns))).alias(
                "invalid_rows"
            ),
            F.count_if(F.isnull(quote_identifier(key))).alias("null_key_rows"),
        )
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "* EXCEPT (window)",
            "invalid_rows / row_count AS invalid_share",
        )
    )
    return sinks.for_each_batch(
        metrics_df, quality_table.name, write_metrics, output_mode="complete"
    )


def watch_failures(
    lake: Lakehouse,
    runs: DataFrame,
    sinks: SinkConfig,
    gap_hours: int = 30,
    min_failures: int = ALERT_FAILURES,
) -> StreamingQuery:
    """Sessionize each source's failures into bursts and log alerts.

    An alert is logged whenever a new or updated burst has at least ``min_failures`` failures.

    Failures that end at most ``gap_hours`` apart belong to the same burst, so a late failure can
    merge two bursts of any age. Spark's session windows would require a watermark and drop it.
    """
    gap_micros = gap_hours * MICROS_PER_HOUR
    journal = lake.gold("failure_burst_changes")

    def update_bursts(failures: DataFrame, increment_id: str) -> None:
        new_spans = _aggregate_spans_by_slot(failures, gap_micros)
        burst_table = KeyedTable(
            lake.gold(FAILURE_BURSTS), new_spans.schema, SOURCE_KEYS
        )

        def compute_bursts() -> DataFrame:
            existing_bursts = burst_table.matching(failures).withColumn(
                "changed", F.lit(False)
            )
            return _merge_spans(
                existing_bursts.union(new_spans.withColumn("changed", F.lit(True))),
                gap_micros,
            )

        bursts, metrics = get_or_journal_changes(
            journal, increment_id, compute_bursts, sources=burst_table.extent()
        )
        affected_keys = burst_table.keys_of(bursts, metrics["sources"])
        alerts = bursts.filter(f"changed AND failures >= {min_failures}").drop(
            "changed"
        )
        run_concurrently(
            lake.spark,
            lambda: burst_table.replace(affected_keys, bursts.drop("changed")),
            lambda: set_aside(lake.gold(FAILURE_ALERTS), alerts, increment_id),
        )

    failures = runs.filter(failed()).select(*SOURCE_KEYS, "end_time")
    return sinks.for_each_batch(failures, FAILURE_BURSTS, update_bursts)


def _aggregate_spans_by_slot(failures: DataFrame, gap_micros: int) -> DataFrame:
    """Pre-aggregate failures to at most one row per source and time slot of length ``gap_micros``.

    All failures within a slot belong to the same burst.
    """
    end_micros = F.unix_micros("end_time")
    return (
        failures.groupBy(
            *SOURCE_KEYS, (end_micros - F.pmod(end_micros, gap_micros)).alias("slot")
        )
        .agg(
            F.min("end_time").alias("first_failure"),
            F.max("end_time").alias("last_failure"),
            F.count("*").alias("failures"),
        )
        .drop("slot")
    )


def _merge_spans(spans: DataFrame, gap_micros: int) -> DataFrame:
    source_window = Window.partitionBy(*SOURCE_KEYS).orderBy("first_failure")
    max_previous_end = F.max("last_failure").over(
        source_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "after_pause",
            micros_between(max_previous_end, "first_failure") > gap_micros,
        )
        .withColumn("burst", F.count_if("after_pause").over(source_window))
        .groupBy(*SOURCE_KEYS, "burst")
        .agg(
            F.min("first_failure").alias("first_failure"),
            F.max("last_failure").alias("last_failure"),
            F.sum("failures").alias("failures"),
            F.bool_or("changed").alias("changed"),
        )
        .drop("burst")
    )


def get_alerted_bursts(
    lake: Lakehouse, min_failures: int = ALERT_FAILURES
) -> DataFrame:
    """Return the current state of bursts that have raised an alert, including ongoing ones."""
    bursts = lake.gold(FAILURE_BURSTS).read().filter(F.col("failures") >= min_failures)
    return bursts.select(*SOURCE_KEYS, "first_failure", "last_failure", "failures")
