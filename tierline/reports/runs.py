"""Monitoring reports built from the audit table. A source is a (layer, table) pair."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.rows import all_not_null
from tierline.functions.runs import (
    RUN_ORDER,
    SOURCE_KEYS,
    failed,
    has_valid_duration,
    run_seconds,
    succeeded,
)
from tierline.functions.text import first_line, mask_variable_tokens
from tierline.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    micros_between,
    seconds_between,
    utc_date,
)
from tierline.operators.skew import lookup_join
from tierline.operators.temporal import as_of_join, covering_interval_join
from tierline.operators.timeline import (
    SkewAwareWindow,
    over_following_rows,
    running_max,
    nearest,
    nearest_values,
    total,
)
from tierline.schemas import BRONZE, GOLD, INGESTION_TIME, SILVER
from tierline.staging import materialize

_RUN_COLUMNS = ["audit_id", *SOURCE_KEYS, "start_time"]


def health_rollup(runs: DataFrame) -> DataFrame:
    """Roll up run, failure and record counts and mean duration by layer and day, layer, and overall.

    Subtotals are derived from daily aggregates, so each run is aggregated only once. A zero-count
    placeholder row is added because a rollup over empty input has no grand total.
    """
    daily_stats = runs.groupBy("layer", utc_date("start_time").alias("run_date")).agg(
        F.count("*").alias("runs"),
        F.count_if(failed()).alias("failed_runs"),
        F.sum(F.when(succeeded(), F.col("record_count"))).alias("records"),
        F.sum(F.when(has_valid_duration(), run_seconds())).alias("seconds"),
        F.count_if(has_valid_duration()).alias("timed_runs"),
    )
    placeholder = runs.sparkSession.sql("SELECT 0L AS runs, 0L AS failed_runs")
    return (
        daily_stats.unionByName(placeholder, allowMissingColumns=True)
        .rollup("layer", "run_date")
        .agg(
            F.expr("decode(grouping_id(), 0, 'day', 1, 'layer', 'all')").alias("grain"),
            F.sum("runs").alias("runs"),
            F.sum("failed_runs").alias("failed_runs"),
            F.try_divide(F.sum("failed_runs"), F.sum("runs")).alias("failure_rate"),
            F.coalesce(F.sum("records"), F.lit(0)).alias("records"),
            F.try_divide(F.sum("seconds"), F.sum("timed_runs")).alias("avg_seconds"),
        )
        .filter("runs > 0 OR grain = 'all'")
        .selectExpr("grain", "* EXCEPT (grain)")
    )


def freshness(runs: DataFrame, stale_after_hours: int = 72) -> DataFrame:
    """Report each source's last run, last success and staleness as of the overall max end time."""
    # Filter null keys explicitly. Otherwise Spark infers the filter for only one use of
    # last_successes and computes it twice.
    outcomes = runs.filter(all_not_null(SOURCE_KEYS)).select(
        *SOURCE_KEYS,
        F.struct(*RUN_ORDER, "status", "end_time", "record_count").alias("run"),
    )
    is_success = succeeded("run.status")
    last_successes = (
        outcomes.filter(is_success)
        .groupBy(*SOURCE_KEYS)
        .agg(F.max("run").alias("success"))
    )
    runs_since_success = (
        lookup_join(
            outcomes.filter(~is_success),
            last_successes,
            SOURCE_KEYS,
            "left",
            scatter_by=["run"],
        )
        .filter("success IS NULL OR run > success")
        .groupBy(*SOURCE_KEYS)
        .agg(F.count("*").alias("streak"), F.max("run").alias("setback"))
    )
    as_of_time = runs.select(F.max("end_time")).scalar()
    return (
        last_successes.join(runs_since_success, SOURCE_KEYS, "full")
        .withColumn("age", micros_between("success.end_time", as_of_time))
        .selectExpr(
            *SOURCE_KEYS,
            "coalesce(setback, success).status AS last_status",
            "coalesce(setback, success).start_time AS last_start",
            "success.end_time AS last_success_end",
            "bigint(success.record_count) AS last_record_count",
            "coalesce(streak, 0) AS runs_since_success",
            f"success IS NULL OR age > {stale_after_hours * MICROS_PER_HOUR} AS stale",
        )
    )


def incidents(runs: DataFrame) -> DataFrame:
    """Group each source's consecutive failures into incidents, keyed by the next successful run."""
    completed_runs = runs.filter(succeeded() | failed())
    success = F.when(succeeded(), F.struct("audit_id", "end_time"))
    return (
        SkewAwareWindow(completed_runs, SOURCE_KEYS, RUN_ORDER)
        .scan(completed_runs, recovery=over_following_rows(nearest(success)))
        .filter(failed())
        .groupBy(*SOURCE_KEYS, "recovery")
        .agg(
            F.min(F.struct(*RUN_ORDER, "error_message")).alias("onset"),
            F.count("*").alias("failed_runs"),
        )
        .selectExpr(
            "onset.audit_id AS first_audit_id",
            *SOURCE_KEYS,
            "onset.start_time AS began_at",
            "onset.error_message AS first_error",
            "failed_runs",
            "recovery.end_time AS recovered_at",
        )
        .withColumn("recovery_seconds", seconds_between("began_at", "recovered_at"))
    )


def error_signatures(runs: DataFrame) -> DataFrame:
    """Count failures by layer and first error line, with numbers, IDs and the table name masked."""
    signature = mask_variable_tokens(F.col("line"), F.col("table_name"))
    return (
        runs.filter(failed())
        .withColumn("line", first_line("error_message"))
        .groupBy("layer", signature.alias("signature"))
        .agg(
            F.count("*").alias("failures"),
            F.count_distinct("table_name").alias("tables_hit"),
            F.min("start_time").alias("first_seen"),
            F.max("start_time").alias("last_seen"),
        )
    )


def find_overlapping_runs(runs: DataFrame) -> DataFrame:
    """Return runs that overlap other runs of the same source, with their overlap counts.

    A run overlaps every run that started before its end, excluding itself and those that ended by
    its start. A sweep line over start and end events computes both counts without a self-join.
    """
    columns = [*_RUN_COLUMNS, "end_time"]
    events = runs.filter("end_time > start_time").selectExpr(
        *columns,
        "stack(2, start_time, 1, 0, end_time, 0, 1) AS (moment, opens, closes)",
    )
    return (
        SkewAwareWindow(events, SOURCE_KEYS, ["moment", "opens", "audit_id"])
        .scan(events, started=total(F.col("opens")), ended=total(F.col("closes")))
        .groupBy(*columns)
        .agg(
            F.expr("sum(closes * started - opens * ended) - 1").alias(
                "overlapping_runs"
            )
        )
        .filter("overlapping_runs > 0")
    )


def match_upstream_runs(
    runs: DataFrame, layer: str = SILVER, upstream_layer: str = BRONZE
) -> DataFrame:
    """Match each run in ``layer`` to its table's latest upstream run that ended by its start."""
    downstream_runs = runs.filter(F.col("layer") == layer).selectExpr(
        "audit_id", "table_name", "start_time AS moment"
    )
    upstream_runs = runs.filter(F.col("layer") == upstream_layer).selectExpr(
        "table_name", "end_time AS moment", "struct(end_time, audit_id, status) AS run"
    )
    verdict = F.when(F.isnull("upstream"), "no_upstream").when(
        succeeded("upstream.status"), "ok"
    )
    matched = as_of_join(
        downstream_runs,
        upstream_runs,
        ["table_name"],
        "moment",
        upstream=running_max(F.col("run")),
    )
    return matched.select(
        "audit_id",
        "table_name",
        F.col("upstream.audit_id").alias("upstream_audit_id"),
        seconds_between("upstream.end_time", "moment").alias("wait_seconds"),
        verdict.otherwise("upstream_failed").alias("verdict"),
    )


def gold_inputs(
    runs: DataFrame, inputs: Sequence[str] = ("posts", "comments")
) -> DataFrame:
    """Apply ``match_upstream_runs`` to every gold run for each of its silver input tables."""
    input_table = F.explode(F.lit(list(inputs)))
    gold_runs = runs.filter(F.col("layer") == GOLD).withColumn(
        "table_name", input_table
    )
    silver_runs = runs.filter(
        (F.col("layer") == SILVER) & F.col("table_name").isin(*inputs)
    )
    return match_upstream_runs(gold_runs.union(silver_runs), GOLD, SILVER)


def loads(history: DataFrame) -> DataFrame:
    """Return ``ingestion_time, loaded_rows`` for each load of a bronze table."""
    return history.groupBy(INGESTION_TIME).agg(F.count("*").alias("loaded_rows"))


def reconcile_loads(table_loads: DataFrame, runs: DataFrame) -> DataFrame:
    """Reconcile each ``table_name, ingestion_time, loaded_rows`` row against its bronze run.

    A run matches if its interval contains the ingestion time. If several match, the one with the
    latest start time is used.
    """
    run = F.struct(*RUN_ORDER, "status", "record_count")
    matched = covering_interval_join(
        materialize(table_loads),
        runs.filter(F.col("layer") == BRONZE).withColumn("run", run),
        ["table_name"],
        at=INGESTION_TIME,
        start="start_time",
        end="end_time",
        value="run",
    )
    verdict = (
        F.when(F.isnull("run"), "no_audit")
        .when(~succeeded("run.status"), "run_failed")
        .when(F.isnull("run.record_count"), "no_count")
        .when(F.col("run.record_count") != F.col("loaded_rows"), "mismatch")
        .otherwise("ok")
    )
    return matched.select(
        *table_loads.columns,
        "run.audit_id",
        F.col("run.record_count").cast("bigint").alias("record_count"),
        verdict.alias("verdict"),
    )


def find_slow_runs(runs: DataFrame, lookback: int = 9, factor: int = 3) -> DataFrame:
    """Return successful runs that took more than ``factor`` times the baseline duration.

    The baseline is the median over the source's previous ``lookback`` successful runs.
    """
    duration_micros = micros_between("start_time", "end_time")
    return (
        _with_baseline(
            runs.filter(succeeded() & has_valid_duration()), duration_micros, lookback
        )
        .filter(F.col("value") > factor * F.col("baseline"))
        .select(
            *_RUN_COLUMNS,
            (F.col("value") / MICROS_PER_SECOND).alias("run_seconds"),
            (F.col("baseline") / MICROS_PER_SECOND).alias("baseline_seconds"),
        )
    )


def find_volume_anomalies(
    runs: DataFrame, lookback: int = 9, factor: int = 2
) -> DataFrame:
    """Return successful runs with a count over ``factor`` times above or below the rolling median.

    This detects partial loads and full resends, neither of which causes a run to fail.
    """
    runs_with_counts = runs.filter(succeeded() & F.isnotnull("record_count"))
    value = F.col("value")
    baseline = F.col("baseline")
    anomaly_type = F.when(value * factor < baseline, "drop").when(
        value > factor * baseline, "surge"
    )
    return (
        _with_baseline(runs_with_counts, F.col("record_count").cast("bigint"), lookback)
        .select(
            *_RUN_COLUMNS,
            value.alias("record_count"),
            baseline.alias("baseline_count"),
            anomaly_type.alias("swing"),
        )
        .filter("swing IS NOT NULL")
    )


def _with_baseline(runs: DataFrame, metric: Column, lookback: int) -> DataFrame:
    """Return each run's ``metric`` and its median over the source's previous ``lookback`` runs.

    Runs with fewer than ``lookback`` preceding runs are dropped.
    """
    run_metrics = runs.select(*_RUN_COLUMNS, metric.alias("value"))
    median = (F.get("recent", (lookback - 1) // 2) + F.get("recent", lookback // 2)) / 2
    return (
        SkewAwareWindow(run_metrics, SOURCE_KEYS, RUN_ORDER)
        .scan(run_metrics, recent=nearest_values(F.col("value"), lookback))
        .filter(F.size("recent") == lookback)
        .withColumn("recent", F.sort_array("recent"))
        .select(*run_metrics.columns, median.alias("baseline"))
    )
