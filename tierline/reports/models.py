"""Models trained on the audit table to predict run failures and durations."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.runs import (
    RUN_ORDER,
    SOURCE_KEYS,
    failed,
    has_valid_duration,
    run_seconds,
    succeeded,
)
from tierline.functions.times import MICROS_PER_HOUR, micros_between
from tierline.operators.learning import Factor, fit_logistic
from tierline.operators.skew import lookup_join
from tierline.operators.temporal import as_of_join
from tierline.operators.timeline import running_max, total
from tierline.schemas import BRONZE, GOLD, SILVER
from tierline.staging import materialize, materialize_and_count


def failure_risk(runs: DataFrame, train_before: datetime) -> DataFrame:
    """Predict the failure probability of each run that starts at or after ``train_before``.

    Fits a logistic regression on the earlier runs. The features are the source's previous outcome,
    how long it has been failing, its historical failure rate, the layer and the time of day. To
    avoid leakage, a run's history features use only runs that started strictly before it.
    """
    features = materialize(_with_run_history_features(runs))
    is_train = F.col("start_time") < train_before
    risk = fit_logistic(features.filter(is_train), "failed", _risk_features())
    return features.filter(~is_train).select("audit_id", "failed", risk.alias("risk"))


def _with_run_history_features(runs: DataFrame) -> DataFrame:
    starts = runs.select(
        "audit_id", *SOURCE_KEYS, "start_time", failed().alias("failed")
    )
    outcomes = starts.select(
        *SOURCE_KEYS, "start_time", F.struct(*RUN_ORDER, "failed").alias("run")
    )
    return as_of_join(
        starts,
        outcomes,
        SOURCE_KEYS,
        "start_time",
        strictly_before=True,
        previous=running_max(F.col("run")),
        last_success=running_max(F.expr("if(NOT run.failed, run.start_time, NULL)")),
        earlier_runs=total(F.expr("int(run IS NOT NULL)")),
        earlier_failures=total(F.expr("int(run.failed)")),
    )


def _risk_features() -> list[Factor]:
    hours_since_success = micros_between("last_success", "start_time") / MICROS_PER_HOUR
    log_hours_bucket = F.coalesce(
        1 + F.floor(F.log2(1 + hours_since_success)), F.lit(9)
    )
    previous_outcome = F.expr("coalesce(1 + int(previous.failed), 0)")
    failure_duration_bucket = F.when(
        F.col("previous.failed"), log_hours_bucket
    ).otherwise(0)
    smoothed_failure_rate = F.expr(
        "floor(8 * sqrt((earlier_failures + 1) / (earlier_runs + 8)))"
    )
    layer = F.array_position(F.lit([BRONZE, SILVER, GOLD]), F.col("layer"))
    quarter_of_day = F.pmod(
        F.floor(F.unix_micros("start_time") / (6 * MICROS_PER_HOUR)), 4
    )
    return [
        Factor(previous_outcome, levels=3),
        Factor(failure_duration_bucket, levels=10),
        Factor(smoothed_failure_rate, levels=8),
        Factor(layer, levels=4),
        Factor(quarter_of_day, levels=4),
    ]


def duration_model(runs: DataFrame, train_before: datetime) -> DataFrame:
    """Fit a linear regression of duration on record count per layer; report MAE on later runs."""
    durations = runs.filter(
        succeeded() & has_valid_duration() & F.isnotnull("record_count")
    ).select(
        "layer",
        "record_count",
        run_seconds().alias("seconds"),
        (F.col("start_time") < train_before).alias("trains"),
    )
    models, model_count = materialize_and_count(
        durations.filter("trains")
        .groupBy("layer")
        .agg(
            F.regr_intercept("seconds", "record_count").alias("fixed_seconds"),
            F.regr_slope("seconds", "record_count").alias("seconds_per_record"),
            F.expr("min(record_count) < max(record_count)").alias("determined"),
        )
        .filter("determined")
    )
    error = F.expr(
        "if(trains, NULL, fixed_seconds + seconds_per_record * record_count - seconds)"
    )
    return (
        lookup_join(
            durations,
            models,
            ["layer"],
            scatter_by=["seconds"],
            lookup_rows=model_count,
        )
        .groupBy("layer")
        .agg(
            F.count_if("trains").alias("train_runs"),
            F.count(error).alias("test_runs"),
            F.first("fixed_seconds").alias("fixed_seconds"),
            F.first("seconds_per_record").alias("seconds_per_record"),
            F.avg(F.abs(error)).alias("test_mae"),
        )
    )
