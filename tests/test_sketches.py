"""Tests that sketch estimates stay within their error bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests import brute_force
from tierline.queries import audience, monitoring
from tierline.reports import sketches


def test_commenters_per_period(spark, either_folder):
    commenters_by_period = defaultdict(list)
    for row in brute_force.read_rows(either_folder, "bronze_comments"):
        if commenter := (row["email"] or "").strip(" ").encode().lower():
            date = row["ingestion_date"]
            week_start = date - timedelta(date.weekday())
            for period in [("day", date), ("week", week_start), ("all", None)]:
                commenters_by_period[period].append(commenter)
    estimates = audience.distinct_commenters(spark, either_folder).collect()
    assert len(estimates) == len(commenters_by_period)
    for grain, start, row_count, estimate in estimates:
        assert row_count == len(commenters_by_period[grain, start])
        assert estimate == pytest.approx(
            len(set(commenters_by_period[grain, start])), rel=0.05, abs=2
        )


def test_sketch_size_and_error_are_bounded_at_high_cardinality(spark):
    df = spark.range(300_000).selectExpr(
        "current_date() AS ingestion_date", "hex(id) AS email"
    )
    daily_df = sketches.daily_commenter_sketches(df)
    assert len(daily_df.first().sketch) < 17_000
    estimate = sketches.commenters_per_period(daily_df).first().commenters
    assert estimate == pytest.approx(300_000, rel=0.05)


def assert_finds_heavy_hitters(result_df, values):
    exact = Counter(value for value in values if value is not None)
    total, rows = exact.total(), result_df.collect()
    assert {value for value, count in exact.items() if count >= total / 100} <= {
        r[0] for r in rows
    }
    for value, estimate, total_rows in rows:
        assert total_rows == total and exact[value] >= total / 200
        assert abs(estimate - exact[value]) <= math.ceil(total / 400)


def test_hot_posts(spark, either_folder):
    post_ids = (
        row["postid"] for row in brute_force.read_rows(either_folder, "bronze_comments")
    )
    assert_finds_heavy_hitters(audience.hot_posts(spark, either_folder), post_ids)


def test_finds_heavy_hitters_at_threshold_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    value_expr = (
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END AS value"
    )
    df = spark.range(200_000).selectExpr(value_expr)
    values = df.toArrow()["value"].to_pylist()
    assert_finds_heavy_hitters(sketches.heavy_hitters(df, "value"), values)


def test_duration_quantiles(spark, either_folder):
    durations = defaultdict(list)
    for run in brute_force.read_rows(either_folder, "audit_logs"):
        if (seconds := (run["end_time"] - run["start_time"]).total_seconds()) >= 0:
            durations[run["layer"], run["status"]].append(seconds)
    rows = monitoring.duration_quantiles(spark, either_folder).collect()
    assert len(rows) == len(durations)
    for layer, status, run_count, *estimates in rows:
        sorted_durations = sorted(durations[layer, status])
        assert run_count == len(sorted_durations)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * run_count) - 1, 0)
            max_rank = min(math.ceil((quantile + 0.005) * run_count), run_count - 1)
            assert sorted_durations[min_rank] <= estimate <= sorted_durations[max_rank]
