"""Boundary tests for reports, using hand-computed expected rows."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from tests.comparison import assert_same_rows
from tests.frames import RESPONSE_SCHEMA, comments, day, frame
from tierline.reports import fetches, quality, runs
from tierline.schemas import AUDIT_SCHEMA

HOUR = 3_600

pytestmark = pytest.mark.usefixtures("either_size")


def at(seconds: float) -> datetime:
    return day(1) + timedelta(seconds=seconds)


def run(
    audit_id, table, start, end, status="SUCCESS", layer="silver", count=None
) -> tuple:
    return (
        audit_id,
        layer,
        table,
        status,
        count,
        at(start),
        at(end),
        "" if count else status.lower(),
    )


def test_table_is_stale_only_after_more_than_72_hours(spark):
    history = [
        run("a", "on time", 0, 1),
        run("b", "overdue", 0, 0.999999),
        run("c", "overdue", 5, 6, "FAILED"),
        run("d", "never", 0, 72 * HOUR + 1, "FAILED"),
    ]
    report = runs.freshness(frame(spark, AUDIT_SCHEMA, history))
    assert_same_rows(
        report.select("table_name", "last_status", "runs_since_success", "stale"),
        [
            ("on time", "SUCCESS", 0, False),
            ("overdue", "FAILED", 1, True),
            ("never", "FAILED", 1, True),
        ],
    )


def test_run_is_slow_only_above_three_times_median_of_previous_nine_runs(spark):
    def make_runs(table: str, num_prior: int, last_duration: float) -> list[tuple]:
        baseline = [
            run(f"{table}{n}", table, 100 * n, 100 * n + n)
            for n in range(1, num_prior + 1)
        ]
        return [*baseline, run(table, table, 5_000, 5_000 + last_duration)]

    history = [
        *make_runs("exactly", 9, 15),
        *make_runs("above", 9, 15.000001),
        *make_runs("new", 8, 900),
    ]
    report = runs.find_slow_runs(frame(spark, AUDIT_SCHEMA, history))
    expected = [("above", 15.000001, 5.0)]
    assert_same_rows(
        report.select("audit_id", "run_seconds", "baseline_seconds"), expected
    )


def test_adjacent_runs_do_not_overlap(spark):
    history = [run("a", "t", 0, 10), run("b", "t", 10, 20), run("c", "t", 19, 40)]
    history += [
        run("d", "t", 20, 30),
        run("instant", "t", 5, 5),
        run("elsewhere", "u", 0, 99),
    ]
    report = runs.find_overlapping_runs(frame(spark, AUDIT_SCHEMA, history))
    assert_same_rows(
        report.select("audit_id", "overlapping_runs"), [("b", 1), ("c", 2), ("d", 1)]
    )


def test_volume_is_anomalous_only_below_half_or_above_twice_median(spark):
    history = []
    for latest in (49, 50, 200, 201):
        counts = [1, 2, 3, 4, 100, 500, 600, 700, 800, latest]
        history += [
            run(f"{latest}/{n}", str(latest), n, n, count=count)
            for n, count in enumerate(counts)
        ]
        history += [run(f"{latest}/failed", str(latest), 8.5, 9, "FAILED", count=1)]
    report = runs.find_volume_anomalies(frame(spark, AUDIT_SCHEMA, history))
    assert_same_rows(
        report.select("audit_id", "record_count", "baseline_count", "swing"),
        [("49/9", 49, 100.0, "drop"), ("201/9", 201, 100.0, "surge")],
    )


def test_gold_run_is_linked_to_latest_silver_runs_completed_by_its_start(spark):
    history = [run("p1", "posts", 0, 10), run("p2", "posts", 11, 19, "FAILED")]
    history += [run("c1", "comments", 0, 11), run("other", "profiles", 0, 1)]
    history += [
        run(f"g{n}", "gold_aggregation", 10 * n, 99, layer="gold") for n in (1, 2)
    ]
    assert_same_rows(
        runs.gold_inputs(frame(spark, AUDIT_SCHEMA, history)),
        [
            ("g1", "posts", "p1", 0.0, "ok"),
            ("g1", "comments", None, None, "no_upstream"),
            ("g2", "posts", "p2", 1.0, "upstream_failed"),
            ("g2", "comments", "c1", 9.0, "ok"),
        ],
    )


def test_incident_spans_first_failure_to_end_of_next_success(spark):
    statuses = ["FAILED", "FAILED", "SUCCESS", "SUCCESS", "FAILED"]
    history = [
        run(str(n), "t", 10 * n, 10 * n + 5, status)
        for n, status in enumerate(statuses)
    ]
    report = runs.incidents(frame(spark, AUDIT_SCHEMA, history))
    expected = [("0", 2, 25.0), ("4", 1, None)]
    assert_same_rows(
        report.select("first_audit_id", "failed_runs", "recovery_seconds"), expected
    )


def test_page_is_refetched_only_if_latest_fetch_failed(spark):
    attempts = [
        ("healed", 500, 1),
        ("healed", 200, 2),
        ("broke", 200, 1),
        ("broke", 200, 2),
    ]
    attempts += [("broke", 404, 2), ("dead", None, 3)]
    rows = [
        (n, "posts", url, code, day(fetch_day), "[{}]")
        for n, (url, code, fetch_day) in enumerate(attempts)
    ]
    assert_same_rows(
        fetches.pages_to_refetch(frame(spark, RESPONSE_SCHEMA, rows)).drop(
            "table_name"
        ),
        [
            ("broke", "http_error", day(2), day(2)),
            ("dead", "no_connection", day(3), None),
        ],
    )


def test_repair_proposals_forward_fill_nulls(spark):
    repairable = [
        (1, 5, "old", 1),
        (1, None, "a", 2),
        (1, None, "b", 2),
        (1, None, None, 3),
    ]
    others = [
        (2, 5, None, 1),
        (3, 5, None, 1),
        (3, 5, "valid", 2),
        (None, 5, "no id", 1),
    ]
    report = quality.repair_proposals(comments(spark, *repairable, *others))
    assert_same_rows(
        report.select("id", "postid", "email", "ingestion_time", "repaired_columns"),
        [(1, 5, "b", day(3), "postid,email")],
    )
