"""Tests for the silver job against persisted tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.comparison import assert_same_rows
from tests.frames import frame, posts, responses
from tierline.operators.split import UnknownColumnError
from tierline.plans.silver import SplitCounts, read_split, refine, run_configured_jobs
from tierline.queries.silver import configured_jobs


@pytest.fixture
def loaded(spark, lake):
    rows = [(1, 7, "old", "", 1), (1, 7, "new", "", 2), (2, None, "bad", "", 1)]
    lake.bronze("posts").append(posts(spark, *rows))
    return lake


def test_runs_append_idempotently_and_evolve_all_table_schemas(spark, loaded):
    assert refine(loaded, "posts", run_id="a") == SplitCounts(1, 1, 1)
    with_likes_df = posts(spark, (3, 7, "liked", "", 3)).withColumn("likes", F.lit(5))
    loaded.bronze("posts").append(with_likes_df)
    for _ in range(2):
        assert refine(loaded, "posts", run_id="b") == SplitCounts(1, 2, 1)
    silver_df = read_split(loaded, "posts")
    assert_same_rows(
        silver_df.select("destination", "run_id", "title", "likes", "error_reason"),
        [
            ("clean", None, "liked", 5, None),
            ("quarantine", "a", "bad", None, "userid is NULL"),
            ("quarantine", "b", "bad", None, "userid is NULL"),
            ("quarantine", "b", "new", None, "likes is NULL"),
            ("duplicates", "a", "old", None, None),
            ("duplicates", "b", "old", None, None),
        ],
    )
    audit_df = loaded.audit.read().select(
        "layer", "table_name", "status", "record_count"
    )
    assert_same_rows(audit_df, [("silver", "posts", "SUCCESS", 1)] * 3)


def test_unselected_columns_are_neither_written_nor_required(loaded):
    selected_columns = ["id", "title", "ingestion_time"]
    assert refine(loaded, "posts", columns=selected_columns) == SplitCounts(2, 0, 1)
    assert loaded.silver("posts_clean").read().columns == selected_columns


def test_failed_run_is_audited_and_writes_no_output(loaded):
    with pytest.raises(UnknownColumnError):
        refine(loaded, "posts", "slug")
    (row,) = loaded.audit.read().collect()
    assert row.status == "FAILED" and "slug" in row.error_message
    assert not loaded.silver("posts_clean").exists()


def test_configured_job_failure_does_not_affect_other_jobs(spark, loaded):
    schema = """job_id bigint, table_name string, key_column string,
        required_columns array<string>, enabled boolean"""
    jobs = [
        (1, "missing", None, None, True),
        (2, "posts", None, [], True),
        (3, "posts", "id", [], None),
    ]
    results = run_configured_jobs(loaded, frame(spark, schema, jobs))
    counts_by_job = {job.job_id: counts for job, counts in results.items()}
    assert counts_by_job == {1: None, 2: SplitCounts(2, 0, 1)}
    audit_df = loaded.audit.read().select("table_name", "status")
    assert_same_rows(audit_df, [("missing", "FAILED"), ("posts", "SUCCESS")])


def test_configured_job_counts_match_brute_force(spark, odd_folder):
    names = ("posts", "comments", "profiles")
    tables = {
        name: brute_force.read_rows(odd_folder, f"bronze_{name}") for name in names
    }

    def compute_expected_result(job: dict) -> tuple:
        rows = tables.get(job["table_name"], [{}])
        key = job["key_column"] or "id"
        required = (
            rows[0] if job["required_columns"] is None else job["required_columns"]
        )
        if not {key, *required} <= set(rows[0]):
            return "FAILED", None, None, None
        latest = brute_force.latest_rows(rows, key)
        clean_count = sum(
            all(row[name] is not None for name in required) for row in latest
        )
        return (
            "SUCCESS",
            clean_count,
            len(latest) - clean_count,
            len(rows) - len(latest),
        )

    jobs = [
        job
        for job in brute_force.read_rows(odd_folder, "job_configs")
        if job["enabled"]
    ]
    expected = [
        (job["job_id"], job["table_name"], *compute_expected_result(job))
        for job in jobs
    ]
    assert_same_rows(configured_jobs(spark, odd_folder), expected)
