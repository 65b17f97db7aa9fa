"""Tests for the audit table and workflows that restart from it."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

import pytest
from pyspark.sql.types import StructType

from tests.comparison import assert_same_rows, to_sorted_tuples
from tests.frames import day, responses
from tierline.plans import audit
from tierline.schemas import AUDIT_SCHEMA
from tierline.session import run_concurrently


def test_run_is_logged_with_timestamps_and_unique_id(lake):
    lake = replace(lake, audit_table="trail")
    test_start = datetime.now(UTC)
    for _ in range(2):
        audit.create_audit_table(lake)
        with audit.audited(lake, "silver", "posts") as run:
            run.record_count = 2**40
    rows = to_sorted_tuples(lake.config("trail").read())
    assert len({audit_id for audit_id, *_ in rows}) == 2
    for _, *fields, start, end, message in rows:
        assert (fields, message) == (["silver", "posts", "SUCCESS", 2**40], "")
        assert test_start <= start <= end <= datetime.now(UTC)


def test_error_message_is_stored_verbatim(lake):
    # This error message is synthetic test data.
    message = 'it\'s \\n\n\t"{x}" :status ? ${env:HOME} `\U0001f331` \\'
    with pytest.raises(ValueError), audit.audited(lake, "bronze", ""):
        raise ValueError(message)
    audit_df = lake.audit.read().select("status", "record_count", "error_message")
    assert_same_rows(audit_df, [("FAILED", None, message)])


def test_appends_to_existing_table_with_32_bit_counts(lake):
    lake.audit.create(StructType.fromDDL(AUDIT_SCHEMA.toDDL().replace("BIGINT", "INT")))
    audit.log_run(lake, "gold", "t", "SUCCESS", day(1), day(1.5), 3)
    audit_df = lake.audit.read().drop("audit_id")
    assert_same_rows(audit_df, [("gold", "t", "SUCCESS", 3, day(1), day(1.5), "")])


def test_audit_write_error_does_not_mask_job_error_or_log_false_failure(
    lake, monkeypatch
):
    attempted_statuses = []

    def failing_log_run(lake, layer, table_name, status, *_):
        attempted_statuses.append(status)
        raise OSError("no space")

    monkeypatch.setattr(audit, "log_run", failing_log_run)
    with pytest.raises(KeyError), audit.audited(lake, "gold", "t"):
        raise KeyError("the real cause")
    with pytest.raises(OSError), audit.audited(lake, "gold", "t"):
        pass
    assert attempted_statuses == ["FAILED", "SUCCESS"]


def test_concurrent_writers_in_separate_sessions_lose_no_rows(spark, lake):
    def log_runs(name: str) -> None:
        writer_lake = replace(lake, spark=spark.newSession())
        for count in range(4):
            audit.log_run(writer_lake, "silver", name, "SUCCESS", day(1), day(2), count)

    run_concurrently(spark, *(partial(log_runs, name) for name in "abcdef"))
    audit_df = lake.audit.read().select("table_name", "record_count")
    assert_same_rows(
        audit_df, [(name, count) for name in "abcdef" for count in range(4)]
    )
