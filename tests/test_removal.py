"""Tests for load rollback, account erasure and deletion sync. All email addresses are synthetic."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows
from tests.frames import comments, day, frame, posts, responses, with_ingestion_metadata
from tests.traffic import BODY_BYTES, make_large_posts, traffic
from tierline.operators.split import SplitRules
from tierline.plans import removal
from tierline.plans.audit import log_run
from tierline.plans.bronze import DATE_PARTITION_COLUMNS, ingest
from tierline.plans.silver import read_split, refine
from tierline.schemas import POST_SCHEMA

PROFILE_SCHEMA = (
    "userid long, email string, ingestion_time timestamp, ingestion_date date"
)


def list_data_files(lake, *schemas: str) -> set[Path]:
    return {
        file
        for name in schemas
        for file in Path(lake.location, name).rglob("*.parquet")
    }


def patch_to_fail_once(monkeypatch, name: str) -> None:
    def fail(*_, **__):
        monkeypatch.undo()
        raise OSError("lost the connection")

    monkeypatch.setattr(removal, name, fail)


def test_rollback_restores_previous_versions_when_retried_after_failure(
    spark, lake, monkeypatch
):
    rows = [(1, 7, "good", "", 1), (1, 7, "failed", "", 2), (2, 7, "failed", "", 2.5)]
    rows += [(3, 7, "retried", "", 2.25), (4, 7, "unaudited", "", 2.75)]
    lake.bronze("posts").append(posts(spark, *rows), DATE_PARTITION_COLUMNS)
    log_run(lake, "bronze", "posts", "FAILED", day(2), day(2.5))
    log_run(lake, "bronze", "posts", "SUCCESS", day(2.25), day(2.25))
    log_run(lake, "bronze", "comments", "FAILED", day(0), day(9))
    refine(lake, "posts")
    first_day_files = {
        file
        for file in list_data_files(lake, "bronze")
        if str(day(1).date()) in str(file)
    }

    patch_to_fail_once(monkeypatch, "refine")
    with pytest.raises(OSError):
        removal.roll_back_failed_loads(lake, "posts")
    assert removal.roll_back_failed_loads(lake, "posts") == 0
    clean_df = lake.silver("posts_clean").read().select("id", "title")
    assert_same_rows(clean_df, [(1, "good"), (3, "retried"), (4, "unaudited")])
    assert_same_rows(
        removal.rolled_back_table(lake, "posts").read(), posts(spark, *rows[1:3])
    )
    assert first_day_files < list_data_files(lake, "bronze")


def test_rollback_shuffles_history_only_once(spark, lake):
    valid_df = make_large_posts(spark, range(4_000), 1)
    failed_df = make_large_posts(spark, range(40), 1.5)
    lake.bronze("posts").append(valid_df.union(failed_df), DATE_PARTITION_COLUMNS)
    log_run(lake, "bronze", "posts", "FAILED", day(1.5), day(1.5))
    refine(lake, "posts")
    with traffic(spark) as metrics:
        assert removal.roll_back_failed_loads(lake, "posts") == 40
    assert 0 < metrics.shuffled_bytes < 1.3 * 4_000 * BODY_BYTES
    assert_same_rows(lake.silver("posts_clean").read(), valid_df)


def test_erasure_purges_duplicates_table_when_keep_duplicates_is_disabled(
    spark, lake, as_if_large
):
    profiles_df = frame(
        spark, PROFILE_SCHEMA, with_ingestion_metadata([(7, "gone@example.test", 1)])
    )
    versions = [
        (key, key, "", "", ingestion_day) for key in (7, 8) for ingestion_day in (1, 2)
    ]
    lake.bronze("profiles").append(profiles_df, DATE_PARTITION_COLUMNS)
    lake.bronze("posts").append(posts(spark, *versions), DATE_PARTITION_COLUMNS)
    lake.bronze("comments").append(
        comments(spark, (1, 1, "", 1)), DATE_PARTITION_COLUMNS
    )
    refine(lake, "posts")
    removal.erase_accounts(
        lake, profiles_df, {"posts": SplitRules(keep_duplicates=False)}
    )
    remaining_df = read_split(lake, "posts").select("userid", "destination")
    assert_same_rows(remaining_df, [(8, "clean"), (8, "duplicates")])


def test_sync_deletions_removes_only_ids_missing_from_source(spark, lake):
    def make_page(*ids):
        return [{"id": key, "userId": 7, "title": "", "body": ""} for key in ids]

    pages = [make_page(1, 2, 2, 3, None), make_page(1), "[]", make_page(1, 3), "broken"]
    responses_df = responses(
        spark, *(("posts", payload, n) for n, payload in enumerate(pages, 1))
    )
    ingest(lake, responses_df, "posts", POST_SCHEMA)
    deletions_df = removal.sync_deletions(lake, responses_df, ["posts"])
    assert_same_rows(deletions_df, [("posts", 2, "page", day(1), day(2))])
    assert_same_rows(lake.silver("posts_clean").read().select("id"), [(1,), (3,)])
    assert lake.bronze("posts").read().filter("id = 2").count() == 2
