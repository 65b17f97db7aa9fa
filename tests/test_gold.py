"""Tests for the three gold aggregates and the job that writes them."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from tests.comparison import assert_same_rows
from tests.frames import comments, posts
from tierline.plans.gold import aggregate


def store(lake, post_authors, commented_post_ids):
    post_rows = ((key, user_id, "", "", 1) for key, user_id in post_authors)
    comment_rows = (
        (key, post_id, "", 1) for key, post_id in enumerate(commented_post_ids)
    )
    lake.silver("posts_clean").overwrite(posts(lake.spark, *post_rows))
    lake.silver("comments_clean").overwrite(comments(lake.spark, *comment_rows))


def test_null_keys_and_orphan_comments_are_grouped_but_not_joined(lake):
    store(lake, [(1, 7), (2, 8), (3, None), (None, 9)], [1, 1, 3, 404, None])
    activity_df, per_post_df, engagement_df = aggregate(lake)
    assert_same_rows(activity_df, [(7, 1), (8, 1), (None, 1), (9, 1)])
    assert_same_rows(per_post_df, [(1, 2), (3, 1), (404, 1), (None, 1)])
    assert_same_rows(engagement_df, [(7, 2), (None, 1)])
    audit_df = lake.audit.read().select("layer", "table_name", "record_count")
    assert_same_rows(audit_df, [("gold", "gold_aggregation", 4)])


def test_rerun_drops_stale_keys_and_counts_each_duplicate_post(lake):
    store(lake, [(1, 7)], [1])
    aggregate(lake)
    store(lake, [(2, 8), (2, 8)], [2])
    assert_same_rows(aggregate(lake).user_engagement, [(8, 2)])


def test_missing_silver_table_is_audited_as_failure(lake):
    with pytest.raises(AnalysisException):
        aggregate(lake)
    (row,) = lake.audit.read().collect()
    assert row.status == "FAILED" and "posts_clean" in row.error_message
