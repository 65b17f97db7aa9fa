"""Tests that incremental loads match a full rebuild, in any arrival order and after a failure."""

from __future__ import annotations

import random
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.comparison import assert_same_rows
from tests.frames import comments, frame, posts
from tests.settings import overridden
from tests.traffic import BODY_BYTES, make_large_posts, traffic
from tierline.plans.gold import read_gold
from tierline.plans.gold_refresh import refresh_gold
from tierline.plans.silver import read_split, refine
from tierline.plans.silver_merge import merge_increment
from tierline.schemas import COMMENT_SCHEMA, POST_SCHEMA, with_ingestion_fields
from tierline.sources.tables import Table


@contextmanager
def crashing_at(table_name: str):
    """Inject and expect an OSError when rewriting one table; other rewrites still succeed."""
    original_rewrite = Table.rewrite

    def rewrite_or_fail(table, *args):
        if table.name == table_name:
            raise OSError("lost the connection")
        return original_rewrite(table, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "rewrite", rewrite_or_fail)
        yield


def collect_gold_counts(lake) -> list[dict]:
    return [dict(df.collect()) for df in read_gold(lake)]


def test_gold_matches_full_rebuild_after_each_out_of_order_increment(
    lake, odd_folder, as_if_large
):
    histories = [
        brute_force.read_rows(odd_folder, f"bronze_{n}") for n in ("posts", "comments")
    ]
    for rows in histories:
        random.Random(4).shuffle(rows)
    ingested = [[], []]
    for batch_id in range(3):
        increments = []
        for rows, ingested_rows, schema in zip(
            histories, ingested, (POST_SCHEMA, COMMENT_SCHEMA)
        ):
            ingested_rows.extend(rows[batch_id::3])
            values = (tuple(row.values()) for row in rows[batch_id::3])
            increments.append(frame(lake.spark, with_ingestion_fields(schema), values))
        refresh_gold(lake, *increments, str(batch_id))
        assert collect_gold_counts(lake) == brute_force.compute_gold_counts(*ingested)


def test_retry_applies_increment_exactly_once(spark, lake):
    initial_comments = comments(spark, (1, 1, "", 1), (2, 1, "", 1), (3, 1, "", 1))
    refresh_gold(
        lake,
        posts(spark, (1, 7, "", "", 1), (2, 8, "", "", 1)),
        initial_comments,
        "first",
    )
    post_updates = posts(spark, (1, 9, "", "", 2))
    comment_updates = comments(spark, (2, 2, "", 2), (3, 1, None, 2))
    for table_name in ("comments_quarantine", "user_engagement"):
        with crashing_at(table_name):
            refresh_gold(lake, post_updates, comment_updates, "second")
    for _ in range(2):
        refresh_gold(lake, post_updates, comment_updates, "second")
    assert collect_gold_counts(lake) == [{8: 1, 9: 1}, {1: 1, 2: 1}, {8: 1, 9: 1}]
    assert_same_rows(lake.silver("comments_quarantine").read().select("id"), [(3,)])


def test_late_arriving_valid_row_does_not_restore_quarantined_key(spark, lake):
    rows = [(1, 7, "first", "", 1), (1, None, "broken", "", 3), (1, 7, "late", "", 2)]
    for batch_id, row in enumerate(rows):
        merge_increment(
            lake, "posts", posts(spark, row), str(batch_id), keep_duplicates=True
        )
    assert_same_rows(
        read_split(lake, "posts").select("title", "destination"),
        [("first", "duplicates"), ("broken", "quarantine"), ("late", "duplicates")],
    )


@pytest.mark.parametrize("partitions", ["8", "200"])
def test_single_key_upsert_into_dense_ids_rewrites_few_rows_and_evolves_schema(
    spark, lake, partitions
):
    template_df = posts(spark, (0, 7, "", "", 1))
    lake.bronze("posts").append(
        template_df.withColumn("id", F.expr("explode(sequence(1L, 100000L))"))
    )
    clean_table = lake.silver("posts_clean")
    with overridden(spark, {"spark.sql.shuffle.partitions": partitions}):
        refine(lake, "posts")
        files_before = set(clean_table.read().inputFiles())
        update_df = posts(spark, (50_000, 8, "", "", 2)).withColumn("likes", F.lit(1))
        merge_increment(lake, "posts", update_df, "second")
    assert (
        spark.read.parquet(*set(clean_table.read().inputFiles()) - files_before).count()
        < 7_000
    )
    expected = [(7, None, 99_999), (8, 1, 1)]
    assert_same_rows(clean_table.read().groupBy("userid", "likes").count(), expected)


def test_increment_too_large_to_broadcast_does_not_shuffle_target_table(spark, lake):
    base_df = make_large_posts(spark, range(8_000), 1)
    updates_df = make_large_posts(spark, range(0, 8_000, 20), 2)
    merge_increment(lake, "posts", base_df, "first")
    conf = {
        "spark.tierline.maxBroadcastRows": "200",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, conf), traffic(spark) as metrics:
        merge_increment(lake, "posts", updates_df, "second")
    assert 0 < metrics.shuffled_bytes < 0.5 * 8_000 * BODY_BYTES
    assert_same_rows(
        lake.silver("posts_clean").read(),
        base_df.filter("id % 20 != 0").union(updates_df),
    )


def test_scan_for_sparse_invalid_rows_is_split_across_tasks(spark, lake):
    df = make_large_posts(spark, range(8_000), 1, userid="if(id % 100 = 0, NULL, id)")
    with traffic(spark) as metrics:
        merge_increment(lake, "posts", df, "first")
    assert 0 < metrics.most_rows_scanned_by_a_task < 4_000
    assert lake.silver("posts_quarantine").read().count() == 80
    assert_same_rows(lake.silver("posts_clean").read(), df.dropna())
