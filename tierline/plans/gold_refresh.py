"""Incrementally refresh the gold layer from new bronze rows.

New rows are merged into silver first, then inserts into and deletes from the clean tables are
applied as deltas to the stored totals. The result matches a full rebuild. After a failure, retry
the same rows with the same increment id before applying any others, or rebuild both layers.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.lakehouse import Lakehouse
from tierline.operators.unions import union_all
from tierline.plans.audit import audited
from tierline.plans.gold import (
    COMMENTS_PER_POST,
    COUNT_CHANGES,
    COUNT_TABLES,
    GOLD_AGGREGATION,
    USER_ACTIVITY,
    USER_ENGAGEMENT,
    CountTable,
    get_keyed_count_table,
)
from tierline.plans.silver_merge import CleanChanges, merge_increment
from tierline.schemas import GOLD
from tierline.session import run_concurrently
from tierline.sources.keyed_tables import get_or_journal_changes
from tierline.staging import compute_aggregates


def refresh_gold(
    lake: Lakehouse, new_posts: DataFrame, new_comments: DataFrame, increment_id: str
) -> None:
    """Merge new bronze posts and comments into silver, and update all three gold tables.

    The gold audit row records the number of totals that changed.
    """
    post_changes, comment_changes, count_store = run_concurrently(
        lake.spark,
        partial(merge_increment, lake, "posts", new_posts, increment_id),
        partial(merge_increment, lake, "comments", new_comments, increment_id),
        partial(_GoldCountStore, lake, COUNT_TABLES),
    )
    with audited(lake, GOLD, GOLD_AGGREGATION) as run:
        run.record_count = 0
        if post_changes.row_count or comment_changes.row_count:
            compute_totals = partial(
                _compute_updated_totals, post_changes, comment_changes, count_store
            )
            run.record_count = count_store.store(increment_id, compute_totals)


def _compute_updated_totals(
    posts: CleanChanges, comments: CleanChanges, counts: _GoldCountStore
) -> DataFrame:
    """Compute the changed totals for all three tables, including those that drop to 0.

    For each post that changed or whose comments changed, subtract the post and its old comment
    count from the previous author, then add the post and its new count to the current author.
    """
    delta_exprs = (
        "false, postid, 0, comments_now - comments_before, comments_now",
        "true, author_before, -1, -comments_before, 0",
        "true, author_now, 1, comments_now, 0",
    )
    delta_type = "struct<is_user boolean, key long, posts long, comments long, total_comments long>"
    delta_array = F.array(
        *(F.expr(f"struct({expr})").cast(delta_type) for expr in delta_exprs)
    )
    deltas = _get_changed_posts(posts, comments, counts).select(F.inline(delta_array))
    user_tables = (
        counts.tables[table].read() for table in (USER_ACTIVITY, USER_ENGAGEMENT)
    )
    user_totals = union_all(user_tables).withColumnRenamed("userid", "key")
    sum_columns = (
        "posts",
        "comments",
        "total_posts",
        "total_comments",
        "comments_received",
    )
    return (
        union_all(
            [
                deltas.filter("key IS NOT NULL"),
                user_totals.withColumn("is_user", F.lit(True)),
            ]
        )
        .groupBy("is_user", "key")
        .agg(*(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in sum_columns))
        .filter("posts != 0 OR comments != 0")
        .selectExpr(
            "if(is_user, key, NULL) AS userid",
            "if(is_user, NULL, key) AS postid",
            "if(posts != 0, total_posts + posts, NULL) AS total_posts",
            "if(is_user, NULL, total_comments) AS total_comments",
            "if(is_user AND comments != 0, comments_received + comments, NULL) comments_received",
        )
    )


def _get_changed_posts(
    posts: CleanChanges, comments: CleanChanges, counts: _GoldCountStore
) -> DataFrame:
    """Return each affected post's author and comment count, before and after the increment."""
    post_counts_table = counts.tables[COMMENTS_PER_POST]
    post_deltas = posts.signed("id", "userid").toDF("postid", "userid", "move")
    deltas = union_all([comments.signed("postid"), post_deltas])
    extents = compute_aggregates(
        deltas.selectExpr("postid", "postid AS id"),
        posts=posts.table.extent(),
        counts=post_counts_table.extent(),
    )
    authors = posts.table.read(extents["posts"].ranges).selectExpr(
        "id AS postid", "userid AS now"
    )
    keys = post_counts_table.keys_of(deltas, extents["counts"])
    stored = keys.pick(union_all([authors, post_counts_table.read(keys.ranges)]))
    agg_exprs = (
        "if(count(move) = 0, max(now), max(if(move < 0, userid, NULL))) AS author_before",
        "max(now) AS author_now",
        "coalesce(max(total_comments), 0) AS comments_before",
        "coalesce(max(total_comments), 0) + coalesce(sum(change), 0) AS comments_now",
    )
    return union_all([deltas, stored]).groupBy("postid").agg(*map(F.expr, agg_exprs))


def refresh_comments_per_post(
    lake: Lakehouse, new_comments: DataFrame, increment_id: str
) -> None:
    """Merge new bronze comments into silver and update their counts, for a lake without posts."""
    comment_changes, count_store = run_concurrently(
        lake.spark,
        partial(merge_increment, lake, "comments", new_comments, increment_id),
        partial(_GoldCountStore, lake, [COMMENTS_PER_POST]),
    )

    def compute_totals() -> DataFrame:
        deltas = comment_changes.signed("postid")
        return (
            union_all([deltas, count_store.tables[COMMENTS_PER_POST].matching(deltas)])
            .groupBy("postid")
            .agg(
                F.sum("total_comments").alias("before"), F.sum("change").alias("change")
            )
            .filter("change != 0")
            .selectExpr("postid", "coalesce(before, 0) + change AS total_comments")
        )

    with audited(lake, GOLD, GOLD_AGGREGATION) as run:
        run.record_count = count_store.store(increment_id, compute_totals)


class _GoldCountStore:
    """Gold count tables that are updated together through a shared journal."""

    def __init__(self, lake: Lakehouse, tables: Sequence[CountTable]):
        self._spark = lake.spark
        self._journal = lake.gold(COUNT_CHANGES)
        self.tables = {table: get_keyed_count_table(lake, table) for table in tables}

    def store(self, increment_id: str, compute_totals: Callable[[], DataFrame]) -> int:
        """Upsert the totals, delete keys whose total is 0, and return the affected row count.

        The journal stores absolute totals rather than deltas, so replaying it is idempotent.
        """
        extent_aggs = {
            table.name: keyed_table.extent(F.isnotnull(table.total))
            for table, keyed_table in self.tables.items()
        }
        totals, extents = get_or_journal_changes(
            self._journal, increment_id, compute_totals, **extent_aggs
        )

        def update(table: CountTable) -> int:
            changed = totals.select(table.key, table.total).filter(
                F.isnotnull(table.total)
            )
            keys = self.tables[table].keys_of(changed, extents[table.name])
            self.tables[table].replace(keys, changed.filter(f"{table.total} > 0"))
            return keys.row_count

        return sum(
            run_concurrently(
                self._spark, *(partial(update, table) for table in self.tables)
            )
        )
