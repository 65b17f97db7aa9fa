"""Gold layer: activity and engagement counts for reporting."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, LongType, StructType

from tierline.lakehouse import Lakehouse
from tierline.plans.audit import audited
from tierline.reports import counts
from tierline.schemas import GOLD
from tierline.session import run_concurrently
from tierline.sources.keyed_tables import KeyedTable, invalidate_journal
from tierline.staging import cached

GOLD_AGGREGATION = "gold_aggregation"
COUNT_CHANGES = "count_changes"


class CountTable(NamedTuple):
    """The name, key column and count column of a gold table."""

    name: str
    key: str
    total: str


USER_ACTIVITY = CountTable("user_activity", "userid", "total_posts")
COMMENTS_PER_POST = CountTable("comments_per_post", "postid", "total_comments")
USER_ENGAGEMENT = CountTable("user_engagement", "userid", "comments_received")
COUNT_TABLES = (USER_ACTIVITY, COMMENTS_PER_POST, USER_ENGAGEMENT)


class GoldTables(NamedTuple):
    user_activity: DataFrame
    comments_per_post: DataFrame
    user_engagement: DataFrame


def aggregate(
    lake: Lakehouse,
    posts_table: str = "posts_clean",
    comments_table: str = "comments_clean",
) -> GoldTables:
    """Rebuild the three gold tables from silver posts and comments, and read them back.

    The comments are scanned once: engagement is derived from the per-post counts.
    """

    def write_counts(table: CountTable, totals: DataFrame) -> int:
        return get_keyed_count_table(lake, table, totals.schema[0].dataType).overwrite(
            totals
        )

    def cache_and_write(table: CountTable, totals: DataFrame) -> int:
        with cached(totals):
            return write_counts(table, totals)

    with audited(lake, GOLD, GOLD_AGGREGATION) as run:
        posts = lake.silver(posts_table).read()
        comments = lake.silver(comments_table).read()
        invalidate_journal(lake.gold(COUNT_CHANGES))
        with cached(counts.comments_per_post(comments)) as comments_by_post:
            comments_by_author = counts.comments_per_author(posts, comments_by_post)
            run.record_count, *_ = run_concurrently(
                lake.spark,
                partial(cache_and_write, USER_ACTIVITY, counts.posts_per_user(posts)),
                partial(write_counts, COMMENTS_PER_POST, comments_by_post),
                partial(cache_and_write, USER_ENGAGEMENT, comments_by_author),
            )
    return read_gold(lake)


def get_keyed_count_table(
    lake: Lakehouse, table: CountTable, key_type: DataType = LongType()
) -> KeyedTable:
    """Return a gold table in the keyed layout shared by batch and incremental runs."""
    schema = StructType().add(table.key, key_type).add(table.total, LongType())
    return KeyedTable(lake.gold(table.name), schema, [table.key])


def read_gold(lake: Lakehouse) -> GoldTables:
    return GoldTables(*(read_counts(lake, table) for table in COUNT_TABLES))


def read_counts(lake: Lakehouse, table: CountTable) -> DataFrame:
    return lake.gold(table.name).read().select(table.key, table.total)


def publish_report(lake: Lakehouse, table_name: str, report: DataFrame) -> DataFrame:
    """Overwrite a gold table with a report in an audited run, and read it back."""
    with audited(lake, GOLD, table_name) as run:
        run.record_count = lake.gold(table_name).overwrite(report)
    return lake.gold(table_name).read()
