"""Queries that replay full tables through the streaming jobs, restarting between input batches."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.lakehouse import Lakehouse
from tierline.operators.split import DUPLICATES
from tierline.operators.unions import union_with_label
from tierline.plans.bronze import DATE_PARTITION_COLUMNS
from tierline.plans.gold import COMMENTS_PER_POST, read_counts, read_gold
from tierline.plans.silver import read_split
from tierline.plans.workflow import rebuild
from tierline.queries.sql_fragments import (
    COMMENT_FIELDS,
    SILVER_CTES,
    parsed_lines_sql,
    records_sql,
    silver_sql,
)
from tierline.schemas import ID_FIELDS, INGESTION_COLUMNS, LINEAGE_COLUMNS, POST_SCHEMA
from tierline.sources.data_folder import DataFolder
from tierline.staging import materialize
from tierline.streaming import layers, monitors
from tierline.streaming.lateness import DailyCounts
from tierline.streaming.replay import Replay, replay


def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream API responses into bronze and return the posts and comments with lineage columns."""
    lake = Lakehouse.scratch(spark)
    replay(partial(layers.ingest_responses, lake), DataFolder(spark, folder).responses)

    def read_bronze(table_name: str, parent_key: str) -> DataFrame:
        df = lake.bronze(table_name).read().withColumnRenamed(parent_key, "parent_id")
        return df.select(
            *LINEAGE_COLUMNS, "id", "parent_id", "body", *INGESTION_COLUMNS
        )

    tables = {
        "posts": read_bronze("posts", "userid"),
        "comments": read_bronze("comments", "postid"),
    }
    return union_with_label("table_name", tables)


BRONZE_INGEST_SQL = f"""
    WITH {records_sql(*ID_FIELDS)}
    SELECT table_name, response_id, record_no, (record ->> '$.id')::BIGINT AS id,
           if(table_name = 'posts', record ->> '$.userId', record ->> '$.postId')::BIGINT
               AS parent_id,
           record ->> '$.body' AS body, ingestion_time, ingestion_date
    FROM records WHERE table_name IN ('posts', 'comments')"""


def distinct_post_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate repeatedly polled posts and return one row per distinct version."""
    lake = Lakehouse.scratch(spark)
    replay(
        partial(layers.drop_resends, lake, "post_versions"),
        DataFolder(spark, folder).posts,
    )
    return lake.bronze("post_versions").read().select(*POST_SCHEMA.names)


DISTINCT_POST_VERSIONS_SQL = "SELECT DISTINCT id, userid, title, body FROM bronze_posts"


def silver_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return the clean and quarantined comments after streaming, with duplicate counts per id."""
    comments_df = DataFolder(spark, folder).comments
    lake = Lakehouse.scratch(spark)
    replay(partial(layers.keep_silver_current, lake, "comments"), comments_df)
    split_df = read_split(lake, "comments")
    is_duplicate = F.col("destination") == DUPLICATES
    duplicate_counts_df = (
        split_df.filter(is_duplicate)
        .groupBy("id")
        .count()
        .toDF("key", "duplicate_rows")
    )
    return (
        split_df.filter(~is_duplicate)
        .join(duplicate_counts_df, F.expr("id <=> key"), "left")
        .select(*comments_df.columns, "destination", "duplicate_rows")
        .fillna(0, "duplicate_rows")
    )


SILVER_SPLIT_SQL = f"""
    WITH {SILVER_CTES}
    SELECT id, postid, name, email, body, ingestion_time, ingestion_date, destination,
           count(*) OVER (PARTITION BY id) - 1 AS duplicate_rows
    FROM split_comments QUALIFY place = 1"""


def user_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Count posts and comments received per author, updating incrementally from both streams."""
    data = DataFolder(spark, folder)
    lake = Lakehouse.scratch(spark)
    replay(partial(layers.keep_gold_current, lake), data.posts, data.comments)
    return _totals_per_user(lake)


def _totals_per_user(lake: Lakehouse) -> DataFrame:
    gold = read_gold(lake)
    return gold.user_activity.join(gold.user_engagement, "userid", "left").fillna(0)


_TOTALS_PER_USER_SQL = """
    SELECT p.userid, count(DISTINCT p.id) AS total_posts, count(c.id) AS comments_received
    FROM posts p LEFT JOIN comments c ON c.postid = p.id GROUP BY 1"""

USER_ENGAGEMENT_SQL = f"WITH {SILVER_CTES} {_TOTALS_PER_USER_SQL}"


def handover(
    spark: SparkSession,
    folder: str,
    backfill_from: date = date(2025, 3, 21),
    stream_from: date = date(2025, 4, 1),
    resume_from: date = date(2025, 4, 16),
) -> DataFrame:
    """Snapshot gold after each phase on the same tables: batch, stream, backfill, resumed stream."""
    data = DataFolder(spark, folder)
    lake = Lakehouse.scratch(spark)
    stream = Replay(spark, partial(layers.keep_gold_current, lake, land=True))

    def run_batch_phase(date_filter: Column) -> DataFrame:
        lake.bronze("posts").append(
            data.posts.filter(date_filter), DATE_PARTITION_COLUMNS, from_files=True
        )
        lake.bronze("comments").append(
            data.comments.filter(date_filter), DATE_PARTITION_COLUMNS, from_files=True
        )
        rebuild(lake)
        return materialize(_totals_per_user(lake))

    def run_stream_phase(date_filter: Column) -> DataFrame:
        stream.feed(
            data.posts.filter(date_filter),
            data.comments.filter(date_filter),
            deliveries=2,
        )
        return materialize(_totals_per_user(lake))

    ingestion_date = F.col("ingestion_date")
    phases = {
        1: run_batch_phase(ingestion_date < backfill_from),
        2: run_stream_phase(
            (ingestion_date >= stream_from) & (ingestion_date < resume_from)
        ),
        3: run_batch_phase(
            (ingestion_date >= backfill_from) & (ingestion_date < stream_from)
        ),
        4: run_stream_phase(ingestion_date >= resume_from),
    }
    return union_with_label("phase", phases)


def _phase_sql(phase: int, date_filter: str) -> str:
    tables = (
        f"(FROM bronze_{name} WHERE {date_filter})" for name in ("posts", "comments")
    )
    return f"SELECT {phase} AS phase, * FROM (WITH {silver_sql(*tables)} {_TOTALS_PER_USER_SQL})"


HANDOVER_SQL = f"""
    {_phase_sql(1, "ingestion_date < '2025-03-21'")}
    UNION ALL {_phase_sql(2, """ingestion_date < '2025-03-21'
                                OR ingestion_date BETWEEN '2025-04-01' AND '2025-04-15'""")}
    UNION ALL {_phase_sql(3, "ingestion_date < '2025-04-16'")}
    UNION ALL {_phase_sql(4, "true")}"""


def landing_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Stream landed JSON lines through all three layers and return comment counts per post."""
    lake = Lakehouse.scratch(spark)
    replay(
        partial(layers.refine_landed_comments, lake),
        DataFolder(spark, folder).landing_lines,
    )
    return read_counts(lake, COMMENTS_PER_POST)


LANDING_TO_GOLD_SQL = f"""
    WITH lines AS (
        SELECT raw_line, landed_at AS ingestion_time, landed_at::DATE AS ingestion_date
        FROM landing_lines),
    landed AS (SELECT {COMMENT_FIELDS} FROM ({parsed_lines_sql("lines")}) WHERE record IS NOT NULL),
    {silver_sql(comments="landed")}
    SELECT postid, count(*) AS total_comments FROM comments GROUP BY 1"""


def quality_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Count total and invalid comment rows in 24-hour windows that slide every 6 hours."""
    lake = Lakehouse.scratch(spark)
    replay(
        partial(monitors.watch_quality, lake, "comments"),
        DataFolder(spark, folder).comments,
    )
    return lake.gold("comments_quality").read()


QUALITY_WINDOWS_SQL = """
    SELECT to_timestamp((floor(epoch(ingestion_time) / 21600) - steps_back) * 21600)
               AS window_start,
           window_start + INTERVAL 24 HOURS AS window_end, count(*) AS row_count,
           count(*) FILTER (id::VARCHAR || postid || name || email || body IS NULL) AS invalid_rows,
           count(*) - count(id) AS null_key_rows, invalid_rows / row_count AS invalid_share
    FROM (SELECT *, unnest(range(4)) AS steps_back FROM bronze_comments) GROUP BY 1"""


def failure_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect bursts of at least three failures for the same table and layer."""
    lake = Lakehouse.scratch(spark)
    replay(partial(monitors.watch_failures, lake), DataFolder(spark, folder).runs)
    return monitors.get_alerted_bursts(lake)


FAILURE_BURSTS_SQL = """
    WITH paused AS (
        SELECT *, end_time > lag(end_time) OVER in_time + INTERVAL 30 HOURS AS after_pause
        FROM audit_logs WHERE status = 'FAILED'
        WINDOW in_time AS (PARTITION BY layer, table_name ORDER BY end_time))
    SELECT layer, table_name, min(end_time) AS first_failure, max(end_time) AS last_failure,
           count(*) AS failures
    FROM (SELECT *, count(*) FILTER (after_pause)
                        OVER (PARTITION BY layer, table_name ORDER BY end_time) AS burst
          FROM paused)
    GROUP BY layer, table_name, burst HAVING count(*) >= 3"""


def late_row_routing(
    spark: SparkSession, folder: str, num_batches: int = 3
) -> DataFrame:
    """Return daily counts of on-time and diverted late comments, and whether each day is final.

    Rows arrive in storage order. The result does not depend on ``num_batches``.
    """
    daily_counts = DailyCounts(Lakehouse.scratch(spark), "comments")
    arrival_order = F.struct("_metadata.file_path", "_metadata.row_index")
    comments_df = DataFolder(spark, folder).comments.withColumn(
        "stored_at", arrival_order
    )
    replay(
        partial(daily_counts.start, arrival="stored_at"),
        comments_df,
        deliveries=num_batches,
    )
    return daily_counts.summary()
