"""Queries on ingestion history and record changes over time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tierline.lakehouse import Lakehouse
from tierline.plans.bronze import DATE_PARTITION_COLUMNS
from tierline.queries.shared import union_post_and_comment_reports
from tierline.queries.sql_fragments import (
    COMMENT_ORDER,
    POST_ORDER,
    SILVER_CTES,
    silver_sql,
)
from tierline.reports import history
from tierline.sources.data_folder import DataFolder


def clean_posts_as_of(
    spark: SparkSession, folder: str, as_of_date: date = date(2025, 3, 31)
) -> DataFrame:
    """Return an end-of-day snapshot of the clean posts from date-partitioned bronze history."""
    table = Lakehouse.scratch(spark).bronze("posts")
    table.append(DataFolder(spark, folder).posts, DATE_PARTITION_COLUMNS)
    return history.clean_as_of(table.read(), as_of_date)


CLEAN_POSTS_AS_OF_SQL = f"""
    WITH {silver_sql(posts="(FROM bronze_posts WHERE ingestion_date <= '2025-03-31')")}
    SELECT id, userid, title, body, ingestion_time, ingestion_date FROM posts"""


def post_changes(
    spark: SparkSession, folder: str, since: date = date(2025, 4, 1)
) -> DataFrame:
    """Return the inserts, updates and deletes to clean posts on or after ``since``."""
    return history.change_feed(DataFolder(spark, folder).posts, since)


POST_CHANGES_SQL = f"""
    SELECT id, CASE WHEN was.id IS NULL THEN 'insert' WHEN now.id IS NULL THEN 'delete'
                    ELSE 'update' END AS change_type,
           was.userid AS old_userid, was.title AS old_title, was.body AS old_body,
           now.userid AS new_userid, now.title AS new_title, now.body AS new_body
    FROM ({CLEAN_POSTS_AS_OF_SQL}) was FULL JOIN (WITH {SILVER_CTES} FROM posts) now USING (id)
    WHERE (was.userid, was.title, was.body) IS DISTINCT FROM (now.userid, now.title, now.body)"""


def post_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return every version of each post with its validity interval (SCD Type 2)."""
    return history.versions(DataFolder(spark, folder).posts)


POST_VERSIONS_SQL = f"""
    WITH kept AS (
        FROM bronze_posts WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id, ingestion_time ORDER BY {POST_ORDER}) = 1),
    compared AS (
        SELECT *, [userid::VARCHAR, title, body] AS content,
               content IS DISTINCT FROM
                   lag(content) OVER (PARTITION BY id ORDER BY ingestion_time) AS opens
        FROM kept),
    numbered AS (
        SELECT *, sum(opens::INT) OVER (PARTITION BY id ORDER BY ingestion_time)::INT AS version_no
        FROM compared)
    SELECT id, version_no, userid, title, body, min(ingestion_time) AS valid_from,
           lead(min(ingestion_time)) OVER (PARTITION BY id ORDER BY version_no) AS valid_to,
           count(*) AS loads
    FROM numbered GROUP BY id, version_no, userid, title, body"""


def quarantine_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return each comment's quarantine periods and when a valid row, if any, ended them."""
    return history.quarantine_periods(DataFolder(spark, folder).comments)


QUARANTINE_SPELLS_SQL = f"""
    WITH kept AS (
        SELECT id, ingestion_time, postid || name || email || body IS NOT NULL AS valid
        FROM bronze_comments WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id, ingestion_time ORDER BY {COMMENT_ORDER}) = 1),
    numbered AS (
        SELECT *, sum(valid::INT) OVER in_time AS valid_so_far,
               lead(ingestion_time) OVER in_time AS next_time
        FROM kept WINDOW in_time AS (PARTITION BY id ORDER BY ingestion_time))
    SELECT id, min(ingestion_time) AS entered_at,
           last(next_time ORDER BY ingestion_time) AS released_at,
           count(*) AS bad_loads, valid_so_far > 0 AS was_clean
    FROM numbered WHERE NOT valid GROUP BY id, valid_so_far"""


def daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily ingestion volume and new id counts for each bronze table."""
    return union_post_and_comment_reports(
        DataFolder(spark, folder), history.daily_volume
    )


DAILY_VOLUME_SQL = """
    WITH arrivals AS (
        SELECT *, min(ingestion_date) OVER (PARTITION BY table_name, id) AS first_day
        FROM (SELECT 'posts' AS table_name, id, ingestion_time, ingestion_date FROM bronze_posts
              UNION ALL
              SELECT 'comments', id, ingestion_time, ingestion_date FROM bronze_comments)),
    daily AS (
        SELECT table_name, ingestion_date, count(*) AS row_count,
               count(DISTINCT ingestion_time) AS loads, count(DISTINCT id) AS distinct_ids,
               count(DISTINCT id) FILTER (ingestion_date = first_day) AS new_ids
        FROM arrivals GROUP BY ALL)
    SELECT *,
           sum(new_ids) OVER (PARTITION BY table_name ORDER BY ingestion_date)::BIGINT AS known_ids
    FROM daily"""


def resubmitted_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate comments by post, email and body, even when their ids differ."""
    comments = DataFolder(spark, folder).comments
    return history.deduplicate_resubmissions(comments, ["postid", "email"], "body")


RESUBMITTED_COMMENTS_SQL = """
    SELECT *, count(*) OVER same_key AS row_count, count(DISTINCT id) OVER same_key AS distinct_ids
    FROM bronze_comments WINDOW same_key AS (PARTITION BY postid, email, body)
    QUALIFY 1 = row_number() OVER (
        same_key ORDER BY ingestion_time DESC, id DESC, ingestion_date DESC, name DESC)"""


def early_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Find late-arriving posts that were ingested into bronze after some of their comments."""
    data = DataFolder(spark, folder)
    return history.find_late_arriving_posts(data.posts, data.comments)


EARLY_COMMENTS_SQL = """
    SELECT postid, post_arrived_at, count(*) AS early_comments,
           (epoch_us(post_arrived_at) - epoch_us(min(arrived_at))) / 1e6 AS longest_wait_seconds
    FROM (SELECT id AS postid, min(ingestion_time) AS post_arrived_at FROM bronze_posts GROUP BY 1)
    JOIN (SELECT id, postid, min(ingestion_time) AS arrived_at
          FROM bronze_comments WHERE id IS NOT NULL GROUP BY ALL) USING (postid)
    WHERE arrived_at < post_arrived_at GROUP BY postid, post_arrived_at"""
