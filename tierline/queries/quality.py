"""Data quality reports for the bronze tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tierline.operators.skew import ensure_parallelism
from tierline.queries.shared import union_post_and_comment_reports
from tierline.queries.sql_fragments import COMMENT_COLUMNS, POST_COLUMNS, SILVER_CTES
from tierline.reports import quality
from tierline.sources.data_folder import DataFolder

_POSTS_AND_COMMENTS_CTES = f"""{SILVER_CTES},
    both_tables AS (
        SELECT 'posts' AS table_name, id, ingestion_time, ingestion_date, place,
               {list(POST_COLUMNS)} AS names, [id::VARCHAR, userid::VARCHAR, title, body] AS content
        FROM split_posts
        UNION ALL
        SELECT 'comments', id, ingestion_time, ingestion_date, place,
               {list(COMMENT_COLUMNS)}, [id::VARCHAR, postid::VARCHAR, name, email, body]
        FROM split_comments)"""


def _run_hashing_report(
    data: DataFolder, report_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run a report on posts and comments, spreading its CPU-bound hashing across all cores."""
    return union_post_and_comment_reports(
        data, lambda df: report_fn(ensure_parallelism(df, "id", "ingestion_time"))
    )


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count null, distinct and blank values in each validated column."""
    return _run_hashing_report(DataFolder(spark, folder), quality.column_profile)


COLUMN_PROFILE_SQL = rf"""
    WITH {_POSTS_AND_COMMENTS_CTES},
    cells AS (SELECT table_name, unnest(names) AS column_name, unnest(content) AS cell
              FROM both_tables)
    SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_rows,
           count(DISTINCT cell) AS distinct_values,
           CASE WHEN column_name NOT LIKE '%id'
                THEN count(*) FILTER (regexp_full_match(cell, '[ \t\r\n]*')) END AS blank_rows,
           CASE WHEN column_name NOT LIKE '%id' THEN max(length(cell))::INT END AS max_length
    FROM cells GROUP BY table_name, column_name"""


def key_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Count null keys, duplicate keys and ties on the latest ingestion time per bronze table."""
    return _run_hashing_report(DataFolder(spark, folder), quality.key_constraints)


KEY_CONSTRAINTS_SQL = f"""
    WITH {_POSTS_AND_COMMENTS_CTES},
    per_key AS (
        SELECT table_name, id, count(*) AS n, count(*) FILTER (newest) > 1 AS tied,
               count(DISTINCT (content, ingestion_date)) FILTER (newest) > 1 AS conflicting
        FROM (SELECT *, ingestion_time = max(ingestion_time) OVER (PARTITION BY table_name, id)
                            AS newest
              FROM both_tables)
        GROUP BY ALL)
    SELECT table_name, sum(n)::BIGINT AS row_count,
           sum(if(id IS NULL, n, 0))::BIGINT AS null_key_rows, count(id) AS distinct_keys,
           count(id) FILTER (n > 1) AS repeated_keys, max(if(id IS NULL, 0, n)) AS max_rows_per_key,
           count(id) FILTER (tied) AS tied_keys, count(id) FILTER (conflicting) AS conflicting_keys
    FROM per_key GROUP BY 1"""


def duplicate_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicates by day and cause: copy, conflict, resend, outdated version or null key."""
    return union_post_and_comment_reports(
        DataFolder(spark, folder), quality.duplicate_causes
    )


DUPLICATE_CAUSES_SQL = f"""
    WITH {_POSTS_AND_COMMENTS_CTES}
    SELECT d.table_name, d.ingestion_date,
           CASE WHEN d.id IS NULL THEN 'null_key'
                WHEN d.ingestion_time = l.ingestion_time
                THEN if(d.content IS DISTINCT FROM l.content, 'conflict', 'copy')
                ELSE if(d.content IS DISTINCT FROM l.content, 'outdated', 'resend') END AS cause,
           count(*) AS row_count
    FROM both_tables d
    LEFT JOIN both_tables l ON l.table_name = d.table_name AND l.id = d.id AND l.place = 1
    WHERE d.place > 1 GROUP BY ALL"""


def quarantine_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Count quarantined rows per day, grouped by their full set of null columns."""
    return union_post_and_comment_reports(
        DataFolder(spark, folder), quality.quarantine_reasons
    )


QUARANTINE_REASONS_SQL = f"""
    WITH {_POSTS_AND_COMMENTS_CTES},
    judged AS (
        SELECT *, list_filter(names, lambda name, i: content[i] IS NULL) AS missing,
               bool_or(list_count(content) = len(names)) OVER (PARTITION BY table_name, id)
                   AS evicts
        FROM both_tables)
    SELECT table_name, ingestion_date, array_to_string(missing, ',') AS missing_columns,
           count(*) AS row_count, count(*) FILTER (evicts) AS evicted_ids
    FROM judged WHERE place = 1 AND len(missing) > 0 GROUP BY ALL"""


def repair_proposals(spark: SparkSession, folder: str) -> DataFrame:
    """Return fully repairable quarantined comments, with nulls filled from earlier versions."""
    return quality.repair_proposals(DataFolder(spark, folder).comments)


_LAST_NON_NULL_SQL = ", ".join(
    f"last({name} ORDER BY ingestion_time, {name}) FILTER ({name} IS NOT NULL) AS {name}"
    for name in COMMENT_COLUMNS[1:]
)

REPAIR_PROPOSALS_SQL = f"""
    WITH {SILVER_CTES},
    known AS (SELECT id, {_LAST_NON_NULL_SQL} FROM bronze_comments GROUP BY id)
    SELECT id, coalesce(q.postid, k.postid) AS postid, coalesce(q.name, k.name) AS name,
           coalesce(q.email, k.email) AS email, coalesce(q.body, k.body) AS body,
           ingestion_time, ingestion_date,
           concat_ws(',', if(q.postid IS NULL, 'postid', NULL), if(q.name IS NULL, 'name', NULL),
                     if(q.email IS NULL, 'email', NULL), if(q.body IS NULL, 'body', NULL))
               AS repaired_columns
    FROM split_comments q JOIN known k USING (id)
    WHERE destination = 'quarantine' AND k.postid || k.name || k.email || k.body IS NOT NULL"""


def orphan_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Find clean comments excluded from engagement because their post is missing or quarantined."""
    data = DataFolder(spark, folder)
    return quality.find_orphan_comments(data.posts, data.comments)


ORPHAN_COMMENTS_SQL = f"""
    WITH {SILVER_CTES}
    SELECT id, postid, email, ingestion_time,
           if(EXISTS (FROM bronze_posts b WHERE b.id = c.postid),
              'post_quarantined', 'post_missing') AS cause
    FROM comments c WHERE NOT EXISTS (FROM posts p WHERE p.id = c.postid)"""


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile daily comment row counts from bronze through to gold."""
    data = DataFolder(spark, folder)
    return quality.layer_reconciliation(data.posts, data.comments)


LAYER_RECONCILIATION_SQL = f"""
    WITH {SILVER_CTES}
    SELECT c.ingestion_date, count(*) AS bronze_rows,
           count(*) FILTER (c.destination = 'duplicates') AS duplicate_rows,
           count(*) FILTER (c.destination = 'quarantine') AS quarantined_rows,
           count(*) FILTER (c.destination = 'clean' AND p.id IS NULL) AS orphan_rows,
           count(p.id) FILTER (c.destination = 'clean') AS credited_rows
    FROM split_comments c LEFT JOIN posts p ON c.postid = p.id GROUP BY 1"""
