"""Queries that run the silver job with different rules and schedules."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.operators.split import CLEAN, SplitRules
from tierline.plans import silver
from tierline.plans.silver_merge import merge_increment
from tierline.queries.shared import lake_with_history
from tierline.queries.sql_fragments import (
    COMMENT_ORDER,
    POST_COLUMNS,
    POST_ORDER,
    SILVER_CTES,
    profile_split_sql,
    split_sql,
)
from tierline.schemas import (
    COMMENT_SCHEMA,
    FAILED,
    POST_SCHEMA,
    RUN_ID,
    SUCCESS,
    with_ingestion_fields,
)
from tierline.sources.data_folder import DataFolder

_POST_SELECT_LIST = "id, userid, title, body, ingestion_time, ingestion_date"
_COMMENT_SELECT_LIST = "id, postid, name, email, body, ingestion_time, ingestion_date"


def _run_silver_split(
    data: DataFolder,
    table_name: str,
    rules: SplitRules = SplitRules(),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    lake = lake_with_history(data, table_name)
    silver.refine(lake, table_name, rules=rules, columns=columns)
    return silver.read_split(lake, table_name).drop(RUN_ID)


def split_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the clean, quarantined and duplicate posts after one silver run."""
    return _run_silver_split(DataFolder(spark, folder), "posts")


SPLIT_POSTS_SQL = f"""
    WITH {SILVER_CTES} SELECT destination, {_POST_SELECT_LIST}, error_reason FROM split_posts"""


def split_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the clean, quarantined and duplicate comments after one silver run."""
    return _run_silver_split(DataFolder(spark, folder), "comments")


SPLIT_COMMENTS_SQL = f"""
    WITH {SILVER_CTES} SELECT destination, {_COMMENT_SELECT_LIST}, error_reason FROM split_comments"""


def split_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Split profiles, which have a ``userid`` key, nested fields and a column added later."""
    return _run_silver_split(
        DataFolder(spark, folder), "profiles", SplitRules(["userid"])
    ).selectExpr(
        "destination",
        "userid",
        "username",
        "email",
        "address.city",
        "rn",
        "verified",
        "ingestion_time",
        "error_reason",
    )


SPLIT_PROFILES_SQL = f"""
    SELECT destination, userid, username, email, address.city, rn, verified, ingestion_time,
           error_reason
    FROM ({profile_split_sql("bronze_profiles")})"""


def required_keys_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Return clean and quarantined posts, requiring only ``id`` and ``userid``."""
    schema_columns = with_ingestion_fields(POST_SCHEMA).names
    return _run_silver_split(
        DataFolder(spark, folder), "posts", silver.POST_KEY_RULES, schema_columns
    )


REQUIRED_KEYS_POSTS_SQL = f"""
    WITH {SILVER_CTES}
    SELECT if(reason IS NULL, 'clean', 'quarantine') AS destination, {_POST_SELECT_LIST},
           reason AS error_reason
    FROM (SELECT *, CASE WHEN id IS NULL THEN 'Missing ID'
                         WHEN userid IS NULL THEN 'Missing userId' END AS reason
          FROM latest_posts)"""


def required_keys_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Return clean and quarantined comments, requiring only ``id``, ``postid`` and ``email``."""
    schema_columns = with_ingestion_fields(COMMENT_SCHEMA).names
    return _run_silver_split(
        DataFolder(spark, folder), "comments", silver.COMMENT_KEY_RULES, schema_columns
    )


REQUIRED_KEYS_COMMENTS_SQL = f"""
    WITH {SILVER_CTES}
    SELECT if(reason IS NULL, 'clean', 'quarantine') AS destination, {_COMMENT_SELECT_LIST},
           reason AS error_reason
    FROM (SELECT *, CASE WHEN id IS NULL THEN 'Missing ID'
                         WHEN postid IS NULL THEN 'Missing postId'
                         WHEN email IS NULL THEN 'Missing email' END AS reason
          FROM latest_comments)"""


def validate_first(spark: SparkSession, folder: str) -> DataFrame:
    """Split comments, validating before deduplicating so invalid rows can't replace valid ones."""
    return _run_silver_split(
        DataFolder(spark, folder), "comments", SplitRules(validate_first=True)
    )


VALIDATE_FIRST_SQL = f"""
    WITH judged AS (
        SELECT *, CASE WHEN id IS NULL THEN 'id' WHEN postid IS NULL THEN 'postid'
                       WHEN name IS NULL THEN 'name' WHEN email IS NULL THEN 'email'
                       WHEN body IS NULL THEN 'body' END || ' is NULL' AS error_reason
        FROM bronze_comments)
    SELECT CASE WHEN error_reason IS NOT NULL THEN 'quarantine'
                WHEN row_number() OVER (PARTITION BY id, error_reason ORDER BY {COMMENT_ORDER}) = 1
                THEN 'clean' ELSE 'duplicates' END AS destination, *
    FROM judged"""


def quarantine_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Split posts, quarantining rows with a null id instead of treating them as duplicates."""
    return _run_silver_split(
        DataFolder(spark, folder), "posts", SplitRules(quarantine_null_keys=True)
    )


QUARANTINE_NULL_KEYS_SQL = f"""
    WITH {SILVER_CTES}
    SELECT if(id IS NULL, 'quarantine', destination) AS destination, {_POST_SELECT_LIST},
           if(id IS NULL, 'id is NULL', error_reason) AS error_reason
    FROM split_posts"""


def repeated_runs(
    spark: SparkSession,
    folder: str,
    earlier_run_dates: Sequence[date] = (date(2025, 3, 20), date(2025, 4, 10)),
) -> DataFrame:
    """Count posts by destination, run and id after scheduled runs and a rerun of the last one."""
    lake = lake_with_history(DataFolder(spark, folder), "posts")
    schedule = list(enumerate([*earlier_run_dates, None], start=1))
    for run_no, as_of in [*schedule, schedule[-1]]:
        silver.refine(lake, "posts", as_of=as_of, run_id=str(run_no))
    run_no_col = F.coalesce(F.col(RUN_ID).cast("int"), F.lit(len(schedule)))
    return (
        silver.read_split(lake, "posts")
        .groupBy("destination", run_no_col.alias("run_no"), "id")
        .agg(
            F.count("*").alias("row_count"),
            F.max("ingestion_time").alias("newest_time"),
        )
    )


REPEATED_RUNS_SQL = f"""
    WITH seen AS (
        SELECT 1 AS run_no, * FROM bronze_posts WHERE ingestion_date < '2025-03-21'
        UNION ALL SELECT 2, * FROM bronze_posts WHERE ingestion_date < '2025-04-11'
        UNION ALL SELECT 3, * FROM bronze_posts)
    SELECT destination, run_no, id, count(*) AS row_count, max(ingestion_time) AS newest_time
    FROM ({split_sql("seen", POST_ORDER, POST_COLUMNS, "run_no, id")})
    WHERE destination != 'clean' OR run_no = 3 GROUP BY ALL"""


def configured_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Run each enabled job in ``job_configs`` and return its status, with row counts on success."""
    data = DataFolder(spark, folder)
    lake = lake_with_history(data, "posts", "comments", "profiles")
    counts_by_job = silver.run_configured_jobs(lake, data.job_configs)
    rows = [
        (
            (job.job_id, job.table_name, SUCCESS, *astuple(counts))
            if counts
            else (job.job_id, job.table_name, FAILED, None, None, None)
        )
        for job, counts in counts_by_job.items()
    ]
    schema_ddl = """job_id bigint, table_name string, status string,
        clean_rows bigint, quarantine_rows bigint, duplicate_rows bigint"""
    return spark.createDataFrame(rows, schema_ddl)


def incremental_upsert(
    spark: SparkSession,
    folder: str,
    late_from: date = date(2025, 4, 1),
    late_until: date = date(2025, 4, 15),
) -> DataFrame:
    """Upsert comment increments, one of which arrives late and is delivered twice.

    Return the clean comments, which match those of a full batch run.
    """
    lake = lake_with_history(DataFolder(spark, folder), "comments")
    silver.refine(lake, "comments", as_of=late_from - timedelta(1))
    bronze_df = lake.bronze("comments").read()
    ingestion_date = F.col("ingestion_date")
    increment_filters = {
        "recent": ingestion_date > late_until,
        "late": ingestion_date.between(late_from, late_until),
        "late-again": ingestion_date.between(late_from, late_until),
    }
    for increment_id, date_filter in increment_filters.items():
        merge_increment(lake, "comments", bronze_df.filter(date_filter), increment_id)
    return (
        silver.silver_table(lake, "comments", CLEAN).read().select(*bronze_df.columns)
    )


INCREMENTAL_UPSERT_SQL = (
    f"WITH {SILVER_CTES} SELECT {_COMMENT_SELECT_LIST} FROM comments"
)
