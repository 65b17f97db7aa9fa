"""Maintenance queries for bronze compaction and record deletion across layers."""

from __future__ import annotations

from contextlib import suppress
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.rows import fingerprint
from tierline.functions.times import MICROS_PER_HOUR
from tierline.lakehouse import Lakehouse
from tierline.operators.unions import union_with_label, union_all
from tierline.plans import maintenance, removal
from tierline.plans.audit import append_audit_rows
from tierline.plans.bronze import DATE_PARTITION_COLUMNS, NoDataError, ingest
from tierline.plans.silver import read_latest, read_split, refine
from tierline.plans.workflow import rebuild
from tierline.queries.shared import repartition_responses
from tierline.queries.sql_fragments import records_sql, silver_sql
from tierline.schemas import COMMENT_SCHEMA, ID_FIELDS, INGESTION_DATE, POST_SCHEMA
from tierline.session import run_concurrently
from tierline.sources.data_folder import DataFolder
from tierline.staging import materialize

_TABLES = ("posts", "comments")


def _splits_sql(
    posts_table: str = "bronze_posts", comments_table: str = "bronze_comments"
) -> str:
    columns = "id, place, destination, ingestion_time, ingestion_date"
    return f"""
        WITH {silver_sql(posts_table, comments_table)}
        SELECT 'posts' AS table_name, {columns} FROM split_posts
        UNION ALL SELECT 'comments', {columns} FROM split_comments"""


def compaction(
    spark: SparkSession,
    folder: str,
    before: date = date(2025, 4, 24),
    target_bytes: int = maintenance.TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact closed date partitions and return row and file counts per partition.

    The bronze comments table is first populated with four loads per day.
    """
    comments = DataFolder(spark, folder).comments
    lake = Lakehouse.scratch(spark)
    table = lake.bronze("comments")
    hour = (
        F.pmod(F.unix_micros("ingestion_time"), 24 * MICROS_PER_HOUR) / MICROS_PER_HOUR
    )
    for load_index in range(4):
        table.append(
            comments.filter(F.floor(hour / 6) == load_index), DATE_PARTITION_COLUMNS
        )

    def count_files(alias: str) -> DataFrame:
        return maintenance.describe_files(table.read()).selectExpr(
            INGESTION_DATE, f"files {alias}"
        )

    files_before = materialize(count_files("files_before"))
    maintenance.compact(lake, "comments", before, target_bytes)
    by_date = table.read().groupBy(
        INGESTION_DATE, (F.col(INGESTION_DATE) < before).alias("closed")
    )
    row_counts = by_date.agg(
        F.count("*").alias("row_count"),
        F.count_distinct(fingerprint(comments.columns)).alias("distinct_rows"),
    )
    return row_counts.join(files_before, INGESTION_DATE).join(
        count_files("files_after"), INGESTION_DATE
    )


COMPACTED_DAYS_SQL = """
    SELECT ingestion_date, ingestion_date < '2025-04-24' AS closed, count(*) AS row_count,
           count(DISTINCT bronze_comments) AS distinct_rows
    FROM bronze_comments GROUP BY ALL"""


def load_rollback(spark: SparkSession, folder: str) -> DataFrame:
    """Roll back failed loads and return each affected post or comment's state before and after."""
    data = DataFolder(spark, folder)
    lake = Lakehouse.scratch(spark)
    append_audit_rows(lake, data.runs)

    def roll_back_table(name: str) -> DataFrame:
        lake.bronze(name).append(
            data.read(f"bronze_{name}"), DATE_PARTITION_COLUMNS, from_files=True
        )
        refine(lake, name)
        before = materialize(
            read_latest(lake, name).selectExpr("id", "destination AS was")
        )
        removal.roll_back_failed_loads(lake, name)
        removed = (
            removal.rolled_back_table(lake, name)
            .read()
            .selectExpr("id", "1 AS removed")
        )
        after = read_latest(lake, name).select("id", "destination", "ingestion_time")
        states = (
            union_all([removed, before, after])
            .groupBy("id")
            .agg(
                F.count("removed").alias("removed_rows"),
                F.max("was").alias("state_before"),
                F.coalesce(F.max("destination"), F.lit("gone")).alias("state_after"),
                F.max("ingestion_time").alias("latest_time"),
            )
        )
        return states.filter("removed_rows > 0")

    results = run_concurrently(
        spark, *(partial(roll_back_table, name) for name in _TABLES)
    )
    return union_with_label("table_name", dict(zip(_TABLES, results)))


def _from_failed_load_sql(table_name: str) -> str:
    return f"""coalesce((
        SELECT bool_or(status = 'FAILED') AND NOT bool_or(status = 'SUCCESS') FROM audit_logs
        WHERE layer = 'bronze' AND table_name = '{table_name}'
          AND ingestion_time BETWEEN start_time AND end_time), false)"""


LOAD_ROLLBACK_SQL = f"""
    WITH kept_posts AS (FROM bronze_posts WHERE NOT {_from_failed_load_sql("posts")}),
    kept_comments AS (FROM bronze_comments WHERE NOT {_from_failed_load_sql("comments")}),
    removed AS (
        SELECT 'posts' AS source, id, count(*) AS removed_rows
        FROM bronze_posts WHERE {_from_failed_load_sql("posts")} GROUP BY id
        UNION ALL SELECT 'comments', id, count(*)
        FROM bronze_comments WHERE {_from_failed_load_sql("comments")} GROUP BY id),
    was AS (FROM ({_splits_sql()}) WHERE place = 1),
    now AS (FROM ({_splits_sql("kept_posts", "kept_comments")}) WHERE place = 1)
    SELECT source AS table_name, removed.id, removed_rows, was.destination AS state_before,
           coalesce(now.destination, 'gone') AS state_after, now.ingestion_time AS latest_time
    FROM removed
    JOIN was ON was.table_name = source AND was.id IS NOT DISTINCT FROM removed.id
    LEFT JOIN now ON now.table_name = source AND now.id IS NOT DISTINCT FROM removed.id"""


def account_erasure(
    spark: SparkSession, folder: str, active_since: date = date(2025, 3, 15)
) -> DataFrame:
    """Count silver rows per day before and after erasing accounts with no recent profile."""
    data = DataFolder(spark, folder)
    lake = Lakehouse.scratch(spark)
    load_tasks = (
        partial(
            lake.bronze(name).append,
            data.read(f"bronze_{name}"),
            DATE_PARTITION_COLUMNS,
            from_files=True,
        )
        for name in (*_TABLES, "profiles")
    )
    run_concurrently(spark, *load_tasks)
    rebuild(lake)
    group_keys = ["table_name", "destination", INGESTION_DATE]

    def count_silver_rows(alias: str) -> DataFrame:
        df = union_with_label(
            "table_name", {table: read_split(lake, table) for table in _TABLES}
        )
        return df.groupBy(*group_keys).agg(F.count("*").alias(alias))

    counts_before = materialize(count_silver_rows("rows_before"))
    accounts = data.profiles.groupBy("userid").agg(
        F.max(INGESTION_DATE).alias("last_seen")
    )
    removal.erase_accounts(lake, accounts.filter(F.col("last_seen") < active_since))
    return counts_before.join(
        count_silver_rows("rows_after"), group_keys, "full"
    ).fillna(0)


ACCOUNT_ERASURE_SQL = f"""
    WITH expired AS (
        SELECT userid FROM bronze_profiles WHERE userid IS NOT NULL
        GROUP BY 1 HAVING max(ingestion_date) < '2025-03-15'),
    spellings AS (
        SELECT *, translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                            'abcdefghijklmnopqrstuvwxyz') AS address
        FROM (SELECT email, userid IN (FROM expired) AS is_expired FROM bronze_profiles
              UNION SELECT email, false FROM bronze_comments)),
    addresses AS (
        SELECT email FROM spellings WHERE address != ''
        QUALIFY bool_or(is_expired) OVER (PARTITION BY address)),
    kept_posts AS (
        FROM (SELECT *, coalesce(userid IN (FROM expired), false) AS theirs FROM bronze_posts)
        QUALIFY NOT if(id IS NULL, theirs, bool_or(theirs) OVER (PARTITION BY id))),
    kept_comments AS (
        FROM (SELECT *, coalesce(email IN (FROM addresses), false) AS theirs FROM bronze_comments)
        QUALIFY NOT if(id IS NULL, theirs, bool_or(theirs) OVER (PARTITION BY id)))
    SELECT table_name, destination, ingestion_date, count(*) FILTER (is_before) AS rows_before,
           count(*) FILTER (NOT is_before) AS rows_after
    FROM (SELECT *, true AS is_before FROM ({_splits_sql()})
          UNION ALL SELECT *, false FROM ({_splits_sql("kept_posts", "kept_comments")}))
    GROUP BY ALL"""


def source_deletions(spark: SparkSession, folder: str) -> DataFrame:
    """Propagate API deletions to the clean tables and return the deleted posts and comments."""
    responses = repartition_responses(DataFolder(spark, folder))
    lake = Lakehouse.scratch(spark)
    for name, schema in zip(_TABLES, (POST_SCHEMA, COMMENT_SCHEMA)):
        with suppress(NoDataError):
            ingest(lake, responses, name, schema, id_fields=ID_FIELDS, lineage=True)
    return removal.sync_deletions(lake, responses, _TABLES)


SOURCE_DELETIONS_SQL = f"""
    WITH {records_sql(*ID_FIELDS)},
    loads AS (
        SELECT response_id, url, fetched_at, lead(fetched_at) OVER (
            PARTITION BY table_name, url ORDER BY fetched_at, response_id) AS deleted_at
        FROM api_responses SEMI JOIN records USING (response_id)
        WHERE table_name IN ('posts', 'comments'))
    SELECT table_name, id, url, fetched_at AS last_seen_at, deleted_at
    FROM (SELECT *, (record ->> '$.id')::BIGINT AS id FROM records) JOIN loads USING (response_id)
    WHERE id IS NOT NULL
    WINDOW same_record AS (PARTITION BY table_name, id)
    QUALIFY row_number() OVER (same_record ORDER BY fetched_at DESC, response_id DESC) = 1
        AND bool_and(deleted_at IS NOT NULL) OVER same_record"""
