"""Bronze layer ingestion and maintenance queries."""

from __future__ import annotations

from contextlib import suppress
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from tierline.functions.names import quote_identifier
from tierline.lakehouse import Lakehouse
from tierline.plans import bronze, maintenance
from tierline.plans.bronze import DATE_PARTITION_COLUMNS, NoDataError
from tierline.queries.shared import union_endpoint_reports, repartition_responses
from tierline.queries.sql_fragments import (
    COMMENT_FIELDS,
    POST_FIELDS,
    SILVER_CTES,
    parsed_lines_sql,
    records_sql,
)
from tierline.reports import fetches
from tierline.schemas import (
    COMMENT_SCHEMA,
    ID_FIELDS,
    POST_SCHEMA,
    PROFILE_SCHEMA,
    json_name,
)
from tierline.sources.data_folder import DataFolder
from tierline.sources.inference import stored_field


def _load_with_schema(
    data: DataFolder, table_name: str, schema: StructType, lineage: bool = False
) -> DataFrame:
    """Ingest into a new bronze table and return it. The table is empty if there was no data."""
    lake = Lakehouse.scratch(data.spark)
    with suppress(NoDataError):
        bronze.ingest(
            lake, repartition_responses(data), table_name, schema, lineage=lineage
        )
    return lake.bronze(table_name).read()


def ingest_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest posts from the API responses into bronze using an explicit schema."""
    return _load_with_schema(DataFolder(spark, folder), "posts", POST_SCHEMA)


INGEST_POSTS_SQL = f"""
    WITH {records_sql("id", "userId")}
    SELECT {POST_FIELDS} FROM records WHERE table_name = 'posts'"""


def ingest_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest comments from the API responses into bronze using an explicit schema."""
    return _load_with_schema(DataFolder(spark, folder), "comments", COMMENT_SCHEMA)


INGEST_COMMENTS_SQL = f"""
    WITH {records_sql("id", "postId")}
    SELECT {COMMENT_FIELDS} FROM records WHERE table_name = 'comments'"""


def ingest_nested(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest profiles with nested address and interests, then explode to one row per interest."""
    profiles = _load_with_schema(
        DataFolder(spark, folder), "profiles", PROFILE_SCHEMA, lineage=True
    )
    return fetches.explode_profile_interests(profiles)


INGEST_NESTED_SQL = f"""
    WITH {records_sql("userId")},
    interests AS (
        SELECT *, unnest(CASE WHEN json_array_length(record, '$.interests') > 0
                              THEN generate_series(1, json_array_length(record, '$.interests')::INT)
                              ELSE [0] END)::INT AS interest_no
        FROM records WHERE table_name = 'profiles'),
    parts AS (
        SELECT *, record -> '$.address.city' AS place, record -> '$.address.geo.lat' AS north,
               record -> '$.address.geo.lng' AS east,
               json_extract(record, '$.interests[*]')[interest_no] AS item
        FROM interests)
    SELECT response_id, record_no, interest_no, (record ->> '$.userId')::BIGINT AS userid,
           CASE WHEN json_type(place) = 'VARCHAR' THEN place ->> '$' END AS city,
           CASE WHEN json_type(north) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN north::DOUBLE END AS lat,
           CASE WHEN json_type(east) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN east::DOUBLE END AS lng,
           CASE WHEN json_type(item) = 'VARCHAR' THEN item ->> '$' END AS interest
    FROM parts"""


def ingest_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all endpoints with schema inference; report each column's type and non-null count."""
    lake = Lakehouse.scratch(spark)
    endpoints = bronze.ingest_all_endpoints(
        lake, repartition_responses(DataFolder(spark, folder))
    )
    return union_endpoint_reports(
        lake,
        [endpoint for endpoint in endpoints if endpoint.schema],
        lambda endpoint: _describe_columns(
            lake.bronze(endpoint.table_name).read(), endpoint.schema
        ),
        "column_name string, data_type string, table_rows bigint, filled_rows bigint",
    )


def _describe_columns(df: DataFrame, schema: StructType) -> DataFrame:
    def describe_field(field: StructField) -> Column:
        return F.struct(
            F.lit(json_name(field)).alias("column_name"),
            F.lit(_type_family(df.schema[field.name].dataType)).alias("data_type"),
            F.count("*").alias("table_rows"),
            F.count(quote_identifier(field.name)).alias("filled_rows"),
        )

    return df.select(F.array(*map(describe_field, schema)).alias("all")).select(
        F.inline("all")
    )


def _type_family(data_type: DataType) -> str:
    if isinstance(data_type, StructType | MapType):
        return "struct"
    return "array" if isinstance(data_type, ArrayType) else data_type.simpleString()


_FIELD_VALUES_CTE = """
    field_values AS (
        SELECT table_name, ingestion_date, member.key AS field,
               CASE member.type WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
                                WHEN 'DOUBLE' THEN 'decimal' WHEN 'VARCHAR' THEN 'string'
                                ELSE lower(member.type) END AS kind
        FROM records, json_each(record) AS member)"""

INGEST_INFERRED_SQL = f"""
    WITH {records_sql()}, {_FIELD_VALUES_CTE}
    SELECT table_name, field AS column_name,
           CASE list_sort(list(DISTINCT kind) FILTER (kind != 'null'))
                WHEN ['integer'] THEN 'bigint' WHEN ['decimal'] THEN 'double'
                WHEN ['decimal', 'integer'] THEN 'double' WHEN ['boolean'] THEN 'boolean'
                WHEN ['array'] THEN 'array' WHEN ['object'] THEN 'struct'
                ELSE 'string' END AS data_type,
           (SELECT count(*) FROM records r WHERE r.table_name = v.table_name) AS table_rows,
           count(*) FILTER (kind != 'null') AS filled_rows
    FROM field_values v GROUP BY table_name, field"""


def payload_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report when each endpoint's fields were added, were removed or changed JSON type."""
    return fetches.schema_drift(repartition_responses(DataFolder(spark, folder)))


PAYLOAD_SCHEMA_DRIFT_SQL = f"""
    WITH {records_sql()}, {_FIELD_VALUES_CTE},
    spans AS (SELECT table_name, min(ingestion_date) AS opens, max(ingestion_date) AS closes
              FROM records GROUP BY 1)
    SELECT table_name, field AS field_name, kind AS json_kind, count(*) AS records,
           min(ingestion_date) AS first_day, max(ingestion_date) AS last_day,
           first_day > min(opens) AS appeared, last_day < max(closes) AS vanished
    FROM field_values JOIN spans USING (table_name) GROUP BY 1, 2, 3"""


def fetch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit each fetch as a separate run, recording the cause of any load failure."""
    lake = Lakehouse.scratch(spark)
    bronze.audit_fetches(lake, repartition_responses(DataFolder(spark, folder)))
    outcomes = lake.config(bronze.FETCH_OUTCOMES).read()
    return outcomes.select(
        "response_id", "table_name", "status", "cause", "record_count", "error_message"
    )


FETCH_AUDIT_SQL = f"""
    WITH {records_sql(*ID_FIELDS)},
    loaded AS (SELECT response_id, count(*) AS record_count FROM records GROUP BY 1),
    shapes AS (SELECT response_id,
                      bool_and(coalesce(json_type(record), '') = 'OBJECT') AS all_objects
               FROM elements GROUP BY 1),
    judged AS (
        SELECT *, CASE WHEN http_status IS NULL THEN 'no_connection'
                       WHEN http_status >= 400 THEN 'http_error'
                       WHEN json_valid(payload) IS NOT TRUE THEN 'not_json'
                       WHEN try(json(payload)::VARCHAR) IN ('null', '[]', '{{}}') THEN 'empty'
                       WHEN all_objects IS NOT TRUE THEN 'not_records'
                       WHEN record_count IS NULL THEN 'bad_id' END AS cause
        FROM api_responses LEFT JOIN loaded USING (response_id)
        LEFT JOIN shapes USING (response_id))
    SELECT response_id, table_name, if(cause IS NULL, 'SUCCESS', 'FAILED') AS status, cause,
           record_count,
           CASE WHEN cause IS NULL THEN ''
                WHEN cause = 'not_records' THEN '{bronze.INVALID_PAYLOAD_MESSAGE}'
                WHEN cause = 'bad_id' THEN '{bronze.TYPE_MISMATCH_MESSAGE}'
                ELSE 'No data fetched from API' END AS error_message
    FROM judged"""


def endpoint_health(spark: SparkSession, folder: str) -> DataFrame:
    """Report failed fetches and unchanged refetches for each page."""
    return fetches.page_health(DataFolder(spark, folder).responses)


ENDPOINT_HEALTH_SQL = """
    WITH answered AS (
        SELECT response_id, payload IS NOT DISTINCT FROM
               lag(payload) OVER (PARTITION BY url ORDER BY fetched_at, response_id) AS unchanged
        FROM api_responses WHERE http_status < 400 AND payload IS NOT NULL)
    SELECT url, count(*) AS fetches, count(*) - count(unchanged) AS failed_fetches,
           count(*) FILTER (unchanged) AS unchanged_fetches,
           max(fetched_at) FILTER (NOT unchanged) AS last_changed_at
    FROM api_responses LEFT JOIN answered USING (response_id) GROUP BY url"""


def pages_to_refetch(spark: SparkSession, folder: str) -> DataFrame:
    """Find pages that are stale or missing in bronze because their latest fetch failed."""
    return fetches.pages_to_refetch(repartition_responses(DataFolder(spark, folder)))


PAGES_TO_REFETCH_SQL = f"""
    SELECT r.table_name, url, cause, fetched_at AS failed_at,
           max(fetched_at) FILTER (cause IS NULL) OVER same_page AS last_loaded_at
    FROM api_responses r JOIN ({FETCH_AUDIT_SQL}) USING (response_id)
    WINDOW same_page AS (PARTITION BY r.table_name, url)
    QUALIFY row_number() OVER (same_page ORDER BY fetched_at DESC, response_id DESC) = 1
        AND cause IS NOT NULL"""


def ingest_landing_files(
    spark: SparkSession,
    folder: str,
    run_time: datetime = datetime(2025, 5, 1, tzinfo=UTC),
) -> DataFrame:
    """Ingest comments from JSON Lines landing files; return the bronze rows and corrupt records."""
    lake = Lakehouse.scratch(spark)
    landing_path = f"{lake.location}/landing"
    DataFolder(spark, folder).landing_lines.select("raw_line").write.text(landing_path)
    bronze.ingest_landing_folder(
        lake, landing_path, "comments", COMMENT_SCHEMA, run_time
    )
    valid_rows = lake.bronze("comments").read()
    corrupt_rows = bronze.corrupt_table(lake, "comments").read()
    return valid_rows.unionByName(corrupt_rows, allowMissingColumns=True)


INGEST_LANDING_FILES_SQL = rf"""
    WITH lines AS (
        SELECT unnest(regexp_split_to_array(raw_line, '[\r\n]')) AS raw_line,
               TIMESTAMPTZ '2025-05-01 00:00:00+00' AS ingestion_time,
               DATE '2025-05-01' AS ingestion_date
        FROM landing_lines)
    SELECT {COMMENT_FIELDS}, CASE WHEN record IS NULL THEN raw_line END AS corrupt_record
    FROM ({parsed_lines_sql("lines")}) WHERE NOT regexp_full_match(raw_line, '[ \t]*')"""


def widen_history(
    spark: SparkSession,
    folder: str,
    second_load_start: datetime = datetime(2025, 4, 1, tzinfo=UTC),
) -> DataFrame:
    """Append two loads to the post history, evolving the schema to add new fields as columns."""
    data = DataFolder(spark, folder)
    lake = Lakehouse.scratch(spark)
    lake.bronze("posts").append(data.posts, DATE_PARTITION_COLUMNS)
    in_first_load = F.col("fetched_at") < second_load_start
    id_fields = ["id", "userId"]
    for responses in map(
        repartition_responses(data).where, [in_first_load, ~in_first_load]
    ):
        with suppress(NoDataError):
            bronze.ingest(
                lake,
                responses,
                "posts",
                POST_SCHEMA,
                keep_new_fields=True,
                id_fields=id_fields,
            )
    posts = lake.bronze("posts").read()

    def get_column_or_null(field_name: str, fallback_type: str) -> Column:
        column = stored_field(posts, field_name)
        is_missing = posts.select(column).dtypes[0][1] == "void"
        return (column.cast(fallback_type) if is_missing else column).alias(field_name)

    return posts.select(
        *data.posts.columns,
        get_column_or_null("category", "string"),
        get_column_or_null("likes", "bigint"),
    )


WIDEN_HISTORY_SQL = f"""
    WITH {records_sql("id", "userId")}
    SELECT {POST_FIELDS}, record ->> '$.category' AS category,
           (record ->> '$.likes')::BIGINT AS likes
    FROM records WHERE table_name = 'posts'
    UNION ALL SELECT *, NULL, NULL FROM bronze_posts"""


def reload_days(
    spark: SparkSession,
    folder: str,
    start_date: date = date(2025, 4, 1),
    end_date: date = date(2025, 4, 7),
) -> DataFrame:
    """Backfill a date range of comments twice to exercise idempotency; return daily statistics."""
    data = DataFolder(spark, folder)
    lake = Lakehouse.scratch(spark)
    table = lake.bronze("comments")
    table.append(data.comments, DATE_PARTITION_COLUMNS)
    for _ in range(2):
        maintenance.reload_days(
            lake, data.responses, "comments", COMMENT_SCHEMA, start_date, end_date
        )
    return (
        table.read()
        .groupBy("ingestion_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("id").alias("distinct_ids"),
            F.min("ingestion_time").alias("first_time"),
            F.max("ingestion_time").alias("last_time"),
        )
    )


RELOAD_DAYS_SQL = f"""
    SELECT ingestion_date, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
           min(ingestion_time) AS first_time, max(ingestion_time) AS last_time
    FROM (FROM bronze_comments WHERE ingestion_date NOT BETWEEN '2025-04-01' AND '2025-04-07'
          UNION ALL
          FROM ({INGEST_COMMENTS_SQL}) WHERE ingestion_date BETWEEN '2025-04-01' AND '2025-04-07')
    GROUP BY 1"""


def purge_history(
    spark: SparkSession, folder: str, before: date = date(2025, 4, 1)
) -> DataFrame:
    """Purge old superseded comments twice and return daily row counts before and after."""
    data = DataFolder(spark, folder)
    lake = Lakehouse.scratch(spark)
    table = lake.bronze("comments")
    table.append(data.comments, DATE_PARTITION_COLUMNS)
    for _ in range(2):
        maintenance.purge_superseded(lake, "comments", before)
    return (
        data.comments.selectExpr("ingestion_date", "1 AS had", "0 AS has")
        .union(table.read().selectExpr("ingestion_date", "0", "1"))
        .groupBy("ingestion_date")
        .agg(F.sum("had").alias("rows_before"), F.sum("has").alias("rows_kept"))
        .selectExpr("*", "rows_before - rows_kept AS rows_deleted")
    )


PURGE_HISTORY_SQL = f"""
    WITH {SILVER_CTES}
    SELECT ingestion_date, count(*) AS rows_before,
           count(*) FILTER (place = 1 OR ingestion_date >= '2025-04-01') AS rows_kept,
           rows_before - rows_kept AS rows_deleted
    FROM split_comments GROUP BY 1"""
