"""Helpers for building small test DataFrames and inspecting query plans and partitions."""

from __future__ import annotations

import io
import json
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierline.schemas import COMMENT_SCHEMA, POST_SCHEMA, with_ingestion_fields

RESPONSE_SCHEMA = """response_id bigint, table_name string, url string, http_status int,
    fetched_at timestamp, payload string"""


def day(day_num: float) -> datetime:
    """Return the UTC timestamp for a day number, where 1.5 is noon on 1 March 2025."""
    return datetime(2025, 2, 28, tzinfo=UTC) + timedelta(days=day_num)


def frame(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def with_ingestion_metadata(rows: Iterable[tuple]) -> list[tuple]:
    """Replace each row's trailing day number with an ingestion timestamp and date."""
    return [(*values, day(day_num), day(day_num).date()) for *values, day_num in rows]


def posts(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build a bronze posts DataFrame from ``(id, userid, title, body, day)`` tuples."""
    return frame(
        spark, with_ingestion_fields(POST_SCHEMA), with_ingestion_metadata(rows)
    )


def comments(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Bronze rows from ``id, postid, email, day``."""
    records = (
        (key, post_id, "name", email, "body", day_num)
        for key, post_id, email, day_num in rows
    )
    return frame(
        spark, with_ingestion_fields(COMMENT_SCHEMA), with_ingestion_metadata(records)
    )


def responses(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build a DataFrame of HTTP 200 responses from ``(table_name, payload, day)`` tuples.

    Non-string payloads are serialized as JSON.
    """
    records = (
        (
            i,
            table,
            "page",
            200,
            day(day_num),
            body if isinstance(body, str) else json.dumps(body),
        )
        for i, (table, body, day_num) in enumerate(rows)
    )
    return frame(spark, RESPONSE_SCHEMA, records)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the largest partition.

    All columns are hashed so that the optimizer can't prune the step being measured.
    """
    stats_df = df.groupBy(F.spark_partition_id()).agg(F.count("*"), F.max(F.hash("*")))
    return max(count for _, count, _ in stats_df.collect())
