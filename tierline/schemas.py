"""Schemas for API records and the metadata columns added by each layer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INGESTION_TIME = "ingestion_time"
INGESTION_DATE = "ingestion_date"
INGESTION_COLUMNS = (INGESTION_TIME, INGESTION_DATE)

# A record's source API response and its position within that response.
LINEAGE_COLUMNS = ("response_id", "record_no")

# Append-style tables are partitioned by run so that a replay can overwrite its own partition.
RUN_ID = "run_id"

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"

SUCCESS = "SUCCESS"
FAILED = "FAILED"

# JSON identifier fields. When validated, they must be 64-bit integers.
ID_FIELDS = ("id", "userId", "postId")


def json_field(
    name: str, data_type: DataType, json_name: str | None = None, lenient: bool = False
) -> StructField:
    """Define a column that is read from the case-sensitive JSON field ``json_name``.

    A type mismatch rejects the entire response or line, unless the field is ``lenient``, in which
    case the value becomes null. String columns accept any value as its JSON text.
    """
    metadata = {
        "json_name": name if json_name is None else json_name,
        "lenient": lenient,
    }
    return StructField(name, data_type, metadata=metadata)


def json_name(field: StructField) -> str:
    return field.metadata.get("json_name", field.name)


def is_lenient(field: StructField) -> bool:
    return field.metadata.get("lenient", False)


def source_columns(columns: Sequence[str]) -> list[str]:
    """Return the source columns, excluding ingestion metadata."""
    return [name for name in columns if name not in INGESTION_COLUMNS]


def get_lineage_columns(columns: Sequence[str]) -> tuple[str, ...]:
    """Return the lineage columns if all are present, otherwise an empty tuple."""
    return LINEAGE_COLUMNS if set(LINEAGE_COLUMNS) <= set(columns) else ()


def content_columns(columns: Sequence[str], key: str) -> list[str]:
    """Return the non-key source columns, which can differ between versions of a record."""
    return [name for name in source_columns(columns) if name != key]


def with_ingestion_fields(record_schema: StructType) -> StructType:
    """Build a bronze table schema by appending the ingestion columns to ``record_schema``."""
    fields = [StructField(field.name, field.dataType) for field in record_schema]
    return (
        StructType(fields)
        .add(INGESTION_TIME, TimestampType())
        .add(INGESTION_DATE, DateType())
    )


POST_SCHEMA = StructType(
    [
        json_field("id", LongType()),
        json_field("userid", LongType(), "userId"),
        json_field("title", StringType()),
        json_field("body", StringType()),
    ]
)

COMMENT_SCHEMA = StructType(
    [
        json_field("id", LongType()),
        json_field("postid", LongType(), "postId"),
        json_field("name", StringType()),
        json_field("email", StringType()),
        json_field("body", StringType()),
    ]
)

_GEO_SCHEMA = StructType().add("lat", DoubleType()).add("lng", DoubleType())
_ADDRESS_SCHEMA = StructType().add("city", StringType()).add("geo", _GEO_SCHEMA)

PROFILE_SCHEMA = StructType(
    [
        json_field("userid", LongType(), "userId"),
        json_field("username", StringType()),
        json_field("email", StringType()),
        json_field("address", _ADDRESS_SCHEMA, lenient=True),
        json_field("interests", ArrayType(StringType()), lenient=True),
        json_field("verified", BooleanType(), lenient=True),
    ]
)

# Schema of the audit table.
AUDIT_SCHEMA = (
    StructType()
    .add("audit_id", StringType())
    .add("layer", StringType())
    .add("table_name", StringType())
    .add("status", StringType())
    .add("record_count", LongType())
    .add("start_time", TimestampType())
    .add("end_time", TimestampType())
    .add("error_message", StringType())
)
