"""Readers for files that an exporter writes to a landing directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierline.functions.text import is_blank
from tierline.schemas import INGESTION_COLUMNS
from tierline.sources.json_text import RecordFormat, with_exact_json
from tierline.sources.responses import ingestion_timestamp_columns

CORRUPT_RECORD = "corrupt_record"

# Jobs cache each micro-batch, so cap its size to avoid loading a whole backlog at once.
BYTES_PER_BATCH = 16 << 30


def read_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read all files recursively, one ``raw_line`` per line. Large files are split across tasks."""
    return spark.read.text(landing_dir, recursiveFileLookup=True).toDF("raw_line")


def stream_lines(
    spark: SparkSession, landing_dir: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream ``landed_at, raw_line`` rows from files as they arrive under ``landing_dir``."""
    reader = spark.readStream.option("maxBytesPerTrigger", bytes_per_batch)
    lines_df = reader.text(landing_dir, recursiveFileLookup=True)
    return lines_df.selectExpr(
        "_metadata.file_modification_time AS landed_at", "value AS raw_line"
    )


def parse_lines(
    lines_df: DataFrame, schema: StructType, ingestion_time: Column
) -> DataFrame:
    """Parse each non-blank JSON line into a row stamped with ``ingestion_time``.

    A line that isn't a single object matching the schema gets null columns, and its text is kept
    in ``corrupt_record``.
    """
    record_format = RecordFormat(schema)
    line = F.col("raw_line")
    non_blank_df = lines_df.filter(~is_blank(line))
    return with_exact_json(
        non_blank_df, "record", line, record_format.as_written, record_format.as_parsed
    ).select(
        *record_format.columns("record"),
        *ingestion_timestamp_columns(ingestion_time),
        F.when(F.isnull("record"), line).alias(CORRUPT_RECORD),
    )


def valid_records(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.isnull(CORRUPT_RECORD)).drop(CORRUPT_RECORD)


def corrupt_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.isnotnull(CORRUPT_RECORD)).select(
        CORRUPT_RECORD, *INGESTION_COLUMNS
    )


def read_saved_responses(
    spark: SparkSession, landing_dir: str, table_name: str
) -> DataFrame:
    """Read each JSON array file as a response, using its modification time as ``fetched_at``."""
    files_df = spark.read.text(landing_dir, wholetext=True, recursiveFileLookup=True)
    return files_df.selectExpr(
        "xxhash64(_metadata.file_path, _metadata.file_modification_time) AS response_id",
        "_metadata.file_path AS url",
        "200 AS http_status",
        "_metadata.file_modification_time AS fetched_at",
        "value AS payload",
    ).withColumn("table_name", F.lit(table_name))
