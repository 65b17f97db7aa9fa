"""Read input tables from a folder with one Parquet dataset per table, named ``<table>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tierline.schemas import COMMENT_SCHEMA, POST_SCHEMA, with_ingestion_fields
from tierline.sources.tables import Table

# Schemas of unlisted tables are inferred from their Parquet files.
_DECLARED_SCHEMAS = {
    "api_responses": """response_id bigint, table_name string, url string, http_status int,
        fetched_at timestamp, payload string""",
    "landing_lines": "file_name string, line_no bigint, landed_at timestamp, raw_line string",
    "bronze_posts": with_ingestion_fields(POST_SCHEMA),
    "bronze_comments": with_ingestion_fields(COMMENT_SCHEMA),
    "audit_logs": """audit_id string, layer string, table_name string, status string,
        record_count bigint, start_time timestamp, end_time timestamp, error_message string""",
    "job_configs": """job_id bigint, table_name string, key_column string,
        required_columns array<string>, enabled boolean""",
}


@dataclass(frozen=True)
class DataFolder:
    spark: SparkSession
    path: str

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read
        if name in _DECLARED_SCHEMAS:
            reader = reader.schema(_DECLARED_SCHEMAS[name])
        return reader.parquet(self._dataset(name))

    def attach(self, name: str, table: Table) -> None:
        """Register a dataset as a catalog table without copying its data."""
        table.attach(self._dataset(name), self.read(name).schema)

    @property
    def responses(self) -> DataFrame:
        return self.read("api_responses")

    @property
    def landing_lines(self) -> DataFrame:
        return self.read("landing_lines")

    @property
    def posts(self) -> DataFrame:
        return self.read("bronze_posts")

    @property
    def comments(self) -> DataFrame:
        return self.read("bronze_comments")

    @property
    def profiles(self) -> DataFrame:
        return self.read("bronze_profiles")

    @property
    def runs(self) -> DataFrame:
        return self.read("audit_logs")

    @property
    def job_configs(self) -> DataFrame:
        return self.read("job_configs")

    def _dataset(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"
