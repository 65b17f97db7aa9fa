"""Table name resolution for the bronze, silver and gold layers and the audit table."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession

from tierline.sources.tables import Table
from tierline.staging import new_staging_path


@dataclass(frozen=True)
class Lakehouse:
    """Catalog and schema configuration for a job, passed to every entry point.

    Tables resolve to ``<catalog>.<schema>.<table>`` if the catalog exists in the session, and to
    ``<catalog>_<schema>.<table>`` in the current catalog otherwise.

    location: base directory for new schemas; defaults to the location chosen by the catalog.
    audit_prefix: prepended to every audit id to correlate the audit rows of one workflow.
    """

    spark: SparkSession
    catalog: str = "logs"
    bronze_schema: str = "bronze"
    silver_schema: str = "silver"
    gold_schema: str = "gold"
    config_schema: str = "config"
    audit_table: str = "audit_logs"
    format: str = "parquet"
    location: str | None = None
    audit_prefix: str = ""

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lakehouse:
        """Create an empty lakehouse in the shared staging directory, isolated from real tables."""
        catalog = f"scratch_{uuid.uuid4().hex[:12]}"
        return cls(spark, catalog, location=new_staging_path(spark, "lakehouse"))

    def bronze(self, name: str) -> Table:
        return self._table(self.bronze_schema, name)

    def silver(self, name: str) -> Table:
        return self._table(self.silver_schema, name)

    def gold(self, name: str) -> Table:
        return self._table(self.gold_schema, name)

    def config(self, name: str) -> Table:
        return self._table(self.config_schema, name)

    @property
    def audit(self) -> Table:
        return self.config(self.audit_table)

    @cached_property
    def _catalog_is_known(self) -> bool:
        if self.spark.conf.get(f"spark.sql.catalog.{self.catalog}", None):
            return True
        return any(
            row.catalog == self.catalog
            for row in self.spark.sql("SHOW CATALOGS").collect()
        )

    def _table(self, schema: str, name: str) -> Table:
        catalog_exists = self._catalog_is_known
        namespace = (
            (self.catalog, schema) if catalog_exists else (f"{self.catalog}_{schema}",)
        )
        schema_location = self.location and f"{self.location}/{schema}"
        return Table(self.spark, namespace, name, self.format, schema_location)
