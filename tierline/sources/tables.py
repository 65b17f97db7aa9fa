"""Catalog tables that are created on first use and evolve their schema as new fields arrive."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import dropwhile, takewhile
from typing import Any
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tierline.functions.names import (
    column,
    quote_identifier,
    quote_identifiers,
    to_unique_identifier,
)
from tierline.locations import Location
from tierline.operators.unions import empty_dataframe
from tierline.sources.widening import SchemaConflictError, merge_schemas

FILE_FORMATS = ("parquet", "orc", "avro", "json", "csv")

# Internal partition column of keyed tables. It is not part of their logical schema.
KEY_RANGE = "tierline_key_range"

# The column values that identify a partition, as strings.
Partition = tuple[str, ...]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_LAST_LOAD_PROPERTY = "tierline.lastLoad"
# File budget for a write: a fixed number per partition, plus one for every _ROWS_PER_FILE rows.
_FILES_PER_PARTITION, _ROWS_PER_FILE = 6, 10_000


def rebalance_by_partition(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Shuffle rows to produce few files per partition, while still splitting skewed partitions."""
    return (
        rows.hint("rebalance", *quote_identifiers(partition_by))
        if partition_by
        else rows
    )


def rebalance_file_threshold(partition_count: int, row_count: int) -> int:
    """Return the output file count above which a write is worth rebalancing."""
    return _FILES_PER_PARTITION * partition_count + row_count // _ROWS_PER_FILE


def _can_skip_rebalance(rows: DataFrame, partition_by: Sequence[str]) -> bool:
    """Check whether an unshuffled write fits the file budget. Reads only the partition columns."""
    assignments_df = rows.select(
        partition_values_column(partition_by), F.spark_partition_id()
    ).toDF("place", "task")
    files_df = assignments_df.groupBy("place", "task").count()
    totals_df = files_df.selectExpr(
        "count(*)", "count(DISTINCT place)", "coalesce(sum(count), 0)"
    )
    ((file_count, partition_count, row_count),) = totals_df.collect()
    return file_count <= rebalance_file_threshold(partition_count, row_count)


def partition_values_column(partition_by: Sequence[str]) -> Column:
    """Return each row's ``Partition`` as an array of strings."""
    values = (
        f"coalesce(string({name}), '{_NULL_PARTITION}')"
        for name in quote_identifiers(partition_by)
    )
    return F.expr(f"array({', '.join(values)})")


@dataclass(frozen=True)
class Table:
    """A catalog table. Every write matches columns by name and returns the number of rows written.

    The count is observed during the write, so it needs no second pass. A task failure during a
    write leaves the existing data unchanged, unless the method documents otherwise.
    """

    spark: SparkSession
    namespace: tuple[str, ...]
    name: str
    format: str = "parquet"
    namespace_location: str | None = None

    def __str__(self) -> str:
        return ".".join(quote_identifiers([*self.namespace, self.name]))

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(str(self))

    def read(self, with_key_range: bool = False) -> DataFrame:
        df = self.spark.table(str(self))
        return df if with_key_range else df.drop(KEY_RANGE)

    def create(self, schema: StructType, partition_by: Sequence[str] = ()) -> None:
        """Create the table if it doesn't exist. An existing table keeps its rows."""
        partition_clause = (
            f"PARTITIONED BY ({', '.join(quote_identifiers(partition_by))})"
            if partition_by
            else ""
        )
        self._create(schema, f"USING {self.format} {partition_clause}")

    def attach(self, path: str, schema: StructType) -> None:
        """Register existing Parquet data as this table, without copying it."""
        self._create(schema, "USING parquet LOCATION :path", path=path)

    def accommodate(self, schema: StructType, partition_by: Sequence[str] = ()) -> bool:
        """Create the table or add missing fields to its schema, without rewriting data files.

        Return whether the table was created.
        """
        if not self.exists():
            self.create(schema, partition_by)
            return True
        partition_cols = self.partition_columns()
        if partition_cols != list(
            partition_by or (name for name in partition_cols if name in schema.names)
        ):
            raise SchemaConflictError(
                f"{self} is not partitioned by just {list(partition_by)}"
            )
        existing_schema = self.read(with_key_range=True).schema
        merged_schema = merge_schemas(existing_schema, schema, str(self))
        if (
            merged_schema[: len(existing_schema)].simpleString()
            != existing_schema.simpleString()
        ):
            self._redeclare(
                StructType(
                    [
                        field
                        for field in merged_schema
                        if field.name not in partition_cols
                    ]
                )
            )
        elif new_fields := merged_schema[len(existing_schema) :]:
            self.spark.sql(f"ALTER TABLE {self} ADD COLUMNS ({new_fields.toDDL()})")
        return False

    def append(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        load_id: str | None = None,
        *,
        from_files: bool = False,
    ) -> int:
        """Append rows. A ``load_id`` makes the append idempotent across reruns and interruptions.

        An empty load doesn't consume its id. Multiple applications may append concurrently if they
        use different ids or the table is unpartitioned.

        from_files: the rows are cheap to read twice, so shuffle them only if a count shows that
            writing them directly would produce many small files.
        """
        self.accommodate(rows.schema, partition_by)
        if from_files and partition_by and _can_skip_rebalance(rows, partition_by):
            return self.insert(rows, load_id)
        return self.insert(rebalance_by_partition(rows, *partition_by), load_id)

    def insert(self, rows: DataFrame, load_id: str | None = None) -> int:
        """``append`` rows, without rebalancing, to a table that already has their columns."""
        if load_id is not None:
            insert_once = (
                self._move_in_once if self._is_plain_files else self._insert_unless_last
            )
            return insert_once(rows, load_id)
        if not self._is_plain_files or self.partition_columns():
            return self._insert(f"INTO {self}", rows)
        # Stage separately: Spark's appends to one path share, and clean up, one staging directory.
        table_dir = self._location()
        staging_dir = table_dir / f"_draft-{uuid.uuid4().hex}"
        try:
            count = self._write_files(rows, staging_dir)
            staging_dir.merge_into(table_dir)
        finally:
            staging_dir.discard()
        self._refresh()
        return count

    def overwrite(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> int:
        if self.accommodate(rows.schema, partition_by) or not self._is_plain_files:
            return self._insert(
                self._overwriting("static"), rebalance_by_partition(rows, *partition_by)
            )
        if partition_cols := self.partition_columns():
            return self.rewrite(
                rebalance_by_partition(rows, *partition_cols),
                partition_cols,
                self.partitions(),
            )

        # Spark clears a directory before overwriting it, so point readers at a staged copy meanwhile.
        table_dir = self._location()
        staging_dir = Location(self.spark, f"{table_dir.uri}-{uuid.uuid4().hex[:12]}")
        try:
            count = self._write_files(rows, staging_dir)
        except Exception:
            staging_dir.discard()
            raise
        self._point_at(staging_dir)
        self.read().write.save(table_dir.uri, self.format, mode="overwrite")
        self._point_at(table_dir)
        staging_dir.discard()
        return count

    def overwrite_scratch(self, rows: DataFrame) -> int:
        """``overwrite`` with a single write, which leaves the table empty if it fails."""
        self.accommodate(rows.schema)
        return self._insert(self._overwriting("static"), rows)

    def replace_partition(self, rows: DataFrame, partition_col: str, value: str) -> int:
        """Overwrite one partition with ``rows``, which must not contain ``partition_col``.

        This acts as an idempotent append: a replay replaces the earlier rows, even if it is empty.
        A failed replay leaves the partition empty.
        """
        schema = StructType([*rows.schema, StructField(partition_col, StringType())])
        self.accommodate(schema, [partition_col])
        return self._fill_partition(rows, [partition_col], (value,))

    def replace_partitions(
        self, rows: DataFrame, partition_col: str, values: Iterable[Any]
    ) -> int:
        """``rewrite`` exactly the given partitions; those that receive no rows end up empty."""
        partition_values = set(values)
        self.accommodate(rows.schema, [partition_col])
        if not partition_values:
            return 0
        filtered_df = rows.filter(column(partition_col).isin(*partition_values))
        return self.rewrite(
            filtered_df, [partition_col], [(str(value),) for value in partition_values]
        )

    def rewrite(
        self,
        rows: DataFrame,
        partition_by: Sequence[str],
        stale_partitions: Iterable[Partition],
    ) -> int:
        """Overwrite the partitions present in ``rows`` and drop the remaining ``stale_partitions``.

        The rows may be computed from this table, since Spark swaps the files in on commit.
        They are written without a shuffle, so cluster them by partition first if needed.
        """
        observation = Observation()
        written_partitions = F.collect_set(partition_values_column(partition_by)).alias(
            "all"
        )
        count = self._swap_in(rows.observe(observation, written_partitions))
        for partition in set(stale_partitions) - set(
            map(tuple, observation.get["all"])
        ):
            # Truncate first: dropping a partition of an external table leaves its files behind.
            empty_df = empty_dataframe(self.spark, rows.drop(*partition_by).schema)
            self._fill_partition(empty_df, partition_by, partition)
            if self._is_plain_files:
                clause, sql_args = _partition_clause(partition_by, partition)
                self.spark.sql(f"ALTER TABLE {self} DROP IF EXISTS {clause}", sql_args)
        return count

    def partition_columns(self) -> list[str]:
        lines = (
            row.col_name for row in self.spark.sql(f"DESCRIBE TABLE {self}").collect()
        )
        section = takewhile(
            bool, dropwhile(lambda line: line != "# Partition Information", lines)
        )
        return [line for line in section if not line.startswith("# ")]

    def partitions(self) -> list[Partition]:
        if not self._is_plain_files:
            partitions_df = self.read(with_key_range=True).select(
                partition_values_column(self.partition_columns())
            )
            return [
                tuple(partition) for (partition,) in partitions_df.distinct().collect()
            ]
        paths = (
            path for (path,) in self.spark.sql(f"SHOW PARTITIONS {self}").collect()
        )
        return [
            tuple(unquote(part.split("=")[1]) for part in path.split("/"))
            for path in paths
        ]

    def get_property(self, key: str) -> str | None:
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self}").collect()).get(key)

    def set_property(self, key: str, value: str) -> None:
        sql_args = {"key": key, "value": value}
        self.spark.sql(
            f"ALTER TABLE {self} SET TBLPROPERTIES (:key = :value)", sql_args
        )

    @property
    def _is_plain_files(self) -> bool:
        """Whether this table uses one of Spark's built-in, non-transactional file sources."""
        catalog = self.namespace[:-1] or (self.spark.catalog.currentCatalog(),)
        return catalog == ("spark_catalog",) and self.format.lower() in FILE_FORMATS

    def _location(self) -> Location:
        lines = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self}").collect()
        return Location(
            self.spark, {line.col_name: line.data_type for line in lines}["Location"]
        )

    def _point_at(self, location: Location) -> None:
        self.spark.sql(f"ALTER TABLE {self} SET LOCATION :path", {"path": location.uri})
        self._refresh()

    def _refresh(self) -> None:
        self.spark.catalog.refreshTable(str(self))

    def _create(self, schema: StructType, storage_clause: str, **sql_args: str) -> None:
        create_schema = (
            f"CREATE SCHEMA IF NOT EXISTS {'.'.join(quote_identifiers(self.namespace))}"
        )
        if self.namespace_location:
            self.spark.sql(
                f"{create_schema} LOCATION :path", {"path": self.namespace_location}
            )
        else:
            self.spark.sql(create_schema)
        columns_ddl = schema.toNullable().toDDL()
        try:
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self} ({columns_ddl}) {storage_clause}",
                sql_args,
            )
        except AnalysisException:
            # A concurrent writer can create the table right after Spark's existence check.
            if not self.exists():
                raise

    def _redeclare(self, data_schema: StructType) -> None:
        """Update the catalog schema directly, since SQL can't add nested fields to a file table."""
        if not self._is_plain_files:
            raise SchemaConflictError(
                f"Add the new nested fields to {self} with ALTER TABLE first"
            )
        jvm_session = self.spark._jsparkSession
        table_identifier = (
            jvm_session.sessionState()
            .sqlParser()
            .parseTableIdentifier(
                ".".join(quote_identifiers([self.namespace[-1], self.name]))
            )
        )
        jvm_schema = jvm_session.parseDataType(data_schema.json())
        jvm_session.sessionState().catalog().alterTableDataSchema(
            table_identifier, jvm_schema
        )
        self._refresh()

    def _insert_unless_last(self, rows: DataFrame, load_id: str) -> int:
        """Insert the rows unless the most recent load had the same id and was non-empty.

        Used for formats that manage their own files, so only the last load is recorded, and only
        after it commits.
        """
        count, _, last_load_id = (
            self.get_property(_LAST_LOAD_PROPERTY) or ""
        ).partition(" ")
        if count in ("", "0") or last_load_id != load_id:
            count = self.insert(rows)
            self.set_property(_LAST_LOAD_PROPERTY, f"{count} {load_id}")
        return int(count)

    def _move_in_once(self, rows: DataFrame, load_id: str) -> int:
        """Write to a hidden directory, rename it after the load, and move its files into the table.

        The emptied directory remains as a commit marker. A retry only moves any remaining files.
        """
        table_dir = self._location()
        partition_cols = self.partition_columns()
        staging_dir = table_dir / "_loads" / f"_draft-{uuid.uuid4().hex}"
        commit_dir = table_dir / "_loads" / to_unique_identifier(load_id)
        if not commit_dir.exists():
            try:
                if not (count := self._write_files(rows, staging_dir, partition_cols)):
                    return 0
                (staging_dir / "_rows" / str(count)).make_folder()
                staging_dir.move_to(commit_dir)
            finally:
                staging_dir.discard()
        self._add_partitions(commit_dir, partition_cols)
        commit_dir.merge_into(table_dir)
        self._refresh()
        return int(*(commit_dir / "_rows").names())

    def _add_partitions(
        self, location: Location, partition_cols: Sequence[str]
    ) -> None:
        """Register the partitions found under ``location``, which is partitioned like this table."""
        paths = [()]
        for _ in partition_cols:
            paths = [
                (*path, name)
                for path in paths
                for name in (location / "/".join(path)).names()
            ]
        clauses, sql_args = [], {}
        for i, path in enumerate(filter(None, paths)):
            partition = tuple(unquote(name.split("=")[1]) for name in path)
            clause, clause_args = _partition_clause(
                partition_cols, partition, f"value_{i}"
            )
            clauses.append(clause)
            sql_args |= clause_args
        if clauses:
            self.spark.sql(
                f"ALTER TABLE {self} ADD IF NOT EXISTS {' '.join(clauses)}", sql_args
            )

    def _write_files(
        self, rows: DataFrame, location: Location, partition_cols: Sequence[str] = ()
    ) -> int:
        def save(df: DataFrame) -> None:
            df.write.save(
                location.uri, self.format, partitionBy=list(partition_cols) or None
            )

        return self._write(rows.to(self.read(with_key_range=True).schema), save)

    def _overwriting(self, mode: str) -> str:
        return f"OVERWRITE {self} WITH ('partitionOverwriteMode' = '{mode}')"

    def _fill_partition(
        self, rows: DataFrame, partition_cols: Sequence[str], partition: Partition
    ) -> int:
        clause, sql_args = _partition_clause(partition_cols, partition)
        return self._insert(f"{self._overwriting('static')} {clause}", rows, **sql_args)

    def _swap_in(self, rows: DataFrame) -> int:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

        Only Spark's built-in file sources honor the overwrite mode in the statement. Other formats
        would use the session's mode, which by default deletes all other partitions.
        """
        if self._is_plain_files:
            return self._insert(self._overwriting("dynamic"), rows)
        return self._write(rows, lambda df: df.writeTo(str(self)).overwritePartitions())

    def _insert(self, target: str, rows: DataFrame, **sql_args: Any) -> int:
        if any("struct<" in data_type for _, data_type in rows.dtypes):
            # INSERT BY NAME fills in missing top-level columns, but not missing nested fields.
            table_df = self.read(with_key_range=True)
            column_names = quote_identifiers(rows.columns)
            rows = rows.to(table_df.select(*column_names).schema)
        statement = f"INSERT {target} BY NAME SELECT * FROM {{rows}}"
        session = rows.sparkSession
        return self._write(rows, lambda df: session.sql(statement, sql_args, rows=df))

    def _write(self, rows: DataFrame, write: Callable[[DataFrame], object]) -> int:
        observation = Observation()
        write(rows.observe(observation, F.expr("count(*) AS rows")))
        if rows.sparkSession is not self.spark:
            # A micro-batch has its own session, and each session caches file listings.
            self._refresh()
        return observation.get["rows"]


def _partition_clause(
    partition_cols: Sequence[str], partition: Partition, marker_prefix: str = "value"
) -> tuple[str, dict[str, str]]:
    """Return a parameterized PARTITION clause and the arguments for its parameter markers."""
    markers = [f"{marker_prefix}_{i}" for i in range(len(partition_cols))]
    assignments = (
        f"{quote_identifier(name)} = :{marker}"
        for name, marker in zip(partition_cols, markers)
    )
    values = (None if value == _NULL_PARTITION else value for value in partition)
    return f"PARTITION ({', '.join(assignments)})", dict(zip(markers, values))
