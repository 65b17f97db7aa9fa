"""Replay stored tables through a streaming job for backfills or testing on historical data."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import pairwise
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierline.session import run_concurrently
from tierline.sources.landing import BYTES_PER_BATCH
from tierline.staging import new_staging_path
from tierline.streaming.sinks import SinkConfig

MIN_ROWS_PER_FILE = 2_500

Job = Callable[..., StreamingQuery]


def replay(start: Job, *tables: DataFrame, deliveries: int = 3) -> None:
    """Run ``start(*streams, sinks)`` over entire Parquet tables, split into ``deliveries`` parts."""
    Replay(tables[0].sparkSession, start).feed(*tables, deliveries=deliveries)


class Replay:
    """Run a streaming job once per input part, resuming from its checkpoint each time.

    A part larger than ``bytes_per_batch`` is processed in multiple micro-batches.
    """

    def __init__(
        self, spark: SparkSession, start: Job, bytes_per_batch: int = BYTES_PER_BATCH
    ):
        self._spark = spark
        self._start = start
        self._bytes_per_batch = bytes_per_batch
        self._inbox = new_staging_path(spark, "inbox")
        self._sinks = SinkConfig(new_staging_path(spark, "progress"))
        self._delivered = 0

    def feed(self, *tables: DataFrame, deliveries: int = 3) -> None:
        """Replay additional rows in ``deliveries`` equal parts, from one table per input stream."""
        folders = [f"{self._inbox}/{index}" for index in range(len(tables))]
        parts = range(self._delivered, self._delivered + deliveries)
        write_tasks = (
            partial(_write_parts, *args, parts) for args in zip(tables, folders)
        )
        run_concurrently(self._spark, *write_tasks)
        for part in parts:
            # The glob matches all parts so far; the stream relies on its checkpoint to find new files.
            parts_glob = "{" + ",".join(map(str, range(part + 1))) + "}"
            streams = (
                self._spark.readStream.schema(table.schema)
                .option("maxBytesPerTrigger", self._bytes_per_batch)
                .parquet(f"{folder}/{parts_glob}")
                for table, folder in zip(tables, folders)
            )
            self._start(*streams, self._sinks).awaitTermination()
        self._delivered += deliveries


def _write_parts(table: DataFrame, folder: str, parts: range) -> None:
    """Write contiguous row ranges of the table, in storage order, to numbered subdirectories."""
    spark = table.sparkSession
    predicates, row_count = _split_predicates(table, len(parts))
    rows_per_core = ceil(row_count / len(parts) / spark.sparkContext.defaultParallelism)

    def write_part(part: int, predicate: Column) -> None:
        writer = table.filter(predicate).write
        writer.option("maxRecordsPerFile", max(rows_per_core, MIN_ROWS_PER_FILE))
        writer.parquet(f"{folder}/{part}")

    run_concurrently(
        spark, *(partial(write_part, *args) for args in zip(parts, predicates))
    )


def _split_predicates(table: DataFrame, num_parts: int) -> tuple[list[Column], int]:
    """Return predicates that split the table into parts, along with its total row count.

    Each part scans only its own files, and only the split boundaries are collected to the driver.
    If the table is filtered, the remaining rows are assumed to be evenly distributed in each file.
    """
    file_path = F.col("_metadata.file_path")
    row_index = F.col("_metadata.row_index")
    file_stats = table.groupBy(file_path).agg(
        F.count("*"), F.min(row_index), F.max(row_index) + 1
    )
    file_stats = file_stats.toDF("file", "rows", "first", "end").withColumns(
        {
            "before": F.sum("rows").over(Window.orderBy("file")) - F.col("rows"),
            "total": F.sum("rows").over(Window.partitionBy()),
        }
    )
    bounds = (
        file_stats.selectExpr("*", f"explode(sequence(0, {num_parts - 1})) AS part")
        .selectExpr("*", f"total * part div {num_parts} - before AS skipped")
        .filter("skipped >= 0 AND skipped < rows")
        .selectExpr("file", "first + skipped * (end - first) div rows AS row", "total")
        .collect()
    )
    if not bounds:
        return [F.lit(False)] * num_parts, 0
    at_or_after = [
        (file_path > b.file) | (file_path == b.file) & (row_index >= b.row)
        for b in sorted(bounds)
    ]
    return [
        lower & ~upper for lower, upper in pairwise([*at_or_after, F.lit(False)])
    ], bounds[0].total
