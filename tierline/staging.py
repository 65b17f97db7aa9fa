"""Staging of intermediate results in shared storage, the Spark cache, or driver memory."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from itertools import batched
from typing import Any
from urllib.parse import urlparse
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from tierline.functions.names import quote_identifiers
from tierline.locations import Location
from tierline.session import preferring

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_CACHE_SETTINGS = {
    # Cache compression is slow and ineffective on free text.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Let AQE coalesce cached partitions, so small tables written from the cache also get few files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

_STAGING_DIRS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """Return a directory that all executors can access and that survives executor loss."""
    checkpoint_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    master = spark.sparkContext.master
    if master == "local" or master.startswith("local["):
        return _local_staging_dir()
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if urlparse(warehouse_dir).scheme in ("", "file") and not master.startswith(
        "local-cluster"
    ):
        raise ValueError(
            f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    return warehouse_dir


@cache
def _local_staging_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="tierline-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's subdirectory of the shared directory."""
    app_id = spark.sparkContext.applicationId
    return f"{shared_folder(spark)}/tierline-{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Truncate the lineage by writing the rows to shared storage, which survives executor loss."""
    spark = rows.sparkSession
    staging_dir = new_staging_path(spark, "stage")
    rows.write.parquet(staging_dir, partitionBy=list(partition_by) or None)
    staged_df = spark.read.schema(rows.schema).parquet(staging_dir)
    staged_df = (
        staged_df.select(*quote_identifiers(rows.columns))
        if partition_by
        else staged_df
    )
    _STAGING_DIRS[staged_df] = staging_dir
    return staged_df


def release(*dfs: DataFrame) -> None:
    """Delete the staged files of DataFrames that won't be read again.

    DataFrames that weren't returned by ``materialize`` are ignored.
    """
    for df in dfs:
        if staging_dir := _STAGING_DIRS.pop(df, None):
            Location(df.sparkSession, staging_dir).discard()


def materialize_and_aggregate(
    rows: DataFrame, aggregate: Column
) -> tuple[DataFrame, Any]:
    """``materialize`` the rows and compute an aggregate during the same write."""
    observation = Observation()
    staged_df = materialize(rows.observe(observation, aggregate.alias("measure")))
    return staged_df, observation.get["measure"]


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    return materialize_and_aggregate(rows, F.count("*"))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the rows for reuse across jobs. Blocks lost with an executor are recomputed."""
    with preferring(rows.sparkSession, _CACHE_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def compute_aggregates(rows: DataFrame, /, **aggregates: Column) -> dict[str, Any]:
    """Compute aggregates over all rows in a single job, without a shuffle."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(expr.alias(name) for name, expr in aggregates.items())
    )
    observed_df.write.format("noop").mode("overwrite").save()
    return observation.get


def iter_row_chunks(rows: DataFrame, size: int = 1_000) -> Iterator[tuple[Row, ...]]:
    """Lazily fetch all rows to the driver in chunks, for results used in a job's control flow."""
    return batched(rows.toLocalIterator(), size)
