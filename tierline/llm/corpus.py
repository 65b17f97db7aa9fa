"""Shared helpers for corpus-level operators: deduplication by document id and task sizing."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.names import quote_identifiers
from tierline.session import preferring

# Approximate number of bytes a task holds in Python memory at a time. Does not affect results.
TASK_BYTES_SETTING = "spark.tierline.taskBytes"
DEFAULT_TASK_BYTES = 16 << 20

_MIN_TASK_FRACTION = 1 / 16
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@dataclass(frozen=True)
class Corpus:
    """A collection of documents, each with a unique ``doc_id``."""

    documents: DataFrame

    @classmethod
    def of(cls, df: DataFrame) -> Corpus:
        """Drop null ids and deduplicate by ``doc_id``, keeping the row whose text sorts last."""
        df = df.filter("doc_id IS NOT NULL")
        row_count, distinct_count = df.select(
            F.count("*"), F.count_distinct("doc_id")
        ).first()
        if distinct_count < row_count:
            row_struct = F.struct(*quote_identifiers(df.columns))
            max_row = F.max_by(
                row_struct, F.struct("text", F.sha2(F.to_json(row_struct), 256))
            )
            df = df.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")
        return cls(df)

    @cached_property
    def size(self) -> int:
        """Total text size in bytes."""
        return self.documents.select(F.sum(F.octet_length("text"))).first()[0] or 0

    @property
    def spark(self) -> SparkSession:
        return self.documents.sparkSession

    @property
    def texts(self) -> DataFrame:
        return limit_arrow_batch_size(
            self.documents.select(F.col("doc_id").cast("long"), "text")
        )

    @property
    def texts_in_order(self) -> DataFrame:
        """Texts sorted within partitions, so batch-dependent tasks are deterministic on retry."""
        return self.texts.sortWithinPartitions("doc_id")


def get_task_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Each batch is copied several times off-heap. The setting is not restored, because Spark reads
    it at execution time.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_SETTING, "4m")
    return df


def bucket_count(spark: SparkSession, size_bytes: float) -> int:
    """Return a bucket count that fits each bucket in a task and keeps cores busy on small data."""
    num_tasks = size_bytes / get_task_bytes(spark)
    parallelism = min(
        2 * spark.sparkContext.defaultParallelism, num_tasks / _MIN_TASK_FRACTION
    )
    return max(1, ceil(num_tasks), ceil(parallelism))


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files once a result is materialized, rather than at garbage collection."""
    with preferring(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        yield
