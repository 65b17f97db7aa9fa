"""Hot key detection and salting to spread skewed keys across tasks.

Aggregations don't need this, because Spark partially aggregates before the shuffle. Windows and
row-level joins do: they send all rows of a key to one task. Adaptive query execution never splits a
window, and splits a join only if neither side comes directly from an aggregation.

Which keys are classified as hot affects only an operator's performance, never its result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.functions.names import quote_identifiers, unique_column_name
from tierline.session import shuffle_partitions

# A key is hot if it fills over half of a shuffle partition and has more rows than this setting.
MIN_HOT_ROWS_SETTING = "spark.tierline.minHotRows"
DEFAULT_MIN_HOT_ROWS = 5_000

# Narrow tables (a few numeric columns) are broadcast up to this many rows.
MAX_BROADCAST_ROWS_SETTING = "spark.tierline.maxBroadcastRows"
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000

MAX_SALT_BUCKETS = 8_192
_SHARES_PER_PARTITION = 2
_SALT_BUCKETS_PER_SHARE = 4
_HASH_SLOTS_PER_SHARE = 8


@dataclass(frozen=True)
class HotKeys:
    """A table's hot keys and the number of salt buckets for each.

    Keys are hashed into at most 65,536 slots and rows are counted per slot. The histogram therefore
    has a bounded size, regardless of key cardinality or length.
    """

    keys: Sequence[Column | str]
    slots: int
    pieces_by_slot: dict[int, int]

    @classmethod
    def find(cls, rows: DataFrame, keys: Sequence[Column | str]) -> HotKeys:
        """Detect hot keys in one pass over the key columns."""
        spark = rows.sparkSession
        share_count = min(
            _SHARES_PER_PARTITION * shuffle_partitions(spark), MAX_SALT_BUCKETS
        )
        slot_count = _HASH_SLOTS_PER_SHARE * share_count
        histogram = rows.groupBy(_hash_slot(keys, slot_count)).count().collect()

        row_count = sum(count for _, count in histogram)
        min_hot_rows = int(
            spark.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS))
        )
        threshold = max(min_hot_rows, row_count // share_count)
        bucket_size = max(
            threshold // _SALT_BUCKETS_PER_SHARE, row_count // MAX_SALT_BUCKETS, 1
        )
        sorted_slots = sorted(histogram, key=lambda entry: -entry["count"])
        bucket_counts = {
            slot: ceil(count / bucket_size)
            for slot, count in sorted_slots
            if count > threshold
        }
        return cls(keys, slot_count, bucket_counts)

    @classmethod
    def none(cls, keys: Sequence[Column | str]) -> HotKeys:
        """Return no hot keys, skipping detection for input that is known to be small."""
        return cls(keys, 1, {})

    def __bool__(self) -> bool:
        return bool(self.pieces_by_slot)

    @property
    def piece_count(self) -> int:
        """Total salt buckets of all hot keys, at most a small multiple of ``MAX_SALT_BUCKETS``."""
        return sum(self.pieces_by_slot.values())

    @cached_property
    def is_hot(self) -> Column:
        """Whether a row's key is hot. Never null."""
        return (
            _hash_slot(self.keys, self.slots).isin(*self.pieces_by_slot)
            if self
            else F.lit(False)
        )

    @cached_property
    def pieces(self) -> Column:
        """The number of salt buckets for a row's key: 1 unless it is hot."""
        bucket_counts = F.create_map(
            *(F.lit(n) for entry in self.pieces_by_slot.items() for n in entry)
        )
        return F.when(
            self.is_hot, bucket_counts[_hash_slot(self.keys, self.slots)]
        ).otherwise(1)

    def salt(self, scatter_by: Sequence[Column | str]) -> Column:
        """Return a row's salt bucket.

        The hash includes the input partition id so that exact duplicates are spread too. Unlike a
        random number, it stays the same when a task is retried.
        """
        row_hash = F.hash(*scatter_by, F.spark_partition_id())
        return F.when(self.is_hot, F.pmod(row_hash, self.pieces)).otherwise(0)


def _hash_slot(keys: Sequence[Column | str], slot_count: int) -> Column:
    """Hash the key columns to a slot. A struct of the same columns gets the same slot."""
    return F.pmod(F.xxhash64(F.lit(0), *keys), slot_count).cast("int")


def max_broadcast_rows(spark: SparkSession) -> int:
    return int(
        spark.conf.get(MAX_BROADCAST_ROWS_SETTING, str(DEFAULT_MAX_BROADCAST_ROWS))
    )


def fits_broadcast(spark: SparkSession, row_count: int) -> bool:
    """Return whether a narrow numeric table of ``row_count`` rows is small enough to broadcast."""
    return row_count <= max_broadcast_rows(spark)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    scatter_by: Sequence[str],
    skewed_like: DataFrame | None = None,
    lookup_rows: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key. ``how`` is inner, left, semi or anti.

    Rows with a hot key are salted, and the matching lookup rows are replicated to each salt bucket.
    Neither side has to be small.

    scatter_by: columns to derive the salt from. They should vary within a key.
    skewed_like: a DataFrame with the same hot keys, to scan instead if ``rows`` is expensive.
    lookup_rows: the row count of a numeric lookup table. A small one is broadcast instead.
    """
    if lookup_rows is not None and fits_broadcast(rows.sparkSession, lookup_rows):
        return rows.join(F.broadcast(lookup), list(keys), how)
    hot_keys = HotKeys.find(
        rows if skewed_like is None else skewed_like, quote_identifiers(keys)
    )
    return salted_join(rows, lookup, keys, hot_keys, scatter_by, how)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys,
    scatter_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join like ``lookup_join``, using precomputed hot keys."""
    if not hot_keys:
        return rows.join(lookup, list(keys), how)
    salt_col = unique_column_name("salt", rows.columns + lookup.columns)
    salted = rows.withColumn(salt_col, hot_keys.salt(quote_identifiers(scatter_by)))
    replicated = lookup.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), hot_keys.pieces - 1))
    )
    return salted.join(replicated, [*keys, salt_col], how).drop(salt_col)


def with_key_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    *,
    scatter_by: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Add per-key aggregates to every row. Null keys form one group.

    Non-skewed keys use a single window. Hot keys are aggregated and joined back with salting.
    """
    hot_keys = HotKeys.find(rows, quote_identifiers(keys))
    key_window = Window.partitionBy(*quote_identifiers(keys))
    non_skewed = rows.filter(~hot_keys.is_hot).withColumns(
        {name: aggregate.over(key_window) for name, aggregate in aggregates.items()}
    )
    if not hot_keys:
        return non_skewed

    # Structs compare equal even with null fields, which makes the join null-safe.
    key_col = unique_column_name("key", rows.columns)
    skewed = rows.filter(hot_keys.is_hot).withColumn(
        key_col, F.struct(*quote_identifiers(keys))
    )
    aggregated = skewed.groupBy(key_col).agg(
        *(value.alias(name) for name, value in aggregates.items())
    )
    joined = salted_join(
        skewed, aggregated, [key_col], replace(hot_keys, keys=[key_col]), scatter_by
    )
    return non_skewed.unionByName(joined.drop(key_col))


def ensure_parallelism(df: DataFrame, *scatter_by: str) -> DataFrame:
    """Repartition a DataFrame with few non-empty partitions so expensive work uses every core.

    Counting partitions reads no columns. A table with enough, like any large one, isn't shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    partition_ids = df.select(F.spark_partition_id().alias("task"))
    ((partition_count,),) = partition_ids.select(
        F.approx_count_distinct("task")
    ).collect()
    return df.repartition(cores, *scatter_by) if partition_count < cores / 2 else df
