"""Inserts, updates and deletes by key for table formats that don't support MERGE."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from math import isqrt
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tierline.functions.names import column, quote_identifiers, unique_column_name
from tierline.functions.rows import sortable
from tierline.operators.screening import screen
from tierline.operators.skew import fits_broadcast
from tierline.operators.unions import union_all
from tierline.sources.tables import (
    KEY_RANGE,
    Table,
    rebalance_by_partition,
    rebalance_file_threshold,
)
from tierline.sources.widening import SchemaConflictError
from tierline.staging import compute_aggregates

# The target range size for n rows is 16 * sqrt(n): 4,000 for 60,000, or 16 million for a trillion.
MIN_RANGE_ROWS = 1_024
_RANGE_ROWS_SQRT_FACTOR = 16
# Maximum splits per range in one write. Ranges that are still oversized are split later.
_MAX_RANGE_SPLITS = 1_024

_MIN_LONG = -(1 << 63)
_LAYOUT_PROPERTY = "tierline.orderedBy"
_INCREMENT_PROPERTY = "tierline.increment"


@dataclass(frozen=True)
class KeySet:
    """A DataFrame of keys, with their range partitions and row count. Matching is null-safe."""

    rows: DataFrame
    ranges: Collection[int]
    row_count: int

    @property
    def is_small(self) -> bool:
        """Whether the keys are integers, and few enough to be broadcast."""
        are_integers = all(
            isinstance(key.dataType, IntegralType) for key in self.rows.schema
        )
        return are_integers and fits_broadcast(self.rows.sparkSession, self.row_count)

    def pick(self, target_df: DataFrame) -> DataFrame:
        """Return the rows that match one of the keys (a semi join)."""
        if self.is_small:
            return self._join(target_df, F.broadcast(self.rows), "semi")
        candidates_df, _ = self._screened(target_df)
        return self._confirmed(candidates_df)[0]

    def remove(self, target_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the rows that match no key, split into unshuffled rows and a few shuffled ones."""
        if self.is_small:
            return self._join(
                target_df, F.broadcast(self.rows), "anti"
            ), target_df.limit(0)
        candidates_df, unmatched_df = self._screened(target_df)
        return unmatched_df, self._confirmed(candidates_df)[1]

    def _screened(self, target_df: DataFrame) -> list[DataFrame]:
        """Prefilter the rows into candidate matches and definite non-matches."""
        flag_col = unique_column_name("listed", target_df.columns)
        keys = list(map(column, self.rows.columns))
        return _split_by_flag(
            screen(target_df, keys, self.rows, self.row_count, flag_col), flag_col
        )

    def _confirmed(self, target_df: DataFrame) -> list[DataFrame]:
        """Split the rows into matched and unmatched with an exact join on the keys."""
        flag_col = unique_column_name("listed", target_df.columns)
        joined_df = self._join(
            target_df, self.rows.distinct().withColumn(flag_col, F.lit(True)), "left"
        )
        return _split_by_flag(joined_df.select("stored.*", flag_col), flag_col)

    def _join(self, target_df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
        condition = " AND ".join(
            f"stored.{key} <=> wanted.{key}"
            for key in quote_identifiers(self.rows.columns)
        )
        return target_df.alias("stored").join(
            keys_df.alias("wanted"), F.expr(condition), how
        )


def _split_by_flag(df: DataFrame, flag_col: str) -> list[DataFrame]:
    return [
        df.filter(predicate(flag_col)).drop(flag_col)
        for predicate in (F.isnotnull, F.isnull)
    ]


class KeyedTable:
    """A table that is range-partitioned by a single integer key, or by the hash of any other keys.

    Each partition is identified by its lower bound and is split when it grows too large. A change
    reads and rewrites only the ranges containing its keys. Sources assign increasing ids, so new
    and recent records fall into few ranges. A small key set shuffles no existing rows; a large one
    shuffles only the rows that the prefilter flags as candidate matches.

    within: values of the outer partition columns to operate on. Other partitions are unaffected.
    """

    def __init__(
        self,
        table: Table,
        schema: StructType,
        keys: Sequence[str],
        within: Mapping[str, str] | None = None,
    ):
        self._table = table
        self._keys = quote_identifiers(keys)
        self._within = dict(within or {})
        self._place = range_partition_value([schema[key] for key in keys])
        self._layout = [*self._within, KEY_RANGE]
        outer_fields = (StructField(name, StringType()) for name in self._within)
        table_schema = StructType(
            [*schema, *outer_fields, StructField(KEY_RANGE, LongType())]
        )
        self._stored_ranges = (
            [] if table.accommodate(table_schema, self._layout) else self._ranges()
        )

    def extent(self, condition: Column | None = None) -> Column:
        """Build an aggregate of the ``ranges`` and ``row_count`` of rows with this table's keys."""
        stored_keys = self._stored_ranges and self._table.get_property(_LAYOUT_PROPERTY)
        if stored_keys and stored_keys != self._ordered_by:
            raise SchemaConflictError(
                f"{self._table} was not written by {self._ordered_by}"
            )
        key_range = self._range_among(self._stored_ranges)
        key_range = key_range if condition is None else F.when(condition, key_range)
        return F.struct(
            F.collect_set(key_range).alias("ranges"),
            F.count(key_range).alias("row_count"),
        )

    def keys_of(self, df: DataFrame, extent: Row | None = None) -> KeySet:
        """Return the key set of ``df``. Passing a precomputed ``extent`` saves a Spark job."""
        keys_df = df.select(*self._keys)
        extent = extent or compute_aggregates(keys_df, extent=self.extent())["extent"]
        return KeySet(keys_df, extent.ranges, extent.row_count)

    def read(self, ranges: Collection[int] | None = None) -> DataFrame:
        """Read the given range partitions, or all of them by default."""
        df = self._table.read(with_key_range=True)
        for name, value in self._within.items():
            df = df.filter(column(name) == value)
        selected_ranges = set(self._stored_ranges if ranges is None else ranges) & set(
            self._stored_ranges
        )
        range_filter = (
            f"{KEY_RANGE} IN ({', '.join(map(str, selected_ranges))})"
            if selected_ranges
            else "false"
        )
        return df.filter(range_filter).drop(*self._layout)

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the existing rows whose key appears in ``df``."""
        keys = self.keys_of(df)
        return keys.pick(self.read(keys.ranges))

    def overwrite(self, df: DataFrame, laid_out: bool = False) -> int:
        """Replace all rows and return the new row count. Cache ``df``, as its keys are read twice.

        laid_out: ``df`` is already range-partitioned by ``range_partition_value``, so it needs no
            shuffle.
        """
        stale_ranges = self._stored_ranges
        if laid_out:
            return self._write(
                self._placed(df, self._cuts(df, stale_ranges)), stale_ranges
            )
        return self._write_in_even_ranges(df, stale_ranges)

    def replace(self, keys: KeySet, df: DataFrame) -> None:
        """Delete the rows matching ``keys`` and insert ``df``, whose keys must all be in ``keys``.

        This operation is idempotent.
        """
        if not keys.ranges:
            return
        unshuffled_df, shuffled_df = keys.remove(self.read(keys.ranges))
        incoming_df = union_all([shuffled_df, df])
        row_capacity = 2 * len(keys.ranges) * self._usual_range_rows
        is_large = not keys.is_small or keys.row_count > row_capacity
        split_points = (
            self._cuts(union_all([unshuffled_df, incoming_df]), keys.ranges)
            if is_large
            else ()
        )
        # Avoid coalesce: a few rows may come from a large source, which one task would scan in full.
        incoming_df = rebalance_by_partition(
            self._placed(incoming_df, split_points), KEY_RANGE
        )
        merged_df = union_all([self._placed(unshuffled_df, split_points), incoming_df])
        observation = Observation()
        ranges = {*keys.ranges, *split_points}
        count = self._write(_observe_file_count(merged_df, observation), keys.ranges)
        # Compact or split if needed: each change adds a file per range, and small ones skip sizing.
        if observation.get["files"] > rebalance_file_threshold(len(ranges), count) or (
            count > row_capacity and not is_large
        ):
            self._write_in_even_ranges(self.read(ranges), ranges)

    @property
    def _ordered_by(self) -> str:
        return ", ".join(self._keys).lower()

    @property
    def _usual_range_rows(self) -> int:
        """The expected rows per range, estimated from the current number of ranges."""
        return max(
            MIN_RANGE_ROWS, _RANGE_ROWS_SQRT_FACTOR**2 * len(self._stored_ranges)
        )

    def _ranges(self) -> list[int]:
        outer_values = tuple(self._within.values())
        return sorted(
            int(partition[-1])
            for partition in self._table.partitions()
            if partition[:-1] == outer_values
        )

    def _range_among(self, bounds: Collection[int]) -> Column:
        """Binary search for the greatest bound at or below each row's range partition value."""
        bounds = sorted({_MIN_LONG, *bounds})
        if len(bounds) == 1:
            return F.lit(_MIN_LONG)
        bounds_array = _array_literal(bounds, "long")
        steps = F.lit([1 << bit for bit in reversed(range(len(bounds).bit_length()))])

        def advance(index: Column, step: Column) -> Column:
            return F.when(
                F.get(bounds_array, index + step) <= self._place, index + step
            ).otherwise(index)

        return F.get(bounds_array, F.aggregate(steps, F.lit(0), advance))

    def _write_in_even_ranges(
        self, df: DataFrame, stale_ranges: Collection[int]
    ) -> int:
        return self._write(
            rebalance_by_partition(
                self._placed(df, self._cuts(df, stale_ranges)), KEY_RANGE
            ),
            stale_ranges,
        )

    def _cuts(self, df: DataFrame, stale_ranges: Collection[int]) -> set[int]:
        """Compute split points for ranges that are oversized once ``df`` replaces ``stale_ranges``."""
        fractions = _array_literal(
            (i / _MAX_RANGE_SPLITS for i in range(_MAX_RANGE_SPLITS)), "double"
        )
        by_range = df.groupBy(self._range_among(self._stored_ranges).alias("lowest"))
        range_stats = by_range.agg(
            F.count("*").alias("size"),
            F.percentile_approx(self._place, fractions).alias("places"),
        )
        quantiles_if_oversized = F.when(
            F.col("size") > 2 * self._usual_range_rows, F.col("places")
        )
        range_stats = range_stats.withColumn("places", quantiles_if_oversized).collect()

        unaffected_rows = (
            len(set(self._stored_ranges) - set(stale_ranges)) * self._usual_range_rows
        )
        table_rows = unaffected_rows + sum(size for _, size, _ in range_stats)
        target_range_rows = max(
            MIN_RANGE_ROWS, _RANGE_ROWS_SQRT_FACTOR * isqrt(table_rows)
        )
        bounds = [_MIN_LONG, *self._stored_ranges]
        split_points = set()
        for lower_bound, size, quantiles in range_stats:
            num_splits = (
                min(size // target_range_rows, _MAX_RANGE_SPLITS) if quantiles else 1
            )
            candidates = (
                quantiles[_MAX_RANGE_SPLITS * i // num_splits]
                for i in range(1, num_splits)
            )
            # Percentiles have double precision, so drop any that were rounded into another range.
            split_points |= {
                point
                for point in candidates
                if bounds[bisect_right(bounds, point) - 1] == lower_bound
            }
        return split_points

    def _placed(self, df: DataFrame, split_points: Collection[int] = ()) -> DataFrame:
        return df.withColumn(
            KEY_RANGE, self._range_among([*self._stored_ranges, *split_points])
        )

    def _write(self, ranged_df: DataFrame, stale_ranges: Collection[int]) -> int:
        ranged_df = ranged_df.withColumns(
            {name: F.lit(value) for name, value in self._within.items()}
        )
        replaced_ranges = set(stale_ranges) & set(self._stored_ranges)
        count = self._table.rewrite(
            ranged_df,
            self._layout,
            [
                (*self._within.values(), str(lower_bound))
                for lower_bound in replaced_ranges
            ],
        )
        if replaced_ranges == set(self._stored_ranges):
            self._table.set_property(_LAYOUT_PROPERTY, self._ordered_by)
        self._stored_ranges = self._ranges()
        return count


def range_partition_value(keys: Sequence[StructField]) -> Column:
    """Return the value to range-partition by: a single integer key, or else a hash of the keys."""
    if len(keys) == 1 and isinstance(keys[0].dataType, IntegralType):
        return F.coalesce(column(keys[0].name).cast("long"), F.lit(_MIN_LONG))
    return F.xxhash64(F.lit(0), *map(sortable, keys))


def _array_literal(numbers: Iterable[float], data_type: str) -> Column:
    """Build a constant array that is a single literal in the query plan, regardless of length."""
    return F.split(F.lit(",".join(map(str, numbers))), ",").cast(f"array<{data_type}>")


def _observe_file_count(ranged_df: DataFrame, observation: Observation) -> DataFrame:
    """Observe the approximate output file count as ``files``, assuming one per task and range."""
    file_id_col = unique_column_name("file", ranged_df.columns)
    tagged_df = ranged_df.withColumn(
        file_id_col, F.xxhash64(F.spark_partition_id(), KEY_RANGE)
    )
    return tagged_df.observe(
        observation, F.approx_count_distinct(file_id_col).alias("files")
    ).drop(file_id_col)


def get_or_journal_changes(
    journal: Table,
    increment_id: str,
    compute_changes: Callable[[], DataFrame],
    **metrics: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Journal an increment's changes before they are applied, and return them with ``metrics``.

    Changes are computed from the same tables they modify, so they can't be recomputed after a
    partial failure. A retry with the same id reads them from the journal instead. The journal
    holds only the most recent increment.
    """
    if journal.exists() and journal.get_property(_INCREMENT_PROPERTY) == increment_id:
        return journal.read(), compute_aggregates(journal.read(), **metrics)
    invalidate_journal(journal)
    observation = Observation()
    aggregates = (metric.alias(name) for name, metric in metrics.items())
    journal.overwrite_scratch(compute_changes().observe(observation, *aggregates))
    journal.set_property(_INCREMENT_PROPERTY, increment_id)
    return journal.read(), observation.get


def invalidate_journal(journal: Table) -> None:
    """Prevent a journal from being replayed. Call this before modifying its tables another way."""
    if journal.exists():
        journal.set_property(_INCREMENT_PROPERTY, "")
