"""Skew-aware window aggregates over the preceding or following rows of a key.

A plain window sends all rows of a key to one task. ``SkewAwareWindow`` instead range-partitions hot
keys, runs the window in each partition, and carries one row of partial aggregates per partition
over to the following partitions. Without hot keys it is a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tierline.functions.names import quote_identifiers, unique_column_name
from tierline.operators.skew import HotKeys
from tierline.staging import materialize


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate over a range of rows. It must be associative so partial results can be merged.

    value: the partial aggregate of a single row.
    before: given a column of partial aggregates and a window, aggregates all preceding rows.
    merge: combines the aggregates of two adjacent ranges; the farther comes first and may be null.
    """

    value: Column
    before: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]
    looks_ahead: bool = False

    def window(
        self, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> WindowSpec:
        columns = quote_identifiers(order_by)
        sort_cols = map(F.desc, columns) if self.looks_ahead else columns
        return Window.partitionBy(*quote_identifiers(partition_by)).orderBy(*sort_cols)


def over_following_rows(aggregate: WindowAggregate) -> WindowAggregate:
    """The same summary, taken over the later rows instead of the earlier ones."""
    return replace(aggregate, looks_ahead=True)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def total(value: Column) -> WindowAggregate:
    """Return a running sum, which is 0 if there are no values."""
    zero = F.lit(0)
    return WindowAggregate(
        F.coalesce(value, zero),
        before=lambda values, window: F.coalesce(
            F.sum(values).over(_preceding_frame(window)), zero
        ),
        merge=lambda far, near: F.coalesce(far, zero) + near,
    )


def running_max(value: Column) -> WindowAggregate:
    """Return a running maximum that ignores nulls."""
    return WindowAggregate(
        value,
        before=lambda values, window: F.max(values).over(_preceding_frame(window)),
        merge=F.greatest,
    )


def nearest(value: Column) -> WindowAggregate:
    """Return an aggregate that selects the nearest non-null value."""
    return WindowAggregate(
        value,
        before=lambda values, window: F.last(values, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        merge=lambda far, near: F.coalesce(near, far),
    )


def nearest_values(value: Column, count: int) -> WindowAggregate:
    """Return an aggregate that collects the nearest ``count`` values in an array, nearest first."""

    def collect_preceding(arrays: Column, window: WindowSpec) -> Column:
        return F.flatten(
            F.reverse(F.collect_list(arrays).over(window.rowsBetween(-count, -1)))
        )

    def merge(far: Column, near: Column) -> Column:
        return F.slice(F.coalesce(F.concat(near, far), near), 1, count)

    return WindowAggregate(F.array(value), collect_preceding, merge)


class SkewAwareWindow:
    """A window partitioned by ``keys`` (nulls compare equal) and sorted by ``order_by``.

    Hot keys are detected in ``skewed_like``. It needs only the key columns, so it can be a cheaper
    DataFrame with the same key distribution as the actual input.
    """

    def __init__(
        self, skewed_like: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ):
        self._keys = list(keys)
        self._order = list(order_by)
        self._hot = HotKeys.find(skewed_like, quote_identifiers(keys))

    def colocate(self, rows: DataFrame) -> DataFrame:
        """Repartition by key if no key is hot, so that a finer grouping can reuse the shuffle."""
        return rows if self._hot else rows.repartition(*quote_identifiers(self._keys))

    def scan(self, rows: DataFrame, **aggregates: WindowAggregate) -> DataFrame:
        """Add one column per aggregate, computed over the key's preceding (or following) rows."""
        window_exprs = {
            name: agg.before(agg.value, agg.window(self._keys, self._order))
            for name, agg in aggregates.items()
        }
        non_skewed = rows.filter(~self._hot.is_hot).withColumns(window_exprs)
        if not self._hot:
            return non_skewed
        return non_skewed.unionByName(
            self._scan_in_pieces(rows.filter(self._hot.is_hot), aggregates)
        )

    def _scan_in_pieces(
        self, rows: DataFrame, aggregates: Mapping[str, WindowAggregate]
    ) -> DataFrame:
        # Range boundaries are sampled, so materialize to give both uses the same partitions.
        partials = materialize(self._scan_each_piece(rows, aggregates))
        merged = (
            agg.merge(F.col(f"inherited.{name}"), F.col(f"own.{name}")).alias(name)
            for name, agg in aggregates.items()
        )
        # Aggregates can hold long strings, so let Spark pick the join strategy by measured size.
        carry_over = _carry_over_aggregates(partials, aggregates)
        return partials.join(carry_over, ["key", "piece"], "left").select(
            "row.*", *merged
        )

    def _scan_each_piece(
        self, rows: DataFrame, aggregates: Mapping[str, WindowAggregate]
    ) -> DataFrame:
        """Return each ``row`` with its ``key``, partition (``piece``) and local aggregates (``own``).

        An aggregate's last row in a partition (``ends``) also has the partition total (``whole``).
        """
        partition_col = unique_column_name("piece", rows.columns)
        sort_cols = quote_identifiers([*self._keys, *self._order])
        partitioned = rows.repartitionByRange(self._hot.piece_count, *sort_cols)
        local_aggs = []
        partition_aggs = []
        last_row_flags = []
        for name, agg in aggregates.items():
            window = agg.window([*self._keys, partition_col], self._order)
            preceding = agg.before(agg.value, window)
            is_last = F.isnull(F.lead(partition_col).over(window))
            local_aggs.append(preceding.alias(name))
            partition_aggs.append(
                F.when(is_last, agg.merge(preceding, agg.value)).alias(name)
            )
            last_row_flags.append(is_last)
        return partitioned.withColumn(partition_col, F.spark_partition_id()).select(
            F.struct(*quote_identifiers(rows.columns)).alias("row"),
            F.struct(*quote_identifiers(self._keys)).alias("key"),
            F.col(partition_col).alias("piece"),
            F.struct(*local_aggs).alias("own"),
            F.struct(*partition_aggs).alias("whole"),
            reduce(or_, last_row_flags).alias("ends"),
        )


def _carry_over_aggregates(
    partials: DataFrame, aggregates: Mapping[str, WindowAggregate]
) -> DataFrame:
    """Aggregate the preceding (or following) partitions for each partition of a split key."""
    partition_aggs = (
        F.first(f"whole.{name}", ignorenulls=True).alias(name) for name in aggregates
    )
    carry_over_aggs = (
        agg.before(F.col(name), agg.window(["key"], ["piece"])).alias(name)
        for name, agg in aggregates.items()
    )
    return (
        partials.filter("ends")
        .groupBy("key", "piece")
        .agg(*partition_aggs)
        .withColumn("is_cut", F.count("*").over(Window.partitionBy("key")) > 1)
        .filter("is_cut")
        .select("key", "piece", F.struct(*carry_over_aggs).alias("inherited"))
    )
