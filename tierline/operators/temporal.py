"""As-of and interval joins that avoid a per-key Cartesian product."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.names import column, quote_identifiers, unique_column_name
from tierline.operators.timeline import WindowAggregate, SkewAwareWindow, running_max

_MICROS_FROM_YEAR_ONE_TO_1970 = 62_135_596_800_000_000


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    strictly_before: bool = False,
    **aggregates: WindowAggregate,
) -> DataFrame:
    """For each probe row, aggregate the events with the same key up to the probe's time.

    Both sides must have the key and time columns, and no other column in common. The aggregates
    must ignore nulls, and their inputs must be null where the event-only columns are. Null keys
    match each other.

    The two sides are unioned and processed in one window, so the cost is that of sorting them.
    """
    columns = [*probes.columns, *events.columns]
    side_col = unique_column_name("turn", columns)
    hash_col = unique_column_name("scatter", columns)
    probe_side = 0 if strictly_before else 1
    combined = (
        probes.withColumn(side_col, F.lit(probe_side))
        .unionByName(
            events.withColumn(side_col, F.lit(1 - probe_side)), allowMissingColumns=True
        )
        .withColumn(hash_col, F.xxhash64("*"))
    )
    # Also ordering by a hash lets range partitioning split rows that have the same timestamp.
    aggregated = SkewAwareWindow(combined, keys, [time_col, side_col, hash_col]).scan(
        combined, **aggregates
    )
    return aggregated.filter(F.col(side_col) == probe_side).select(
        *quote_identifiers(probes.columns), *aggregates
    )


def covering_interval_join(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    *,
    at: str,
    start: str,
    end: str,
    value: str,
) -> DataFrame:
    """Return each distinct point with the maximum ``value`` of same-key intervals containing it.

    Intervals include both endpoints and may have any length. Recursively bisecting the time axis
    separates an interval's endpoints at exactly one level. There the interval is a suffix of one
    block and a prefix of the next, so a single comparison tells whether it contains a point in
    either block. This reduces the search to an as-of join per block, with two rows per interval
    and one row per point and level in use. There are fewer than 64 levels.
    """
    level_col, time_col, block_col, offset_col, match_col = (
        unique_column_name(name, [*points.columns, *intervals.columns])
        for name in ("level", "instant", "block", "depth", "found")
    )
    # The offset increases towards the boundary between the two blocks, from either side.
    in_earlier_block = F.getbit(time_col, level_col) == 0
    position_cols = [
        level_col,
        F.call_function("shiftright", time_col, level_col).alias(block_col),
        F.when(in_earlier_block, F.col(time_col))
        .otherwise(-F.col(time_col))
        .alias(offset_col),
    ]

    start_micros = _to_nonnegative_micros(start)
    end_micros = _to_nonnegative_micros(end)
    highest_differing_bit = F.length(F.bin(start_micros.bitwiseXOR(end_micros))) - 1
    with_level = intervals.filter(start_micros <= end_micros).withColumn(
        level_col, highest_differing_bit
    )
    endpoints = with_level.withColumn(
        time_col, F.explode(F.array(start_micros, end_micros))
    )

    ((levels_in_use,),) = with_level.agg(
        F.sort_array(F.collect_set(level_col))
    ).collect()
    exploded_levels = F.explode(F.lit(levels_in_use or [0]))
    probes = points.withColumns(
        {time_col: _to_nonnegative_micros(at), level_col: exploded_levels}
    )

    matches = as_of_join(
        probes.select(*quote_identifiers(points.columns), *position_cols),
        endpoints.select(*quote_identifiers([*keys, value]), *position_cols),
        [*keys, level_col, block_col],
        offset_col,
        **{match_col: running_max(column(value))},
    )
    return matches.groupBy(*quote_identifiers(points.columns)).agg(
        F.max(match_col).alias(value)
    )


def _to_nonnegative_micros(timestamp_col: str) -> Column:
    """Convert a timestamp to microseconds since year 1, so that it is never negative."""
    return F.unix_micros(column(timestamp_col)) + _MICROS_FROM_YEAR_ONE_TO_1970
