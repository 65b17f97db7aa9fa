"""Tests comparing window aggregates and temporal joins with brute-force implementations."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.frames import day, frame
from tierline.operators.temporal import as_of_join, covering_interval_join
from tierline.operators.timeline import (
    SkewAwareWindow,
    over_following_rows,
    running_max,
    nearest,
    nearest_values,
    total,
)

KEYS = ["hot"] * 4 + [None] * 3 + ["", "a", "b"]


def test_window_aggregates_cover_preceding_or_following_rows_per_key(
    spark, either_size
):
    rng = random.Random(1)
    rows = [
        (rng.choice(KEYS), position, rng.choice([None] * 6 + [rng.randrange(-50, 50)]))
        for position in range(300)
    ]
    rows.append(("alone", 0, 1))
    df = frame(spark, "key string, piece int, value bigint", rows)
    value = F.col("value")
    result_df = SkewAwareWindow(df, ["key"], ["piece"]).scan(
        df,
        total=total(value),
        greatest=running_max(value),
        previous=nearest(value),
        following=over_following_rows(nearest(value)),
        recent=nearest_values(value, 7),
    )

    def expected_aggregates(key: str | None, position: int) -> tuple:
        preceding = [v for k, p, v in rows if k == key and p < position]
        before = [v for v in preceding if v is not None]
        after = [v for k, p, v in rows if k == key and p > position and v is not None]
        prev_and_next = next(reversed(before), None), next(iter(after), None)
        return (
            sum(before),
            max(before, default=None),
            *prev_and_next,
            preceding[::-1][:7],
        )

    assert_same_rows(
        result_df, [(*row, *expected_aggregates(*row[:2])) for row in rows]
    )


@pytest.mark.parametrize("strictly_before", [False, True])
def test_as_of_join_sums_events_up_to_each_probe_time(
    spark, either_size, strictly_before
):
    rng = random.Random(2)
    probes, events = (
        [
            (rng.choice(KEYS), rng.choice([5, rng.randrange(12)]), index)
            for index in range(120)
        ]
        for _ in range(2)
    )
    joined_df = as_of_join(
        frame(spark, "key string, time int, probe int", probes),
        frame(spark, "key string, time int, amount int", events),
        ["key"],
        "time",
        strictly_before,
        so_far=total(F.col("amount")),
    )
    expected = [
        (
            key,
            time,
            probe,
            sum(a for k, t, a in events if k == key and t <= time - strictly_before),
        )
        for key, time, probe in probes
    ]
    assert_same_rows(joined_df, expected)


def test_interval_join_returns_max_value_of_covering_intervals(spark, either_size):
    rng = random.Random(3)
    offsets = [sign * 7**power for sign in (1, -1) for power in range(20)] + [0, 2, 3]
    timestamps = [day(1) + timedelta(microseconds=offset) for offset in sorted(offsets)]
    points = [(key, ts) for key in ("a", "b", "c") for ts in timestamps]
    intervals = []
    for value in range(60):
        start_idx = rng.randrange(len(timestamps))
        end_idx = min(start_idx + rng.choice([-1, 0, 0, 1, 2, 9]), len(timestamps) - 1)
        intervals.append(
            (rng.choice("ab"), timestamps[start_idx], timestamps[end_idx], value)
        )
    joined_df = covering_interval_join(
        frame(spark, "key string, moment timestamp", points),
        frame(
            spark, "key string, opens timestamp, closes timestamp, value int", intervals
        ),
        ["key"],
        at="moment",
        start="opens",
        end="closes",
        value="value",
    )

    def max_covering_value(key, ts):
        return max(
            (v for k, a, b, v in intervals if k == key and a <= ts <= b), default=None
        )

    assert_same_rows(
        joined_df, [(*point, max_covering_value(*point)) for point in points]
    )
