"""Tests that key screening has no false negatives and few false positives."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.frames import frame
from tierline.operators.screening import screen


def flagged_ids(df, keys_df) -> set:
    screened_df = screen(df, [F.col("id")], keys_df, keys_df.count(), "flag")
    assert screened_df.count() == df.count()
    return {row.id for row in screened_df.filter("flag").collect()}


def test_false_positive_rate_is_low(spark):
    flagged = flagged_ids(spark.range(10_000), spark.range(0, 10_000, 10))
    assert set(range(0, 10_000, 10)) <= flagged and len(flagged) < 1_300


def test_no_false_negatives_for_null_keys_or_mismatched_types(spark, either_size):
    df = frame(spark, "id long", [(1,), (2,), (None,)])
    assert {1, None} <= flagged_ids(df, frame(spark, "id int", [(1,), (1,), (None,)]))
    assert 2 in flagged_ids(df, frame(spark, "id string", [("2",)]))
