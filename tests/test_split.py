"""Tests for deduplication and for routing rows to the clean, quarantine and duplicates outputs."""

from __future__ import annotations

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute_force
from tests.comparison import assert_same_rows
from tests.frames import day, frame, posts
from tierline.operators.dedup import latest_per_key, latest_with_aggregates
from tierline.operators.split import (
    CLEAN,
    QUARANTINE,
    SplitRules,
    UnknownColumnError,
    clean_rows,
    split,
)

_TEXT = st.sampled_from([None, "", "a", "B", "é", "\U0001f331", "ﬁ"])
_NUMBER = st.sampled_from([None, 1, 2, 2**40])
POST_ROWS = st.lists(
    st.tuples(_NUMBER, _NUMBER, _TEXT, _TEXT, st.integers(1, 2)), max_size=40
)


def verdicts(df, **rules):
    return split(df, SplitRules(**rules)).rows.select(
        "title", "destination", "error_reason"
    )


@given(POST_ROWS, st.integers(1, 5))
@settings(
    max_examples=6,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
def test_each_row_has_one_destination_for_any_partitioning(
    spark, either_size, rows, partitions
):
    bronze_df = posts(spark, *rows)
    input_rows = bronze_df.toArrow().to_pylist()
    latest_rows = brute_force.latest_rows(input_rows)

    def expected_destination(row: dict) -> str:
        if not any(row is latest_row for latest_row in latest_rows):
            return "duplicates"
        return "quarantine" if None in row.values() else "clean"

    labelled_df = split(bronze_df.repartition(partitions)).rows.drop("error_reason")
    assert_same_rows(
        labelled_df, [(*row.values(), expected_destination(row)) for row in input_rows]
    )


def test_invalid_duplicate_supersedes_valid_row_unless_validate_first(spark):
    bronze_df = posts(spark, (1, 7, "good", "", 1), (1, None, "bad", None, 2))
    quarantined = ("bad", "quarantine", "userid is NULL")
    assert_same_rows(verdicts(bronze_df), [("good", "duplicates", None), quarantined])
    assert_same_rows(
        verdicts(bronze_df, validate_first=True), [("good", "clean", None), quarantined]
    )


def test_null_keys_are_deduplicated_unless_quarantine_null_keys_is_set(spark):
    bronze_df = posts(spark, (None, 7, "old", "", 1), (None, 7, "new", "", 2))
    latest_row = ("new", "quarantine", "id is NULL")
    assert_same_rows(verdicts(bronze_df), [("old", "duplicates", None), latest_row])
    assert_same_rows(
        verdicts(bronze_df, required=[], quarantine_null_keys=True),
        [("old", "quarantine", "id is NULL"), latest_row],
    )


def test_only_required_columns_trigger_quarantine_with_custom_reason(spark):
    bronze_df = posts(spark, (1, None, "a", None, 1), (2, 7, "b", None, 1))
    assert_same_rows(
        verdicts(bronze_df, required={"userid": "No author"}),
        [("a", "quarantine", "No author"), ("b", "clean", None)],
    )


def test_empty_values_nan_and_structs_of_nulls_are_valid(spark):
    schema = "id int, t string, x double, s struct<a: int>, l array<int>, ingestion_time timestamp"
    bronze_df = frame(spark, schema, [(1, "", math.nan, {"a": None}, [], day(1))])
    assert split(bronze_df).part(CLEAN).count() == clean_rows(bronze_df).count() == 1


def test_table_with_only_ingestion_metadata_is_valid(spark):
    bronze_df = frame(
        spark, "ingestion_time timestamp", [(day(1),), (day(1),), (day(2),)]
    )
    assert split(bronze_df, SplitRules(["ingestion_time"])).part(CLEAN).count() == 2


def test_handles_special_characters_and_column_name_collisions(spark, either_size):
    names = ["a.b", "rn", "piece", "is_judged", "Destination", "error_reason", "x`y"]
    columns = (F.lit(index).alias(name) for index, name in enumerate(names))
    bronze_df = spark.range(5).select(*columns, F.lit(day(1)).alias("ingestion_time"))
    result = split(bronze_df, SplitRules(["a.b"]))
    assert_same_rows(result.part(CLEAN), [(*range(7), day(1))])
    assert result.part(QUARANTINE).columns == [*bronze_df.columns, "error_reason_"]


def test_tie_breaking_includes_map_columns(spark):
    schema = "id int, tags map<string, int>, ingestion_time timestamp"
    bronze_df = frame(spark, schema, [(1, {"a": value}, day(1)) for value in (1, 3, 2)])
    for latest_df in (
        latest_per_key(bronze_df),
        latest_with_aggregates(bronze_df, ["id"]),
    ):
        assert [row.tags for row in latest_df.collect()] == [{"a": 3}]


def test_null_ingestion_time_sorts_as_oldest(spark):
    schema = "id int, value int, ingestion_time timestamp"
    assert (
        latest_per_key(frame(spark, schema, [(1, 9, None), (1, 0, day(1))]))
        .first()
        .value
        == 0
    )


def test_tie_break_columns_take_precedence(spark):
    bronze_df = posts(spark, (1, 2, "a", "a", 1), (1, 1, "z", "z", 1))
    assert latest_per_key(bronze_df).first().userid == 1
    assert latest_per_key(bronze_df, tie_break=["userid"]).first().userid == 2


@pytest.mark.parametrize(
    "rules", [SplitRules(["ID"]), SplitRules(required=["summary"])]
)
def test_rejects_unknown_columns(spark, rules):
    with pytest.raises(UnknownColumnError):
        split(posts(spark), rules)
