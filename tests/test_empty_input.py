"""Tests that queries with data-dependent plans handle empty input."""

from __future__ import annotations

import pytest

from tests.comparison import assert_same_rows
from tests.odd_tables import write_tables
from tierline.queries import (
    audience,
    bronze,
    gold,
    monitoring,
    quality,
    silver,
    streams,
)


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize(
    "query",
    [
        audience.discussion_groups,
        audience.hot_posts,
        audience.user_influence,
        bronze.ingest_inferred,
        bronze.ingest_posts,
        bronze.purge_history,
        gold.engagement_segments,
        monitoring.failure_risk,
        monitoring.load_reconciliation,
        silver.configured_jobs,
        streams.silver_split,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []


def test_totals_are_zero_for_empty_input(spark, empty_folder):
    totals = monitoring.health_rollup(spark, empty_folder)
    assert_same_rows(totals, [("all", None, None, 0, 0, None, 0, None)])
    expected = [(name, *[0] * 7) for name in ("posts", "comments")]
    assert_same_rows(quality.key_constraints(spark, empty_folder), expected)
