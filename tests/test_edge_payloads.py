"""Tests for the built-in jobs on valid edge-case JSON, using Spark's default session settings.

All payloads here are synthetic test data.
"""

from __future__ import annotations

import pytest

from tests.comparison import assert_same_rows
from tests.frames import day
from tests.odd_tables import write_tables
from tierline.queries import bronze, streams
from tierline.session import DEFAULT_SETTINGS

NUMBERS = ["0.0001", "12345678901234567890.123", "1e400", "1.10", "-0"]
DUPLICATE_KEYS_PAYLOAD = (
    '[{"userId":9,"userId":1,"address":{"city":"a","city":"b"}},{"userId":2}]'
)


@pytest.fixture
def plain(spark):
    session = spark.newSession()
    for name in DEFAULT_SETTINGS:
        if session.conf.isModifiable(name):
            session.conf.unset(name)
    return session


def write_json_inputs(tmp_path, *fetches: tuple, lines: list[str] = ()) -> str:
    response_rows = [
        (n, name, "page", 200, day(fetch_day), payload)
        for n, (name, payload, fetch_day) in enumerate(fetches)
    ]
    landing_rows = [
        ("export", line_no, day(1), line) for line_no, line in enumerate(lines)
    ]
    return write_tables(
        tmp_path, {"api_responses": response_rows, "landing_lines": landing_rows}
    )


@pytest.mark.parametrize(
    "query, copies",
    [
        (bronze.ingest_posts, 1),
        (bronze.ingest_comments, 1),
        (bronze.ingest_landing_files, 1),
        (streams.bronze_ingest, 2),
    ],
)
def test_number_in_string_field_is_stored_verbatim(plain, tmp_path, query, copies):
    records = [
        f'{{"id": {key}, "body": {number}}}' for key, number in enumerate(NUMBERS)
    ]
    payload = f"[{', '.join(records)}]"
    folder = write_json_inputs(
        tmp_path, ("posts", payload, 1), ("comments", payload, 1), lines=records
    )
    assert_same_rows(
        query(plain, folder).select("id", "body"), [*enumerate(NUMBERS)] * copies
    )


@pytest.mark.parametrize(
    "query, columns, expected",
    [
        (bronze.ingest_nested, ["userid", "city"], [(1, "b"), (2, None)]),
        (
            bronze.ingest_inferred,
            ["column_name", "filled_rows"],
            [("userId", 2), ("address", 1)],
        ),
        (
            bronze.payload_schema_drift,
            ["field_name", "records"],
            [("userId", 2), ("address", 1)],
        ),
        (bronze.fetch_audit, ["status", "record_count"], [("SUCCESS", 2)]),
    ],
)
def test_duplicate_json_keys_use_last_value(plain, tmp_path, query, columns, expected):
    folder = write_json_inputs(tmp_path, ("profiles", DUPLICATE_KEYS_PAYLOAD, 1))
    assert_same_rows(query(plain, folder).select(columns), expected)


def test_initially_null_field_infers_type_from_first_non_null_value(plain, tmp_path):
    first_payload = '[{"id": 1, "likes": null}]'
    second_payload = '[{"id": 2, "likes": 3}]'
    folder = write_json_inputs(
        tmp_path, ("posts", first_payload, 1), ("posts", second_payload, 40)
    )
    result = bronze.widen_history(plain, folder)
    assert result.dtypes[-2:] == [("category", "string"), ("likes", "bigint")]
    assert_same_rows(
        result.select("id", "category", "likes"), [(1, None, None), (2, None, 3)]
    )
