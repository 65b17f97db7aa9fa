"""Tests for validating and parsing JSON responses and JSON lines."""

from __future__ import annotations

import io

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.comparison import assert_same_rows
from tests.frames import RESPONSE_SCHEMA, day, frame, get_query_plan, responses
from tierline.schemas import COMMENT_SCHEMA, POST_SCHEMA
from tierline.sources.landing import parse_lines
from tierline.sources.responses import ParsedResponses, validate_responses

# The malformed payloads, lines and addresses in this module are synthetic test data.
FAILURE_CASES = [
    (None, '[{"id": 1}]', "no_connection"),
    (400, '[{"id": 1}]', "http_error"),
    (200, None, "not_json"),
    (200, " ", "not_json"),
    (200, '[{"id": 1}', "not_json"),
    (200, '[{"id": 1}] tail', "not_json"),
    (200, '[{"id": 1}],[{"id": 2}]', "not_json"),
    (200, '[{"id": 1}]],"end":[]}}', "not_json"),
    (200, '[{"id": 1, "x": NaN}]', "not_json"),
    (200, '[{"id": 01}]', "not_json"),
    (200, '[{"id": "1"}, {"id"', "not_json"),
    (200, " null ", "empty"),
    (200, "[\n]", "empty"),
    (200, "{ }", "empty"),
    (200, '{"id": 1}', "not_records"),
    (200, '""', "not_records"),
    (200, "false", "not_records"),
    (200, '[{"id": "1"}, null]', "not_records"),
    (200, '[{"id": 1}, []]', "not_records"),
    (200, '[{"id": 1}, ""]', "not_records"),
    (200, '[{"id": 1}, {"id": "2"}]', "bad_id"),
    (200, '[{"postId": 1.0}]', "bad_id"),
    (200, '[{"postId": 1e2}]', "bad_id"),
    (200, '[{"id": {"id": 1}}]', "bad_id"),
    (200, '[{"userId": 9223372036854775808}]', "bad_id"),
    (399, '[{"id": -9223372036854775808, "ID": "x"}]', None),
    (200, "[{}]", None),
]


@pytest.fixture
def fetched(spark):
    rows = [
        (n, "posts", "page", code, day(1), text)
        for n, (code, text, _) in enumerate(FAILURE_CASES)
    ]
    return frame(spark, RESPONSE_SCHEMA, rows)


def test_validation_reports_first_failure_cause_per_response(fetched):
    expected = [
        (n, cause, None if cause else 1)
        for n, (_, _, cause) in enumerate(FAILURE_CASES)
    ]
    assert_same_rows(
        validate_responses(fetched).select("response_id", "cause", "record_count"),
        expected,
    )


def test_loads_only_valid_responses(fetched):
    loaded_df = (
        ParsedResponses(fetched, POST_SCHEMA, ["postId"])
        .records(lineage=True)
        .select("response_id")
    )
    assert_same_rows(
        loaded_df, [(n,) for n, (_, _, cause) in enumerate(FAILURE_CASES) if not cause]
    )


def test_payload_is_reparsed_only_to_preserve_number_formatting(fetched):
    parse_calls = get_query_plan(ParsedResponses(fetched, POST_SCHEMA).records()).split(
        "from_json("
    )[1:]
    assert ["CASE WHEN exists(" in call.splitlines()[0] for call in parse_calls] == [
        False,
        True,
    ]
    only_ids = ParsedResponses(fetched, StructType([POST_SCHEMA["id"]]))
    assert get_query_plan(only_ids.records()).count("from_json(") == 1


def test_strings_are_unescaped_and_other_values_are_serialized_as_json(spark):
    payload = r'[{"title": "a\u00e9\n", "body": [1, {"b": null}], "Title": "no", "userid": 5}]'
    records_df = ParsedResponses(
        responses(spark, ("posts", payload, 1.99)), POST_SCHEMA
    ).records()
    assert_same_rows(
        records_df, [(None, None, "aé\n", '[1,{"b":null}]', day(1.99), day(1).date())]
    )


def test_skips_blank_lines_and_preserves_corrupt_records(spark):
    corrupt_lines = [
        '{"id": 1} x',
        '{"id": "1", "name": "n"}',
        '[{"id": 1}]',
        "null",
        "\u00a0",
    ]
    lines = [(line,) for line in ["", " \t", "{}", ' {"id": 2} ', *corrupt_lines]]
    parsed_df = parse_lines(
        frame(spark, "raw_line string", lines), COMMENT_SCHEMA, F.lit(day(1))
    )
    expected = [
        (None, None, None),
        (2, None, None),
        *((None, None, line) for line in corrupt_lines),
    ]
    assert_same_rows(parsed_df.select("id", "name", "corrupt_record"), expected)
