"""Fuzz tests comparing Spark's JSON parsing with Python's on randomly mutated input.

All payloads are synthetic, and many are intentionally malformed.
"""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.frames import day, frame, responses
from tierline.reports.fetches import schema_drift
from tierline.schemas import ID_FIELDS, POST_SCHEMA
from tierline.sources.landing import parse_lines
from tierline.sources.responses import validate_responses

RECORD = r'{"id": 10, "userId":-2, "title": "aé\n", "more": [1.5e3, {"k": null}, true]}'
MUTATION_TOKENS = [
    *"{}[]\",:\\ \t\x00\x0c\u00a0\ufeff01-+.eE'/#",
    "",
    "",
    "null",
    "NaN",
    "9" * 19,
    "/**/",
]

VALUES = {
    "null": ["null"],
    "boolean": ["true", "false"],
    "integer": [
        "0",
        "-0",
        "7",
        str(2**63 - 1),
        str(-(2**63)),
        str(2**63),
        "1" + "0" * 40,
    ],
    "decimal": [
        "1.0",
        "-0.0",
        "1e2",
        "1E-2",
        "0." + "3" * 50,
        "123456789012345678901.5",
    ],
    "string": [
        '""',
        '"7"',
        '"NaN"',
        '"2025-03-01"',
        '"null"',
        '"12345678901234567890"',
    ],
    "array": ["[]", "[null]", '[1, "a"]', "[[1], [2.5]]", '[{"a": 1}, {}]', "[{}, 1]"],
    "object": [
        "{}",
        '{"a": null}',
        '{"a": {"b": []}}',
        '{"a": 1, "A": 2}',
        '{"x`y.z": ""}',
    ],
}
INVALID_JSON = object()


def generate_mutations(text: str, count: int) -> list[str]:
    rng, mutations = random.Random(8), set()
    while len(mutations) < count:
        mutated = text
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(mutated) + 1)
            num_deleted = rng.choice([0, 1, 1, 99])
            mutated = (
                mutated[:offset]
                + rng.choice(MUTATION_TOKENS)
                + mutated[offset + num_deleted :]
            )
        mutations.add(mutated)
    return sorted(mutations)


def parse_strict_json(text: str):
    try:
        return json.loads(text, parse_constant=int)
    except ValueError:
        return INVALID_JSON


def ids_fit(record: dict) -> bool:
    ids = (record.get(name) for name in ID_FIELDS)
    return all(
        key is None or type(key) is int and -(2**63) <= key < 2**63 for key in ids
    )


def expected_failure_cause(payload: str) -> str | None:
    value = parse_strict_json(payload)
    if value is INVALID_JSON:
        return "not_json"
    if value in (None, [], {}):
        return "empty"
    if not isinstance(value, list) or not all(isinstance(item, dict) for item in value):
        return "not_records"
    return None if all(map(ids_fit, value)) else "bad_id"


def test_failure_causes_for_mutated_payloads_match_strict_parser(spark):
    payloads = generate_mutations(f"[{RECORD}, {{}}]", 8_000)
    validated_df = validate_responses(
        responses(spark, *((text, text, 1) for text in payloads))
    )
    expected = [(text, expected_failure_cause(text)) for text in payloads]
    assert len({cause for _, cause in expected}) == 5
    assert_same_rows(validated_df.select("table_name", "cause"), expected)


def test_corrupt_line_detection_matches_strict_parser(spark):
    def build_expected_row(line: str) -> tuple:
        record = parse_strict_json(line)
        if isinstance(record, dict) and ids_fit(record):
            return record.get("id"), record.get("userId"), None
        return None, None, line

    lines = generate_mutations(RECORD, 8_000)
    parsed_df = parse_lines(
        frame(spark, "raw_line string", zip(lines)), POST_SCHEMA, F.lit(day(1))
    )
    expected = [build_expected_row(line) for line in lines if line.strip(" \t")]
    assert_same_rows(parsed_df.select("id", "userid", "corrupt_record"), expected)
