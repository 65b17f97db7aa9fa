"""Small edge-case input tables with nulls, ties, duplicates, hot keys and malformed JSON.

All names, addresses, error messages and corrupted payloads here are synthetic test data.
"""

from __future__ import annotations

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

MICROSECOND = timedelta(microseconds=1)
MIDNIGHTS = [
    datetime(2025, month, day, tzinfo=UTC)
    for month, day in [(3, 15), (3, 21), (4, 1), (4, 8), (4, 11), (4, 16)]
]
INSTANTS = [
    midnight + offset
    for midnight in MIDNIGHTS
    for offset in (
        -MICROSECOND,
        timedelta(),
        timedelta(hours=6),
        timedelta(hours=7, seconds=0.5),
    )
]

# The last two sort differently by code point than by UTF-16 code unit.
TEXTS = ["", " \t", "null", "a", "A", "é", "e\u0301", 'two\n"lines"', "ﬁ", "\U0001f331"]
EMAILS = [
    *(f"user{number}@example.test" for number in range(25)),
    *(" User1@Example.test ", "É@example.test", "é@example.test", "", "  "),
]
USER_IDS = [*range(1, 12), 2**40]
POST_IDS = [*range(1, 40), -3, 2**63 - 1]
COMMENT_IDS = [*range(1, 120), 0, 70_000, -(2**63)]

MALFORMED_PAYLOADS = [
    None,
    "",
    " \n",
    "null",
    "[]",
    " [ ] ",
    "{}",
    "7",
    '"text"',
    "<html>Bad gateway</html>",
    '{"id": 1}',
    '[{"id": 1}, {"id"',
    '[{"id": 1}] trailing',
    '[{"id": 1}][{"id": 2}]',
    "[{'id': 1}]",
    '[{"id": 1}, null]',
    '[{"id": 1}, 2]',
    '[[{"id": 1}]]',
    '[{"id": "1"}]',
    '[{"id": 1.5}]',
    '[{"id": 1, "userId": true}]',
    '[{"id": 1, "postId": ""}]',
]
MALFORMED_LINES = [
    "",
    " \t",
    "{}",
    "null",
    "[]",
    '[{"id": 1}]',
    '{"id": 1',
    '{"id": 1} x',
    '{"id": "1"}',
    '{"id": 9223372036854775808}',
    '{"id": 2}\n{"id": 3}\r\nrest',
    '  {"ID": 4, "body": {"nested": [1, true]}}  ',
]
ERROR_TEMPLATES = [
    "",
    "No data fetched from API",
    "Write to {table} clashed with commit {number}",
    "Table {table}_old lacks x{number}é{table}\r\n\tat loader.read(line {number})",
    "\nstarts with a line break",
]

TIMESTAMP = pa.timestamp("us", "UTC")
INGESTION_FIELDS = {"ingestion_time": TIMESTAMP, "ingestion_date": pa.date32()}
POSITION = pa.struct({"lat": pa.float64(), "lng": pa.float64()})
LONG, TEXT = pa.int64(), pa.string()

SCHEMAS = {
    "bronze_posts": {
        "id": LONG,
        "userid": LONG,
        "title": TEXT,
        "body": TEXT,
        **INGESTION_FIELDS,
    },
    "bronze_comments": {
        "id": LONG,
        "postid": LONG,
        "name": TEXT,
        "email": TEXT,
        "body": TEXT,
        **INGESTION_FIELDS,
    },
    "bronze_profiles": {
        "userid": LONG,
        "username": TEXT,
        "email": TEXT,
        "address": pa.struct({"city": TEXT, "geo": POSITION}),
        "interests": pa.list_(TEXT),
        "score": pa.float64(),
        "rn": LONG,
        "verified": pa.bool_(),
        **INGESTION_FIELDS,
    },
    "api_responses": {
        "response_id": LONG,
        "table_name": TEXT,
        "url": TEXT,
        "http_status": pa.int32(),
        "fetched_at": TIMESTAMP,
        "payload": TEXT,
    },
    "landing_lines": {
        "file_name": TEXT,
        "line_no": LONG,
        "landed_at": TIMESTAMP,
        "raw_line": TEXT,
    },
    "audit_logs": {
        "audit_id": TEXT,
        "layer": TEXT,
        "table_name": TEXT,
        "status": TEXT,
        "record_count": pa.int32(),
        "start_time": TIMESTAMP,
        "end_time": TIMESTAMP,
        "error_message": TEXT,
    },
    "job_configs": {
        "job_id": LONG,
        "table_name": TEXT,
        "key_column": TEXT,
        "required_columns": pa.list_(TEXT),
        "enabled": pa.bool_(),
    },
}

JOBS = [
    (1, "posts", None, None, True),
    (2, "profiles", "score", ["address", "interests"], True),
    (3, "profiles", "address", [], True),
    (4, "Posts", "id", None, True),
    (5, "posts", "ID", None, True),
    (6, "profiles", "userid", ["address.city"], True),
    (7, "no such/table", None, None, True),
    (8, "comments", None, [None], True),
    (9, "comments", None, None, False),
    (10, "comments", None, None, None),
]


class _RowGenerator(random.Random):
    def sometimes_null(self, value):
        return None if self.random() < 0.06 else value

    def one_of(self, values):
        return self.sometimes_null(self.choice(values))

    def skewed(self, values):
        """Return the first value with probability 1/3, otherwise a random value or None."""
        return values[0] if self.random() < 1 / 3 else self.one_of(values)

    def history(self, count, make_record):
        """Generate timestamped records with exact duplicates and a few date/time mismatches."""
        rows = []
        for _ in range(count):
            timestamp = self.choice(INSTANTS)
            ingestion_date = (
                timestamp if self.random() < 0.95 else self.choice(INSTANTS)
            ).date()
            rows.append((*make_record(), timestamp, ingestion_date))
        return rows + self.choices(rows, k=count // 5) + [rows[0]] * (count // 5)

    def post(self):
        return (
            self.skewed(POST_IDS),
            self.skewed(USER_IDS),
            self.one_of(TEXTS),
            self.one_of(TEXTS),
        )

    def comment(self):
        post_id = self.skewed([*POST_IDS, 900, 901])
        email = self.skewed(EMAILS)
        return (
            self.skewed(COMMENT_IDS),
            post_id,
            self.one_of(TEXTS),
            email,
            self.one_of(TEXTS),
        )

    def profile(self):
        geo = self.sometimes_null(
            {"lat": self.one_of([1.5, -2.0]), "lng": self.one_of([0.25])}
        )
        return (
            self.skewed(USER_IDS),
            self.one_of(TEXTS),
            self.skewed(EMAILS),
            self.one_of(
                [{"city": self.one_of(["a", "b"]), "geo": geo}, {"city": None}]
            ),
            self.one_of([[], ["a"], ["a", "b"], ["b"]]),
            self.one_of([math.nan, 0.0, -0.0, 2.5]),
            self.one_of([1, 2]),
            self.one_of([True, False]),
        )

    def json_object(self, endpoint):
        if endpoint == "posts":
            fields = dict(zip(["id", "userId", "title", "body"], self.post()))
            fields |= self.choice([{}, {"category": "news", "likes": 3, "tags": ["a"]}])
        elif endpoint == "comments":
            fields = dict(
                zip(["id", "postId", "name", "email", "body"], self.comment())
            )
            fields |= self.choice(
                [{}, {}, {}, {"name": 12}, {"body": [True]}, {"Body": "x"}]
            )
        elif endpoint == "profiles":
            geo = self.one_of(
                [{"lat": 1, "lng": 2.5e-3}, {"lat": "1", "lng": True}, [1]]
            )
            fields = {
                "userId": self.skewed(USER_IDS),
                "address": self.one_of(
                    [{"city": self.one_of(["a", 7]), "geo": geo}, "unknown"]
                ),
                "interests": self.one_of([[], ["a", "a"], ["b", None, 3], "none"]),
            }
        else:
            fields = {
                "weight": self.one_of([1, 2.5]),
                "a.b `c`": self.one_of([1, "1"]),
                "destination": self.one_of([{}, {"x": {}}]),
                "ingestion_time": "now",
                "remark": None,
            }
        return {name: value for name, value in fields.items() if self.random() < 0.97}

    def responses(self):
        endpoints = ["posts", "comments", "profiles", "Posts"]
        fetches = [
            (name, payload) for name in endpoints[:3] for payload in MALFORMED_PAYLOADS
        ]
        fetches += [("never loads", "[]"), ("no_fields", "[{}, {}]")]
        for name in endpoints * 25:
            objects = [self.json_object(name) for _ in range(self.randint(1, 6))]
            json_options = {
                "indent": self.choice([None, 1]),
                "ensure_ascii": self.random() < 0.5,
            }
            fetches += [(name, json.dumps(objects, **json_options))] * self.choice(
                [1, 1, 3]
            )
        return [
            (
                response_id,
                name,
                page_url(self.choice([0, len(payload or "") % 40])),
                self.one_of([200] * 8 + [399, 400]),
                self.choice(INSTANTS),
                payload,
            )
            for response_id, (name, payload) in enumerate(fetches)
        ]

    def lines(self):
        lines = [
            json.dumps(self.json_object("comments")) for _ in range(300)
        ] + MALFORMED_LINES * 2
        self.shuffle(lines)
        return [
            (f"export-{index % 3}.jsonl", index + 1, self.choice(INSTANTS), line)
            for index, line in enumerate(lines)
        ]

    def run(self, run_number):
        layer = self.choice(
            ["bronze", "bronze", "bronze", "silver", "silver", "gold", "Gold"]
        )
        table = self.choice(["comments", "comments", "comments", "posts", "", "a b"])
        start_time = self.choice(INSTANTS) - timedelta(
            seconds=self.choice([0, 1, 60, 30 * 3600])
        )
        duration_seconds = self.choice(
            [-5, 0, 0.25, 1, 1, 3, 59, 60] * 6 + [5 * 86_400]
        )
        status = self.choice(["SUCCESS"] * 6 + ["FAILED"] * 3 + ["failed"])
        error_template = "" if status == "SUCCESS" else self.choice(ERROR_TEMPLATES)
        return (
            f"{self.choice(TEXTS)}{run_number}",
            layer,
            table,
            status,
            self.one_of([*range(5, 30), 2**31 - 1]),
            start_time,
            start_time + timedelta(seconds=duration_seconds),
            error_template.format(table=table, number=run_number),
        )


def page_url(page_number: int) -> str:
    path = ["posts", "reactions", "posts/archive"][page_number % 3]
    return f"https://api.example.test/{path}?page={page_number}&back=/posts"


def write_tables(
    folder: Path, tables: dict[str, list[tuple]], num_files: int = 2
) -> str:
    """Write each input table as `num_files` Parquet files. Omitted tables are written empty."""
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(rows, pa.schema(columns))
        rows_per_file = math.ceil(len(rows) / num_files)
        (folder / f"{name}.parquet").mkdir()
        for part in range(num_files):
            path = folder / f"{name}.parquet" / f"part-{part}.parquet"
            pq.write_table(table.slice(part * rows_per_file, rows_per_file), path)
    return str(folder)


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    generator = _RowGenerator(seed)
    return write_tables(
        folder,
        {
            "bronze_posts": generator.history(200, generator.post),
            "bronze_comments": generator.history(500, generator.comment),
            "bronze_profiles": generator.history(80, generator.profile),
            "api_responses": generator.responses(),
            "landing_lines": generator.lines(),
            "audit_logs": [generator.run(run_number) for run_number in range(700)],
            "job_configs": JOBS,
        },
    )
