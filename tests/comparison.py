"""Helpers for comparing Spark results against DuckDB queries over the same Parquet tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        return connection.sql(sql).to_arrow_table()


def to_sorted_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, with timestamps in UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=lambda row: list(map(_to_sort_key, row)))


def _to_sort_key(value) -> str:
    if isinstance(value, float):
        return f"{value:.6g}"
    return value.isoformat() if hasattr(value, "isoformat") else ascii(value)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, comparing floats to nine significant digits."""
    actual, expected = (
        (
            to_sorted_tuples(rows)
            if isinstance(rows, pa.Table | DataFrame)
            else sort_rows(rows)
        )
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, expect_empty: bool = False
) -> None:
    """Assert that ``df`` has the same schema and rows as the result of the DuckDB query.

    Empty results match trivially, so they only pass when ``expect_empty`` is set.
    """
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert (len(expected) == 0) == expect_empty, f"The SQL gives {len(expected)} rows"
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
