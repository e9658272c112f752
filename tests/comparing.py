"""Helpers for comparing Spark results with DuckDB results and hand-written expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.sql import get_query_sql, with_shared_views


def parse_utc(text: str) -> datetime:
    """Parse an ISO date or timestamp as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL against a directory of raw tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def run_sql_to_pandas(data_dir: str, sql: str):
    """Run SQL with the shared views available and return a pandas DataFrame."""
    return run_sql(data_dir, with_shared_views(sql)).to_pandas()


def collect_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows in a deterministic order. Unlike ``collect``, this keeps timestamps in UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows are equal, ignoring order and tolerating rounding error in floating-point sums."""
    actual = collect_sorted_rows(actual)
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or (
            len(row) == len(expected_row) and all(map(_values_equal, row, expected_row))
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(spark, query, data_dir: str) -> None:
    """Assert that a query returns the same columns, types and rows as its reference SQL."""
    actual = query(spark, data_dir).toArrow()
    expected = run_sql(data_dir, get_query_sql(query))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, collect_sorted_rows(expected))


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value):
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, round(value, 5))
        return (0, 0) if value is None else (1, value)

    return sorted(rows, key=lambda row: tuple(map(sort_key, row)))
