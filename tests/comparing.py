"""Helpers for comparing DataFrames with expected rows and DuckDB results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tallymart.cross_check import statement
from tallymart.schemas import SCHEMAS


def connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the folder."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(tables_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).to_view(name)
    return connection


def fetch_sql_rows(tables_dir: str, name: str) -> list[tuple]:
    """Run one of the library's SQL statements in DuckDB and return the sorted rows."""
    with connect(tables_dir) as connection:
        return sorted(connection.execute(statement(name)).fetchall())


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples, preserving row order."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _sort_key(row: Sequence) -> tuple:
    non_float_keys = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected


def assert_same_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, with a rounding tolerance for doubles only."""
    actual = sorted(collect_rows(df), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(_values_match, actual_row, expected_row))
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, tables_dir: str, sql: str) -> None:
    """Assert that `df` has the same columns and rows as the DuckDB result for `sql`."""
    with connect(tables_dir) as connection:
        result = connection.execute(sql)
        expected_columns = [column[0] for column in result.description]
        assert (
            df.columns == expected_columns
        ), f"got columns {df.columns}, expected {expected_columns}"
        assert_same_rows(df, result.fetchall())
