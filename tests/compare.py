"""Helpers for comparing query results with DuckDB SQL or expected rows computed in Python."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {"VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query on the tables in `data_dir` and return its rows."""
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    for row, other in zip(actual_rows, expected_rows):
        assert len(row) == len(other) and all(
            map(_values_match, row, other)
        ), f"{row} is not {other}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as a DuckDB query."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, types))
        assert (
            actual.dtypes == expected_dtypes
        ), f"{actual.dtypes} is not {expected_dtypes}"
        assert_same_rows(actual, expected.fetchall())


def _values_match(value: object, other: object) -> bool:
    if isinstance(value, float) and other is not None:
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9)
    return value == other


def _sort_key(row: tuple) -> list:
    return [
        (
            value is not None,
            float(f"{value:.9g}") if isinstance(value, float) else value,
        )
        for value in row
    ]
