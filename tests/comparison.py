"""Assertions for comparing Spark results with DuckDB results and with each other."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from larder.sources.tables import TABLE_SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same column names, types and rows as the DuckDB query."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, types))
        assert result.dtypes == expected_dtypes, (result.dtypes, expected_dtypes)
        assert_same_rows(result.collect(), expected.fetchall())
