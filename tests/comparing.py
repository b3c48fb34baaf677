"""Helpers for comparing job output with DuckDB results computed from the same tables."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from examsieve.schemas import TABLE_SCHEMAS

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INTEGER": pa.int32(),
    "DOUBLE": pa.float64(),
    "VARCHAR": pa.string(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP": pa.timestamp("us"),
    "DATE": pa.date32(),
}


def connect(data_dir: str | Path):
    """Open a DuckDB connection with a view for each input table present in ``data_dir``."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
    return connection


def collect_sorted_rows(df: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    table = df.toArrow() if isinstance(df, DataFrame) else df
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows) -> list[tuple]:
    """Sort rows by their non-float values, then by their rounded floats, with nulls first."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [(v is not None, 0 if isinstance(v, float) else v) for v in row]
        return exact_key, [float(f"{v:.7g}") for v in row if isinstance(v, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates, within float tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        is_match = actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(_is_close, actual_row, expected_row))
        )
        assert (
            is_match
        ), f"{actual_row} != {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame | pa.Table, connection, sql: str) -> None:
    """Assert that ``result`` has the same columns, types and rows as the SQL query."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    expected = connection.sql(sql)
    assert table.column_names == list(expected.columns)
    assert table.schema.types == [_ARROW_TYPES[str(dtype)] for dtype in expected.types]
    assert_same_rows(collect_sorted_rows(table), expected.fetchall())


def records(connection, sql: str) -> list[dict]:
    """Run a query and return its rows as dicts keyed by column name."""
    result = connection.sql(sql)
    column_names = list(result.columns)
    return [dict(zip(column_names, row)) for row in result.fetchall()]


def run_concurrently(cases: Mapping[str, Callable[[], object]]) -> dict[str, Future]:
    """Run slow cases in a thread pool. Exceptions surface when a test reads the future's result."""
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(case) for name, case in cases.items()}


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
