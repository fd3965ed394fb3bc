"""Helpers for comparing job output with the reference SQL."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from reelreach import plain_sql


def connect_duckdb(
    source: str, *statement_names: str, **results: DataFrame
) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with views for the source tables, named statements and given Spark results."""
    connection = duckdb.connect()
    for table_path in Path(source).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
    for name in statement_names:
        connection.execute(f"CREATE VIEW {name} AS {plain_sql.build_statement(name)}")
    for name, result_df in results.items():
        connection.register(name, result_df.toArrow())
    return connection


def sorted_rows(table: pa.Table | DataFrame) -> list[tuple]:
    """Return the rows as a sorted list of tuples, nulls first."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    rows = zip(*[column.to_pylist() for column in table.columns], strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10)
    return left == right


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that both tables contain the same rows, including duplicates, in any order."""
    actual_rows = sorted_rows(actual)
    expected_rows = sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert actual_row == expected_row or all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result_df: DataFrame, statement_name: str, source: str) -> None:
    """Assert that the result matches the named SQL statement's column names, types and rows."""
    actual = result_df.toArrow()
    expected = (
        connect_duckdb(source)
        .sql(plain_sql.build_statement(statement_name))
        .to_arrow_table()
    )
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"got {schemas[0]}, expected {schemas[1]}"
    assert_same_rows(actual, expected)
