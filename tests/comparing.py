"""Helpers for comparing Spark results with DuckDB results and expected rows."""

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from yieldloom.sources.schemas import INPUT_TABLES

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "DECIMAL(38,0)": "decimal(38,0)",
}


def load_tables(input_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Load the input tables from ``input_dir`` into an in-memory DuckDB database."""
    conn = duckdb.connect()
    for table in INPUT_TABLES:
        conn.execute(
            f"CREATE TABLE {table.name} AS FROM '{input_dir}/{table.name}.parquet'"
        )
    return conn


def _row_sort_key(row: Sequence) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows = sorted(map(tuple, rows), key=_row_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:8]}"
    for left, right in zip(actual_rows, expected_rows, strict=True):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"


def assert_matches_sql(
    actual_df: DataFrame, conn: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    expected = conn.sql(sql)
    expected_types = [_SPARK_TYPES[str(dtype)] for dtype in expected.types]
    assert actual_df.dtypes == list(zip(expected.columns, expected_types, strict=True))
    assert_rows_equal(actual_df, expected.fetchall())


def get_physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()
