"""Test helpers for comparing results and inspecting query plans."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

NAN = float("nan")
INF = float("inf")


def run_sql(tables_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in the directory registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def load_rows(tables_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dicts, without using Spark."""
    return pq.read_table(f"{tables_dir}/{table_name}.parquet").to_pylist()


def to_sorted_tuples(rows: DataFrame | pa.Table | list) -> list[tuple]:
    """Return the rows as tuples in a deterministic order."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return sorted(map(tuple, rows), key=_sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both inputs have the same rows, ignoring order and comparing floats within a tolerance."""
    actual, expected = to_sorted_tuples(actual), to_sorted_tuples(expected)
    mismatches = [
        pair for pair in zip(actual, expected) if not _values_match(*pair, tolerance)
    ]
    assert mismatches[:3] == []
    assert len(actual) == len(expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan, before any adaptive re-optimization."""
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(row: tuple) -> tuple:
    def format_value(value) -> str:
        if isinstance(value, float):
            return f"{value + 0.0:.6f}"
        if isinstance(value, list):
            return str([format_value(element) for element in value])
        return str(value.timestamp()) if isinstance(value, datetime) else repr(value)

    exact_values = [
        format_value(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [format_value(value) for value in row]


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _values_match(a, b, tolerance) for a, b in zip(left, right)
        )
    return left == right
