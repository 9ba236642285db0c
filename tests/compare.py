"""Helpers for comparing results as multisets of rows."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tramyard.schemas import SCHEMAS


def query_duckdb(data_dir: str, sql: str) -> list[dict]:
    """Run `sql` in DuckDB, with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {table} AS FROM '{files}'")
        return pa.table(connection.sql(sql)).to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = (
        tuple(row.values()) for row in collect_dicts(df.selectExpr(*(columns or ["*"])))
    )
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that the rows match, counting duplicates but ignoring order and float rounding."""
    row_lists = [
        collect_dicts(result) if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    ]
    actual_rows, expected_rows = (sorted(rows, key=_sort_key) for rows in row_lists)
    for left, right in zip(actual_rows, expected_rows):
        rows_match = left.keys() == right.keys() and all(
            _is_close(left[c], right[c]) for c in left
        )
        assert (
            rows_match
        ), f"got {left}, expected {right} ({len(actual_rows)} rows against {len(expected_rows)})"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _sort_key(row: dict) -> tuple:
    values = [row[column] for column in sorted(row)]
    non_float_values = [None if isinstance(value, float) else value for value in values]
    return repr(non_float_values), [
        value for value in values if isinstance(value, float)
    ]


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-6)
    return left == right
