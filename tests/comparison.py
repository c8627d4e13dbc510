"""Helpers for comparing Spark results with DuckDB queries over the same Parquet tables."""

from __future__ import annotations

import math
import os
import sys
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame


def get_test_data_dir(name: str) -> str:
    """Return the path of the named dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    data_dir = Path(os.environ["TEST_DATA_DIR"]) / name
    if not data_dir.is_dir():
        pytest.skip(f"{data_dir} does not exist")
    return str(data_dir)


def get_sql_path(job: Callable) -> Path:
    """Return the path of the job's reference SQL file, located next to its module."""
    return Path(sys.modules[job.__module__].__file__).with_name(f"{job.__name__}.sql")


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` with a view for each table in ``data_dir`` and return column names and rows."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(f"CREATE VIEW {table.stem} AS FROM '{files}'")
        cursor = connection.execute(sql)
        return [column[0] for column in cursor.description], cursor.fetchall()


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return run_sql(data_dir, sql)[1]


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match as multisets, comparing floats to nine significant digits."""
    got = actual.collect() if isinstance(actual, DataFrame) else actual
    got, want = (sorted(map(tuple, rows), key=_sort_key) for rows in (got, expected))
    mismatches = [(a, b) for a, b in zip(got, want) if not all(map(_same, a, b))]
    assert len(got) == len(want), f"{len(got)} rows, not {len(want)}: {mismatches[:3]}"
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[:3]}"
    assert not got or len(got[0]) == len(want[0])


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    expected_columns, expected_rows = run_sql(data_dir, sql)
    assert result_df.columns == expected_columns
    assert_rows_equal(result_df, expected_rows)


def _same(first: object, second: object) -> bool:
    if isinstance(first, float) and isinstance(second, float):
        both_nan = math.isnan(first) and math.isnan(second)
        return both_nan or math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-12)
    return first == second


def _sort_key(row: tuple) -> list[str]:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats + [f"{value:.6e}" for value in row if isinstance(value, float)]
