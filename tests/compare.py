"""Helpers for comparing results regardless of row order, with a floating-point tolerance."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_duckdb_query(folder: str | Path, sql: str) -> list[dict]:
    """Run a DuckDB query against the Parquet tables in ``folder``."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{files}'")
        cursor = connection.execute(sql)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]


def assert_rows_equal(
    actual: DataFrame | Iterable[dict],
    expected: Iterable[dict],
    tolerance: float = 1e-9,
) -> None:
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else list(actual)
    expected = list(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    approx_columns = {
        name
        for row in actual + expected
        for name, value in row.items()
        if isinstance(value, (float, list))
    }

    def sort_key(row: dict) -> list:
        return [
            _to_sort_key(row[name])
            for name in sorted(row, key=lambda name: (name in approx_columns, name))
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        mismatched_columns = [
            name
            for name in actual_row
            if not _is_close(actual_row[name], expected_row[name], tolerance)
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ:\n{actual_row}\ninstead of\n{expected_row}"


def assert_row_values_equal(actual: DataFrame, *expected: tuple) -> None:
    """Like :func:`assert_rows_equal`, but with expected rows given as tuples in column order."""
    assert_rows_equal(
        actual, [dict(zip(actual.columns, row, strict=True)) for row in expected]
    )


def _to_sort_key(value) -> tuple:
    if value is None:
        return (0,)
    return 1, float(f"{value:.7g}") if isinstance(value, float) else value


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
