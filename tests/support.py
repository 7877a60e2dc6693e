"""Test helpers for comparing query results with each other and with DuckDB."""

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from nextread.sources.schemas import TABLE_SCHEMAS


def run_duckdb_query(data_root: str, sql: str) -> list[dict]:
    """Run a DuckDB query against the Parquet tables under `data_root` and return rows as dicts."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            path = Path(data_root, f"{name}.parquet")
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        result = conn.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def rows_of(result: DataFrame | pa.Table | list[dict]) -> list[dict]:
    """Return rows as dicts, with timestamps as naive UTC datetimes regardless of the local time zone."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    rows = result.to_pylist() if isinstance(result, pa.Table) else result
    return [
        {name: _strip_timezone(value) for name, value in row.items()} for row in rows
    ]


def run_queries(
    spark: SparkSession, data_root: str, *queries: Callable
) -> list[pa.Table]:
    """Run queries concurrently and return their results; a single query on small tables leaves cores idle."""
    with ThreadPoolExecutor() as pool:
        return list(pool.map(lambda query: query(spark, data_root).toArrow(), queries))


def to_sorted_tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the selected columns (all by default) as sorted tuples, with nulls first."""
    rows = rows_of(result.select(list(columns)) if columns else result)
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows and column order match, ignoring row order and floating-point rounding."""
    actual_rows, expected_rows = (
        sorted(rows_of(rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)}, not {list(expected_row)}"
        mismatched_columns = [
            name
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ: {actual_row}, not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"


def final_plan(result: DataFrame) -> str:
    """Execute the query and return its final physical plan after adaptive query execution (AQE)."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(values) -> list:
    return [(value is not None, value) for value in values]


def _row_sort_key(row: dict) -> tuple:
    non_float_reprs = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_reprs, [
        value for value in row.values() if isinstance(value, float)
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected
