"""Helpers for converting Spark and DuckDB results to Python rows and comparing them."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.sources.tables import SCHEMAS, table_path


def run_duckdb(sql: str, data_dir: Path | str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def to_sorted_records(result: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as dictionaries in a deterministic order, with timestamps normalized to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    records = [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]
    return sorted(records, key=lambda row: _sort_key(row.values()))


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    return [tuple(record.values()) for record in to_sorted_records(result)]


def values(result: DataFrame, column: str) -> list:
    """Return the sorted values of a column, with nulls first."""
    return [value for (value,) in rows(result.select(column))]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    """Assert that rows match in any order, including duplicate counts. Floats are compared with a tolerance."""
    actual_rows = rows(actual)
    expected_rows = (
        sorted(expected, key=_sort_key)
        if isinstance(expected, list)
        else rows(expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row) -> tuple:
    """Sort by floats last, so that rounding errors cannot reorder rows that differ in other columns."""
    exact_keys = [
        (0,) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    float_keys = [
        f"{value + 0.0:+.9e}" if isinstance(value, float) else "" for value in row
    ]
    return exact_keys, float_keys


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-10, abs_tol=1e-12) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other
