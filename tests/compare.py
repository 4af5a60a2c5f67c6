"""Helpers for comparing Spark results with expected rows, ignoring order and using a floating-point tolerance."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from cellmeter.schemas import INPUT_TABLES
from cellmeter.sources.tables import table_path

Result = DataFrame | pa.Table


def collect_rows(table: Result) -> list[tuple]:
    """Collect rows as plain tuples, converting timestamps to naive UTC datetimes."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    columns = (
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    )
    return list(zip(*columns, strict=True))


def assert_rows(actual: Result, expected: Result | Iterable[tuple]) -> None:
    if isinstance(expected, Result):
        expected = collect_rows(expected)
    actual_rows = sorted(collect_rows(actual), key=_row_sort_key)
    expected_rows = sorted(map(_normalize_value, expected), key=_row_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert _values_match(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: Result, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert_rows(actual, expected)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return conn.sql(sql).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _row_sort_key(row: tuple) -> tuple:
    non_float_key = repr([None if isinstance(value, float) else value for value in row])
    return non_float_key, [
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    ]


def _values_match(found, wanted) -> bool:
    if found == wanted:
        return True
    if isinstance(found, tuple) and isinstance(wanted, tuple):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-11)
    return False
