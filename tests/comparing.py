"""Helpers for comparing Spark results with DuckDB results and plain Python rows."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from datetime import datetime, timezone

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tillworks.sources.deliveries import FEEDS
from tillworks.specifications import load_specification


def run_sql_spec(spec_name: str, data_dir: str) -> pa.Table:
    """Run a SQL specification against an archive in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for feed in FEEDS:
            connection.read_parquet(f"{data_dir}/{feed.name}.parquet").create_view(
                feed.name
            )
        return connection.sql(load_specification(spec_name)).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return rows as tuples in a deterministic order, with timestamps normalized to UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted((tuple(map(_to_utc, row)) for row in result), key=_order)


def get_column_values(df: DataFrame, column: Column | str) -> list:
    """Collect a column's values, preserving row order."""
    return df.select(column).toArrow().column(0).to_pylist()


def assert_same_rows(
    actual: DataFrame | Iterable[tuple],
    expected: DataFrame | pa.Table | Iterable[tuple],
) -> None:
    """Assert that the rows are equal as multisets, allowing a small floating-point tolerance."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_matches_spec(actual: DataFrame, spec_name: str, data_dir: str) -> None:
    """Assert that column names, normalized types and rows match the output of the named SQL specification."""
    actual = actual.toArrow()
    expected = run_sql_spec(spec_name, data_dir)
    assert list(map(_get_column_signature, actual.schema)) == list(
        map(_get_column_signature, expected.schema)
    )
    assert_same_rows(actual, expected)


def _get_column_signature(column: pa.Field) -> tuple[str, str]:
    """Return a column's name and type, ignoring width because DuckDB uses wider types for sums than Spark."""
    if pa.types.is_decimal(column.type):
        return column.name, (
            f"decimal with {column.type.scale} places" if column.type.scale else "int"
        )
    return column.name, re.sub(r"^large_|^u|\d+$|\[.*", "", str(column.type))


def _to_utc(value: object) -> object:
    if isinstance(value, datetime):
        return (
            value.astimezone(timezone.utc)
            if value.tzinfo
            else value.replace(tzinfo=timezone.utc)
        )
    return value


def _order(row: tuple) -> list[str]:
    return [
        f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
