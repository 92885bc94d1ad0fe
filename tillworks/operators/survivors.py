"""Deterministic deduplication to one complete row per key.

Rows are selected with ``min`` over a struct, which allows partial aggregation before the shuffle: even a heavily
duplicated key shuffles only one row per input task. Structs compare field by field, with nulls first and strings
ordered by code point.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr


def min_row(columns: Sequence[str]) -> Column:
    """Build an aggregate that returns the minimum row, ordered by ``columns``, as a struct."""
    return expr(f"min(struct({', '.join(columns)}))")


def latest_row(timestamp_col: str, columns: Sequence[str]) -> Column:
    """Build an aggregate that returns the latest row as a struct, breaking ties by ascending ``columns``."""
    return min_row([f"-unix_micros({timestamp_col}) AS age", *columns, timestamp_col])


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return each key's minimum row by ``columns``, plus any ``extra_aggs``. Null keys form their own group."""
    return _unpack(
        df.groupBy(*keys).agg(min_row(columns).alias("survivor"), *extra_aggs), columns
    )


def min_row_per_key_and_time(
    df: DataFrame,
    key: str,
    timestamp_col: str,
    columns: Sequence[str],
    hot_keys: Collection[object],
) -> DataFrame:
    """Apply ``min_row_per_key`` per key and timestamp, partitioning by ``key`` so grouping by it needs no new shuffle.

    Only ``hot_keys`` and null keys are pre-aggregated. The choice of hot keys affects skew, not the result.
    """
    is_hot_key = col(key).isNull() | col(key).isin(*hot_keys)
    pre_aggregated = min_row_per_key(
        df.filter(is_hot_key), [key, timestamp_col], columns
    )
    repartitioned = (
        df.filter(~is_hot_key)
        .select(pre_aggregated.columns)
        .union(pre_aggregated)
        .repartition(key)
    )
    return min_row_per_key(repartitioned, [key, timestamp_col], columns)


def latest_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    columns: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Return each key's latest row by ``timestamp_col``, breaking ties by ascending ``columns``."""
    return _unpack(
        df.groupBy(*keys).agg(
            latest_row(timestamp_col, columns).alias("survivor"), *extra_aggs
        ),
        [*columns, timestamp_col],
    )


def latest_values(
    df: DataFrame,
    key: str,
    timestamp_col: str,
    columns: Sequence[str],
    output_cols: Sequence[str],
) -> DataFrame:
    """Return the ``output_cols`` of ``latest_row_per_key`` for each non-null key.

    Columns after the last output column cannot affect the result, so they are neither read nor shuffled.
    """
    tiebreak_cols = columns[: max(map(columns.index, output_cols)) + 1]
    return latest_row_per_key(
        df.filter(f"{key} IS NOT NULL"), [key], timestamp_col, tiebreak_cols
    ).selectExpr(key, *output_cols)


def _unpack(aggregated: DataFrame, columns: Sequence[str]) -> DataFrame:
    names = aggregated.columns
    struct_index = names.index("survivor")
    return aggregated.selectExpr(
        *names[:struct_index],
        *(f"survivor.{column}" for column in columns),
        *names[struct_index + 1 :],
    )
