"""Optimizer barriers that control where and how often expensive operations are evaluated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, spark_partition_id


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that downstream filters do not re-evaluate it. Use at most once per projection.

    Predicate pushdown inlines a column's expression into the filter, which would run a regular expression two or
    three times per row. Spark does not push a filter through the generator that produces the column.
    """
    return explode(array(expr))


def evaluate_columns_once(df: DataFrame, *columns: str) -> DataFrame:
    """Apply ``evaluate_once`` to the given columns, leaving their values unchanged.

    This also helps before a one-to-many broadcast join, where generated code would recompute them per output row.
    """
    for column in columns:
        df = df.withColumn(column, evaluate_once(col(column)))
    return df


def force_sort_within_partitions(df: DataFrame, column: str) -> DataFrame:
    """Sort rows within each partition. Hash joins preserve this order, so a downstream write does not need to sort.

    Spark eliminates a sort below a join unless a filter that it treats as nondeterministic sits between them.
    """
    return df.sortWithinPartitions(column).filter(spark_partition_id() >= 0)
