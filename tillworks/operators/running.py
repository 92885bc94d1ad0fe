"""Distributed running sums for window partitions that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, struct

from tillworks.scratch import materialize


def running_sums(
    df: DataFrame,
    order_by: Sequence[Column],
    per: Sequence[str] = (),
    **amounts: Column,
) -> DataFrame:
    """Add each amount's inclusive running sum as ``<name>`` and its group total as ``<name>_total``.

    Pass ``position=F.lit(1)`` to get row numbers. Rows are range-partitioned and each range is summed independently;
    only one subtotal per range and group is accumulated sequentially. Range boundaries are sampled, so the
    partitioned rows are materialized first: both consumers must see the same boundaries, even after a retry.
    """
    partitioned = materialize(
        df.repartitionByRange(*per, *order_by).withColumn(
            "range_number", spark_partition_id()
        )
    )
    partitioned = partitioned.withColumn("range", struct(*per, "range_number"))

    group_window = Window.partitionBy(*(f"range.{name}" for name in per))
    preceding_window = group_window.orderBy("range.range_number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals = partitioned.groupBy("range").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    offsets = subtotals.select(
        "range",
        *(
            coalesce(F.sum(name).over(preceding_window), lit(0)).alias(name)
            for name in amounts
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in amounts),
    )

    running_window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned.join(offsets, "range")
        .withColumns(
            {
                name: col(name) + F.sum(amount).over(running_window)
                for name, amount in amounts.items()
            }
        )
        .drop("range", "range_number")
    )
