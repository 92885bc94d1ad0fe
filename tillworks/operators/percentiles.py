"""Exact percentiles for low-cardinality integer columns, such as delays in days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr


def summarize_days(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row count and the mean, median, 95th percentile and maximum of ``days`` per key.

    Percentiles are computed from a histogram, so each window partition has at most one row per distinct day value.
    """
    key_window = Window.partitionBy(*keys)
    return (
        df.groupBy(*keys, "days")
        .count()
        .withColumns(
            {
                "reached": F.sum("count").over(key_window.orderBy("days")),
                "total": F.sum("count").over(key_window),
            }
        )
        .groupBy(*keys)
        .agg(
            expr("sum(count) AS line_count"),
            expr("sum(double(days) * count) / sum(count) AS mean_days"),
            expr("min(days) FILTER (WHERE 2 * reached >= total) AS median_days"),
            expr("min(days) FILTER (WHERE 100 * reached >= 95 * total) AS p95_days"),
            expr("max(days) AS max_days"),
        )
    )
