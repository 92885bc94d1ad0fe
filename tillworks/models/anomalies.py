"""Detect order lines with anomalous combinations of price, quantity, discount and profit."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    hypot,
    lit,
    log1p,
    percentile_approx,
    try_divide,
    when,
)

from tillworks.functions.numbers import finite_or_null, signed_log
from tillworks.functions.text import coalesce_unknown
from tillworks.operators.lookup import lookup
from tillworks.plans.products import archived_products
from tillworks.scratch import measure
from tillworks.sources.deliveries import RAW_ORDERS

# Interdecile range (10th to 90th percentile) of a normal distribution, in standard deviations.
DECILE_SPAN = 2.563
DECILE_ACCURACY = 1000
# Most lines sell at exactly the list price; without a floor, any price change would have an infinite z-score.
MIN_SPREAD = 0.1
ANOMALY_THRESHOLD = 6.0
NOT_FINITE_DISTANCE = 1000.0


def score_lines(
    raw_lines: DataFrame, products: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Add ``anomaly_score``, ``main_signal`` and ``is_anomaly`` to raw order lines.

    Five log-scaled signals are computed: ``price`` relative to list price, quantity and discount; the ``cost``
    implied by the profit, as a fraction of the undiscounted price; absolute ``profit``; ``quantity``; and
    ``discount``. Each is converted to a robust z-score around the median of the line's sub-category, and the anomaly
    score is the Euclidean norm of the z-scores. A signal that cannot be computed contributes 0, but a NaN or
    infinite input is always flagged as an anomaly, with the main signal ``not_finite``.
    """
    signals = _build_signals()
    catalogue = measure(
        products.select("product_id", "sub_category", "price_per_product")
    )
    with_signals = lookup(raw_lines, product_id=catalogue).select(
        *raw_lines.columns,
        coalesce_unknown("sub_category").alias("sub_category"),
        *(
            finite_or_null(signal).alias(f"{name}_signal")
            for name, signal in signals.items()
        ),
    )
    deciles = with_signals.groupBy("sub_category").agg(
        *(
            percentile_approx(f"{name}_signal", [0.1, 0.5, 0.9], DECILE_ACCURACY).alias(
                f"{name}_deciles"
            )
            for name in signals
        )
    )
    distances = {name: col(f"{name}_distance") for name in signals}
    not_finite = greatest(*map(F.abs, ("price", "profit", "discount"))) >= float("inf")
    distances["not_finite"] = when(
        not_finite, max(NOT_FINITE_DISTANCE, threshold)
    ).otherwise(0.0)
    max_distance = greatest(*distances.values())
    main_signal = coalesce(
        *(when(distance == max_distance, name) for name, distance in distances.items())
    )
    return (
        lookup(with_signals, sub_category=measure(deciles))
        .withColumns({f"{name}_distance": _robust_z_score(name) for name in signals})
        .select(
            *raw_lines.columns,
            reduce(hypot, distances.values()).alias("anomaly_score"),
            when(max_distance > 0, main_signal).alias("main_signal"),
        )
        .withColumn("is_anomaly", col("anomaly_score") >= threshold)
    )


def order_line_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every raw order line for anomalies, before type casting can turn an out-of-range profit into null."""
    products = archived_products(spark, data_dir, ["sub_category", "price_per_product"])
    return score_lines(RAW_ORDERS.read(spark, data_dir), products)


def _build_signals() -> dict[str, Column]:
    price = col("price")
    quantity = col("quantity").cast("double")
    paid_fraction = 1 - col("discount")
    list_price = expr("if(price_per_product > 0, double(price_per_product), NULL)")
    return {
        "price": signed_log(price) - signed_log(quantity * list_price * paid_fraction),
        "cost": signed_log(
            try_divide(price - col("profit"), price) * coalesce(paid_fraction, lit(1))
        ),
        "profit": log1p(F.abs("profit")),
        "quantity": signed_log(quantity),
        "discount": signed_log("discount"),
    }


def _robust_z_score(name: str) -> Column:
    p10, median, p90 = (col(f"{name}_deciles")[i] for i in range(3))
    scale = greatest((p90 - p10) / DECILE_SPAN, lit(MIN_SPREAD))
    return coalesce(F.abs(col(f"{name}_signal") - median) / scale, lit(0.0))
