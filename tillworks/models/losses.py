"""Predict which order lines will be unprofitable."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, when

from tillworks.models.logistic import fit_logistic_regression
from tillworks.plans.orders import (
    categorize_lines,
    categorize_subtotals,
    filter_dated_lines,
    type_order_lines,
)
from tillworks.plans.products import archived_products

LOSS_CUTOFF = date(2024, 1, 1)
NUMERIC_FEATURES = ("percent_off", "discount_unknown")
CATEGORICAL_FEATURES = ("product_category", "product_sub_category")

# Some sources give the discount as a percentage instead of a fraction.
PERCENT_OFF_SQL = """CASE
    WHEN discount BETWEEN 0 AND 1 THEN rint(100 * discount)
    WHEN discount BETWEEN 1 AND 100 THEN rint(discount) END"""


def predict_losses(lines: DataFrame, products: DataFrame, cutoff: date) -> DataFrame:
    """Return ``loss_probability`` and the actual ``is_loss`` for typed lines ordered on or after ``cutoff``.

    The model is trained on earlier lines to predict a below-cost sale from the discount and product group. A return
    reverses a sale, so it is a loss exactly when that sale was not. Lines with a null date or profit are dropped.
    """
    with_features = (
        filter_dated_lines(lines)
        .filter("profit IS NOT NULL")
        .selectExpr(
            "*",
            "profit < 0 AS is_loss",
            "coalesce(price < 0, quantity < 0, false) AS is_return",
            f"{PERCENT_OFF_SQL} AS percent_off",
            f"{PERCENT_OFF_SQL} IS NULL AS discount_unknown",
        )
    )
    train_df = (
        with_features.filter(col("order_date") < cutoff)
        .groupBy(
            "product_id",
            "percent_off",
            "discount_unknown",
            expr("is_loss != is_return AS label"),
        )
        .agg(count("*").alias("weight"))
    )
    below_cost_prob = fit_logistic_regression(
        categorize_subtotals(train_df, products), NUMERIC_FEATURES, CATEGORICAL_FEATURES
    )
    loss_probability = when(col("is_return"), 1 - below_cost_prob).otherwise(
        below_cost_prob
    )
    return categorize_lines(
        with_features.filter(col("order_date") >= cutoff), products
    ).select(
        "row_id",
        "order_id",
        "product_id",
        "order_date",
        "is_loss",
        loss_probability.alias("loss_probability"),
    )


def loss_line_classifier(
    spark: SparkSession, data_dir: str, cutoff: date = LOSS_CUTOFF
) -> DataFrame:
    """Return the loss probability of each line ordered on or after ``cutoff``, training only on earlier lines."""
    return predict_losses(
        type_order_lines(spark, data_dir), archived_products(spark, data_dir), cutoff
    )
