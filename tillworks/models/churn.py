"""Predict customer churn."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, expr, lit

from tillworks.models.logistic import fit_logistic_regression
from tillworks.plans.orders import filter_dated_lines, type_order_lines
from tillworks.scratch import materialize

CHURN_CUTOFF = date(2024, 7, 1)

# Aggregates over a customer's distinct order dates; ``age`` is the number of days before the prediction date.
FEATURES = {
    "recency": "min(age) FILTER (WHERE age > 0)",
    "tenure": "max(age)",
    "order_days": "count_if(age > 0)",
    "order_days_in_quarter": "count_if(age BETWEEN 1 AND 90)",
    "order_days_in_half_year": "count_if(age BETWEEN 1 AND 180)",
    "order_days_in_year": "count_if(age BETWEEN 1 AND 365)",
}


def predict_churn(lines: DataFrame, cutoff: date, horizon_days: int) -> DataFrame:
    """Return the churn probability and actual outcome for each customer with a typed order line before ``cutoff``.

    A customer churns by placing no order within the horizon. The model is trained on a snapshot taken one horizon
    earlier, so its labels use only data from before the cutoff.
    """
    order_days = materialize(
        filter_dated_lines(lines)
        .select("customer_id", "order_date")
        .dropna()
        .distinct()
    )
    train_df = _build_examples(
        order_days.filter(col("order_date") < cutoff),
        cutoff - timedelta(horizon_days),
        horizon_days,
    )
    probability = fit_logistic_regression(
        train_df.selectExpr(*FEATURES, "churned AS label", "1 AS weight"),
        list(FEATURES),
    )
    return (
        _build_examples(order_days, cutoff, horizon_days)
        .withColumn("churn_probability", probability)
        .drop(*FEATURES)
    )


def customer_churn_scores(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CHURN_CUTOFF,
    horizon_days: int = 180,
) -> DataFrame:
    """Return the probability that each customer known at ``cutoff`` places no order within ``horizon_days``."""
    return predict_churn(type_order_lines(spark, data_dir), cutoff, horizon_days)


def _build_examples(
    order_days: DataFrame, as_of_date: date, horizon_days: int
) -> DataFrame:
    """Compute each customer's features at ``as_of_date`` and the churn label for the following horizon.

    Features are log-scaled and rounded to one decimal place, so similar customers produce identical examples.
    """
    return (
        order_days.withColumn("age", datediff(lit(as_of_date), "order_date"))
        .groupBy("customer_id")
        .agg(
            expr("max(order_date) FILTER (WHERE age > 0) AS last_order_date"),
            expr(f"NOT any(-age BETWEEN 0 AND {horizon_days - 1}) AS churned"),
            *(
                expr(f"rint(10 * log1p({agg_sql})) / 10 AS {name}")
                for name, agg_sql in FEATURES.items()
            ),
        )
        .filter("last_order_date IS NOT NULL")
    )
