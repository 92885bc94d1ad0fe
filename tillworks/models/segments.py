"""Cluster customers by recency, frequency and profit."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, lit, stddev_pop

from tillworks.analytics.customers import SCORING_DATE, compute_rfm_metrics
from tillworks.functions.numbers import signed_log
from tillworks.plans.orders import type_order_lines
from tillworks.scratch import materialize
from tillworks.session import run_concurrently

MEASURES = ("recency_days", "order_count", "total_profit")
SEEDS = (1, 2, 3)


def assign_segments(rfm_metrics: DataFrame, segments: int) -> DataFrame:
    """Add a k-means ``segment`` column to the output of ``compute_rfm_metrics``.

    The metrics are log-scaled and standardised so that large accounts do not dominate. K-means can converge to a poor
    local optimum, so it is run with several seeds and the model with the lowest training cost is kept.
    """
    customers = materialize(rfm_metrics)
    log_cols = [signed_log(name) for name in MEASURES]
    moments = customers.select(
        [array(avg(col), stddev_pop(col)) for col in log_cols]
    ).first()
    scaled_cols = [
        (col - mean) / stddev
        for col, (mean, stddev) in zip(log_cols, moments)
        if stddev
    ]
    if not scaled_cols:
        return customers.withColumn("segment", lit(0))
    dataset = customers.withColumn("features", array_to_vector(array(scaled_cols)))
    fit_tasks = (
        partial(
            KMeans(k=segments, seed=seed, tol=1e-2, predictionCol="segment").fit,
            dataset,
        )
        for seed in SEEDS
    )
    best_model = min(
        run_concurrently(rfm_metrics.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(dataset).drop("features")


def customer_value_segments(
    spark: SparkSession, data_dir: str, day: date = SCORING_DATE, segments: int = 5
) -> DataFrame:
    """Cluster customers into ``segments`` groups with similar recency, frequency and profit."""
    return assign_segments(
        compute_rfm_metrics(type_order_lines(spark, data_dir), day), segments
    )
