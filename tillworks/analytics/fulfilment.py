"""Order totals and shipping delay metrics. ``lines`` are typed order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff, expr, year

from tillworks.functions.evaluation import evaluate_once
from tillworks.functions.numbers import sum_amounts, to_cents
from tillworks.operators.percentiles import summarize_days
from tillworks.plans.orders import type_order_lines


def compute_shipping_delays(lines: DataFrame) -> DataFrame:
    """Summarize days from order to shipment by year and ``ship_mode``, excluding null and negative delays."""
    delay_days = evaluate_once(datediff("ship_date", "order_date"))
    delays = lines.select(
        year("order_date").alias("year"), "ship_mode", delay_days.alias("days")
    )
    return summarize_days(delays.filter("days >= 0"), ["year", "ship_mode"])


def roll_up_orders(lines: DataFrame) -> DataFrame:
    """Aggregate lines to one row per order, flagging orders with multiple customers or dates as ``conflicting``."""
    is_conflicting = expr(
        "(min(customer_id) < max(customer_id) OR min(order_date) < max(order_date)) IS TRUE"
    )
    return (
        lines.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.min("order_date").alias("order_date"),
            F.max("ship_date").alias("last_ship_date"),
            count("*").alias("line_count"),
            count_distinct("product_id").alias("products"),
            sum_amounts(to_cents(col("price"))).alias("revenue"),
            sum_amounts("profit").alias("total_profit"),
            is_conflicting.alias("conflicting"),
        )
    )


def shipping_delay_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, exact percentiles and maximum of the shipping delay in days, by year and ship mode."""
    return compute_shipping_delays(type_order_lines(spark, data_dir))


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals per order, flagging orders whose lines have conflicting customers or order dates."""
    return roll_up_orders(type_order_lines(spark, data_dir))
