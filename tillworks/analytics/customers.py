"""Customer profitability analytics.

``order_lines`` holds typed order lines; ``products`` and ``customers`` have one row per id with its current attributes.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    lit,
    row_number,
    trunc,
    when,
    year,
)

from tillworks.functions.dates import utc_midnight
from tillworks.functions.numbers import TOTAL_TYPE, sum_amounts, safe_divide
from tillworks.functions.text import UNKNOWN
from tillworks.operators.lookup import lookup
from tillworks.operators.running import running_sums
from tillworks.plans.customers import read_archived_customers, read_archived_history
from tillworks.plans.orders import (
    categorize_lines,
    filter_dated_lines,
    type_order_lines,
)
from tillworks.plans.products import archived_products
from tillworks.scratch import materialize, measure

SCORING_DATE = date(2025, 1, 1)
SCORE_LEVELS = 5

# Maps each score column to the expression it ranks. Higher values are better.
RFM_MEASURES = {
    "recency_score": "-recency_days",
    "frequency_score": "order_count",
    "profit_score": "total_profit",
}


def aggregate_profit_by_customer(order_lines: DataFrame) -> DataFrame:
    """Compute ``total_profit`` for each non-null customer id."""
    customer_lines = order_lines.filter("customer_id IS NOT NULL")
    return customer_lines.groupBy("customer_id").agg(
        sum_amounts("profit").alias("total_profit")
    )


def compute_rfm_metrics(order_lines: DataFrame, day: date) -> DataFrame:
    """Compute each customer's days since last order, order count and total profit from orders before ``day``."""
    return (
        filter_dated_lines(order_lines)
        .filter(col("customer_id").isNotNull() & (col("order_date") < day))
        .groupBy("customer_id")
        .agg(
            datediff(lit(day), F.max("order_date")).alias("recency_days"),
            count_distinct("order_id").alias("order_count"),
            sum_amounts("profit").alias("total_profit"),
        )
    )


def add_rfm_scores(rfm_metrics: DataFrame) -> DataFrame:
    """Add a quintile score from 1 to 5 per measure to the output of ``compute_rfm_metrics``.

    Scores are based on the exact fraction of customers with a worse value. Only distinct values are ranked, which
    gives the minimum value for each score. Customers are then compared against these thresholds (at most 15).
    """
    customers = materialize(rfm_metrics)
    stack_args = ", ".join(
        f"'{score_col}', CAST({expr} AS {TOTAL_TYPE})"
        for score_col, expr in RFM_MEASURES.items()
    )
    unpivoted = customers.selectExpr(
        f"stack({len(RFM_MEASURES)}, {stack_args}) AS (score, value)"
    )
    thresholds = (
        running_sums(
            unpivoted.groupBy("score", "value").count(),
            [col("value")],
            per=["score"],
            reached=col("count"),
        )
        .groupBy(
            "score",
            F.expr(
                f"int(1 + {SCORE_LEVELS} * (reached - count) div reached_total) AS level"
            ),
        )
        .agg(F.min("value"))
        .collect()
    )
    scores = dict.fromkeys(RFM_MEASURES, lit(1))
    for score_col, level, min_value in sorted(thresholds):
        scores[score_col] = when(
            F.expr(RFM_MEASURES[score_col]) >= min_value, level
        ).otherwise(scores[score_col])
    return customers.withColumns(scores)


def rank_by_profit(order_lines: DataFrame) -> DataFrame:
    """Rank customers by profit, breaking ties by id, and add cumulative profit and its share of the total."""
    sort_order = [desc("total_profit"), asc("customer_id")]
    ranked = running_sums(
        aggregate_profit_by_customer(order_lines),
        sort_order,
        position=lit(1),
        cumulative=col("total_profit"),
    )
    return ranked.select(
        "customer_id",
        "total_profit",
        "position",
        col("cumulative").cast(TOTAL_TYPE).alias("cumulative_profit"),
        safe_divide(col("cumulative"), col("cumulative_total")).alias(
            "cumulative_share"
        ),
    )


def get_top_customers(
    order_lines: DataFrame, products: DataFrame, customers: DataFrame, top: int
) -> DataFrame:
    """Return the ``top`` customers by profit per year and category. Each task emits only its local top N."""
    rank_window = Window.partitionBy("year", "product_category").orderBy(
        desc("total_profit"), "customer_id"
    )
    return (
        categorize_lines(
            filter_dated_lines(order_lines).filter("customer_id IS NOT NULL"), products
        )
        .groupBy(year("order_date").alias("year"), "product_category", "customer_id")
        .agg(sum_amounts("profit").alias("total_profit"))
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top)
        .join(customers.select("customer_id", "customer_name"), "customer_id", "left")
        .select(
            "year",
            "product_category",
            "position",
            "customer_id",
            "customer_name",
            "total_profit",
        )
        .fillna(UNKNOWN, ["customer_name"])
    )


def compute_cohort_activity(order_lines: DataFrame) -> DataFrame:
    """Aggregate active customers and profit by cohort (first order month) and calendar months elapsed."""
    # Both windows have at most one row per calendar month in each partition. Every customer in a cohort is active
    # in its first month, so the maximum active count is the cohort size.
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    months_since = F.expr(
        "12 * (year(month) - year(cohort_month)) + month(month) - month(cohort_month)"
    )
    return (
        filter_dated_lines(order_lines)
        .filter("customer_id IS NOT NULL")
        .groupBy("customer_id", trunc("order_date", "month").alias("month"))
        .agg(F.sum("profit").alias("profit"))
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            count("*").alias("active_customers"),
            sum_amounts("profit").alias("total_profit"),
        )
        .select(
            "cohort_month",
            "months_since",
            "active_customers",
            cohort_size.alias("cohort_size"),
            "total_profit",
        )
    )


def compute_segment_transitions(
    order_lines: DataFrame, history: DataFrame
) -> DataFrame:
    """Aggregate line count, customer count and profit by year, segment as of the order date and current segment.

    ``history`` is the null-safe customer history.
    """
    segments = materialize(
        history.select("customer_id", "segment", "valid_from", "valid_to", "is_current")
    )
    segment_versions = segments.selectExpr(
        "customer_id AS holder", "valid_from", "valid_to", "segment AS segment_then"
    )
    current_segments = segments.filter("is_current = 1").selectExpr(
        "customer_id", "segment AS segment_now"
    )
    # Pre-aggregate to one row per customer and day to avoid skew in the joins.
    return (
        order_lines.groupBy("customer_id", "order_date")
        .agg(count("*").alias("lines"), F.sum("profit").alias("profit"))
        .withColumn("ordered_at", utc_midnight("order_date"))
        .join(
            segment_versions,
            F.expr(
                "customer_id = holder AND valid_from <= ordered_at AND ordered_at < valid_to"
            ),
            "left",
        )
        .join(current_segments, "customer_id", "left")
        .fillna(UNKNOWN, ["segment_then", "segment_now"])
        .groupBy(year("order_date").alias("year"), "segment_then", "segment_now")
        .agg(
            F.sum("lines").alias("line_count"),
            count_distinct("customer_id").alias("customers"),
            sum_amounts("profit").alias("total_profit"),
        )
    )


def compute_shared_name_profit(
    order_lines: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return customers who share a name, with their individual profit and the total profit for that name."""
    profits = materialize(
        customers.join(
            aggregate_profit_by_customer(order_lines), "customer_id", "left"
        ).selectExpr(
            "customer_id", "customer_name", "coalesce(total_profit, 0) AS own_profit"
        )
    )
    shared_names = measure(
        profits.groupBy("customer_name")
        .agg(
            count("*").alias("namesakes"),
            sum_amounts("own_profit").alias("name_profit"),
        )
        .filter("namesakes > 1")
    )
    return (
        lookup(profits, customer_name=shared_names)
        .filter("namesakes IS NOT NULL")
        .select(
            "customer_id", "customer_name", "namesakes", "own_profit", "name_profit"
        )
    )


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, day: date = SCORING_DATE
) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and profit. Ties receive the same score."""
    return add_rfm_scores(compute_rfm_metrics(type_order_lines(spark, data_dir), day))


def customer_profit_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by profit, with cumulative totals for Pareto analysis."""
    return rank_by_profit(type_order_lines(spark, data_dir))


def top_customers_per_year(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the ``top`` most profitable customers per year and product category."""
    products = archived_products(spark, data_dir)
    customers = read_archived_customers(spark, data_dir)
    return get_top_customers(
        type_order_lines(spark, data_dir), products, customers, top
    )


def customer_cohort_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active customers and profit by cohort (first order month) and months elapsed."""
    return compute_cohort_activity(type_order_lines(spark, data_dir))


def profit_by_segment_then_and_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly profit by customer segment as of the order date and current segment."""
    return compute_segment_transitions(
        type_order_lines(spark, data_dir), read_archived_history(spark, data_dir)
    )


def customer_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers that reports group together under the same cleaned name, with their individual profit."""
    return compute_shared_name_profit(
        type_order_lines(spark, data_dir), read_archived_customers(spark, data_dir)
    )
