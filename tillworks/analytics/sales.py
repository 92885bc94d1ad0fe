"""Profit by product and time.

``lines`` are typed order lines and ``products`` has one row per id, like the silver table. Lines are pre-aggregated
by product before joining the catalogue, so best sellers do not become hot keys in that join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, unix_date, when

from tillworks.functions.numbers import TOTAL_TYPE, sum_amounts, safe_divide, to_cents
from tillworks.plans.orders import (
    join_as_of_order_date,
    categorize_subtotals,
    filter_dated_lines,
    type_order_lines,
)
from tillworks.plans.products import archived_products, product_price_history

# Inclusive upper bound of each discount band.
DISCOUNT_BANDS = {"none": 0.0, "low": 0.2, "medium": 0.4, "high": 1.0}
TRAILING_DAYS = 28


def compute_yearly_growth(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute yearly profit per sub-category, its growth over the previous calendar year, and its category share."""
    year = F.year("order_date").alias("year")
    product_totals = (
        filter_dated_lines(lines)
        .groupBy("product_id", year)
        .agg(F.sum("profit").alias("profit"))
    )
    previous_year_window = (
        Window.partitionBy("product_category", "product_sub_category")
        .orderBy("year")
        .rangeBetween(-1, -1)
    )
    category_year_window = Window.partitionBy("product_category", "year")
    total = col("total_profit")
    previous = col("previous_profit")
    return (
        categorize_subtotals(product_totals, products)
        .groupBy("product_category", "product_sub_category", "year")
        .agg(sum_amounts("profit").alias("total_profit"))
        .withColumn("previous_profit", F.max(total).over(previous_year_window))
        .withColumn("growth", safe_divide(total - previous, F.abs(previous)))
        .withColumn(
            "category_share",
            safe_divide(total, F.sum(total).over(category_year_window)),
        )
    )


def compute_daily_totals(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute daily, year-to-date and trailing 28-calendar-day profit per category, for days with order lines."""
    product_totals = (
        filter_dated_lines(lines)
        .groupBy("product_id", "order_date")
        .agg(F.sum("profit").alias("profit"))
    )
    # Both windows run over daily aggregates, with at most one row per calendar day in each partition.
    epoch_day = unix_date("order_date")
    trailing_window = (
        Window.partitionBy("product_category")
        .orderBy(epoch_day)
        .rangeBetween(1 - TRAILING_DAYS, 0)
    )
    ytd_window = Window.partitionBy("product_category", F.year("order_date")).orderBy(
        epoch_day
    )
    return (
        categorize_subtotals(product_totals, products)
        .groupBy("product_category", "order_date")
        .agg(sum_amounts("profit").alias("day_profit"))
        .withColumn(
            "trailing_28_days",
            F.sum("day_profit").over(trailing_window).cast(TOTAL_TYPE),
        )
        .withColumn(
            "year_to_date", F.sum("day_profit").over(ytd_window).cast(TOTAL_TYPE)
        )
        .select(
            "product_category",
            "order_date",
            "day_profit",
            "year_to_date",
            "trailing_28_days",
        )
    )


def find_unprofitable_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return products with negative total profit, with name and category from the catalogue where available."""
    unprofitable_products = (
        lines.filter("product_id IS NOT NULL")
        .groupBy("product_id", F.year("order_date").alias("year"))
        .agg(
            expr("sum(profit) AS profit"),
            expr("count(*) AS lines"),
            expr("count_if(profit < 0) AS losses"),
        )
        .groupBy("product_id")
        .agg(
            sum_amounts("profit").alias("total_profit"),
            F.sum("lines").alias("line_count"),
            F.sum("losses").alias("loss_lines"),
            expr("count_if(year IS NOT NULL AND profit < 0) AS loss_years"),
        )
        .filter("total_profit < 0")
    )
    return products.select("product_id", "product_name", "category").join(
        unprofitable_products, "product_id", "right"
    )


def discount_band(discount: Column) -> Column:
    """Map a discount to its band in ``DISCOUNT_BANDS``, or to ``invalid`` if it is null or outside [0, 1]."""
    band = when(discount < 0, "invalid")
    for name, upper_bound in DISCOUNT_BANDS.items():
        band = band.when(discount <= upper_bound, name)
    return band.otherwise("invalid")


def compute_margin_by_discount(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute line count, revenue, profit and margin per category and ``discount_band``."""
    product_totals = lines.groupBy(
        "product_id", discount_band(col("discount")).alias("band")
    ).agg(
        count("*").alias("lines"),
        F.sum(to_cents(col("price"))).alias("price"),
        F.sum("profit").alias("profit"),
    )
    return (
        categorize_subtotals(product_totals, products)
        .groupBy("product_category", "band")
        .agg(
            F.sum("lines").alias("line_count"),
            sum_amounts("price").alias("revenue"),
            sum_amounts("profit").alias("total_profit"),
        )
        .withColumn("margin", safe_divide(col("total_profit"), col("revenue")))
    )


def compute_price_realization(
    lines: DataFrame, price_periods: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the ratio of revenue to list value as of the order date, per category and year.

    Amounts are summed only over ``priced_lines``: those with a price, a quantity and a positive list price.
    """
    valid_periods = price_periods.filter("price_per_product > 0").drop(
        "is_current", "previous_price"
    )
    list_value = to_cents(col("quantity") * col("price_per_product"))
    product_totals = (
        join_as_of_order_date(filter_dated_lines(lines), valid_periods, "product_id")
        .withColumns({"listed": list_value, "charged": to_cents(col("price"))})
        .withColumn("is_priced", expr("listed IS NOT NULL AND charged IS NOT NULL"))
        .groupBy("product_id", F.year("order_date").alias("year"))
        .agg(
            expr("count(*) AS lines"),
            expr("count_if(is_priced) AS priced"),
            expr("sum(listed) FILTER (WHERE is_priced) AS listed"),
            expr("sum(charged) FILTER (WHERE is_priced) AS charged"),
        )
    )
    return (
        categorize_subtotals(product_totals, products)
        .groupBy("product_category", "year")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("priced").alias("priced_lines"),
            sum_amounts("listed").alias("list_value"),
            sum_amounts("charged").alias("revenue"),
        )
        .withColumn("realization", safe_divide(col("revenue"), col("list_value")))
    )


def profit_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sub-category's yearly profit, year-over-year growth and share of its category."""
    return compute_yearly_growth(
        type_order_lines(spark, data_dir), archived_products(spark, data_dir)
    )


def daily_profit_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's daily profit with its year-to-date and trailing four-week totals."""
    return compute_daily_totals(
        type_order_lines(spark, data_dir), archived_products(spark, data_dir)
    )


def loss_making_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with an overall loss, with counts of their loss-making lines and years."""
    products = archived_products(spark, data_dir, ["product_name", "category"])
    return find_unprofitable_products(type_order_lines(spark, data_dir), products)


def profit_by_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, profit and margin per category and discount band."""
    return compute_margin_by_discount(
        type_order_lines(spark, data_dir), archived_products(spark, data_dir)
    )


def revenue_against_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue as a share of list value as of the order date, per category and year."""
    price_periods = product_price_history(spark, data_dir)
    return compute_price_realization(
        type_order_lines(spark, data_dir),
        price_periods,
        archived_products(spark, data_dir),
    )
