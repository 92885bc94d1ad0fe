"""Least-squares fits per product group. Each has a closed-form solution, computed by aggregation without iterating."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    regr_intercept,
    regr_slope,
    when,
    year,
)

from tillworks.functions.evaluation import evaluate_once
from tillworks.functions.numbers import finite_or_null
from tillworks.plans.orders import (
    categorize_lines,
    categorize_subtotals,
    filter_dated_lines,
    type_order_lines,
)
from tillworks.plans.products import archived_products


def fit_margin_regressions(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Fit ``margin = intercept + slope * discount`` per sub-category. Coefficients are null if discount is constant."""
    valid_lines = lines.filter(
        (finite_or_null(col("price")) > 0) & col("discount").between(0, 1)
    )
    margins = valid_lines.withColumn(
        "margin", evaluate_once(col("profit") / col("price"))
    ).filter("margin IS NOT NULL")
    discount_varies = F.min("discount") < F.max("discount")
    return (
        categorize_lines(margins, products)
        .groupBy("product_category", "product_sub_category")
        .agg(
            count("*").alias("line_count"),
            when(discount_varies, regr_intercept("margin", "discount")).alias(
                "intercept"
            ),
            when(discount_varies, regr_slope("margin", "discount")).alias("slope"),
        )
    )


def forecast_next_year(
    lines: DataFrame, products: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Forecast monthly profit per category for the year after ``last_year``.

    The model has one level per calendar month and a shared linear trend. With whole years of history, a month's
    offset from the mean time of its calendar month depends only on its year. The slope is therefore a weighted sum
    of the profits, and months without orders need no zero-filling.
    """
    num_years = last_year - first_year + 1
    if num_years < 2:
        raise ValueError("a trend needs at least two years of history")
    months_from_centre = f"6 * (2 * year - {first_year + last_year})"
    sum_of_squares = 144 * num_years * (num_years**2 - 1)
    months_ahead = 6 * (num_years + 1)
    monthly_profit = (
        filter_dated_lines(lines)
        .groupBy(
            "product_id",
            year("order_date").alias("year"),
            F.month("order_date").alias("month"),
        )
        .agg(expr("coalesce(sum(profit), 0) AS profit"))
        .filter(col("year").between(first_year, last_year))
    )
    levels_sql = ", ".join(
        f"double(sum(if(month = {month}, profit, 0))) / {num_years}"
        for month in range(1, 13)
    )
    return (
        categorize_subtotals(monthly_profit, products)
        .groupBy("product_category")
        .agg(
            expr(
                f"double(sum({months_from_centre} * profit)) / {sum_of_squares} AS monthly_trend"
            ),
            expr(f"array({levels_sql}) AS levels"),
        )
        .selectExpr(
            "product_category", "monthly_trend", "posexplode(levels) AS (at, level)"
        )
        .selectExpr(
            "product_category",
            f"make_date({last_year + 1}, at + 1, 1) AS month",
            f"level + {months_ahead} * monthly_trend AS forecast_profit",
            "monthly_trend",
        )
    )


def discount_margin_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress margin on discount per sub-category to show how much discounts reduce profit."""
    return fit_margin_regressions(
        type_order_lines(spark, data_dir), archived_products(spark, data_dir)
    )


def monthly_profit_forecast(
    spark: SparkSession, data_dir: str, first_year: int = 2022, last_year: int = 2024
) -> DataFrame:
    """Forecast next year's monthly profit per category from a linear trend and yearly seasonality."""
    products = archived_products(spark, data_dir)
    return forecast_next_year(
        type_order_lines(spark, data_dir), products, first_year, last_year
    )
