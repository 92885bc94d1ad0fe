"""Approximate analytics using bounded-size sketches and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
    year,
)

from tillworks.operators.sampling import stratified_sample
from tillworks.plans.orders import categorize_lines, type_order_lines
from tillworks.plans.products import archived_products
from tillworks.sources.deliveries import RAW_ORDERS
from tillworks.tables import Table
from tillworks.warehouse import Warehouse

BUYER_SKETCHES = Table(
    "gold",
    "buyer_sketches",
    {
        "year": "int",
        "product_category": "string",
        "line_count": "bigint",
        "buyers": "binary",
    },
)
# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_PRECISION = 14

PERCENTILES = (1, 25, 50, 75, 99)
QUANTILE_ACCURACY = 10_000

HEAVY_HITTER_COLUMNS = {"customer": "customer_id", "product": "product_id"}


def store_buyer_sketches(warehouse: Warehouse, categorized_lines: DataFrame) -> None:
    """Store one HyperLogLog sketch of customer ids per year and category."""
    # Hash the id because the sketch ignores empty strings.
    buyer_sketch = hll_sketch_agg(xxhash64("customer_id"), SKETCH_PRECISION)
    sketches = (
        categorized_lines.filter("customer_id IS NOT NULL")
        .groupBy(year("order_date").alias("year"), "product_category")
        .agg(count("*").alias("line_count"), buyer_sketch.alias("buyers"))
    )
    warehouse.create(BUYER_SKETCHES)
    warehouse.replace(BUYER_SKETCHES, sketches)


def roll_up_buyers(sketches: DataFrame) -> DataFrame:
    """Merge the sketches to estimate distinct customers per year and category, per year, and overall."""
    return (
        sketches.rollup("year", "product_category")
        .agg(
            expr(
                "CASE grouping_id() WHEN 0 THEN 'year_category' WHEN 1 THEN 'year' ELSE 'all' END AS level"
            ),
            F.sum("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("customers"),
        )
        .select("level", "year", "product_category", "line_count", "customers")
    )


def estimate_profit_percentiles(categorized_lines: DataFrame) -> DataFrame:
    """Estimate the ``PERCENTILES`` of line profit per category, with a relative rank error of at most 1/10,000."""
    quantiles = percentile_approx(
        "profit", [percentile / 100 for percentile in PERCENTILES], QUANTILE_ACCURACY
    )
    return (
        categorized_lines.groupBy("product_category")
        .agg(count("profit").alias("line_count"), quantiles.alias("quantiles"))
        .selectExpr(
            "product_category", "line_count", "posexplode(quantiles) AS (at, profit)"
        )
        .select(
            "product_category",
            lit(list(PERCENTILES))[col("at")].alias("percent"),
            "line_count",
            "profit",
        )
    )


def find_heavy_hitters(order_lines: DataFrame, one_in: int) -> DataFrame:
    """Find the customers and products that appear in at least ``1 / one_in`` of the order lines.

    The first pass finds candidates using a fixed number of counters per task (Misra-Gries), with no false negatives.
    The second counts the candidates exactly and groups all other ids into one bucket to compute the total.
    """
    candidates = order_lines.freqItems(
        list(HEAVY_HITTER_COLUMNS.values()), support=1 / (2 * one_in)
    ).first()
    keys = [
        struct(
            lit(dimension).alias("dimension"),
            when(col(column).isin(ids), col(column)).alias("id"),
        )
        for (dimension, column), ids in zip(HEAVY_HITTER_COLUMNS.items(), candidates)
    ]
    return (
        order_lines.select(inline(array(keys)))
        .groupBy("dimension", "id")
        .agg(count("*").alias("estimated_lines"))
        .withColumn(
            "total_lines",
            F.sum("estimated_lines").over(Window.partitionBy("dimension")),
        )
        .filter(f"id IS NOT NULL AND estimated_lines * {one_in} >= total_lines")
    )


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per year and category, per year and overall, from one set of stored sketches."""
    warehouse = Warehouse.scratch(spark)
    store_buyer_sketches(warehouse, _read_categorized_lines(spark, data_dir))
    return roll_up_buyers(warehouse.read(BUYER_SKETCHES))


def approx_profit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of line profit for each product category."""
    return estimate_profit_percentiles(_read_categorized_lines(spark, data_dir))


def approx_heavy_order_keys(
    spark: SparkSession, data_dir: str, one_in: int = 200
) -> DataFrame:
    """Return the heavy-hitter customers and products in the order lines."""
    return find_heavy_hitters(RAW_ORDERS.read(spark, data_dir), one_in)


def audit_sample_of_orders(
    spark: SparkSession, data_dir: str, one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of order lines (1% by default), stratified by year.

    ``weight`` scales the sample up to the full year.
    """
    order_lines = type_order_lines(spark, data_dir).selectExpr(
        "year(order_date) AS year",
        "row_id",
        "order_id",
        "customer_id",
        "order_date",
        "profit",
    )
    return stratified_sample(order_lines, "year", one_in, seed)


def _read_categorized_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return categorize_lines(
        type_order_lines(spark, data_dir), archived_products(spark, data_dir)
    )
