"""Market basket analysis. A basket is the set of distinct products in an order."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, expr

from tillworks.operators.baskets import (
    Baskets,
    frequent_pairs,
    page_rank,
    partner_counts,
)
from tillworks.operators.lookup import lookup
from tillworks.plans.products import archived_products
from tillworks.scratch import materialize, measure
from tillworks.session import run_concurrently
from tillworks.sources.deliveries import RAW_ORDERS

DEFAULT_MIN_SUPPORT = Fraction(1, 200)


def find_frequent_product_pairs(order_lines: DataFrame, min_orders: int) -> DataFrame:
    """Find product pairs in at least ``min_orders`` orders. ``lift`` is observed over expected co-occurrence."""
    baskets = Baskets.of(order_lines.select("order_id", "product_id"))
    pairs = frequent_pairs(baskets, min_orders).toDF(
        "product_a", "product_b", "orders_both", "orders_a", "orders_b"
    )
    return pairs.withColumn(
        "lift",
        expr(f"double(orders_both) * {baskets.count} / (double(orders_a) * orders_b)"),
    )


def compute_product_pagerank(
    order_lines: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute each co-purchased product's degree (``partners``) and PageRank ``score``.

    PageRank weights each edge by the number of shared orders.
    """
    baskets = Baskets.of(order_lines.select("order_id", "product_id"))
    degrees, scores = run_concurrently(
        order_lines.sparkSession,
        lambda: materialize(partner_counts(baskets)),
        lambda: page_rank(baskets, iterations, damping),
    )
    return degrees.join(scores, "item").withColumnRenamed("item", "product_id")


def find_frequent_sub_category_sets(
    order_lines: DataFrame, products: DataFrame, min_share: Fraction
) -> DataFrame:
    """Find sub-category itemsets of any size with support of at least ``min_share``.

    Support is relative to the orders that have at least one sub-category.
    """
    sub_categories = measure(products.select("product_id", "sub_category"))
    order_items = lookup(
        order_lines.select("order_id", "product_id"), product_id=sub_categories
    ).dropna()
    # The collected set is bounded by the number of sub-categories, regardless of order size.
    baskets = measure(
        order_items.groupBy("order_id")
        .agg(collect_set("sub_category").alias("items"))
        .select("items")
    )
    min_orders = max(1, ceil(min_share * baskets.row_count))
    # Subtract 0.5 so that floating-point error cannot shift the minimum order count.
    model = FPGrowth(minSupport=(min_orders - 0.5) / max(1, baskets.row_count)).fit(
        baskets.rows
    )
    return model.freqItemsets.selectExpr(
        "array_join(sort_array(items), '|') AS sub_categories",
        "size(items) AS set_size",
        "freq AS order_count",
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, min_orders: int = 3
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders, with their lift."""
    return find_frequent_product_pairs(RAW_ORDERS.read(spark, data_dir), min_orders)


def product_copurchase_rank(
    spark: SparkSession, data_dir: str, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Return each product's degree and PageRank centrality in the co-purchase graph."""
    return compute_product_pagerank(
        RAW_ORDERS.read(spark, data_dir), iterations, damping
    )


def frequent_sub_category_sets(
    spark: SparkSession, data_dir: str, min_share: Fraction = DEFAULT_MIN_SUPPORT
) -> DataFrame:
    """Return all sub-category itemsets with support of at least ``min_share`` (0.5% of orders by default)."""
    return find_frequent_sub_category_sets(
        RAW_ORDERS.read(spark, data_dir), archived_products(spark, data_dir), min_share
    )
