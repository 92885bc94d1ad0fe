"""Recommend products from the niches in which a customer buys.

A niche is a community of products bought by the same customers. Each product appears in two best seller lists: one
for its niche and one for the whole catalogue. The cost is linear in the number of purchases, even if one customer has
bought every product or every customer has bought the same product.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, bool_or, ceil, col, desc, expr, lit, row_number

from tillworks.operators.communities import item_communities
from tillworks.operators.lookup import lookup
from tillworks.operators.repeats import repeat_rows
from tillworks.operators.running import running_sums
from tillworks.operators.sieve import BloomFilter
from tillworks.plans.orders import filter_dated_lines, type_order_lines
from tillworks.scratch import materialize, measure

RECOMMENDATION_CUTOFF = date(2024, 7, 1)
NICHE_ITERATIONS = 3

WHOLE_CATALOGUE = "all"
EXPLODE_LISTS_SQL = f"explode(array(string(niche), '{WHOLE_CATALOGUE}')) AS list"

# Number of products per page when looking up a best seller list.
PAGE_SIZE = 16
PAGE_KEY_SQL = "list || ' ' || page AS place"

# Skew threshold: up to this many purchases, a customer's candidates are ranked in one task with a single shuffle.
PURCHASES_PER_TASK = 50_000


def recommend(lines: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` unpurchased products per customer as ``(customer_id, position, product_id)``.

    A product's score in a list is its share of the list's purchases times the customer's interest in that list; the
    higher of its scores is used. Interest is the customer's purchase count in the list, minus one for a niche, where
    a single purchase may be noise. With ``n`` purchases in a list, its top unpurchased products are among the first
    ``n + count``, so scoring only those gives the same result as scoring every product.
    """
    purchases = materialize(
        lines.select("customer_id", "product_id").dropna().distinct()
    )
    communities = item_communities(purchases, NICHE_ITERATIONS)
    niches = replace(
        communities, rows=communities.rows.toDF("product_id", "purchasers", "niche")
    )
    interests = materialize(
        lookup(purchases, product_id=niches)
        .selectExpr("customer_id", EXPLODE_LISTS_SQL)
        .groupBy("customer_id", "list")
        .agg(
            expr(f"count(*) - int(list != '{WHOLE_CATALOGUE}') AS interest"),
            expr(f"count(*) + {count} AS depth"),
        )
        .filter("interest > 0")
    )
    with_page_counts = interests.withColumn("pages", ceil(col("depth") / PAGE_SIZE))
    page_keys = repeat_rows(
        with_page_counts, times="pages", numbered_as="page"
    ).selectExpr("*", PAGE_KEY_SQL)
    candidates = (
        lookup(page_keys, place=measure(_build_best_seller_pages(niches.rows)))
        .selectExpr(
            "*",
            f"posexplode(slice(products, 1, int(least(depth - (page - 1) * {PAGE_SIZE}, {PAGE_SIZE}))))",
        )
        .selectExpr(
            "customer_id", "col AS product_id", "interest * shares[pos] AS score"
        )
        .union(purchases.selectExpr("customer_id", "product_id", "NULL"))
    )
    skewed_customers = measure(
        interests.filter(col("interest") > PURCHASES_PER_TASK).select("customer_id")
    )
    skewed, non_skewed = BloomFilter.of(skewed_customers).split(candidates)
    return _top_unpurchased_products(
        non_skewed.repartition("customer_id"), count
    ).union(_top_unpurchased_products(skewed, count))


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = RECOMMENDATION_CUTOFF,
    count: int = 10,
) -> DataFrame:
    """Recommend ``count`` unpurchased products per customer, using only lines ordered before ``cutoff``."""
    return recommend(
        filter_dated_lines(type_order_lines(spark, data_dir)).filter(
            col("order_date") < cutoff
        ),
        count,
    )


def _top_unpurchased_products(candidates: DataFrame, count: int) -> DataFrame:
    """Return each customer's top-scoring unpurchased products. A null score marks a product as already purchased."""
    rank_window = Window.partitionBy("customer_id").orderBy(desc("score"), "product_id")
    return (
        candidates.groupBy("customer_id", "product_id")
        .agg(
            F.max("score").alias("score"),
            bool_or(col("score").isNull()).alias("bought"),
        )
        .filter("NOT bought")
        .select(
            "customer_id",
            row_number().over(rank_window).alias("position"),
            "product_id",
        )
        .filter(col("position") <= count)
    )


def _build_best_seller_pages(products: DataFrame) -> DataFrame:
    """Split each list into pages keyed by ``place``, with ``products`` and their ``shares`` of the list's purchases."""
    ranked = running_sums(
        products.selectExpr("product_id", "purchasers", EXPLODE_LISTS_SQL),
        [desc("purchasers"), asc("product_id")],
        per=["list"],
        rank=lit(1),
        purchases=col("purchasers"),
    )
    return (
        ranked.groupBy("list", ceil(col("rank") / PAGE_SIZE).alias("page"))
        .agg(
            expr(
                "sort_array(collect_list(struct(rank, product_id, purchasers / purchases_total AS share))) AS top"
            )
        )
        .selectExpr(PAGE_KEY_SQL, "top.product_id AS products", "top.share AS shares")
    )
