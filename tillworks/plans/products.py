"""Product dimension (SCD Type 1): one row per product, upserted by each load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag

from tillworks.functions.numbers import to_cents
from tillworks.operators.history import VALIDITY_COLUMNS, history_from_sightings
from tillworks.operators.survivors import (
    latest_row_per_key,
    latest_values,
    min_row_per_key,
)
from tillworks.operators.upsert import upsert
from tillworks.sources.deliveries import RAW_PRODUCTS
from tillworks.tables import PRODUCT_ATTRIBUTES, SILVER_PRODUCTS


def cast_products(products: DataFrame) -> DataFrame:
    """Round prices to cents. Empty categories become null because partition paths cannot distinguish the two."""
    price = to_cents(
        col("price_per_product"), SILVER_PRODUCTS.fields["price_per_product"]
    )
    return products.withColumns(
        {"category": expr("nullif(category, '')"), "price_per_product": price}
    )


def deduplicate_products_per_load(raw_products: DataFrame) -> DataFrame:
    """Return one row per product id and load."""
    return min_row_per_key(
        cast_products(raw_products), ["product_id", "landed_at"], PRODUCT_ATTRIBUTES
    )


def upsert_products(stored: DataFrame, load: DataFrame) -> DataFrame:
    """Upsert one load into the silver products. Every incoming product gets a new timestamp, even if unchanged."""
    updates = deduplicate_products_per_load(load).withColumnRenamed(
        "landed_at", "last_updated_timestamp"
    )
    return upsert(stored, updates, "product_id")


def products_from_loads(raw_products: DataFrame) -> DataFrame:
    """Compute the result of applying ``upsert_products`` to each load, in one pass and regardless of row order."""
    # Null ids never match a stored row, so one such row is kept per load.
    typed = cast_products(raw_products).withColumn(
        "own_load", expr("if(product_id IS NULL, landed_at, NULL)")
    )
    latest = latest_row_per_key(
        typed, ["product_id", "own_load"], "landed_at", PRODUCT_ATTRIBUTES
    )
    return latest.selectExpr(
        "product_id", *PRODUCT_ATTRIBUTES, "landed_at AS last_updated_timestamp"
    )


def filter_redelivered_products(
    stored: DataFrame, updates: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Return stored products with a null-safe id match in ``updates``, or the unmatched ones with ``left_anti``."""
    update_ids = updates.selectExpr("product_id AS delivered_id").distinct()
    return stored.join(update_ids, expr("product_id <=> delivered_id"), how)


def select_latest_products(matched: DataFrame, updates: DataFrame) -> DataFrame:
    """Select the latest rows from matched stored products and updates. An older row never replaces a newer one."""
    existing = matched.withColumnRenamed("last_updated_timestamp", "landed_at")
    return products_from_loads(existing.unionByName(cast_products(updates)))


def upsert_latest_products(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert rows into the silver products. Updates may span multiple loads and arrive out of order."""
    latest = select_latest_products(
        filter_redelivered_products(stored, updates), updates
    )
    return filter_redelivered_products(stored, updates, "left_anti").unionByName(latest)


def current_product_values(
    raw_products: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Return the given ``attributes`` of ``products_from_loads`` for each non-null product id."""
    return latest_values(
        cast_products(raw_products),
        "product_id",
        "landed_at",
        PRODUCT_ATTRIBUTES,
        attributes,
    )


def deduplicate_with_counts(raw_products: DataFrame) -> DataFrame:
    """Return one raw row per load and product id, with total (``copies``) and distinct (``variants``) row counts."""
    keys = ["landed_at", "product_id"]
    variants = raw_products.groupBy(*keys, *PRODUCT_ATTRIBUTES).count()
    count_aggs = F.sum("count").alias("copies"), count("*").alias("variants")
    return min_row_per_key(variants, keys, PRODUCT_ATTRIBUTES, *count_aggs)


def price_periods(raw_products: DataFrame) -> DataFrame:
    """Return one row per product and list price validity period, with the previous price."""
    deduplicated = deduplicate_products_per_load(
        raw_products.filter("product_id IS NOT NULL")
    )
    previous_price = lag("price_per_product").over(
        Window.partitionBy("product_id").orderBy("valid_from")
    )
    periods = history_from_sightings(deduplicated, "product_id", ["price_per_product"])
    return periods.select(
        "product_id",
        *VALIDITY_COLUMNS,
        "price_per_product",
        previous_price.alias("previous_price"),
    )


def archived_products(
    spark: SparkSession,
    data_dir: str,
    attributes: Sequence[str] = ("category", "sub_category"),
) -> DataFrame:
    """Read all archived loads and return their ``current_product_values``."""
    return current_product_values(RAW_PRODUCTS.read(spark, data_dir), attributes)


def dedupe_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each load to one row per product, with counts that reveal conflicting source rows."""
    return deduplicate_with_counts(RAW_PRODUCTS.read(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the list price history that the upsert overwrites, with each period's previous price."""
    return price_periods(RAW_PRODUCTS.read(spark, data_dir))
