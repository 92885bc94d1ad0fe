"""Read-only audits and dry runs of the product and customer merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, when

from tillworks.operators.history import build_change_condition
from tillworks.operators.survivors import min_row
from tillworks.plans.customers import (
    deduplicate_customers_per_load,
    silver_versions_with_id,
)
from tillworks.plans.products import cast_products
from tillworks.sources.deliveries import RAW_CUSTOMERS, RAW_PRODUCTS, in_latest_load
from tillworks.tables import CUSTOMER_ATTRIBUTES, PRODUCT_ATTRIBUTES


def preview_merge(history: DataFrame, load: DataFrame) -> DataFrame:
    """Return the ``action`` that merging a load into the silver history would take for each customer.

    ``missed`` marks a change to or from null, which the merge does not detect. ``restamped_versions`` counts the
    closed versions whose ``valid_to`` would be overwritten.
    """
    attributes_struct = f"struct({', '.join(CUSTOMER_ATTRIBUTES)})"
    stored = history.filter("customer_id IS NOT NULL").selectExpr(
        "customer_id", "is_current", f"{attributes_struct} AS old"
    )
    updates = deduplicate_customers_per_load(load).selectExpr(
        "customer_id", f"{attributes_struct} AS new"
    )
    action_sql = """CASE
        WHEN every(old IS NULL) THEN 'insert'
        WHEN every(new IS NULL) THEN 'absent'
        WHEN any(is_current = 1 AND conflicts) THEN 'new_version'
        WHEN any(is_current = 1 AND old != new) THEN 'missed'
        ELSE 'unchanged' END"""
    return (
        stored.join(updates, "customer_id", "full")
        .withColumn(
            "conflicts",
            expr(
                build_change_condition(
                    "old", "new", CUSTOMER_ATTRIBUTES, null_safe=False
                )
            ),
        )
        .groupBy("customer_id")
        .agg(
            expr(action_sql).alias("action"),
            expr("count_if(is_current = 0 AND conflicts) AS restamped_versions"),
        )
    )


def overlapping_versions(history: DataFrame, key: str) -> DataFrame:
    """Find same-key version pairs with overlapping validity periods. Assumes at most one version per key and load."""
    overlap_condition = (
        "earlier.valid_from < later.valid_from AND later.valid_from < earlier.valid_to"
    )
    return (
        history.filter(f"{key} IS NOT NULL AND valid_from < valid_to")
        .groupBy(key)
        .agg(expr("collect_list(struct(valid_from, valid_to, is_current)) AS periods"))
        .filter("size(periods) > 1")
        .selectExpr(key, "periods", "explode(periods) AS earlier")
        .selectExpr(
            key,
            "earlier",
            f"explode(filter(periods, later -> {overlap_condition})) AS later",
        )
        .selectExpr(
            key,
            "earlier.valid_from AS earlier_from",
            "later.valid_from AS later_from",
            "least(earlier.valid_to, later.valid_to) AS overlap_to",
            "1 IN (earlier.is_current, later.is_current) AS with_current",
        )
    )


def upsert_effects(raw_products: DataFrame) -> DataFrame:
    """Compute per-load metrics for upserting the loads in order, in one pass and without running the upserts."""
    previous_row = lag("new").over(
        Window.partitionBy("product_id").orderBy("landed_at")
    )
    load_metrics = (
        cast_products(raw_products)
        .groupBy("product_id", "landed_at")
        .agg(min_row(PRODUCT_ATTRIBUTES).alias("new"), count("*").alias("copies"))
        .withColumn("old", when(col("product_id").isNotNull(), previous_row))
        .groupBy("landed_at")
        .agg(
            expr("sum(copies) AS source_rows"),
            expr("sum(copies - 1) AS duplicates_dropped"),
            expr("count_if(old IS NULL) AS inserted"),
            expr("count_if(old != new) AS changed"),
            expr("count_if(old = new) AS unchanged"),
            expr(
                "count_if(old IS NOT NULL AND old.category IS DISTINCT FROM new.category) AS moved_category"
            ),
        )
    )
    # The unpartitioned window is safe: it has one row per load, regardless of load size.
    prior_row_count = F.sum("inserted").over(Window.orderBy("landed_at")) - col(
        "inserted"
    )
    return load_metrics.withColumn(
        "untouched", prior_row_count - col("changed") - col("unchanged")
    )


def customer_merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the latest customer load against the history of all earlier loads, flagging undetected changes."""
    raw_customers = RAW_CUSTOMERS.read(spark, data_dir)
    is_latest_load = in_latest_load(raw_customers)
    return preview_merge(
        silver_versions_with_id(raw_customers.filter(~is_latest_load)),
        raw_customers.filter(is_latest_load),
    )


def customer_history_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlaps in the silver customer history caused by overwriting ``valid_to`` on closed versions."""
    return overlapping_versions(
        silver_versions_with_id(RAW_CUSTOMERS.read(spark, data_dir)), "customer_id"
    )


def product_upsert_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserts, attribute changes, timestamp-only updates and untouched products for each load."""
    return upsert_effects(RAW_PRODUCTS.read(spark, data_dir))
