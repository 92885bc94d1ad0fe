"""Replay the archive through the silver jobs in a scratch warehouse to inspect their output."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillworks.jobs.catalog import count_rows_by_partition
from tillworks.jobs.merging import LoadMerge
from tillworks.jobs.outcomes import attempt, require_success
from tillworks.jobs.silver import (
    ARCHIVE_SOURCES,
    BRONZE_SOURCES,
    CUSTOMER_MERGE,
    PRODUCT_MERGE,
    backfill_silver,
    build_silver,
    for_both_feeds,
)
from tillworks.session import run_concurrently
from tillworks.sources.deliveries import RAW_ORDERS, in_load, load_times
from tillworks.tables import (
    BRONZE_ORDERS,
    BRONZE_TABLES,
    SILVER_CUSTOMERS,
    SILVER_ORDERS,
    SILVER_PRODUCTS,
    SILVER_TABLES,
)
from tillworks.warehouse import Warehouse


def silver_products_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the archived loads sequentially and return ``silver.products``."""
    return _merge_archive(spark, data_dir, PRODUCT_MERGE)


def silver_customers_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and merge the archived loads sequentially and return ``silver.customers``."""
    return _merge_archive(spark, data_dir, CUSTOMER_MERGE)


def silver_orders_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill silver and return ``silver.orders_information``, with one row per order line and customer version."""
    warehouse = Warehouse.scratch(spark, *SILVER_TABLES)
    require_success(*backfill_silver(warehouse, data_dir))
    return warehouse.read(SILVER_ORDERS)


def build_silver_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the latest load from bronze on top of all earlier loads and return row counts per silver table and partition."""
    warehouse = Warehouse.scratch(spark, *BRONZE_TABLES, *SILVER_TABLES)
    setup_outcomes, _ = run_concurrently(
        spark,
        lambda: for_both_feeds(warehouse, data_dir, _write_latest_load_to_bronze),
        lambda: warehouse.replace(BRONZE_ORDERS, RAW_ORDERS.read(spark, data_dir)),
    )
    require_success(*setup_outcomes)
    require_success(*build_silver(warehouse))
    return reduce(
        DataFrame.unionByName,
        (count_rows_by_partition(warehouse, table) for table in SILVER_TABLES),
    )


def silver_merge_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash in both merges between staging and publishing the latest load, then restart them twice.

    Returns row counts per table and load, which match those of an uninterrupted run.
    """
    warehouse = Warehouse.scratch(spark, SILVER_PRODUCTS, SILVER_CUSTOMERS)
    require_success(*for_both_feeds(warehouse, data_dir, _stage_latest_load))
    for _ in range(2):
        restarted_warehouse = Warehouse(spark, warehouse.root, warehouse.schema_prefix)
        require_success(*for_both_feeds(restarted_warehouse, data_dir, LoadMerge.apply))
    products_df = warehouse.read(SILVER_PRODUCTS).selectExpr(
        "'products'", "last_updated_timestamp", "product_id", "1"
    )
    customers_df = warehouse.read(SILVER_CUSTOMERS).selectExpr(
        "'customers'", "valid_from", "customer_id", "is_current"
    )
    return (
        products_df.union(customers_df)
        .toDF("table_name", "load_time", "id", "is_current")
        .groupBy("table_name", "load_time")
        .agg(
            expr("count(*) AS row_count"),
            expr("count_if(id IS NULL) AS null_id_rows"),
            expr("count_if(is_current = 0) AS closed_rows"),
        )
    )


def _merge_archive(spark: SparkSession, data_dir: str, merge: LoadMerge) -> DataFrame:
    warehouse = Warehouse.scratch(spark, merge.table)
    raw_df = ARCHIVE_SOURCES[merge].read(spark, data_dir)
    require_success(attempt(merge.table, partial(merge.apply, warehouse, raw_df)))
    return warehouse.read(merge.table)


def _write_latest_load_to_bronze(
    merge: LoadMerge, warehouse: Warehouse, delivered: DataFrame
) -> None:
    timestamps = load_times(delivered)
    merge.apply(warehouse, delivered, timestamps[:-1])
    if timestamps:
        warehouse.replace(
            BRONZE_SOURCES[merge],
            delivered.filter(in_load(timestamps[-1])),
            timestamps[-1],
        )


def _stage_latest_load(
    merge: LoadMerge, warehouse: Warehouse, delivered: DataFrame
) -> None:
    timestamps = load_times(delivered)
    merge.apply(warehouse, delivered, timestamps[:-1])
    if timestamps:
        merge.stage(warehouse, delivered, timestamps[-1])
