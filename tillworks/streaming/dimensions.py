"""Maintain the product and customer dimensions from streams with out-of-order records."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillworks.jobs.changes import apply_changes, signed_changes
from tillworks.jobs.customer_history import REVISABLE_HISTORY, SIGHTINGS, revise_history
from tillworks.plans.products import filter_redelivered_products, select_latest_products
from tillworks.scratch import batch_scratch, materialize
from tillworks.sources.deliveries import RAW_CUSTOMERS, RAW_PRODUCTS
from tillworks.streaming.sink import start_feeding
from tillworks.tables import SILVER_PRODUCTS
from tillworks.warehouse import Warehouse

REVISABLE_PRODUCTS = replace(
    SILVER_PRODUCTS, name="revisable_products", incremental=True
)


def start_product_upsert(
    warehouse: Warehouse, products: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert streamed products by timestamp, so that an older record never overwrites a newer one.

    New products are appended. A category partition is rewritten only if one of its existing rows is superseded.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with batch_scratch(warehouse.spark) as scratch:
            matched_df = materialize(
                filter_redelivered_products(
                    warehouse.read(REVISABLE_PRODUCTS), batch_df
                ),
                scratch,
            )
            changes = signed_changes(
                matched_df, select_latest_products(matched_df, batch_df), scratch
            )
            apply_changes(
                warehouse,
                REVISABLE_PRODUCTS,
                changes,
                ["product_id", "last_updated_timestamp"],
                batch_id,
            )

    return start_feeding(warehouse, REVISABLE_PRODUCTS, products, upsert_batch, every)


def start_customer_history(
    warehouse: Warehouse, customers: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Clean streamed customer records and maintain their null-safe history. Late records are never dropped."""
    warehouse.create(SIGHTINGS)
    return start_feeding(
        warehouse,
        REVISABLE_HISTORY,
        customers,
        partial(revise_history, warehouse),
        every,
    )


def stream_products_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived product records and return the upserted products table."""
    warehouse = Warehouse.scratch(spark)
    start_product_upsert(
        warehouse, RAW_PRODUCTS.stream(spark, data_dir)
    ).awaitTermination()
    return warehouse.read(REVISABLE_PRODUCTS)


def stream_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived customer records and return the resulting null-safe history."""
    warehouse = Warehouse.scratch(spark)
    start_customer_history(
        warehouse, RAW_CUSTOMERS.stream(spark, data_dir)
    ).awaitTermination()
    return warehouse.read(REVISABLE_HISTORY).drop("shard")
