"""Incremental pipeline for an archive whose loads may arrive in parts and out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tillworks.functions.numbers import sum_amounts
from tillworks.functions.text import UNKNOWN
from tillworks.jobs.customer_history import REVISABLE_HISTORY
from tillworks.jobs.order_ledger import ORDER_LINES, refresh_order_ledger
from tillworks.jobs.outcomes import (
    Outcome,
    all_succeeded,
    attempt,
    run_steps_concurrently,
)
from tillworks.jobs.running_gold import (
    RUNNING_PROFIT,
    refresh_running_gold,
    regroup_running_gold,
)
from tillworks.plans.orders import Dimensions
from tillworks.session import run_concurrently
from tillworks.sources.deliveries import RAW_CUSTOMERS, RAW_ORDERS, RAW_PRODUCTS
from tillworks.streaming.dimensions import (
    REVISABLE_PRODUCTS,
    start_customer_history,
    start_product_upsert,
)
from tillworks.warehouse import Warehouse


def run_incrementally(warehouse: Warehouse, archive_dir: str) -> list[Outcome]:
    """Update products, customer history, order lines and gold from the new files in the archive.

    All four tables then match a full rebuild, so a late-arriving product or customer re-aggregates previously
    processed order lines. A run with no new files is a no-op, and an interrupted run is completed by the next one.
    """
    spark = warehouse.spark

    def upsert_products() -> None:
        start_product_upsert(
            warehouse, RAW_PRODUCTS.stream(spark, archive_dir)
        ).awaitTermination()

    def merge_customers() -> None:
        start_customer_history(
            warehouse, RAW_CUSTOMERS.stream(spark, archive_dir)
        ).awaitTermination()

    def refresh_gold() -> None:
        current_customers_df = (
            warehouse.read(REVISABLE_HISTORY)
            .filter("is_current = 1")
            .select("customer_id", "customer_name")
        )
        dimensions = Dimensions.of(
            warehouse.read(REVISABLE_PRODUCTS), current_customers_df
        )
        dimensions_version = str(
            [
                warehouse.version(table).batch
                for table in (REVISABLE_PRODUCTS, REVISABLE_HISTORY)
            ]
        )
        regroup_running_gold(warehouse, dimensions, dimensions_version)
        refresh_running_gold(
            warehouse, RAW_ORDERS.stream(spark, archive_dir), dimensions
        )

    def refresh_dimensions_and_gold() -> list[Outcome]:
        outcomes = run_steps_concurrently(
            spark,
            {REVISABLE_PRODUCTS: upsert_products, REVISABLE_HISTORY: merge_customers},
        )
        gold_outcome = (
            attempt(RUNNING_PROFIT, refresh_gold)
            if all_succeeded(outcomes)
            else Outcome.skipped(RUNNING_PROFIT)
        )
        return [*outcomes, gold_outcome]

    (*dimension_outcomes, gold_outcome), ledger_outcome = run_concurrently(
        spark,
        refresh_dimensions_and_gold,
        lambda: attempt(
            ORDER_LINES,
            lambda: refresh_order_ledger(
                warehouse, RAW_ORDERS.stream(spark, archive_dir)
            ),
        ),
    )
    return [*dimension_outcomes, ledger_outcome, gold_outcome]


def summarize_gold(warehouse: Warehouse) -> DataFrame:
    """Aggregate the running gold table by year and category, including a count of lines whose customer is not loaded yet."""
    return (
        warehouse.read(RUNNING_PROFIT)
        .groupBy("year", "product_category")
        .agg(
            count("*").alias("gold_rows"),
            F.sum("line_count").alias("line_count"),
            expr(
                f"sum(if(customer_name = '{UNKNOWN}', line_count, 0)) AS unknown_customer_lines"
            ),
            sum_amounts("total_profit").alias("total_profit"),
        )
    )
