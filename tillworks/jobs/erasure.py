"""Data retention: erase the PII (names and contact details) of long-inactive customers while preserving profit totals."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tillworks.folders import Folder
from tillworks.functions.dates import utc, utc_date
from tillworks.jobs.gold import build_gold
from tillworks.jobs.outcomes import (
    Outcome,
    attempt,
    run_steps_concurrently,
    require_success,
)
from tillworks.jobs.silver import backfill_silver
from tillworks.operators.lookup import lookup
from tillworks.operators.sieve import BloomFilter
from tillworks.plans.orders import type_order_lines
from tillworks.scratch import SizedDataFrame, measure
from tillworks.session import run_concurrently
from tillworks.sources.deliveries import RAW_CUSTOMERS
from tillworks.tables import (
    BRONZE_CUSTOMERS,
    GOLD_PROFIT,
    SILVER_CUSTOMERS,
    SILVER_ORDERS,
    SILVER_TABLES,
    Table,
)
from tillworks.warehouse import Warehouse

# Replacement value for each PII column, applied to the tables that have that column.
ERASED_VALUES = {
    "customer_name": "erased",
    "email": None,
    "phone": None,
    "address": None,
}
PERSONAL_TABLES = (BRONZE_CUSTOMERS, SILVER_CUSTOMERS, SILVER_ORDERS)
DEFAULT_INACTIVITY_CUTOFF = utc(2023, 7, 1)


class IncompleteErasureError(RuntimeError):
    """Raised when PII was erased from a table but may remain in directories written by earlier runs."""


def find_inactive_customers(
    customers_df: DataFrame, order_lines_df: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return customer IDs loaded before the cutoff that have no typed order line undated or dated on or after that day."""
    known_ids_df = (
        customers_df.filter(col("landed_at") < cutoff)
        .select("customer_id")
        .dropna()
        .distinct()
    )
    is_recent = col("order_date").isNull() | (
        col("order_date") >= utc_date(lit(cutoff))
    )
    return known_ids_df.join(
        order_lines_df.filter(is_recent).select("customer_id").distinct(),
        "customer_id",
        "left_anti",
    )


def erase_customers(warehouse: Warehouse, customer_ids_df: DataFrame) -> list[Outcome]:
    """Erase the given customers' PII from bronze and silver, rebuild gold, and purge stale copies of all four tables.

    The job is idempotent and deletes no rows. Only copies written by this ``Warehouse`` are purged; if others
    remain, the table's outcome holds an ``IncompleteErasureError`` that lists them for the retention job.
    """
    erasure_ids = measure(
        customer_ids_df.selectExpr("customer_id", "true AS is_due").distinct()
    )
    bloom_filter = BloomFilter.of(
        replace(erasure_ids, rows=erasure_ids.rows.select("customer_id"))
    )
    steps = {
        table: partial(_erase_from_table, warehouse, table, erasure_ids, bloom_filter)
        for table in PERSONAL_TABLES
    }
    erasure_outcomes = run_steps_concurrently(warehouse.spark, steps)
    gold_outcome = (
        build_gold(warehouse)
        if erasure_outcomes[-1].succeeded
        else Outcome.skipped(GOLD_PROFIT)
    )
    return [
        (
            attempt(
                outcome.table, partial(_purge_stale_copies, warehouse, outcome.table)
            )
            if outcome.succeeded
            else outcome
        )
        for outcome in (*erasure_outcomes, gold_outcome)
    ]


def erase_inactive_customers(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_INACTIVITY_CUTOFF
) -> DataFrame:
    """Erase the PII of customers with no orders since the cutoff and return the rebuilt gold table."""
    warehouse = Warehouse.scratch(spark, BRONZE_CUSTOMERS, *SILVER_TABLES, GOLD_PROFIT)
    raw_df = RAW_CUSTOMERS.read(spark, data_dir)
    run_concurrently(
        spark,
        lambda: warehouse.replace(BRONZE_CUSTOMERS, raw_df),
        lambda: require_success(
            *backfill_silver(warehouse, data_dir), build_gold(warehouse)
        ),
    )
    inactive_ids_df = find_inactive_customers(
        raw_df, type_order_lines(spark, data_dir), cutoff
    )
    require_success(*erase_customers(warehouse, inactive_ids_df))
    return warehouse.read(GOLD_PROFIT)


def _erase_from_table(
    warehouse: Warehouse, table: Table, due: SizedDataFrame, sieve: BloomFilter
) -> None:
    """Rewrite a table with PII erased. Only Bloom filter matches are shuffled; the rest are already read by partition."""
    erasure_exprs = {
        column: when(col("is_due"), lit(value)).otherwise(col(column))
        for column, value in ERASED_VALUES.items()
        if column in table.fields
    }
    candidates_df, unaffected_df = sieve.split(warehouse.read(table))
    redacted_df = (
        lookup(candidates_df, customer_id=due).withColumns(erasure_exprs).drop("is_due")
    )
    if table.many_partitions:
        redacted_df = redacted_df.hint("rebalance", table.partition_by)
    warehouse.replace(table, unaffected_df.unionByName(redacted_df), clustered=True)


def _purge_stale_copies(warehouse: Warehouse, table: Table) -> None:
    warehouse.drop_previous(table)
    if stale_paths := [
        path
        for path in warehouse.unused_folders(table)
        if Folder(warehouse.spark, path).size_bytes()
    ]:
        raise IncompleteErasureError(
            f"erased, but these folders of earlier runs must still be removed: {', '.join(stale_paths)}"
        )
