"""Ingest landing files into bronze. Each load overwrites the tables and records its load timestamp."""

from __future__ import annotations

import logging
from datetime import datetime, timezone
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr

from tillworks.functions.dates import to_micros
from tillworks.jobs.outcomes import Outcome, run_steps_concurrently, require_success
from tillworks.scratch import create_scratch_folder
from tillworks.sources.deliveries import CUSTOMER_WORKBOOKS
from tillworks.sources.landing import Landing, land, read_landing, restore_landing
from tillworks.tables import (
    BRONZE_CUSTOMERS,
    BRONZE_ORDERS,
    BRONZE_PRODUCTS,
    BRONZE_TABLES,
    Table,
)
from tillworks.warehouse import Warehouse

log = logging.getLogger(__name__)

ID_COLUMNS = {
    BRONZE_PRODUCTS: "product_id",
    BRONZE_CUSTOMERS: "customer_id",
    BRONZE_ORDERS: "row_id",
}

# One quarantine table per bronze table, with the file path of each unreadable document in its last JSON or workbook load.
QUARANTINE_TABLES = {
    table: Table("bronze", f"unreadable_{table.name}", {"file_path": "string"})
    for table in BRONZE_TABLES
}


def load_bronze(
    warehouse: Warehouse, landing: Landing, landed_at: datetime | None = None
) -> list[Outcome]:
    """Overwrite each bronze table that has landing files. A failed load does not stop the others.

    ``landed_at`` (default: now) identifies the load. Silver uses it as the load timestamp and applies each load only once.
    """
    load_time = to_micros(landed_at or datetime.now(timezone.utc))
    load_steps = {
        table: partial(_load_table, warehouse, table, path, load_time)
        for table, path in landing.items()
    }
    return run_steps_concurrently(warehouse.spark, load_steps)


def stage_with_quarantine(
    warehouse: Warehouse, df: DataFrame, table: Table, quarantine_table: Table
) -> dict[Table, str]:
    """Stage ``readable`` rows for the target table and quarantine the rest, logging a warning if any are quarantined."""
    metrics = Observation()
    observed_df = df.observe(metrics, expr("count_if(NOT readable) AS documents"))
    staged_paths = warehouse.stage_split(
        observed_df, col("readable"), table, quarantine_table
    )
    if metrics.get["documents"]:
        log.warning(
            "%s: skipped %d unreadable document(s), listed in %s",
            table,
            metrics.get["documents"],
            quarantine_table,
        )
    return staged_paths


def ingest(spark: SparkSession, landing: Landing) -> DataFrame:
    """Load the landing files for a single bronze table into a scratch warehouse and return that table."""
    warehouse, (table,) = Warehouse.scratch(spark), landing
    require_success(*load_bronze(warehouse, landing))
    return warehouse.read(table)


def ingest_products_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived product CSV files and return ``bronze.products``."""
    return ingest(spark, restore_landing(spark, data_dir, [BRONZE_PRODUCTS]))


def ingest_customers_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived CSV exports of the customer worksheet and return ``bronze.customers``."""
    return ingest(spark, restore_landing(spark, data_dir, [BRONZE_CUSTOMERS]))


def ingest_customers_workbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived ``.xlsx`` customer workbooks and return ``bronze.customers``."""
    landing_dir = f"{create_scratch_folder(spark)}/customers.xlsx"
    land(CUSTOMER_WORKBOOKS.read(spark, data_dir), landing_dir)
    return ingest(spark, {BRONZE_CUSTOMERS: landing_dir})


def ingest_orders_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived JSON order files and return ``bronze.orders``."""
    return ingest(spark, restore_landing(spark, data_dir, [BRONZE_ORDERS]))


def load_bronze_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived files twice to exercise idempotency, and return row and ID counts per bronze table."""
    warehouse = Warehouse.scratch(spark)
    landing = restore_landing(spark, data_dir)
    load_bronze(warehouse, landing)
    return reduce(
        DataFrame.unionByName,
        (
            _summarize_load(warehouse, outcome)
            for outcome in load_bronze(warehouse, landing)
        ),
    )


def _load_table(warehouse: Warehouse, table: Table, path: str, load_time: int) -> None:
    warehouse.create(table)
    raw_df = read_landing(warehouse.spark, table, path)
    if "readable" not in raw_df.columns:
        warehouse.replace(table, raw_df, load_time)
        return
    warehouse.create(QUARANTINE_TABLES[table])
    for target, staged_path in stage_with_quarantine(
        warehouse, raw_df, table, QUARANTINE_TABLES[table]
    ).items():
        warehouse.publish(target, [staged_path], load_time)


def _summarize_load(warehouse: Warehouse, outcome: Outcome) -> DataFrame:
    id_column = ID_COLUMNS[outcome.table]
    return warehouse.read(outcome.table).selectExpr(
        f"'{outcome.table.name}' AS table_name",
        f"{outcome.succeeded} AS succeeded",
        "count(*) AS row_count",
        f"count_if({id_column} IS NULL) AS rows_without_id",
        f"count(DISTINCT {id_column}) AS distinct_ids",
    )
