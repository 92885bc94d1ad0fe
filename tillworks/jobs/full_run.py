"""End-to-end pipeline for a single load: landing files to bronze, silver and gold."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.dates import utc
from tillworks.jobs.bronze import load_bronze
from tillworks.jobs.gold import build_gold
from tillworks.jobs.outcomes import Outcome, all_succeeded, require_success
from tillworks.jobs.silver import backfill_dimensions, build_silver
from tillworks.session import run_concurrently
from tillworks.sources.landing import Landing, restore_landing
from tillworks.tables import (
    BRONZE_TABLES,
    GOLD_PROFIT,
    LAYER_TABLES,
    SILVER_CUSTOMERS,
    SILVER_PRODUCTS,
    SILVER_TABLES,
)
from tillworks.warehouse import Warehouse

ARCHIVED_DELIVERY_TIME = utc(2025, 3, 2)


def run_full_pipeline(
    warehouse: Warehouse,
    landing: Landing,
    landed_at: datetime | None = None,
    *,
    current_only: bool = False,
) -> list[Outcome]:
    """Create any missing tables and build the layers in order, each from the previous layer's stored tables.

    Returns an outcome for each of the seven tables. After a failure, downstream layers are left unchanged.
    """
    outcomes, _ = run_concurrently(
        warehouse.spark,
        lambda: load_bronze(
            warehouse, {table: landing[table] for table in BRONZE_TABLES}, landed_at
        ),
        lambda: warehouse.create(*SILVER_TABLES, GOLD_PROFIT),
    )
    if all_succeeded(outcomes):
        outcomes += build_silver(warehouse, current_only=current_only)
    if all_succeeded(outcomes):
        outcomes.append(build_gold(warehouse))
    return outcomes + [
        Outcome.skipped(table) for table in LAYER_TABLES[len(outcomes) :]
    ]


def landing_to_gold_first_run(
    spark: SparkSession, data_dir: str, landed_at: datetime = ARCHIVED_DELIVERY_TIME
) -> DataFrame:
    """Run the pipeline on the archived landing files in an empty warehouse and return the gold table."""
    warehouse = Warehouse.scratch(spark)
    require_success(
        *run_full_pipeline(warehouse, restore_landing(spark, data_dir), landed_at)
    )
    return warehouse.read(GOLD_PROFIT)


def landing_to_gold_next_run(
    spark: SparkSession, data_dir: str, landed_at: datetime = ARCHIVED_DELIVERY_TIME
) -> DataFrame:
    """Backfill products and customers, run the pipeline on the archived landing files, and return the gold table."""
    warehouse = Warehouse.scratch(spark, SILVER_PRODUCTS, SILVER_CUSTOMERS)
    backfill_outcomes, landing = run_concurrently(
        spark,
        lambda: backfill_dimensions(warehouse, data_dir),
        lambda: restore_landing(spark, data_dir),
    )
    require_success(*backfill_outcomes)
    require_success(*run_full_pipeline(warehouse, landing, landed_at))
    return warehouse.read(GOLD_PROFIT)
