"""Quarantine order lines that would silently produce null or unknown values in the silver layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillworks.functions.dates import day_first_date
from tillworks.functions.numbers import to_cents
from tillworks.operators.lookup import lookup
from tillworks.plans.customers import clean_customer_records
from tillworks.scratch import measure
from tillworks.session import run_concurrently
from tillworks.sources.deliveries import RAW_ORDERS, RAW_PRODUCTS
from tillworks.tables import Table
from tillworks.warehouse import Warehouse

ACCEPTED_LINES = Table("bronze", "accepted_orders", RAW_ORDERS.fields)
QUARANTINED_LINES = Table(
    "bronze", "quarantined_orders", RAW_ORDERS.fields | {"reasons": "string"}
)

# Maps each quarantine reason to its SQL failure condition. Reasons are reported in this order.
LINE_CHECKS = {
    "bad_order_date": "ordered_on IS NULL",
    "bad_ship_date": "shipped_on IS NULL",
    "bad_profit": "profit_in_cents IS NULL",
    "shipped_before_ordered": "shipped_on < ordered_on",
    "unknown_product": "known_product IS NULL",
    "unknown_customer": "known_customer IS NULL",
}


def with_quarantine_reasons(
    delivered: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Add a ``reasons`` column to raw order lines: a comma-separated list of failed checks, empty if all pass."""
    product_ids, customer_ids = run_concurrently(
        delivered.sparkSession,
        lambda: measure(
            products.selectExpr("product_id", "true AS known_product").distinct()
        ),
        lambda: measure(
            customers.selectExpr("customer_id", "true AS known_customer").distinct()
        ),
    )
    typed_columns = {
        "ordered_on": day_first_date("order_date"),
        "shipped_on": day_first_date("ship_date"),
        "profit_in_cents": to_cents(col("profit")),
    }
    reasons_sql = ", ".join(
        f"if({condition}, '{reason}', NULL)"
        for reason, condition in LINE_CHECKS.items()
    )
    return (
        lookup(delivered, product_id=product_ids, customer_id=customer_ids)
        .withColumns(typed_columns)
        .selectExpr(*delivered.columns, f"concat_ws(',', {reasons_sql}) AS reasons")
    )


def quarantine(
    warehouse: Warehouse,
    delivered: DataFrame,
    products: DataFrame,
    customers: DataFrame,
) -> None:
    """Write each order line unchanged to the accepted table, or to the quarantine table with its failure reasons."""
    tables = ACCEPTED_LINES, QUARANTINED_LINES
    warehouse.create(*tables)
    checked_df = with_quarantine_reasons(delivered, products, customers)
    for table, staged in warehouse.stage_split(
        checked_df, col("reasons") == "", *tables
    ).items():
        warehouse.publish(table, [staged])


def quarantine_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate order lines against the products and cleaned customers of all loads and return the quarantine table."""
    warehouse = Warehouse.scratch(spark)
    products = RAW_PRODUCTS.read(spark, data_dir)
    customers = clean_customer_records(spark, data_dir)
    quarantine(warehouse, RAW_ORDERS.read(spark, data_dir), products, customers)
    return warehouse.read(QUARANTINED_LINES)
