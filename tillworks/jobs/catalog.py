"""Create and describe the bronze, silver and gold tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tillworks.jobs.outcomes import run_steps_concurrently, require_success
from tillworks.sources.deliveries import RAW_CUSTOMERS, RAW_ORDERS, RAW_PRODUCTS
from tillworks.tables import (
    BRONZE_CUSTOMERS,
    BRONZE_ORDERS,
    BRONZE_PRODUCTS,
    LAYER_TABLES,
    Table,
)
from tillworks.warehouse import Warehouse


def describe_layers(warehouse: Warehouse) -> DataFrame:
    """Return one row per column of the seven layer tables, with its catalog metadata and the table's row count."""
    return reduce(
        DataFrame.unionByName,
        (_describe_table(warehouse, table) for table in LAYER_TABLES),
    )


def count_rows_by_partition(warehouse: Warehouse, table: Table) -> DataFrame:
    """Count the rows in each partition of a table, casting the partition value to a string."""
    counts_df = warehouse.read(table).groupBy(table.partition_by).count()
    return counts_df.selectExpr(
        f"'{table.name}' AS table_name",
        f"string({table.partition_by}) AS partition_value",
        "count AS row_count",
    )


def create_layer_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the layer tables, populate bronze, rerun table creation, and return the schemas and row counts."""
    warehouse = Warehouse.scratch(spark, *LAYER_TABLES)
    sources = {
        BRONZE_PRODUCTS: RAW_PRODUCTS,
        BRONZE_CUSTOMERS: RAW_CUSTOMERS,
        BRONZE_ORDERS: RAW_ORDERS,
    }
    load_steps = {
        table: partial(warehouse.replace, table, source.read(spark, data_dir))
        for table, source in sources.items()
    }
    require_success(*run_steps_concurrently(spark, load_steps))
    warehouse.create(*LAYER_TABLES)
    return describe_layers(warehouse)


def _describe_table(warehouse: Warehouse, table: Table) -> DataFrame:
    qualified_name = warehouse.catalog_name(table)
    catalog_columns = warehouse.spark.catalog.listColumns(qualified_name)
    columns_sql = ", ".join(
        f"('{column.name}', '{column.dataType}', {column.isPartition})"
        for column in catalog_columns
    )
    return (
        warehouse.spark.table(qualified_name)
        .agg(count("*").alias("table_rows"))
        .selectExpr(
            f"'{table.layer}' AS layer",
            f"'{table.name}' AS table_name",
            f"inline(array({columns_sql})) AS (column_name, data_type, is_partition)",
            "table_rows",
        )
    )
