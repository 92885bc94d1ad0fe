"""Data profiling of source columns, before and after cleaning."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, struct

from tillworks.functions.text import INVALID_PHONE, MISSING_CELL
from tillworks.plans.customers import clean_values
from tillworks.scratch import materialize
from tillworks.session import overriding, get_shuffle_partitions
from tillworks.sources.deliveries import RAW_CUSTOMERS, RAW_ORDERS, RAW_PRODUCTS

# Keep partitions small: a task holds every distinct value in memory, which takes about 20 times its input size.
SMALL_TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}
CELLS_PER_TASK = 3_000_000

# Metric names and their conditions, counted over the rows retained after cleaning.
CLEANING_EFFECTS = {
    "rows_out": "true",
    "names_changed": "customer_name != raw.customer_name",
    "emails_changed": "email != raw.email",
    "addresses_changed": "address != raw.address",
    "names_empty": "customer_name = ''",
    "phones_invalid": f"phone = '{INVALID_PHONE}'",
    "phones_extended": "contains(phone, 'x')",
}


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact row, null, distinct and empty counts and the maximum string length for each column.

    The table is scanned once and unpivoted to one row per cell, with one value column per data type. Equal values
    are counted before the shuffle. A zero-count placeholder per column ensures empty tables are still profiled.
    """
    dtypes = dict.fromkeys(["string", *(dtype for _, dtype in df.dtypes)])
    value_cols = {dtype: f"slot_{index}" for index, dtype in enumerate(dtypes)}

    def build_struct_sql(name: str, column_type: str) -> str:
        values = {dtype: f"CAST(NULL AS {dtype})" for dtype in dtypes} | {
            column_type: f"`{name}`"
        }
        fields_sql = ", ".join(
            f"{values[dtype]} AS {value_col}" for dtype, value_col in value_cols.items()
        )
        return f"struct('{name}' AS column_name, {column_type == 'string'} AS is_text, {fields_sql})"

    unpivot_sql = f"inline(array({', '.join(build_struct_sql(name, dtype) for name, dtype in df.dtypes)}))"
    placeholder_row = df.sparkSession.range(1).select(
        [lit(None).cast(dtype).alias(name) for name, dtype in df.dtypes]
    )
    is_null = " AND ".join(f"{value_col} IS NULL" for value_col in value_cols.values())
    string_col = value_cols["string"]
    return (
        df.selectExpr(unpivot_sql)
        .groupBy("column_name", "is_text", *value_cols.values())
        .count()
        .union(placeholder_row.selectExpr(unpivot_sql, "0"))
        .groupBy("column_name", "is_text")
        .agg(
            expr("sum(count) AS row_count"),
            expr(f"sum(if({is_null}, count, 0)) AS null_count"),
            expr(f"count_if(NOT ({is_null})) AS distinct_count"),
            expr(
                f"if(is_text, sum(if({string_col} = '', count, 0)), NULL) AS empty_count"
            ),
            expr(f"max(length({string_col})) AS max_length"),
        )
        .drop("is_text")
    )


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Materialize ``profile_columns`` for the named tables, scaling the partition count to keep task size bounded."""
    profiles = (
        profile_columns(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )
    combined = reduce(DataFrame.unionByName, profiles)
    max_cell_count = max(df.count() * len(df.columns) for df in tables.values())
    num_partitions = max(
        get_shuffle_partitions(combined.sparkSession),
        max_cell_count // CELLS_PER_TASK + 1,
    )
    with overriding(
        combined.sparkSession,
        SMALL_TASK_SETTINGS | {"spark.sql.shuffle.partitions": str(num_partitions)},
    ):
        return materialize(combined)


def cleaning_effects(raw_customers: DataFrame) -> DataFrame:
    """Count input rows, rows dropped by cleaning, and ``CLEANING_EFFECTS`` on the retained rows for each load."""
    is_retained = f"customer_name != '{MISSING_CELL}'"
    return (
        clean_values(
            raw_customers.withColumn("raw", struct("customer_name", "email", "address"))
        )
        .groupBy("landed_at")
        .agg(
            expr("count(*) AS rows_in"),
            expr("count_if(customer_name IS NULL) AS dropped_null"),
            expr(f"count_if(NOT {is_retained}) AS dropped_nan"),
            *(
                expr(f"count_if({is_retained} AND {condition}) AS {name}")
                for name, condition in CLEANING_EFFECTS.items()
            ),
        )
    )


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values and string lengths for every uncleaned source column of the three raw tables."""
    feeds = (RAW_ORDERS, RAW_CUSTOMERS, RAW_PRODUCTS)
    return profile_tables(
        {feed.name: feed.read(spark, data_dir).drop("landed_at") for feed in feeds}
    )


def customer_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customer rows that each cleaning rule dropped, changed or rejected per load."""
    return cleaning_effects(RAW_CUSTOMERS.read(spark, data_dir))
