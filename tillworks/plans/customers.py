"""Customer cleaning and two variants of SCD Type 2 history.

The *silver* history follows the rules of ``silver.customers``: changes to or from null are not detected, a closed
version's ``valid_to`` is overwritten by every load that differs from it, and all rows with a null id are kept. The
*null-safe* history detects every change and never updates closed versions, so it supports point-in-time queries.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lag, lit

from tillworks.functions.dates import utc
from tillworks.functions.evaluation import evaluate_once
from tillworks.functions.text import (
    MISSING_CELL,
    clean_address,
    clean_email,
    clean_name,
    clean_phone,
)
from tillworks.operators.history import (
    history_from_sightings,
    merge_history,
    open_versions,
    restamped_history_from_sightings,
)
from tillworks.operators.lookup import find_hot_keys
from tillworks.operators.survivors import (
    latest_values,
    min_row_per_key,
    min_row_per_key_and_time,
)
from tillworks.sources.deliveries import RAW_CUSTOMERS
from tillworks.tables import CUSTOMER_ATTRIBUTES, CUSTOMER_FIELDS

MID_2023 = utc(2023, 6, 30)


def clean_values(customers: DataFrame) -> DataFrame:
    """Clean the free-text columns. Empty regions become null because partition paths cannot distinguish the two."""
    return customers.withColumns(
        {
            "customer_name": evaluate_once(clean_name(col("customer_name"))),
            "email": clean_email(col("email")),
            "phone": clean_phone(col("phone")),
            "address": clean_address(col("address")),
            "region": expr("nullif(region, '')"),
        }
    )


def clean_customers(
    customers: DataFrame, placeholder_names: Sequence[str] = (MISSING_CELL,)
) -> DataFrame:
    """Clean customer records and drop those whose cleaned name is null or in ``placeholder_names``."""
    named_customers = customers.filter("customer_name IS NOT NULL")
    return clean_values(named_customers).filter(
        ~col("customer_name").isin(*placeholder_names)
    )


def deduplicate_customers_per_load(delivered: DataFrame) -> DataFrame:
    """Return one cleaned row per customer id and load, excluding rows with a null id."""
    valid_customers = clean_customers(delivered.filter("customer_id IS NOT NULL"))
    return min_row_per_key(
        valid_customers, ["customer_id", "landed_at"], CUSTOMER_ATTRIBUTES
    )


def merge_silver_history(stored: DataFrame, load: DataFrame) -> DataFrame:
    """Merge one load into the silver history."""
    return _merge(stored, load, null_safe=False, restamp_closed=True).unionByName(
        _versions_without_id(load)
    )


def merge_null_safe_history(stored: DataFrame, load: DataFrame) -> DataFrame:
    """Merge one load into the null-safe history."""
    return _merge(stored, load, null_safe=True, restamp_closed=False)


def silver_history_from_loads(delivered: DataFrame) -> DataFrame:
    """Build the silver history in one pass, equivalent to applying ``merge_silver_history`` to each load."""
    return silver_versions_with_id(delivered).unionByName(
        _versions_without_id(delivered)
    )


def silver_versions_with_id(delivered: DataFrame) -> DataFrame:
    """Build the ``silver_history_from_loads`` versions that have a non-null id, shuffling the records once."""
    valid_customers = clean_customers(delivered.filter("customer_id IS NOT NULL"))
    hot_keys = find_hot_keys(delivered, "customer_id")
    deduplicated = min_row_per_key_and_time(
        valid_customers, "customer_id", "landed_at", CUSTOMER_ATTRIBUTES, hot_keys
    )
    return restamped_history_from_sightings(
        deduplicated, "customer_id", CUSTOMER_ATTRIBUTES
    )


def null_safe_history_from_loads(delivered: DataFrame) -> DataFrame:
    """Build the null-safe history in one pass, equivalent to applying ``merge_null_safe_history`` to each load."""
    return history_from_sightings(
        deduplicate_customers_per_load(delivered), "customer_id", CUSTOMER_ATTRIBUTES
    )


def current_customer_values(
    delivered: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Return the ``attributes`` of each customer's current null-safe version without building the history."""
    return latest_values(
        clean_customers(delivered),
        "customer_id",
        "landed_at",
        CUSTOMER_ATTRIBUTES,
        attributes,
    )


def current_versions(history: DataFrame) -> DataFrame:
    """Return each customer's current version with its start time, the first-seen time and the version count."""
    customer_window = Window.partitionBy("customer_id")
    return (
        history.withColumns(
            {
                "first_seen": F.min("valid_from").over(customer_window),
                "versions": count("*").over(customer_window),
            }
        )
        .filter("is_current = 1")
        .selectExpr(
            *CUSTOMER_FIELDS, "valid_from AS current_since", "first_seen", "versions"
        )
    )


def versions_as_of(history: DataFrame, moment: datetime) -> DataFrame:
    """Return the null-safe history versions valid at ``moment``, each with a count of later versions."""
    as_of = lit(moment)
    later_versions = count_if(col("valid_from") > as_of).over(
        Window.partitionBy("customer_id")
    )
    return (
        history.withColumn("later_versions", later_versions)
        .filter((col("valid_from") <= as_of) & (as_of < col("valid_to")))
        .drop("is_current")
    )


def attribute_changes(history: DataFrame) -> DataFrame:
    """Return one row per attribute change between consecutive versions, with old and new values as strings."""
    string_casts = ", ".join(
        f"string({name}) AS {name}" for name in CUSTOMER_ATTRIBUTES
    )
    stack_args = ", ".join(
        f"'{name}', old.{name}, new.{name}" for name in CUSTOMER_ATTRIBUTES
    )
    return (
        history.selectExpr(
            "customer_id", "valid_from AS changed_at", f"struct({string_casts}) AS new"
        )
        .withColumn(
            "old",
            lag("new").over(Window.partitionBy("customer_id").orderBy("changed_at")),
        )
        .filter("old IS NOT NULL")
        .selectExpr(
            "customer_id",
            "changed_at",
            f"stack({len(CUSTOMER_ATTRIBUTES)}, {stack_args}) AS (attribute, old_value, new_value)",
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )


def read_archived_customers(
    spark: SparkSession, data_dir: str, attributes: Sequence[str] = ("customer_name",)
) -> DataFrame:
    """Read all archived loads and return their ``current_customer_values``."""
    return current_customer_values(RAW_CUSTOMERS.read(spark, data_dir), attributes)


def read_archived_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the null-safe history from all archived loads."""
    return null_safe_history_from_loads(RAW_CUSTOMERS.read(spark, data_dir))


def clean_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the name, email, phone and address of all raw customer rows, dropping rows without a name."""
    return clean_customers(RAW_CUSTOMERS.read(spark, data_dir))


def current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's current attributes, when they took effect, and the version count."""
    return current_versions(read_archived_history(spark, data_dir))


def customers_as_of_date(
    spark: SparkSession, data_dir: str, moment: datetime = MID_2023
) -> DataFrame:
    """Return a snapshot of customers as of ``moment``, each with a count of later versions."""
    return versions_as_of(read_archived_history(spark, data_dir), moment)


def customer_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every change to a cleaned customer attribute, with old and new values as strings."""
    return attribute_changes(read_archived_history(spark, data_dir))


def _merge(stored: DataFrame, load: DataFrame, **merge_options: bool) -> DataFrame:
    # All rows in a load share one timestamp. Grouping by id alone lets the merge join reuse this shuffle.
    valid_customers = clean_customers(load.filter("customer_id IS NOT NULL"))
    deduplicated = min_row_per_key(
        valid_customers, ["customer_id"], [*CUSTOMER_ATTRIBUTES, "landed_at"]
    )
    return merge_history(
        stored, deduplicated, "customer_id", CUSTOMER_ATTRIBUTES, **merge_options
    )


def _versions_without_id(delivered: DataFrame) -> DataFrame:
    return open_versions(
        clean_customers(delivered.filter("customer_id IS NULL")),
        "customer_id",
        CUSTOMER_ATTRIBUTES,
    )
