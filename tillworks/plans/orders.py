"""Type casting for order lines and enrichment with product and customer attributes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillworks.functions.dates import day_first_date, utc_midnight
from tillworks.functions.evaluation import evaluate_columns_once
from tillworks.functions.numbers import to_cents
from tillworks.functions.text import UNKNOWN
from tillworks.operators.lookup import clustered_lookup, fits_broadcast, lookup
from tillworks.plans.customers import (
    read_archived_customers,
    read_archived_history,
    silver_versions_with_id,
)
from tillworks.plans.products import archived_products
from tillworks.scratch import SizedDataFrame, measure
from tillworks.session import run_concurrently
from tillworks.sources.deliveries import RAW_CUSTOMERS, RAW_ORDERS

# Map product and customer attributes to their column names on an enriched order line.
PRODUCT_LABELS = {
    "category": "product_category",
    "sub_category": "product_sub_category",
}
CUSTOMER_LABELS = {"customer_name": "customer_name", "country": "customer_country"}

# Columns shared by all lines of an order. Keeping them adjacent improves shuffle compression.
ORDER_HEADER = ["order_date", "ship_date", "customer_id", "order_id", "ship_mode"]


def type_lines(delivered: DataFrame) -> DataFrame:
    """Parse day-first date strings and round profit to cents. Invalid values become null."""
    parsed_dates = {name: day_first_date(name) for name in ("order_date", "ship_date")}
    return delivered.withColumns({**parsed_dates, "profit": to_cents(col("profit"))})


def filter_dated_lines(lines: DataFrame) -> DataFrame:
    """Keep typed lines with a non-null order date. Downstream filters on the date do not parse it again."""
    return evaluate_columns_once(lines, "order_date").filter("order_date IS NOT NULL")


@dataclass(frozen=True)
class Dimensions:
    """Product and customer dimensions, prepared once and reused across enrichments."""

    products: SizedDataFrame
    customers: SizedDataFrame

    @classmethod
    def of(
        cls,
        products: DataFrame,
        customers: DataFrame,
        prepare: Callable[[DataFrame], SizedDataFrame] = measure,
    ) -> Dimensions:
        """Build the dimensions from whichever ``PRODUCT_LABELS`` and ``CUSTOMER_LABELS`` columns are present."""
        return cls(
            *run_concurrently(
                products.sparkSession,
                lambda: prepare(_select_labels(products, "product_id", PRODUCT_LABELS)),
                lambda: prepare(
                    _select_labels(customers, "customer_id", CUSTOMER_LABELS)
                ),
            )
        )

    def enrich(self, lines: DataFrame) -> DataFrame:
        """Add dimension attributes, using ``unknown`` if null or unmatched. Lines fan out per matching customer row."""
        enriched = lookup(lines, product_id=self.products, customer_id=self.customers)
        return enriched.fillna(UNKNOWN, enriched.columns[len(lines.columns) :])

    def enrich_by_date(self, lines: DataFrame) -> DataFrame:
        """Like ``enrich``, but clustered by order date for writing. Shuffles and sorts once, before adding columns."""
        header_first = lines.select(
            sorted(lines.columns, key=lambda column: column not in ORDER_HEADER)
        )
        dimensions = {"product_id": self.products, "customer_id": self.customers}
        enriched = clustered_lookup(
            header_first, "order_date", in_order=True, **dimensions
        )
        attribute_cols = enriched.columns[len(lines.columns) :]
        return enriched.select(*lines.columns, *attribute_cols).fillna(
            UNKNOWN, attribute_cols
        )

    def enrich_whole(self, lines: DataFrame) -> DataFrame:
        """Like ``enrich``, but for full-width lines, which should be shuffled at most once.

        Any shuffle is by customer, because customer attributes are more expensive to replicate across tasks.
        """
        if fits_broadcast(self.products) and fits_broadcast(self.customers):
            return self.enrich(lines)
        dimensions = {"product_id": self.products, "customer_id": self.customers}
        enriched = clustered_lookup(lines, "customer_id", "row_id", **dimensions)
        return enriched.fillna(UNKNOWN, enriched.columns[len(lines.columns) :])


def categorize_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product category and sub-category to each line, using ``unknown`` if null or unmatched."""
    categories = measure(_select_labels(products, "product_id", PRODUCT_LABELS))
    return lookup(lines, product_id=categories).fillna(
        UNKNOWN, list(PRODUCT_LABELS.values())
    )


def categorize_subtotals(subtotals: DataFrame, products: DataFrame) -> DataFrame:
    """Like ``categorize_lines``, for rows aggregated by product. These have no hot keys, so a plain join suffices."""
    categories = _select_labels(products, "product_id", PRODUCT_LABELS)
    return subtotals.join(categories, "product_id", "left").fillna(
        UNKNOWN, list(PRODUCT_LABELS.values())
    )


def join_as_of_order_date(
    lines: DataFrame, versions: DataFrame, join_key: str
) -> DataFrame:
    """Left join each line on ``join_key`` to the version valid at midnight UTC on its order date.

    A key's validity periods must not overlap. There is at most one per load, so the equi-join uses only the key.
    """
    timestamped_lines = lines.withColumn("ordered_at", utc_midnight("order_date"))
    validity_condition = "valid_from <= ordered_at AND ordered_at < valid_to"
    return lookup(
        timestamped_lines, validity_condition, **{join_key: measure(versions)}
    ).drop("ordered_at")


def current_dimensions(
    spark: SparkSession, data_dir: str, *, with_country: bool = True
) -> Dimensions:
    """Build dimensions with one current row per product and per customer from all archived loads."""
    customer_attributes = list(CUSTOMER_LABELS) if with_country else ["customer_name"]
    return Dimensions.of(
        archived_products(spark, data_dir),
        read_archived_customers(spark, data_dir, customer_attributes),
    )


def read_silver_dimensions(spark: SparkSession, data_dir: str) -> Dimensions:
    """Build dimensions from all archived loads with one row per product and per customer *version*, as in silver."""
    versions = silver_versions_with_id(RAW_CUSTOMERS.read(spark, data_dir))
    return Dimensions.of(archived_products(spark, data_dir), versions)


def type_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw order lines, parsing dates and rounding profit to cents."""
    return type_lines(RAW_ORDERS.read(spark, data_dir))


def orders_with_current_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order line with the current product and customer attributes."""
    return current_dimensions(spark, data_dir).enrich(type_order_lines(spark, data_dir))


def orders_with_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order line with the customer attributes as of its order date."""
    attribute_cols = ["customer_name", "customer_country", "segment", "region"]
    history = read_archived_history(spark, data_dir).withColumnsRenamed(CUSTOMER_LABELS)
    versions = history.select("customer_id", "valid_from", "valid_to", *attribute_cols)
    return (
        join_as_of_order_date(
            type_order_lines(spark, data_dir), versions, "customer_id"
        )
        .select(
            "row_id",
            "order_id",
            "customer_id",
            "order_date",
            "profit",
            "valid_from",
            *attribute_cols,
        )
        .fillna(UNKNOWN, attribute_cols)
    )


def _select_labels(df: DataFrame, key: str, aliases: dict[str, str]) -> DataFrame:
    select_exprs = (
        f"{name} AS {alias}" for name, alias in aliases.items() if name in df.columns
    )
    return df.filter(f"{key} IS NOT NULL").selectExpr(key, *select_exprs)
