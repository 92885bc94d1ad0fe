"""Schemas and partitioning of the warehouse tables."""

from __future__ import annotations

from dataclasses import dataclass


def to_ddl(fields: dict[str, str]) -> str:
    """Render ``{column: type}`` as a DDL schema string."""
    return ", ".join(f"{column} {data_type}" for column, data_type in fields.items())


@dataclass(frozen=True, eq=False)
class Table:
    """Definition of a warehouse table.

    A table with ``many_partitions`` is repartitioned by its partition column before writing; otherwise every
    task would write a small file to each partition.

    An ``incremental`` table is updated by appends or partition swaps and so spans several folders. If it stores a
    changelog rather than final rows, ``shown_as`` is the view SQL over ``{rows}`` applied on read, and ``folded_as``
    is the SQL that compacts the changelog.
    """

    layer: str
    name: str
    fields: dict[str, str]
    partition_by: str | None = None
    many_partitions: bool = False
    incremental: bool = False
    shown_as: str | None = None
    folded_as: str | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.fields)

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"


PRODUCT_FIELDS = {
    "product_id": "string",
    "category": "string",
    "sub_category": "string",
    "product_name": "string",
    "state": "string",
    "price_per_product": "float",
}
CUSTOMER_FIELDS = {
    "customer_id": "string",
    "customer_name": "string",
    "email": "string",
    "phone": "string",
    "address": "string",
    "segment": "string",
    "country": "string",
    "city": "string",
    "state": "string",
    "postal_code": "int",
    "region": "string",
}
ORDER_FIELDS = {
    "customer_id": "string",
    "discount": "double",
    "order_date": "string",
    "order_id": "string",
    "price": "double",
    "product_id": "string",
    "profit": "double",
    "quantity": "bigint",
    "row_id": "bigint",
    "ship_date": "string",
    "ship_mode": "string",
}
TYPED_ORDER_FIELDS = ORDER_FIELDS | {
    "order_date": "date",
    "profit": "decimal(20,2)",
    "ship_date": "date",
}
ENRICHMENT_FIELDS = {
    "product_category": "string",
    "product_sub_category": "string",
    "customer_name": "string",
    "customer_country": "string",
}
PROFIT_GROUP_FIELDS = {
    "year": "int",
    "product_category": "string",
    "product_sub_category": "string",
    "customer_name": "string",
}
VALIDITY_FIELDS = {
    "valid_from": "timestamp",
    "valid_to": "timestamp",
    "is_current": "int",
}
ARRIVAL_FIELDS = {"landed_at": "timestamp"}

PRODUCT_ATTRIBUTES = list(PRODUCT_FIELDS)[1:]
CUSTOMER_ATTRIBUTES = list(CUSTOMER_FIELDS)[1:]
PROFIT_GROUP = list(PROFIT_GROUP_FIELDS)

BRONZE_PRODUCTS = Table("bronze", "products", PRODUCT_FIELDS)
BRONZE_CUSTOMERS = Table("bronze", "customers", CUSTOMER_FIELDS)
BRONZE_ORDERS = Table("bronze", "orders", ORDER_FIELDS)
SILVER_PRODUCTS = Table(
    "silver",
    "products",
    PRODUCT_FIELDS
    | {"price_per_product": "decimal(10,2)", "last_updated_timestamp": "timestamp"},
    partition_by="category",
)
SILVER_CUSTOMERS = Table(
    "silver", "customers", CUSTOMER_FIELDS | VALIDITY_FIELDS, partition_by="region"
)
SILVER_ORDERS = Table(
    "silver",
    "orders_information",
    TYPED_ORDER_FIELDS | ENRICHMENT_FIELDS | {"record_creation_timestamp": "timestamp"},
    partition_by="order_date",
    many_partitions=True,
)
GOLD_PROFIT = Table(
    "gold",
    "profit_agg",
    PROFIT_GROUP_FIELDS | {"total_profit": "decimal(20,2)"},
    partition_by="year",
)

BRONZE_TABLES = (BRONZE_PRODUCTS, BRONZE_CUSTOMERS, BRONZE_ORDERS)
SILVER_TABLES = (SILVER_PRODUCTS, SILVER_CUSTOMERS, SILVER_ORDERS)
LAYER_TABLES = (*BRONZE_TABLES, *SILVER_TABLES, GOLD_PROFIT)
