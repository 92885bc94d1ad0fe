"""The delivery archive: a folder of seven Parquet tables, each a file or folder named ``<name>.parquet``.

The ``raw_*`` tables hold the uncleaned records of past deliveries. The ``*_files`` tables and ``customer_workbooks``
hold the unparsed files of a delivery, one row per file. Every row records its arrival time in ``landed_at``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillworks.tables import (
    ARRIVAL_FIELDS,
    CUSTOMER_FIELDS,
    ORDER_FIELDS,
    PRODUCT_FIELDS,
    to_ddl,
)

FILE_FIELDS = {"file_id": "bigint", "landed_at": "timestamp", "content": "string"}
BYTES_PER_CORE_AND_BATCH = 1 << 30

# Tasks read whole row groups, so small row groups let a large file be split across several tasks.
ROW_GROUP_BYTES = 8 << 20


@dataclass(frozen=True, eq=False)
class Feed:
    """A source table in the delivery archive."""

    name: str
    fields: dict[str, str]

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(to_ddl(self.fields)).parquet(
            f"{data_dir}/{self.name}.parquet"
        )

    def deliver(self, df: DataFrame, data_dir: str) -> None:
        """Append rows to the archive table as new Parquet files."""
        writer = df.select(*self.fields).write.option(
            "parquet.block.size", ROW_GROUP_BYTES
        )
        writer.mode("append").parquet(f"{data_dir}/{self.name}.parquet")

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table as a file stream. Any backlog is processed in micro-batches sized to the cluster."""
        max_batch_bytes = (
            BYTES_PER_CORE_AND_BATCH * spark.sparkContext.defaultParallelism
        )
        reader = spark.readStream.schema(to_ddl(self.fields)).option(
            "maxBytesPerTrigger", max_batch_bytes
        )
        # The streaming file source accepts a single file only via a glob pattern; this glob also matches a folder.
        return reader.parquet(f"{data_dir}/{{{self.name}.parquet}}")


RAW_PRODUCTS = Feed("raw_products", PRODUCT_FIELDS | ARRIVAL_FIELDS)
RAW_CUSTOMERS = Feed("raw_customers", CUSTOMER_FIELDS | ARRIVAL_FIELDS)
RAW_ORDERS = Feed("raw_orders", ORDER_FIELDS | ARRIVAL_FIELDS)
PRODUCT_FILES = Feed("product_files", FILE_FIELDS)
CUSTOMER_FILES = Feed("customer_files", FILE_FIELDS)
ORDER_FILES = Feed("order_files", FILE_FIELDS)
CUSTOMER_WORKBOOKS = Feed("customer_workbooks", FILE_FIELDS | {"content": "binary"})
FEEDS = (
    RAW_PRODUCTS,
    RAW_CUSTOMERS,
    RAW_ORDERS,
    PRODUCT_FILES,
    CUSTOMER_FILES,
    ORDER_FILES,
    CUSTOMER_WORKBOOKS,
)


def load_times(df: DataFrame) -> list[int]:
    """Return the distinct load timestamps of a product or customer feed in epoch microseconds, oldest first."""
    return sorted(
        load_time
        for (load_time,) in df.selectExpr("unix_micros(landed_at)").distinct().collect()
    )


def in_load(load_time: int) -> Column:
    """Return a predicate matching the rows of one load, given a timestamp from ``load_times``."""
    return expr(f"landed_at = timestamp_micros({load_time})")


def in_latest_load(df: DataFrame) -> Column:
    """Return a predicate matching the rows with the latest ``landed_at``."""
    return col("landed_at") == df.agg(F.max("landed_at")).scalar()
