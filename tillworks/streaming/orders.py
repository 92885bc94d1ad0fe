"""Streaming jobs that parse, deduplicate and enrich order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tillworks.jobs.bronze import stage_with_quarantine
from tillworks.plans.orders import Dimensions, current_dimensions, type_lines
from tillworks.session import defaulting
from tillworks.sources.deliveries import ORDER_FILES, RAW_ORDERS
from tillworks.sources.json_files import parse_records_with_status
from tillworks.streaming.sink import start_feeding
from tillworks.tables import (
    ARRIVAL_FIELDS,
    ENRICHMENT_FIELDS,
    ORDER_FIELDS,
    TYPED_ORDER_FIELDS,
    Table,
)
from tillworks.warehouse import Warehouse

ORIGIN_FIELDS = {"file_id": "bigint"} | ARRIVAL_FIELDS
ORDER_FEED = Table(
    "bronze", "order_feed", ORDER_FIELDS | ORIGIN_FIELDS, incremental=True
)
UNREADABLE_FEED_FILES = Table(
    "bronze", "unreadable_feed_files", ORIGIN_FIELDS, incremental=True
)
DISTINCT_ORDERS = Table("bronze", "distinct_orders", ORDER_FIELDS, incremental=True)
ENRICHED_ORDERS = Table(
    "silver",
    "enriched_orders",
    TYPED_ORDER_FIELDS | ARRIVAL_FIELDS | ENRICHMENT_FIELDS,
    incremental=True,
)

# State grows with the number of order lines, so keep it on executor disks and checkpoint only each batch's changelog.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A random token that identifies a micro-batch without relying on a clock. The subquery is evaluated once per batch.
# ``uuid()`` would not work because its seed is fixed when the query starts.
BATCH_TOKEN_SQL = (
    "(SELECT xxhash64(reflect('java.util.UUID', 'randomUUID')) FROM range(0, 1, 1, 1))"
)


def start_order_feed(
    warehouse: Warehouse, files: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Parse order files and append their lines with ``file_id`` and ``landed_at``, quarantining unreadable files."""
    warehouse.create(UNREADABLE_FEED_FILES)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        for table, staged in stage_with_quarantine(
            warehouse, batch_df, ORDER_FEED, UNREADABLE_FEED_FILES
        ).items():
            if not warehouse.has_batch(table, batch_id):
                warehouse.append_staged(table, staged, batch_id)

    lines = parse_records_with_status(files, ORDER_FIELDS, keep=list(ORIGIN_FIELDS))
    return start_feeding(warehouse, ORDER_FEED, lines, append_batch, every)


def start_dropping_resent_lines(
    warehouse: Warehouse, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Deduplicate order lines, appending each when first seen and dropping duplicates however late they arrive.

    ``dropDuplicates`` would shuffle all duplicates of a line to one task, whereas an aggregation combines them
    map-side. It tracks the min and max batch token per line, and a line is new while the two are equal.
    """
    flagged_df = (
        lines.withColumn("mark", expr(BATCH_TOKEN_SQL))
        .groupBy(*ORDER_FIELDS)
        .agg((F.min("mark") == F.max("mark")).alias("is_new"))
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.append(DISTINCT_ORDERS, batch_df.filter("is_new"), batch_id)

    with defaulting(warehouse.spark, LARGE_STATE_SETTINGS):
        return start_feeding(
            warehouse,
            DISTINCT_ORDERS,
            flagged_df,
            append_batch,
            every,
            output_mode="update",
        )


def start_enriching(
    warehouse: Warehouse,
    lines: DataFrame,
    dimensions: Dimensions,
    every: str | None = None,
) -> StreamingQuery:
    """Cast order lines to their target types, enrich them with dimension attributes and append them."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.append(
            ENRICHED_ORDERS, dimensions.enrich_whole(type_lines(batch_df)), batch_id
        )

    return start_feeding(warehouse, ENRICHED_ORDERS, lines, append_batch, every)


def stream_order_files_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived order files and return the bronze order feed table."""
    warehouse = Warehouse.scratch(spark)
    start_order_feed(warehouse, ORDER_FILES.stream(spark, data_dir)).awaitTermination()
    return warehouse.read(ORDER_FEED)


def stream_drop_resent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived order lines and return the distinct raw rows. Corrections are kept as separate rows."""
    warehouse = Warehouse.scratch(spark)
    start_dropping_resent_lines(
        warehouse, RAW_ORDERS.stream(spark, data_dir)
    ).awaitTermination()
    return warehouse.read(DISTINCT_ORDERS)


def stream_enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived order lines and return them enriched with current product and customer attributes."""
    warehouse = Warehouse.scratch(spark)
    dimensions = current_dimensions(spark, data_dir)
    start_enriching(
        warehouse, RAW_ORDERS.stream(spark, data_dir), dimensions
    ).awaitTermination()
    return warehouse.read(ENRICHED_ORDERS)
