"""CLI command handlers. Commands that write tables return one outcome per table."""

from __future__ import annotations

import inspect
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from tillworks.jobs.bronze import QUARANTINE_TABLES, load_bronze
from tillworks.jobs.customer_history import (
    CUSTOMER_HISTORY,
    REVISABLE_HISTORY,
    SIGHTINGS,
    refresh_customer_history,
)
from tillworks.jobs.erasure import erase_customers, find_inactive_customers
from tillworks.jobs.full_run import run_full_pipeline
from tillworks.jobs.gold import build_gold, read_report
from tillworks.jobs.incremental_run import run_incrementally
from tillworks.jobs.late_orders import ORDERS_BY_DATE, refresh_orders_by_date
from tillworks.jobs.order_ledger import ORDER_LINES, UNKEYED_LINES, refresh_order_ledger
from tillworks.jobs.outcomes import Outcome, all_succeeded, attempt
from tillworks.jobs.running_gold import (
    COUNTED_LINES,
    RUNNING_PROFIT,
    refresh_running_gold,
)
from tillworks.jobs.silver import backfill_silver, build_silver
from tillworks.plans.customers import clean_customer_records
from tillworks.plans.orders import current_dimensions, type_order_lines
from tillworks.quality.quarantine import ACCEPTED_LINES, QUARANTINED_LINES, quarantine
from tillworks.queries import QUERIES, TOPICS
from tillworks.sources.deliveries import (
    ORDER_FILES,
    RAW_CUSTOMERS,
    RAW_ORDERS,
    RAW_PRODUCTS,
)
from tillworks.sources.landing import Landing, default_landing_paths
from tillworks.streaming.dimensions import (
    REVISABLE_PRODUCTS,
    start_customer_history,
    start_product_upsert,
)
from tillworks.streaming.orders import (
    DISTINCT_ORDERS,
    ENRICHED_ORDERS,
    ORDER_FEED,
    UNREADABLE_FEED_FILES,
    start_dropping_resent_lines,
    start_enriching,
    start_order_feed,
)
from tillworks.streaming.profit import (
    STREAMED_PROFIT,
    WEEKLY_PROFIT,
    start_gold_profit,
    start_weekly_profit,
)
from tillworks.tables import BRONZE_TABLES, GOLD_PROFIT, LAYER_TABLES
from tillworks.warehouse import Warehouse

# Maps each table to its refresh job, followed by the archive readers for that job's inputs.
REFRESHES = {
    CUSTOMER_HISTORY: (refresh_customer_history, RAW_CUSTOMERS.read),
    ORDER_LINES: (refresh_order_ledger, RAW_ORDERS.stream),
    ORDERS_BY_DATE: (refresh_orders_by_date, RAW_ORDERS.stream, current_dimensions),
    RUNNING_PROFIT: (refresh_running_gold, RAW_ORDERS.stream, current_dimensions),
    QUARANTINED_LINES: (
        quarantine,
        RAW_ORDERS.read,
        RAW_PRODUCTS.read,
        clean_customer_records,
    ),
}
STREAMS = {
    ORDER_FEED: (start_order_feed, ORDER_FILES.stream),
    DISTINCT_ORDERS: (start_dropping_resent_lines, RAW_ORDERS.stream),
    REVISABLE_PRODUCTS: (start_product_upsert, RAW_PRODUCTS.stream),
    REVISABLE_HISTORY: (start_customer_history, RAW_CUSTOMERS.stream),
    ENRICHED_ORDERS: (start_enriching, RAW_ORDERS.stream, current_dimensions),
    STREAMED_PROFIT: (start_gold_profit, RAW_ORDERS.stream, current_dimensions),
    WEEKLY_PROFIT: (start_weekly_profit, RAW_ORDERS.stream),
}
AUXILIARY_TABLES = (
    *QUARANTINE_TABLES.values(),
    UNREADABLE_FEED_FILES,
    ACCEPTED_LINES,
    UNKEYED_LINES,
    SIGHTINGS,
    COUNTED_LINES,
)
ALL_TABLES = sorted({*LAYER_TABLES, *REFRESHES, *STREAMS, *AUXILIARY_TABLES}, key=str)


def init(spark: SparkSession, args: Namespace) -> None:
    """Create the bronze, silver and gold schemas and their tables if they do not exist."""
    _create_warehouse(spark, args).create(*LAYER_TABLES)


def bronze(spark: SparkSession, args: Namespace) -> list[Outcome]:
    """Overwrite the bronze tables with the landed files."""
    return load_bronze(
        _create_warehouse(spark, args), resolve_landing(args), args.landed_at
    )


def silver(spark: SparkSession, args: Namespace) -> list[Outcome]:
    """Merge the bronze products and customers into silver and rebuild the silver orders."""
    return build_silver(_create_warehouse(spark, args), current_only=args.current_only)


def gold(spark: SparkSession, args: Namespace) -> list[Outcome]:
    """Rebuild the gold profit table from the silver orders."""
    return [build_gold(_create_warehouse(spark, args))]


def run(spark: SparkSession, args: Namespace) -> list[Outcome]:
    """Run init, bronze, silver and gold for one delivery."""
    return run_full_pipeline(
        _create_warehouse(spark, args),
        resolve_landing(args),
        args.landed_at,
        current_only=args.current_only,
    )


def backfill(spark: SparkSession, args: Namespace) -> list[Outcome]:
    """Rebuild silver and gold from all archived deliveries."""
    warehouse = _create_warehouse(spark, args)
    warehouse.create(*LAYER_TABLES)
    outcomes = backfill_silver(warehouse, args.archive, current_only=args.current_only)
    return [
        *outcomes,
        (
            build_gold(warehouse)
            if all_succeeded(outcomes)
            else Outcome.skipped(GOLD_PROFIT)
        ),
    ]


def refresh(spark: SparkSession, args: Namespace) -> list[Outcome]:
    """Refresh one table from the archive."""
    job, *readers = REFRESHES[args.table]
    return [
        attempt(
            args.table,
            lambda: job(
                _create_warehouse(spark, args),
                *(read(spark, args.archive) for read in readers),
            ),
        )
    ]


def update(spark: SparkSession, args: Namespace) -> list[Outcome]:
    """Incrementally update products, customer history, order lines and running gold, including late-arriving rows."""
    return run_incrementally(_create_warehouse(spark, args), args.archive)


def erase(spark: SparkSession, args: Namespace) -> list[Outcome]:
    """Erase the names and contact details of inactive customers from the bronze, silver and gold layers."""
    raw_customers = RAW_CUSTOMERS.read(spark, args.archive)
    lines = type_order_lines(spark, args.archive)
    return erase_customers(
        _create_warehouse(spark, args),
        find_inactive_customers(raw_customers, lines, args.inactive_since),
    )


def stream(spark: SparkSession, args: Namespace) -> list[Outcome]:
    """Stream the archive into one table, resuming from its last checkpoint."""
    start_stream, *readers = STREAMS[args.table]
    streaming_query = start_stream(
        _create_warehouse(spark, args),
        *(read(spark, args.archive) for read in readers),
        every=args.every,
    )
    return [attempt(args.table, streaming_query.awaitTermination)]


def compact(spark: SparkSession, args: Namespace) -> list[Outcome]:
    """Compact the small files of an incremental table. Its job or stream must not be running."""
    return [
        attempt(args.table, lambda: _create_warehouse(spark, args).compact(args.table))
    ]


def unused(spark: SparkSession, args: Namespace) -> None:
    """List the folders of superseded and abandoned writes."""
    warehouse = _create_warehouse(spark, args)
    for table in filter(warehouse.exists, ALL_TABLES):
        for folder in warehouse.unused_folders(table):
            print(folder)


def report(spark: SparkSession, args: Namespace) -> None:
    """Print or export one of the four profit reports from the gold table."""
    _write_or_show(read_report(_create_warehouse(spark, args), args.name), args)


def show(spark: SparkSession, args: Namespace) -> None:
    """Print or export the rows of a stored table."""
    _write_or_show(_create_warehouse(spark, args).read(args.table), args)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query on the stored tables, such as gold.profit_agg."""
    warehouse = _create_warehouse(spark, args)
    warehouse.attach(*filter(warehouse.exists, ALL_TABLES))
    _write_or_show(spark.sql(args.statement), args)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the named queries on the archive."""
    _write_or_show(QUERIES[args.name](spark, args.archive), args)


def describe_queries() -> str:
    """List the named queries by topic, each with the first line of its docstring."""
    lines = []
    for topic, queries in TOPICS.items():
        lines += [
            "",
            f"{topic}:",
            *(
                f"  {query_fn.__name__}: {inspect.getdoc(query_fn).splitlines()[0]}"
                for query_fn in queries
            ),
        ]
    return "\n".join(lines)


def resolve_landing(args: Namespace) -> Landing:
    """Resolve each bronze table's input path, falling back to its sub-folder of ``--landing`` if that is set."""
    explicit_paths = {
        table: path for table in BRONZE_TABLES if (path := getattr(args, table.name))
    }
    return (
        default_landing_paths(args.landing) | explicit_paths
        if args.landing
        else explicit_paths
    )


def _create_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.schema_prefix)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)
