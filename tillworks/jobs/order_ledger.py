"""Order line ledger, upserted on ``row_id``: corrections overwrite existing rows and resent lines are deduplicated.

The table is partitioned by the month in which a line first landed. Corrections arrive soon after the original
line, so a batch rewrites only a few recent partitions and leaves all other files untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, trunc

from tillworks.functions.dates import utc, utc_date
from tillworks.jobs.changes import partitions_of, staying_rows
from tillworks.operators.sieve import BloomFilter
from tillworks.operators.survivors import latest_row_per_key
from tillworks.plans.orders import Dimensions, type_lines
from tillworks.scratch import batch_scratch, materialize, measure, create_scratch_folder
from tillworks.sources.deliveries import RAW_ORDERS, ROW_GROUP_BYTES
from tillworks.streaming.sink import catch_up
from tillworks.tables import ARRIVAL_FIELDS, TYPED_ORDER_FIELDS, Table
from tillworks.warehouse import Warehouse

DELIVERY_FIELDS = ARRIVAL_FIELDS | {
    "first_landed_at": "timestamp",
    "deliveries": "bigint",
    "first_month": "date",
}

ORDER_LINES = Table(
    "silver",
    "order_lines",
    TYPED_ORDER_FIELDS | DELIVERY_FIELDS,
    partition_by="first_month",
    incremental=True,
)
UNKEYED_LINES = Table(
    "silver",
    "unnumbered_order_lines",
    TYPED_ORDER_FIELDS | ARRIVAL_FIELDS,
    incremental=True,
)

# Number of consecutive row IDs whose counts are packed into one long, with a 4-bit counter per ID.
IDS_PER_BLOCK = 16

LEDGER_SPARK_CONF = {
    # Each task keeps one writer open per month partition, up to this limit, to avoid a sort and spill on write.
    "spark.sql.maxConcurrentOutputFileWriters": "48",
    # Late lines create many small files. With the defaults, they take up most tasks and a few tasks get all large files.
    "spark.sql.files.openCostInBytes": "64k",
    "spark.sql.files.maxPartitionBytes": str(2 * ROW_GROUP_BYTES),
    "parquet.block.size": str(ROW_GROUP_BYTES),
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def configure_batch_warehouse(warehouse: Warehouse, batch_df: DataFrame) -> Warehouse:
    """Configure the micro-batch's session and bind the warehouse to it. The stream owns it, so other jobs are unaffected."""
    session = batch_df.sparkSession
    for key, value in LEDGER_SPARK_CONF.items():
        if session.conf.get(key, None) is None:
            session.conf.set(key, value)
    return warehouse.in_session(session)


def find_candidate_duplicate_ids(ids_df: DataFrame) -> DataFrame:
    """Return each duplicated ``row_id``. If a 4-bit counter overflows, all IDs in its block are returned as candidates."""
    increment_sql = f"shiftleft(1L, 4 * int(row_id & {IDS_PER_BLOCK - 1}))"
    blocks_df = ids_df.groupBy(expr(f"row_id & {-IDS_PER_BLOCK} AS first_id")).agg(
        expr(f"try_sum({increment_sql}) AS digits"), expr("count(*) AS lines")
    )
    counter_sql = "(shiftright(digits, 4 * {}) & 15)".format
    return (
        blocks_df.filter("bit_count(digits) IS DISTINCT FROM lines")
        .withColumn("place", expr(f"explode(sequence(0, {IDS_PER_BLOCK - 1}))"))
        .filter(
            f"{counter_sql('place')} > 1 OR {' + '.join(map(counter_sql, range(IDS_PER_BLOCK)))} IS DISTINCT FROM lines"
        )
        .selectExpr("first_id + place AS row_id")
    )


def compute_ledger_changes(
    warehouse: Warehouse,
    ledger: Table,
    batch_df: DataFrame,
    scratch_dir: str,
    dimensions: Dimensions | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the ledger rows to delete and the typed rows to insert for a batch, ignoring lines with a null ``row_id``.

    Keeps the latest row per ``row_id``, breaking ties by lowest values. Only IDs are shuffled to find candidate
    duplicates; other rows skip deduplication. With ``dimensions``, lines are enriched before deduplication.
    """
    keyed_df = batch_df.filter("row_id IS NOT NULL")
    incoming_df = keyed_df.selectExpr(
        "*", "landed_at AS first_landed_at", "1L AS deliveries"
    )
    existing_df = warehouse.read(ledger)
    ids_df = incoming_df.select("row_id").union(existing_df.select("row_id"))
    duplicate_filter = BloomFilter.of(
        measure(find_candidate_duplicate_ids(ids_df), scratch_dir), scratch_dir
    )
    # Casting before the split would parse every line twice, once per branch.
    candidates_df, unique_df = map(type_lines, duplicate_filter.split(incoming_df))
    candidates_df = materialize(candidates_df, scratch_dir)
    filtered_df, _ = duplicate_filter.split(existing_df)
    deletes_df = materialize(
        filtered_df.join(
            candidates_df.select("row_id").distinct(), "row_id", "left_semi"
        ),
        scratch_dir,
    )
    if dimensions:
        columns = [column for column in ledger.columns if column != "first_month"]
        candidates_df = dimensions.enrich(candidates_df).select(columns)
        unique_df = dimensions.enrich_whole(unique_df).select(columns)
    latest_df = _get_latest_records(
        deletes_df.drop("first_month").unionByName(candidates_df)
    )
    first_month = trunc(utc_date("first_landed_at"), "month")
    return deletes_df, unique_df.unionByName(latest_df).withColumn(
        "first_month", first_month
    )


def merge_lines(
    warehouse: Warehouse, ledger: Table, batch_df: DataFrame, batch_id: int
) -> None:
    """Upsert order lines into a ledger. The result is independent of arrival order and batch boundaries."""
    with batch_scratch(warehouse.spark) as scratch_dir:
        deletes_df, inserts_df = compute_ledger_changes(
            warehouse, ledger, batch_df, scratch_dir
        )
        if partitions := partitions_of(deletes_df, ledger):
            unchanged_df = staying_rows(
                warehouse, ledger, partitions, deletes_df.select("row_id"), scratch_dir
            )
            warehouse.replace_partitions(
                ledger, partitions, unchanged_df.unionByName(inserts_df), batch_id
            )
        else:
            warehouse.append(ledger, inserts_df, batch_id)


def refresh_order_ledger(warehouse: Warehouse, arriving: DataFrame) -> None:
    """Merge the stream's new files since the last refresh, routing lines with a null ``row_id`` to ``UNKEYED_LINES``."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not warehouse.has_batch(UNKEYED_LINES, batch_id):
            warehouse.append(
                UNKEYED_LINES, type_lines(batch_df.filter("row_id IS NULL")), batch_id
            )
        merge_lines(
            configure_batch_warehouse(warehouse, batch_df),
            ORDER_LINES,
            batch_df,
            batch_id,
        )

    warehouse.create(UNKEYED_LINES)
    catch_up(warehouse, ORDER_LINES, arriving, merge_batch)


def order_lines_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the archive one year at a time and return the ledger, with the latest record for each order line."""
    warehouse = Warehouse.scratch(spark, ORDER_LINES)
    input_dir = create_scratch_folder(spark)
    raw_df = RAW_ORDERS.read(spark, data_dir)
    for (year,) in sorted(
        raw_df.select(F.year(utc_date("landed_at"))).distinct().collect()
    ):
        year_filter = col("landed_at").between(
            utc(year, 1, 1), utc(year, 12, 31, 23, 59, 59, 999_999)
        )
        RAW_ORDERS.deliver(raw_df.filter(year_filter), input_dir)
        refresh_order_ledger(warehouse, RAW_ORDERS.stream(spark, input_dir))
    return warehouse.read(ORDER_LINES).drop("first_month")


def _get_latest_records(df: DataFrame) -> DataFrame:
    return latest_row_per_key(
        df,
        ["row_id"],
        "landed_at",
        [
            column
            for column in df.columns
            if column != "row_id" and column not in DELIVERY_FIELDS
        ],
        F.min("first_landed_at").alias("first_landed_at"),
        F.sum("deliveries").alias("deliveries"),
    )
