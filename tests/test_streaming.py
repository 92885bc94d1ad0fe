"""Streaming queries produce the same tables regardless of row order, micro-batch boundaries and restarts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.archives import write_rows
from tests.comparing import get_column_values
from tests.scale import with_settings
from tillworks.functions.dates import utc
from tillworks.jobs.customer_history import REVISABLE_HISTORY
from tillworks.sources.deliveries import RAW_CUSTOMERS, RAW_ORDERS, Feed
from tillworks.streaming.dimensions import start_customer_history
from tillworks.streaming.orders import (
    DISTINCT_ORDERS,
    start_dropping_resent_lines,
)
from tillworks.tables import Table


@dataclass(frozen=True)
class StreamingCase:
    start: Callable
    feed: Feed
    table: Table
    needs_dimensions: bool = False


@pytest.fixture(autouse=True)
def two_state_stores(spark):
    with with_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def test_deduplicates_across_files_and_batches_in_one_run(spark, warehouse, tmp_path):
    source_dir = tmp_path / "raw_orders.parquet"
    for part in range(6):
        write_rows(
            source_dir / f"{part}.parquet",
            RAW_ORDERS,
            [{"row_id": row_id} for row_id in (part, part // 2, 9, 9)],
        )
    reader = spark.readStream.schema(
        RAW_ORDERS.read(spark, str(tmp_path)).schema
    ).option("maxFilesPerTrigger", 2)
    start_dropping_resent_lines(
        warehouse, reader.parquet(str(source_dir))
    ).awaitTermination()
    assert warehouse.version(DISTINCT_ORDERS).batch == 2
    assert sorted(get_column_values(warehouse.read(DISTINCT_ORDERS), "row_id")) == [
        0,
        1,
        2,
        3,
        4,
        5,
        9,
    ]


def test_running_stream_keeps_one_current_version_per_customer_after_each_batch(
    spark, warehouse, awkward_rows, tmp_path
):
    source_dir = tmp_path / "raw_customers.parquet"
    source_dir.mkdir()
    query = start_customer_history(
        warehouse, RAW_CUSTOMERS.stream(spark, str(tmp_path)), every="100 milliseconds"
    )
    try:
        for part in range(2):
            write_rows(
                tmp_path / "arriving",
                RAW_CUSTOMERS,
                awkward_rows["raw_customers"][part::2],
            )
            (tmp_path / "arriving").rename(source_dir / f"{part}.parquet")
            query.processAllAvailable()
            current_counts = (
                warehouse.read(REVISABLE_HISTORY)
                .groupBy("customer_id")
                .agg(F.sum("is_current").alias("n"))
            )
            assert set(get_column_values(current_counts, "n")) == {1}
    finally:
        query.stop()
