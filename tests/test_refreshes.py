"""Incremental refreshes match a full rebuild, including after a failure or a rerun."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

import pytest
from pyspark.sql import DataFrame

from tests.archives import ARRIVAL_TIMES, write_rows
from tests.comparing import assert_matches_spec, assert_same_rows
from tests.stops import stopped_at_publishing
from tillworks.functions.dates import utc
from tillworks.jobs.customer_history import (
    customer_history_backdated_load,
)
from tillworks.jobs.order_ledger import ORDER_LINES, UNKEYED_LINES, refresh_order_ledger
from tillworks.plans.orders import Dimensions, current_dimensions, type_order_lines
from tillworks.sources.deliveries import RAW_ORDERS, Feed

OPEN_VALID_TO = utc(2099, 12, 31, 23, 59, 59)


@pytest.fixture(scope="module")
def dimensions(spark, awkward) -> Dimensions:
    return current_dimensions(spark, awkward)


@pytest.fixture
def land(spark, tmp_path) -> Callable[..., DataFrame]:
    """Provide a function that writes rows to a new file in the test's archive and returns the feed as a stream."""
    file_numbers = count()

    def add_file(rows: list[dict], feed: Feed = RAW_ORDERS) -> DataFrame:
        write_rows(
            tmp_path / f"{feed.name}.parquet" / f"{next(file_numbers)}.parquet",
            feed,
            rows,
        )
        return feed.stream(spark, str(tmp_path))

    return add_file


@pytest.fixture(scope="module")
def disorderly(awkward_rows) -> list[list[dict]]:
    """Split the order lines into three out-of-order batches: two halves of the newer deliveries, then the oldest."""
    newer_rows = [
        row for row in awkward_rows["raw_orders"] if row["landed_at"] > ARRIVAL_TIMES[0]
    ]
    return [
        newer_rows[::2],
        newer_rows[1::2],
        [
            row
            for row in awkward_rows["raw_orders"]
            if row["landed_at"] == ARRIVAL_TIMES[0]
        ],
    ]


def test_ledger_upserts_split_and_late_deliveries_exactly_once_after_failure(
    spark, warehouse, awkward, land, disorderly
):
    refresh_order_ledger(warehouse, land(disorderly[0]))
    with stopped_at_publishing(ORDER_LINES, published=False):
        refresh_order_ledger(warehouse, land(disorderly[1]))
    stream_df = land(disorderly[2])
    for _ in range(2):
        refresh_order_ledger(warehouse, stream_df)
    assert_same_rows(
        warehouse.read(UNKEYED_LINES),
        type_order_lines(spark, awkward).filter("row_id IS NULL"),
    )
    assert_matches_spec(
        warehouse.read(ORDER_LINES).drop("first_month"), "order_lines_upsert", awkward
    )


def test_backdated_load_creates_version_for_later_no_op_load(spark, archive):
    first, backdated, last = (utc(year, 1, 1) for year in (2022, 2023, 2024))
    cities_by_customer = {"came back": "ABA", "moved early": "ABB", "stayed": "AAA"}
    rows = [
        {
            "customer_id": customer_id,
            "customer_name": "Ann",
            "city": city,
            "landed_at": landed_at,
        }
        for customer_id, cities in cities_by_customer.items()
        for city, landed_at in zip(cities, (first, backdated, last))
    ]
    expected = [
        ("came back", first, "end_moved", OPEN_VALID_TO, backdated),
        ("came back", backdated, "added", None, last),
        ("came back", last, "added", None, OPEN_VALID_TO),
        ("moved early", first, "end_moved", last, backdated),
        ("moved early", backdated, "added", None, OPEN_VALID_TO),
        ("moved early", last, "removed", OPEN_VALID_TO, None),
    ]
    assert_same_rows(
        customer_history_backdated_load(spark, archive(raw_customers=rows)), expected
    )
