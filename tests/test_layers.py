"""Tests for the pipeline jobs, from landing files to the gold layer. All test data is synthetic."""

from __future__ import annotations

import json
from datetime import datetime, timezone
from pathlib import Path

import pytest

from tests.comparing import (
    assert_matches_spec,
    assert_same_rows,
    get_column_values,
    to_sorted_rows,
)
from tillworks.functions.dates import utc
from tillworks.jobs.bronze import QUARANTINE_TABLES, load_bronze
from tillworks.jobs.catalog import create_layer_tables
from tillworks.jobs.full_run import run_full_pipeline
from tillworks.jobs.outcomes import JobFailedError, require_success
from tillworks.jobs.silver_replay import silver_orders_information
from tillworks.plans.orders import Dimensions
from tillworks.sources.landing import Landing, default_landing_paths
from tillworks.tables import (
    BRONZE_CUSTOMERS,
    BRONZE_ORDERS,
    BRONZE_PRODUCTS,
    BRONZE_TABLES,
    LAYER_TABLES,
)

MARCH, APRIL = utc(2025, 3, 1), utc(2025, 4, 1)
OPEN_VALID_TO = utc(2099, 12, 31, 23, 59, 59)


def write_landing_files(
    landing_dir: Path, products_csv: str, customers_csv: str, profits: list[float]
) -> Landing:
    base_line = {"Order Date": "9/2/2025", "Product ID": "P-1", "Customer ID": "C-1"}
    orders_json = json.dumps(
        [base_line | {"Profit": profit} for profit in profits], indent=1
    )
    for name, content in {
        "products": f"h\n{products_csv}",
        "customers": f"h\n{customers_csv}",
        "orders": orders_json,
    }.items():
        (landing_dir / name).mkdir(parents=True)
        (landing_dir / name / "delivery").write_text(content)
    return default_landing_paths(str(landing_dir))


def test_failed_load_is_reported_and_blocks_downstream_layers_but_not_other_loads(
    warehouse, tmp_path
):
    landing_paths = write_landing_files(tmp_path, "P-1", "C-1,Ann", [1.0]) | {
        BRONZE_CUSTOMERS: f"{tmp_path}/nowhere"
    }
    outcomes = run_full_pipeline(warehouse, landing_paths)
    assert [outcome.table for outcome in outcomes if outcome.succeeded] == [
        BRONZE_PRODUCTS,
        BRONZE_ORDERS,
    ]
    assert [warehouse.version(table).number for table in LAYER_TABLES] == [
        1,
        0,
        1,
        0,
        0,
        0,
        0,
    ]
    with pytest.raises(JobFailedError, match="bronze.customers: failed.*nowhere"):
        require_success(*outcomes)


def test_corrupt_order_files_are_quarantined_without_failing_the_load(
    warehouse, tmp_path, caplog
):
    orders_dir = write_landing_files(tmp_path, "", "", [1.0])[BRONZE_ORDERS]
    Path(orders_dir, "cut_off.json").write_text('[{"Profit": 2}, {"Pro')
    require_success(*load_bronze(warehouse, {BRONZE_ORDERS: orders_dir}))
    assert get_column_values(warehouse.read(BRONZE_ORDERS), "profit") == [1.0]
    (quarantined_path,) = get_column_values(
        warehouse.read(QUARANTINE_TABLES[BRONZE_ORDERS]), "file_path"
    )
    assert (
        quarantined_path.endswith("cut_off.json")
        and "skipped 1 unreadable" in caplog.text
    )


def test_catalog_describes_all_seven_tables(spark, awkward, awkward_rows):
    expected = [
        (
            table.layer,
            table.name,
            column,
            data_type,
            column == table.partition_by,
            row_count,
        )
        for table in LAYER_TABLES
        for row_count in [
            len(awkward_rows[f"raw_{table.name}"]) if table in BRONZE_TABLES else 0
        ]
        for column, data_type in table.fields.items()
    ]
    assert len(expected) == 70
    assert_same_rows(create_layer_tables(spark, awkward), expected)


@pytest.mark.parametrize("name", ["awkward", "sample"])
def test_silver_orders_match_spec_and_include_run_timestamp(spark, request, name):
    data_dir = request.getfixturevalue(name)
    started_at = datetime.now(timezone.utc)
    orders_df = silver_orders_information(spark, data_dir)
    assert_matches_spec(
        orders_df.drop("record_creation_timestamp"),
        "lines_per_customer_version",
        data_dir,
    )
    ((created_at,),) = to_sorted_rows(
        orders_df.select("record_creation_timestamp").distinct()
    )
    assert started_at <= created_at <= datetime.now(timezone.utc)
    assert all("/order_date=" in file for file in orders_df.inputFiles())


def test_enrichment_keeps_all_lines_and_defaults_unmatched_or_null_attributes_to_unknown(
    frame,
):
    product_rows = [("P", "Garden", None), (None, "never", "matched")]
    products_df = frame(
        "product_id string, category string, sub_category string", product_rows
    )
    customers_df = frame(
        "customer_id string, customer_name string, country string",
        [("C", "", "Ruritania")],
    )
    lines_df = frame(
        "product_id string, customer_id string, ship_mode string",
        [("P", "C", None), ("p", None, "Air")],
    )
    expected = [
        ("P", "C", None, "Garden", "unknown", "", "Ruritania"),
        ("p", None, "Air", *["unknown"] * 4),
    ]
    assert_same_rows(
        Dimensions.of(products_df, customers_df).enrich(lines_df), expected
    )
