"""Tests for physical query plans: scans, shuffles, broadcasts and redundant computation."""

from __future__ import annotations

import re
from dataclasses import replace

import pytest
from pyspark.sql import DataFrame

from tillworks.operators.lookup import BROADCAST_LIMIT_BYTES, lookup
from tillworks.plans.customers import (
    merge_null_safe_history,
    null_safe_history_from_loads,
)
from tillworks.plans.products import upsert_latest_products
from tillworks.queries import QUERIES
from tillworks.scratch import materialize, measure
from tillworks.sources.deliveries import RAW_CUSTOMERS, RAW_PRODUCTS, in_load
from tillworks.tables import SILVER_CUSTOMERS, SILVER_PRODUCTS


@pytest.fixture
def plan(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan_text: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan_text, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("clean_customer_records", 0),
        ("type_order_lines", 0),
        ("orders_with_current_attributes", 0),
        ("current_customers", 2),
        ("customer_change_log", 2),
        ("order_totals", 2),
    ],
)
def test_plan_has_expected_shuffle_count_and_no_python_udfs(
    spark, awkward, plan, name, shuffles
):
    plan_text = plan(QUERIES[name](spark, awkward))
    assert (
        count_plan_nodes(plan_text, "Exchange") == shuffles
        and "Python" not in plan_text
    )


def test_merge_pushes_down_filters_and_shuffles_each_side_once(spark, awkward, plan):
    raw_df = RAW_CUSTOMERS.read(spark, awkward)
    history_df = materialize(null_safe_history_from_loads(raw_df))
    plan_text = plan(merge_null_safe_history(history_df, raw_df.filter(in_load(0))))
    assert "EqualTo(landed_at," in plan_text and "EqualTo(is_current,1)" in plan_text
    assert count_plan_nodes(plan_text, "Exchange") == 2


def test_initial_merge_into_new_table_has_no_joins(spark, warehouse, awkward, plan):
    warehouse.create(SILVER_PRODUCTS, SILVER_CUSTOMERS)
    products_df = upsert_latest_products(
        warehouse.read(SILVER_PRODUCTS), RAW_PRODUCTS.read(spark, awkward)
    )
    customers_df = merge_null_safe_history(
        warehouse.read(SILVER_CUSTOMERS), RAW_CUSTOMERS.read(spark, awkward)
    )
    assert "Join" not in plan(products_df) + plan(customers_df)


@pytest.mark.parametrize(
    "name",
    ["clean_customer_records", "customer_cohort_profit", "monthly_profit_forecast"],
)
def test_regexp_replace_is_not_inlined_into_filters(spark, awkward, plan, name):
    conditions = re.findall(
        r"^Condition : .*", plan(QUERIES[name](spark, awkward)), re.MULTILINE
    )
    assert conditions and not any(
        "regexp_replace" in condition for condition in conditions
    )


def test_top_customers_applies_window_group_limit_before_shuffle(spark, awkward, plan):
    assert re.search(
        r"row_number\(\), 10, Partial",
        plan(QUERIES["top_customers_per_year"](spark, awkward)),
    )


def test_lookup_auto_broadcasts_only_dimensions_within_size_limit(spark, plan):
    fact_df = spark.range(10).toDF("key")
    small_dimension = measure(spark.range(10).selectExpr("id AS key", "1 AS found"))
    assert "salt" not in plan(lookup(fact_df, key=small_dimension))
    assert "salt" in plan(
        lookup(
            fact_df, key=replace(small_dimension, size_bytes=BROADCAST_LIMIT_BYTES + 1)
        )
    )
