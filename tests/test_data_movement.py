"""Tests for shuffle volume when inputs are too large to broadcast. All orders and names are synthetic."""

from __future__ import annotations

import re
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter

from tests.comparing import assert_matches_spec, assert_same_rows
from tests.scale import get_executed_plan, get_exchange_row_counts, written_plans
from tillworks.functions.dates import utc
from tillworks.jobs.order_ledger import find_candidate_duplicate_ids
from tillworks.operators.lookup import clustered_lookup
from tillworks.operators.sieve import anti_join_keys
from tillworks.plans.customers import silver_versions_with_id
from tillworks.plans.orders import Dimensions
from tillworks.queries import QUERIES
from tillworks.scratch import measure
from tillworks.session import run_concurrently
from tillworks.sources.deliveries import RAW_CUSTOMERS

pytestmark = pytest.mark.usefixtures("as_if_huge")

NUM_LINES = 2000


@pytest.fixture(scope="module")
def shop(archive) -> str:
    """Build an archive with many order lines, few products and customers, and one later correction."""
    defaults = {"order_date": "1/1/2024", "profit": 1.0, "landed_at": utc(2024, 1, 2)}
    lines = [
        {
            "row_id": n,
            "order_id": f"O{n // 2}",
            "customer_id": f"C{n % 20}",
            "product_id": f"P{n % 5}",
            **defaults,
        }
        for n in range(NUM_LINES)
    ]
    return archive(
        raw_orders=[*lines, lines[0] | {"profit": 2.0, "landed_at": utc(2025, 1, 2)}],
        raw_products=[{"product_id": f"P{n}", "category": "Tools"} for n in range(5)],
        raw_customers=[
            {"customer_id": f"C{n}", "customer_name": "Ann Lee"} for n in range(21)
        ],
    )


def count_full_shuffles(plans: list[str]) -> int:
    """Count shuffles of more than ``NUM_LINES / 2`` rows.

    Plans without a join or sort aggregate are excluded because they only count IDs.
    """
    return sum(
        count > NUM_LINES / 2
        for count in get_exchange_row_counts(
            [plan for plan in plans if re.search("Join|SortAgg", plan)]
        )
    )


def assert_lines_shuffled(spark, data_dir: str, query_name: str, times: int) -> None:
    with written_plans() as plans:
        result = QUERIES[query_name](spark, data_dir)
    assert count_full_shuffles(plans) == times
    assert_matches_spec(result, query_name, data_dir)


@pytest.mark.parametrize(
    ("words", "most_shuffled"),
    [(1 << 20, 400), (1, NUM_LINES + 200)],
    ids=["roomy", "overfull"],
)
def test_anti_join_drops_exactly_the_given_keys(
    spark, monkeypatch, words, most_shuffled
):
    monkeypatch.setattr("tillworks.operators.sieve.MAX_WORDS", words)
    df = spark.range(NUM_LINES).selectExpr("int(nullif(id, 0)) AS key", "id")
    remaining = anti_join_keys(
        df, df.filter("id % 20 = 0").selectExpr("bigint(key) AS key")
    )
    assert sum(get_exchange_row_counts([get_executed_plan(remaining)])) < most_shuffled
    assert_same_rows(remaining, df.filter("id % 20 != 0"))


def test_clustered_lookup_matches_left_join_and_splits_skewed_value(
    spark, frame, monkeypatch
):
    monkeypatch.setattr("tillworks.operators.lookup.CLUSTER_ROWS", 200)
    facts = spark.range(NUM_LINES).selectExpr(
        "id", "if(id % 2 = 0, NULL, id % 50) AS day", "nullif(id % 97, 0) AS key"
    )
    dimension = frame(
        "key bigint, label string",
        [(7, "a"), (7, "b"), (10, "c"), (200, "unused"), (None, "never")],
    )
    joined = clustered_lookup(facts, "day", key=measure(dimension))
    assert_same_rows(
        joined, facts.join(dimension, "key", "left").select(joined.columns)
    )
    assert joined.rdd.glom().map(len).max() < NUM_LINES / 3


@pytest.mark.parametrize("name", ["stream_enrich_orders"])
def test_appended_lines_are_shuffled_once(spark, shop, name):
    assert_lines_shuffled(spark, shop, name, times=1)


def test_customer_erasure_does_not_reshuffle_stored_lines(spark, shop):
    assert_lines_shuffled(spark, shop, "erase_inactive_customers", times=1)


def test_recommendations_shuffle_candidates_once_and_are_unchanged_by_skew_handling(
    spark, archive, monkeypatch
):
    monkeypatch.setattr("tillworks.models.recommendations.NICHE_ITERATIONS", 1)
    purchases = [
        (customer, (7 * customer + n) % 200)
        for customer in range(60)
        for n in range(15 + customer % 11)
    ]
    lines = [
        {"customer_id": f"C{c}", "product_id": f"P{p}", "order_date": "1/1/2024"}
        for c, p in purchases
    ]
    data_dir = archive(raw_orders=lines)
    recommendations = QUERIES["product_recommendations"](spark, data_dir)
    assert (
        sum(
            count > len(purchases)
            for count in get_exchange_row_counts([get_executed_plan(recommendations)])
        )
        == 1
    )

    monkeypatch.setattr("tillworks.models.recommendations.PURCHASES_PER_TASK", 20)
    monkeypatch.setattr("tillworks.operators.communities.LINKS_PER_TASK", 6)
    assert_same_rows(
        QUERIES["product_recommendations"](spark, data_dir), recommendations
    )


def test_ledger_upsert_shuffles_only_ids_for_non_duplicate_lines(spark, shop):
    assert_lines_shuffled(spark, shop, "order_lines_upsert", times=0)


def test_column_profile_scales_partitions_with_cell_count(spark, shop, monkeypatch):
    def capture_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    plans, original_settings = [], spark.conf.getAll
    monkeypatch.setattr("tillworks.quality.profiles.CELLS_PER_TASK", 1000)
    monkeypatch.setattr("tillworks.quality.profiles.materialize", capture_plan)
    profile = QUERIES["bronze_column_profile"](spark, shop)
    assert (
        ", 23), ENSURE_REQUIREMENTS" in plans[0]
        and spark.conf.getAll == original_settings
    )
    assert_matches_spec(profile, "bronze_column_profile", shop)


def test_get_executed_plan_is_thread_safe(spark):
    def get_plan_column_names(name: str) -> list[set[str]]:
        df = spark.sql(f"SELECT * FROM VALUES (1) AS one({name})")
        return [set(re.findall(r"step_\d", get_executed_plan(df))) for _ in range(20)]

    column_names = [f"step_{n}" for n in range(8)]
    actual = run_concurrently(
        spark, *(partial(get_plan_column_names, name) for name in column_names)
    )
    assert actual == [[{name}] * 20 for name in column_names]


def test_extra_pagerank_iterations_do_not_rebroadcast_products(spark, shop):
    def count_broadcast_rows(iterations: int) -> float:
        with written_plans() as plans:
            QUERIES["product_copurchase_rank"](spark, shop, iterations)
        return sum(get_exchange_row_counts(plans, by="Broadcast"))

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "0")
    assert count_broadcast_rows(2) == count_broadcast_rows(1) > 0


def test_pagerank_is_unchanged_when_adjacency_lists_span_multiple_rows(
    spark, shop, monkeypatch
):
    monkeypatch.setattr("tillworks.operators.baskets.PARTNERS_PER_ROW", 50)
    ranked = QUERIES["product_copurchase_rank"](spark, shop, 1)
    assert_same_rows(ranked, [(f"P{n}", 2, 1.0) for n in range(5)])


def test_building_silver_shuffles_the_lines_once(spark, shop):
    assert_lines_shuffled(spark, shop, "build_silver_layer", times=1)


def test_silver_orders_are_shuffled_once(spark, shop):
    with written_plans() as plans:
        orders = QUERIES["silver_orders_information"](spark, shop)
    assert count_full_shuffles(plans) == 1
    assert_same_rows(
        orders.groupBy("product_category", "customer_name").count(),
        [("Tools", "Ann Lee", NUM_LINES + 1)],
    )


def test_lookup_clustered_by_join_key_needs_only_two_shuffles(
    spark, frame, monkeypatch
):
    monkeypatch.setattr("tillworks.operators.lookup.CLUSTER_ROWS", 200)
    facts = spark.range(NUM_LINES).selectExpr(
        "id", "if(id % 2 = 0, 7, nullif(id % 97, 0)) AS key"
    )
    dimension = frame(
        "key bigint, label string",
        [(7, "a"), (7, "b"), (10, "c"), (200, "unused"), (None, "never")],
    )
    joined = clustered_lookup(facts, "key", "id", key=measure(dimension))
    assert len(get_exchange_row_counts([get_executed_plan(joined)])) == 2
    assert_same_rows(
        joined, facts.join(dimension, "key", "left").select(joined.columns)
    )
    assert joined.rdd.glom().map(len).max() < NUM_LINES / 3


def test_enrich_whole_partitions_by_customer_regardless_of_order_date(spark, frame):
    lines = spark.range(NUM_LINES).selectExpr(
        "id AS row_id",
        "string(id % 20) AS customer_id",
        "'P' AS product_id",
        "date_from_unix_date(id) AS order_date",
    )
    products = frame("product_id string, category string", [("P", "Tools")])
    customers = frame(
        "customer_id string, customer_name string",
        [(str(n), "Ann Lee") for n in range(20)],
    )
    enriched = Dimensions.of(products, customers).enrich_whole(lines)
    assert (
        enriched.selectExpr("customer_id", "spark_partition_id()").distinct().count()
        == 20
    )
    assert_same_rows(
        enriched.groupBy("product_category", "customer_name").count(),
        [("Tools", "Ann Lee", NUM_LINES)],
    )


def test_ledger_packs_counts_of_adjacent_ids_into_one_row(spark, shop):
    with written_plans() as plans:
        QUERIES["order_lines_upsert"](spark, shop)
    assert max(get_exchange_row_counts(plans)) < NUM_LINES / 10


def test_finds_all_duplicate_ids_regardless_of_frequency(frame):
    id_counts = {
        -(2**63): 2,
        -17: 3,
        -1: 2,
        0: 1,
        15: 2,
        16: 1,
        40: 4,
        70: 5,
        2**40: 1,
        2**63 - 1: 2,
    }
    ids = frame(
        "row_id bigint",
        [(row_id,) for row_id, count in id_counts.items() for _ in range(count)],
    )
    assert_same_rows(
        find_candidate_duplicate_ids(ids),
        [(row_id,) for row_id, count in id_counts.items() if count > 1],
    )
    skewed_ids = frame("row_id bigint", [(3,)] * 16 + [(15,)] * 257 + [(16,)])
    assert_same_rows(
        find_candidate_duplicate_ids(skewed_ids), [(row_id,) for row_id in range(16)]
    )


def test_ledger_uses_concurrent_writers_without_changing_caller_session(
    spark, shop, monkeypatch
):
    def spy_write(writer, *args, **kwargs):
        if kwargs.get("partitionBy") == "first_month":
            enabled_flags.append(
                [
                    session.conf.get(config_key) != "0"
                    for session in (writer._df.sparkSession, spark)
                ]
            )
        original_write(writer, *args, **kwargs)

    enabled_flags = []
    original_write = DataFrameWriter.parquet
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    QUERIES["order_lines_upsert"](spark, shop)
    assert enabled_flags == [[True, False], [True, False]]


def test_clustered_lookup_balances_partitions_without_splitting_days(
    spark, frame, monkeypatch
):
    monkeypatch.setattr("tillworks.operators.lookup.CLUSTER_ROWS", 100)
    facts = spark.range(NUM_LINES).selectExpr("id % 40 AS day", "id % 97 AS key")
    joined = clustered_lookup(
        facts, "day", key=measure(frame("key bigint, label string", [(7, "a")]))
    )
    assert joined.rdd.glom().map(len).max() <= 100
    assert joined.selectExpr("day", "spark_partition_id()").distinct().count() == 40


def test_clustered_lookup_packs_target_partitions_of_a_key_into_one_row(
    spark, frame, monkeypatch
):
    monkeypatch.setattr("tillworks.operators.lookup.CLUSTER_ROWS", 25)
    facts = spark.range(0, NUM_LINES, 1, 1).selectExpr(
        "id", "id DIV 5 AS day", "id % 5 AS key"
    )
    dimension = frame("key bigint, label string", [(0, "a"), (0, "b"), (3, "c")])
    joined = clustered_lookup(facts, "day", key=measure(dimension))
    *key_counts, _match_count, _fact_count = sorted(
        get_exchange_row_counts([get_executed_plan(joined)])
    )
    assert max(key_counts) < 50
    assert_same_rows(
        joined, facts.join(dimension, "key", "left").select(joined.columns)
    )


def test_customer_history_deduplicates_hot_key_before_single_shuffle(frame):
    loads = {utc(2024, 1, 1): "Ann Lee", utc(2024, 2, 1): "Ann Oak"}
    records = [
        {
            "customer_id": f"C{customer}",
            "customer_name": name,
            "postal_code": postal_code,
            "landed_at": landed_at,
        }
        for landed_at, name in loads.items()
        for customer in range(200)
        for postal_code in range(NUM_LINES if customer == 0 else 1)
    ]
    versions = silver_versions_with_id(frame(RAW_CUSTOMERS.fields, records))
    assert sum(get_exchange_row_counts([get_executed_plan(versions)])) < 600
    expected = [
        (f"C{n}", name, 0, is_current)
        for n in range(200)
        for is_current, name in enumerate(loads.values())
    ]
    assert_same_rows(
        versions.select("customer_id", "customer_name", "postal_code", "is_current"),
        expected,
    )


def test_lines_are_sorted_for_writing_before_customer_join_fan_out(spark, frame):
    lines = spark.range(NUM_LINES).selectExpr(
        "id",
        "'P' AS product_id",
        "string(id % 2) AS customer_id",
        "date_from_unix_date(id % 9) AS order_date",
    )
    products = frame("product_id string, category string", [("P", "Tools")])
    customers = frame(
        "customer_id string, customer_name string", [("0", "Ann Lee")] * 5
    )
    enriched = Dimensions.of(products, customers).enrich_by_date(lines)
    operators_top_down = re.findall(
        r"Join|Sort", get_executed_plan(enriched.sortWithinPartitions("order_date"))
    )
    assert operators_top_down[:3] == ["Join", "Join", "Sort"]
    assert enriched.columns == [*lines.columns, "product_category", "customer_name"]
    counts = enriched.groupBy("customer_name").count()
    assert_same_rows(
        counts, [("Ann Lee", 5 * NUM_LINES // 2), ("unknown", NUM_LINES // 2)]
    )
