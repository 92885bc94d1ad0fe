"""Validate sketch-based estimates and samples against exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from math import ceil, sqrt

import pytest

from tests.comparing import assert_same_rows, to_sorted_rows, run_sql_spec
from tillworks.analytics.estimates import (
    PERCENTILES,
    approx_distinct_customers,
    approx_profit_quantiles,
    audit_sample_of_orders,
    find_heavy_hitters,
)
from tillworks.operators.sampling import stratified_sample


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def lines(data_dir) -> list[dict]:
    rows = run_sql_spec("categorized_lines", data_dir).to_pylist()
    return [
        row | {"year": row["order_date"] and row["order_date"].year} for row in rows
    ]


def test_approx_distinct_customers_are_within_five_percent_at_every_rollup_level(
    spark, data_dir, lines
):
    customers_by_group = defaultdict(list)
    for line in lines:
        year = line["year"]
        category = line["product_category"]
        for group in [
            ("year_category", year, category),
            ("year", year, None),
            ("all", None, None),
        ]:
            if line["customer_id"] is not None:
                customers_by_group[group].append(line["customer_id"])

    estimates = approx_distinct_customers(spark, data_dir).collect()
    assert_same_rows(
        [row[:4] for row in estimates],
        [(*group, len(ids)) for group, ids in customers_by_group.items()],
    )
    for row in estimates:
        assert row.customers == pytest.approx(
            len(set(customers_by_group[row[:3]])), rel=0.05, abs=2
        )


def test_approx_quantiles_are_observed_profits_within_rank_tolerance(
    spark, data_dir, lines
):
    profits = defaultdict(list)
    for line in sorted(
        (line for line in lines if line["profit"] is not None),
        key=lambda line: line["profit"],
    ):
        profits[line["product_category"]].append(line["profit"])

    estimates = approx_profit_quantiles(spark, data_dir).collect()
    expected = [
        (category, percent, len(values))
        for category, values in profits.items()
        for percent in PERCENTILES
    ]
    assert_same_rows([row[:3] for row in estimates], expected)
    for category, percent, count, profit in estimates:
        min_rank = bisect_left(profits[category], profit) + 1
        max_rank = bisect_right(profits[category], profit)
        tolerance = count / 1000 + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= percent * count / 100 <= max_rank + tolerance
        )


def test_finds_heavy_hitters_in_long_tailed_data(spark):
    customer = "CASE WHEN id % 200 = 0 THEN 'at the bound' WHEN id % 250 = 1 THEN 'below' ELSE string(id) END"
    lines = spark.range(0, 50_000, 1, 7).selectExpr(
        f"{customer} customer_id", "if(id < 20000, 'hot', NULL) product_id"
    )
    expected = [
        ("customer", "at the bound", 250, 50_000),
        ("product", "hot", 20_000, 50_000),
    ]
    assert_same_rows(find_heavy_hitters(lines, one_in=200), expected)


def test_audit_sample_has_exact_size_and_is_representative_per_year(
    spark, data_dir, lines
):
    sampled = audit_sample_of_orders(spark, data_dir).toArrow().to_pylist()
    columns = list(sampled[0])[:-1]

    def count_occurrences(rows: list[dict]) -> Counter:
        return Counter(tuple(row[name] for name in columns) for row in rows)

    def is_loss(row: dict) -> bool:
        return row["profit"] is not None and row["profit"] < 0

    def is_in_first_half_of_year(row: dict) -> bool:
        return row["order_date"] is not None and row["order_date"].month <= 6

    assert count_occurrences(sampled) <= count_occurrences(lines)
    for year in {line["year"] for line in lines}:
        population, year_sample = (
            [row for row in rows if row["year"] == year] for rows in (lines, sampled)
        )
        assert len(year_sample) == ceil(len(population) / 100)
        assert {row["weight"] for row in year_sample} == {
            len(population) / len(year_sample)
        }
        for predicate in (is_loss, is_in_first_half_of_year):
            population_rate, sample_rate = (
                sum(map(predicate, rows)) / len(rows)
                for rows in (population, year_sample)
            )
            assert abs(population_rate - sample_rate) <= 2 / sqrt(len(year_sample))


@pytest.mark.usefixtures("as_if_huge")
def test_stratified_sample_treats_duplicates_as_separate_rows_and_ignores_input_order(
    frame,
):
    rows = [(None, -1)] * 2000 + [(None, value) for value in range(4000)] + [(1, 1)]
    schema = "stratum int, value int"
    sampled = to_sorted_rows(
        stratified_sample(frame(schema, rows), "stratum", one_in=10)
    )
    assert len(sampled) == 601 and (1, 1, 1.0) in sampled
    assert sampled.count((None, -1, 10.0)) == pytest.approx(200, abs=45)
    assert_same_rows(
        stratified_sample(
            frame(schema, rows[::-1]).repartition(5), "stratum", one_in=10
        ),
        sampled,
    )
