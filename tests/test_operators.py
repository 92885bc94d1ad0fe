"""Tests for the generic operators against pure-Python references, using the code paths for large inputs."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import accumulate, combinations, permutations, product
from random import Random
from string import ascii_lowercase

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.comparing import assert_same_rows, get_column_values
from tests.scale import with_settings
from tillworks.operators.baskets import (
    Baskets,
    frequent_pairs,
    page_rank,
    partner_counts,
)
from tillworks.operators.communities import item_communities
from tillworks.operators.components import connected_components
from tillworks.operators.lookup import lane_join, lookup
from tillworks.operators.repeats import repeat_rows
from tillworks.operators.running import running_sums
from tillworks.operators.similarity import candidate_pairs, similar_texts
from tillworks.operators.survivors import min_row_per_key
from tillworks.scratch import measure

pytestmark = pytest.mark.usefixtures("as_if_huge")


def test_min_row_per_key_keeps_whole_row_ordered_by_code_point_with_nulls_first(frame):
    rows = [
        (1, "b", 1),
        (1, "a", 9),
        (2, "a", 1),
        (2, None, 5),
        (None, "\U0001f600", 1),
        (None, "～", 2),
    ]
    deduplicated_df = min_row_per_key(
        frame("id int, text string, number int", rows), ["id"], ["text", "number"]
    )
    assert_same_rows(deduplicated_df, [(1, "a", 9), (2, None, 5), (None, "～", 2)])


def test_salted_lookup_matches_left_join(spark, frame):
    fact_df = spark.range(0, 600, 1, 5).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    dimension_df = frame(
        "key bigint, label string",
        [(7, "a"), (7, "b"), (10, "c"), (2, "unused"), (None, "never")],
    )
    expected_df = fact_df.join(dimension_df, "key", "left").select("id", "key", "label")
    assert_same_rows(lookup(fact_df, key=measure(dimension_df)), expected_df)


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_lookup_distributes_skewed_key_across_partitions(spark, monkeypatch, hot_key):
    monkeypatch.setattr("tillworks.operators.lookup.HOT_KEY_SAMPLE", 0.01)
    fact_df = spark.range(0, 48_000, 1, 16).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key"
    )
    dimension = measure(spark.range(48_000).selectExpr("id AS key", "1 AS found"))
    with with_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        partition_sizes = Counter(
            get_column_values(lookup(fact_df, key=dimension), spark_partition_id())
        )
    assert (
        partition_sizes.total() == 48_000 and max(partition_sizes.values()) < 48_000 / 6
    )


def test_repeat_rows_numbers_copies_consecutively_across_chunks(frame):
    repeat_counts = {"once": 1, "one run": 7, "just over": 8, "many runs": 100}
    repeated_df = repeat_rows(
        frame("name string, times int", repeat_counts.items()), "times", "number"
    ).drop("times")
    assert_same_rows(
        repeated_df,
        [(name, i + 1) for name, count in repeat_counts.items() for i in range(count)],
    )


def test_high_fanout_output_stays_distributed_with_aqe_partition_coalescing(spark):
    skewed_df = spark.range(0, 200, 1, 1).selectExpr(
        "id", "'hot' AS key", "50 AS lanes"
    )
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.autoBroadcastJoinThreshold": "10m",
    }
    with with_settings(spark, settings):
        pairs_df = lane_join(
            skewed_df,
            skewed_df.withColumnRenamed("id", "other"),
            ["key"],
            split_by="id",
        )
        repeated_df = repeat_rows(
            spark.range(0, 1, 1, 1).selectExpr("40000 AS times"), "times", "number"
        )
        for df in (pairs_df, repeated_df):
            partition_sizes = Counter(get_column_values(df, spark_partition_id()))
            assert (
                partition_sizes.total() == 40_000
                and max(partition_sizes.values()) < 20_000
            )


def test_running_sums_restart_in_each_group(frame):
    rng = Random(1)
    groups = {
        name: rng.choices(range(-9, 10), k=size)
        for name, size in [("a", 300), (None, 40), ("b", 1)]
    }
    rows = [
        (name, i, amount)
        for name, amounts in groups.items()
        for i, amount in enumerate(amounts)
    ]
    unordered_df = frame("name string, at int, amount int", rng.sample(rows, len(rows)))
    result_df = running_sums(
        unordered_df, [col("at")], per=["name"], so_far=col("amount")
    )
    expected = [
        (name, i, running_sum, sum(amounts))
        for name, amounts in groups.items()
        for i, running_sum in enumerate(accumulate(amounts))
    ]
    assert_same_rows(result_df.select("name", "at", "so_far", "so_far_total"), expected)


def test_connected_components_on_path_star_and_random_graphs(frame):
    rng = Random(2)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((399, leaf) for leaf in range(300, 399)),
        (7, 7),
        (500, 500),
        (501, None),
    ]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ]

    component_by_node: dict[int, set[int]] = {}
    for a, b in filter(lambda edge: None not in edge, edges):
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    ]
    assert_same_rows(connected_components(frame("a int, b int", edges)).rows, expected)


def test_recovers_planted_communities_despite_item_and_holder_supernodes(frame):
    rng = Random(8)
    expected = [frozenset(range(start, start + 6)) for start in range(0, 60, 6)]
    edges = [
        (holder, item)
        for holder in range(200)
        for item in [*rng.sample(sorted(expected[holder % 10]), 4), -1]
    ]
    edges += [(-1, item) for item in range(60)]

    items_by_community = defaultdict(set)
    for item, _, community in item_communities(
        frame("holder int, item int", edges), iterations=2
    ).rows.collect():
        items_by_community[community].add(item)
    assert set(expected) <= {
        frozenset(items - {-1}) for items in items_by_community.values()
    }


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("crowded_from", [4, 10_000])
def test_similar_texts_returns_exactly_the_pairs_within_edit_distance_two(
    frame, monkeypatch, crowded_from
):
    monkeypatch.setattr("tillworks.operators.similarity.CROWDED_BLOCK", crowded_from)
    rng = Random(3)

    def add_typos(text: str) -> str:
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos] + rng.choice(["", "a", "z"]) + text[pos + rng.randrange(2) :]
            )
        return text

    blocks = {
        1: {
            "".join(chars)
            for length in range(6)
            for chars in product("ab", repeat=length)
        },
        2: {add_typos("annabel o'lee") for _ in range(200)},
        3: {
            add_typos("a rather long name with ever so many letters") for _ in range(40)
        },
        4: {"annabel o'lee"},
    }
    expected = [
        (block, a, b, distance)
        for block, texts in blocks.items()
        for a, b in combinations(sorted(texts), 2)
        if (distance := edit_distance(a, b)) <= 2
    ]
    rows = [(block, text) for block, texts in blocks.items() for text in texts] * 2 + [
        (1, None),
        (None, "a"),
    ]
    assert_same_rows(similar_texts(frame("block int, text string", rows)), expected)


@pytest.mark.parametrize(
    "pattern", ["northern trading company {}{}", "{} northern trading company {}"]
)
def test_long_common_substring_yields_few_candidates_without_partition_skew(
    frame, monkeypatch, pattern
):
    monkeypatch.setattr("tillworks.operators.similarity.CANDIDATES_PER_ROW", 50)
    rng = Random(6)
    names = [
        pattern.format(*("".join(rng.choices(ascii_lowercase, k=k)) for k in (4, 5)))
        for _ in range(3000)
    ]
    candidates_df = candidate_pairs(
        frame("block int, text string", [(1, name) for name in names])
    )
    partition_sizes = get_column_values(
        candidates_df.filter("shorter != longer").groupBy(spark_partition_id()).count(),
        "count",
    )
    assert sum(partition_sizes) < 10 * len(names) and max(partition_sizes) < 0.6 * sum(
        partition_sizes
    )


@pytest.fixture
def baskets() -> dict[str, set[str]]:
    """Return many small baskets, a few large ones, and one containing nearly every item."""
    rng = Random(4)
    items = [f"i{i}" for i in range(90)]
    sizes = [90, 40, 30, *rng.choices([1, 2, 3, 4, 7], k=150)]
    random_baskets = {
        f"b{i}": set(rng.sample(items[: max(size, 25)], size))
        for i, size in enumerate(sizes)
    }
    return (
        random_baskets
        | {"resent": {"loner"}}
        | {f"apart {i}": {"x", "y", "i1"} for i in range(5)}
    )


@pytest.fixture
def contents(frame, baskets):
    rows = [(basket, item) for basket, items in baskets.items() for item in items]
    duplicate_and_null_rows = [
        *rows[:50],
        *[("resent", "loner")] * 9,
        ("b1", None),
        (None, "i1"),
    ]
    basket_data = Baskets.of(
        frame("basket string, item string", rows + duplicate_and_null_rows)
    )
    assert basket_data.count == len(baskets)
    return basket_data


@pytest.fixture
def shared(baskets) -> Counter:
    return Counter(
        pair for items in baskets.values() for pair in permutations(items, 2)
    )


@pytest.mark.parametrize("min_baskets", [1, 3, 5])
def test_frequent_pairs_match_brute_force_counts(
    baskets, contents, shared, min_baskets
):
    item_counts = Counter(item for items in baskets.values() for item in items)
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in shared.items()
        if a < b and n >= min_baskets
    ]
    assert_same_rows(frequent_pairs(contents, min_baskets), expected)


def test_partner_counts_match_brute_force_counts(contents, shared):
    assert_same_rows(partner_counts(contents), Counter(a for a, _ in shared).items())


def test_partner_counts_computes_union_of_identical_large_baskets_once(
    spark, monkeypatch
):
    monkeypatch.setattr("tillworks.operators.lookup.PAIRING_LANE_ROWS", 500)
    join_results = []

    def lane_join_spy(*args, **kwargs):
        join_results.append(lane_join(*args, **kwargs))
        return join_results[-1]

    monkeypatch.setattr("tillworks.operators.baskets.lane_join", lane_join_spy)
    baskets_df = spark.range(3 * 20_000).selectExpr(
        "string(id % 3)", "string(id div 3)"
    )
    assert_same_rows(
        partner_counts(Baskets.of(baskets_df)).groupBy("partners").count(),
        [(19_999, 20_000)],
    )
    assert join_results[0].count() < 1000


def test_page_rank_matches_reference_power_iteration(contents, shared):
    out_weights = Counter(a for a, _ in shared.elements())
    scores = dict.fromkeys(out_weights, 1.0)
    for _ in range(3):
        contributions = defaultdict(float)
        for (a, b), weight in shared.items():
            contributions[b] += scores[a] * weight / out_weights[a]
        scores = {item: 0.2 + 0.8 * total for item, total in contributions.items()}
    assert_same_rows(page_rank(contents, iterations=3, damping=0.8), scores.items())
