from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.comparing import assert_same_rows, to_sorted_rows
from tillworks.llm import exact_search, multi_index
from tillworks.llm.exact_search import quantize_vectors, find_top_inner_products
from tillworks.llm.multi_index import (
    MultiIndex,
    find_nearest_cells,
    find_nearest_neighbours,
)

DENSE_SCHEMA = "vec_id long, embedding array<double>"
SPARSE_SCHEMA = "vec_id long, terms array<long>, weights array<long>"
INVALID_EMBEDDINGS = [None, [1.0, None], [math.nan, 1.0], [math.inf, 1.0], [-math.inf]]


def brute_force_top_k(query_ids, vectors, k, score_fn):
    results = []
    for query_id in query_ids:
        scores = sorted(
            (-score_fn(vectors[query_id], vectors[vec_id]), vec_id)
            for vec_id in vectors
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], start=1)
        ]
    return results


def dot(a, b):
    return sum(x * y for x, y in zip(a, b))


def cosine(a, b):
    return dot(a, b) / (math.sqrt(dot(a, a)) * math.sqrt(dot(b, b)))


def test_nearest_cells_are_ordered_by_summed_distance():
    rng = np.random.default_rng(0)
    first_distances = rng.random(7)
    second_distances = rng.random(7)
    sizes = rng.integers(0, 3, 49)
    expected = [
        cell
        for cell in np.argsort(np.add.outer(first_distances, second_distances).ravel())
        if sizes[cell]
    ]
    assert (
        find_nearest_cells(first_distances, second_distances, sizes, 1000).tolist()
        == expected
    )
    nearest = find_nearest_cells(first_distances, second_distances, sizes, 10)
    assert (
        nearest.tolist() == expected[: len(nearest)]
        and sizes[nearest[:-1]].sum() < 10 <= sizes[nearest].sum()
    )


@pytest.mark.parametrize(("spread", "most_scanned"), [(0.15, 0.15), (50.0, 0.8)])
def test_recall_against_brute_force(frame, spread, most_scanned):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(30, 16))[rng.integers(0, 30, 2000)] + spread * rng.normal(
        size=(2000, 16)
    )
    vectors = dict(enumerate(points.tolist()))
    df = frame(DENSE_SCHEMA, vectors.items())
    index = MultiIndex.build(df)
    num_candidates = index.candidates_for(df.filter("vec_id % 20 = 1"), 5, recall=0.97)
    actual = to_sorted_rows(
        index.search(df.filter("vec_id % 20 = 0"), 5, num_candidates)
    )
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_top_k(
            range(0, 2000, 20), vectors, 5, cosine
        )
    }
    assert (
        index.cell_sizes.sum() == 2000
        and num_candidates < most_scanned * 2000
        and len(actual) == len(expected)
    )
    assert sum(
        (query_id, vec_id) in expected for query_id, _, vec_id, _ in actual
    ) >= 0.9 * len(expected)
    assert all(
        score == pytest.approx(cosine(vectors[a], vectors[b]), abs=1e-14)
        for a, _, b, score in actual
    )


def test_splits_skewed_cell_and_breaks_ties_by_smaller_id(frame, monkeypatch):
    monkeypatch.setattr(
        multi_index, "SHARD_COMPONENTS", 20 * multi_index.ENTRIES_PER_CELL
    )
    monkeypatch.setattr(
        multi_index, "BLOCK_COMPONENTS", 10 * multi_index.ENTRIES_PER_CELL
    )
    points = np.random.default_rng(2).normal(size=(210, 5)).tolist()
    vectors = {
        vec_id: points[0 if vec_id % 3 == 0 else vec_id][: 5 - (vec_id % 11 == 1)]
        for vec_id in range(210)
    }
    invalid_rows = [
        *enumerate([*INVALID_EMBEDDINGS, [0.0, -0.0], []], start=300),
        (None, points[0]),
    ]
    df = frame(DENSE_SCHEMA, [*vectors.items(), *invalid_rows]).withColumns(
        {"cell": lit("x"), "shard": lit(1)}
    )
    actual = MultiIndex.build(df).search(
        df.filter("vec_id % 7 = 0 OR vec_id >= 300"), 5, candidates=None
    )
    assert actual.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert_same_rows(actual, brute_force_top_k(range(0, 210, 7), vectors, 5, cosine))


def test_nearest_neighbours_handle_small_duplicate_and_empty_inputs(frame):
    df = frame(
        DENSE_SCHEMA, [(1, [1e300]), (1, [1e300]), (2, [-1e-300]), (2, [-1e-300])]
    )
    assert_same_rows(
        find_nearest_neighbours(df.filter("vec_id = 1"), df),
        [(1, 1, 2, -1.0), (1, 2, 2, -1.0)],
    )
    assert find_nearest_neighbours(df, frame(DENSE_SCHEMA, [])).count() == 0


def test_sparse_search_matches_brute_force(frame, monkeypatch):
    monkeypatch.setattr(exact_search, "SHARD_POSTINGS", 1500)
    monkeypatch.setattr(exact_search, "BLOCK_POSTINGS", 700)
    rng, rows, vectors = random.Random(3), [], {}
    for vec_id in range(-20, 200):
        terms = rng.choices(range(25), k=rng.randrange(6))
        weights = [rng.choice([-2, -1, 1, 2, 2**29 + 1]) for _ in terms]
        rows.append((vec_id, [term * 2**40 for term in terms], weights))
        vectors[vec_id] = [
            sum(w for t, w in zip(terms, weights) if t == term) for term in range(25)
        ]
    malformed = [
        (300, None, None),
        (305, [0], [None]),
        (310, [0, 1], [9]),
        (None, [0], [9]),
    ]
    sparse_df = frame(SPARSE_SCHEMA, [*rows, *malformed]).withColumns(
        {"shard": lit("x"), "score": lit(1)}
    )
    actual = find_top_inner_products(
        sparse_df.filter("vec_id % 5 = 0"), sparse_df, k=10
    )
    assert actual.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(actual, brute_force_top_k(range(-20, 200, 5), vectors, 10, dot))


def test_rows_with_duplicate_ids_are_ranked_separately_across_shards(
    frame, monkeypatch
):
    monkeypatch.setattr(exact_search, "SHARD_POSTINGS", 320)
    monkeypatch.setattr(
        multi_index, "SHARD_COMPONENTS", 10 * multi_index.ENTRIES_PER_CELL
    )
    df = frame(
        DENSE_SCHEMA, [(0, [1.0, 0.0]), *[(1, [2.0, 0.0])] * 2, *[(1, [0.0, 1.0])] * 60]
    )
    query_df = df.filter("vec_id = 0")
    sparse_df = quantize_vectors(df, 1)
    exact = find_top_inner_products(sparse_df.filter("vec_id = 0"), sparse_df, k=4)
    assert_same_rows(exact, [(0, 1, 1, 2), (0, 2, 1, 2), (0, 3, 1, 0), (0, 4, 1, 0)])
    nearest = MultiIndex.build(df).search(query_df, 4, candidates=None)
    assert_same_rows(
        nearest, [(0, 1, 1, 1.0), (0, 2, 1, 1.0), (0, 3, 1, 0.0), (0, 4, 1, 0.0)]
    )


def test_quantize_vectors_rounds_down_and_keeps_zero_vectors(frame):
    dense_rows = [
        (1, [0.5, -0.0001]),
        (2, [0.0, 0.0]),
        (3, [1.0, 1.0, 1.0]),
        (3, [1.0, 1.0, 1.0]),
        (4, []),
    ]
    sparse_df = quantize_vectors(
        frame(DENSE_SCHEMA, [*dense_rows, *enumerate(INVALID_EMBEDDINGS, start=10)]),
        1024,
    )
    actual = find_top_inner_products(
        sparse_df.filter("vec_id = 1 OR vec_id >= 10"), sparse_df
    )
    assert_same_rows(
        actual,
        [(1, 1, 3, 511 * 1024), (1, 2, 3, 511 * 1024), (1, 3, 2, 0), (1, 4, 4, 0)],
    )
    zero_vectors = sparse_df.filter("vec_id IN (2, 4)")
    assert_same_rows(
        find_top_inner_products(zero_vectors, zero_vectors),
        [(2, 1, 4, 0), (4, 1, 2, 0)],
    )
    assert find_top_inner_products(sparse_df, frame(SPARSE_SCHEMA, [])).count() == 0
    assert find_top_inner_products(frame(SPARSE_SCHEMA, []), sparse_df).count() == 0
