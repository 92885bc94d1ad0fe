from __future__ import annotations

import random

import numpy as np
import pytest

from tests.comparing import assert_same_rows, to_sorted_rows
from tests.llm.plainly import (
    find_connected_components,
    apply_random_edits,
    find_near_duplicate_groups,
    generate_text,
)
from tests.scale import get_executed_plan, get_exchange_row_counts
from tillworks.llm import near_duplicates
from tillworks.llm.minhash import MinHash
from tillworks.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tillworks.llm.stars import star_components

DOCS_SCHEMA = "doc_id long, text string"


def corpus() -> dict[int, str | None]:
    base_text = generate_text(1, 120)
    passage = generate_text(2, 100)
    sliding_words = generate_text(3, 400).split()
    distinct_words = [f"d{i}" for i in range(13)]
    texts = [
        *(
            None,
            None,
            "",
            " \t\n",
            "one",
            "ONE ",
            "one two",
            "É",
            "é",
            "a b",
            "a b",
            "a a a a a a",
            "a a a a",
        ),
        # Sharing 8 of 10 shingles meets the similarity threshold; 7 of 9 does not.
        *(
            " ".join(distinct_words),
            " ".join(distinct_words[:11]),
            "z".join(distinct_words),
            "y ".join(distinct_words[:12]) + "y",
        ),
        "y ".join(distinct_words[:10]) + "y",
        *[base_text] * 20,
        *(apply_random_edits(base_text, seed, seed % 7) for seed in range(70)),
        *(
            f"{passage} {generate_text(seed, 10 + seed % 40)}"
            for seed in range(100, 160)
        ),
        *(" ".join(sliding_words[start : start + 100]) for start in range(0, 300, 8)),
        *(generate_text(4, 30_000), generate_text(4, 29_000), generate_text(4, 20_000)),
    ]
    return dict(zip(random.Random(0).sample(range(-50, 1000), len(texts)), texts))


def test_groups_match_brute_force_pairwise_comparison(frame):
    texts = corpus()
    groups_df = near_duplicate_groups(
        frame(DOCS_SCHEMA, texts.items()), MinHash(shingle_words=4)
    )
    assert groups_df.dtypes == [
        ("doc_id", "bigint"),
        ("n_shingles", "bigint"),
        ("component_id", "bigint"),
        ("kept", "boolean"),
    ]
    assert_same_rows(groups_df, find_near_duplicate_groups(texts, 4))


def test_splits_oversized_candidate_groups_without_losing_edges(
    frame, as_if_huge, monkeypatch
):
    max_tile_sizes = []
    original_links = near_duplicates._links

    def links_spy(tiles, docs, minhash):
        max_tile_sizes.append(
            max(
                size
                for *_, size in to_sorted_rows(tiles.groupBy("hood", "tile").count())
            )
        )
        return original_links(tiles, docs, minhash)

    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 6 * near_duplicates.MIN_LOAD)
    monkeypatch.setattr(near_duplicates, "_links", links_spy)
    texts = corpus()
    assert_same_rows(
        near_duplicate_groups(frame(DOCS_SCHEMA, texts.items())),
        find_near_duplicate_groups(texts, 5),
    )
    assert len(max_tile_sizes) == 2 and max(max_tile_sizes) < 30


def test_deduplication_preserves_extra_columns_and_handles_null_and_duplicate_ids(
    frame,
):
    text = generate_text(1, 50)
    rows = [
        (1, text, "a", 7),
        (1, text, "a", 7),
        (2, text + " z", "b", None),
        (None, text, "c", 1),
        (3, None, "", 0),
    ]
    dissimilar_rows = [
        (2, generate_text(2, 50), "d", 2),
        (None, generate_text(3, 50), "e", 3),
    ]
    deduped_df = drop_near_duplicates(
        frame(f"{DOCS_SCHEMA}, kept string, component_id int", rows + dissimilar_rows)
    )
    assert_same_rows(deduped_df, [rows[0], rows[4], *dissimilar_rows])


def test_empty_input_returns_no_groups(frame):
    assert near_duplicate_groups(frame(DOCS_SCHEMA, [])).count() == 0


def test_signatures_estimate_jaccard_similarity():
    minhash = MinHash(shingle_words=1)
    errors = []
    for seed in range(50):
        words = [f"{seed}-{i}" for i in range(100)]
        shingle_sets = [
            minhash.shingles(" ".join(part).encode())
            for part in (words[:90], words[10:])
        ]
        signature_a, signature_b = map(minhash.signature, shingle_sets)
        errors.append(np.mean(signature_a == signature_b) - 0.8)
    assert abs(np.mean(errors)) < 0.015 and np.std(errors) < 0.04


def test_star_components_handles_chains_hubs_and_random_edges(frame):
    rng = random.Random(5)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((399, spoke) for spoke in range(300, 399)),
        (7, 7),
    ]
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(120)]
    labels = find_connected_components(
        sorted({node for edge in edges for node in edge}), edges
    )
    components = star_components(
        frame("a long, b long", [*edges, *edges[:9], (None, 3)])
    )
    assert_same_rows(
        components.rows,
        [(node, label) for node, label in labels.items() if node != label],
    )


def test_rejects_invalid_minhash_config():
    with pytest.raises(ValueError):
        MinHash(percent=0)


@pytest.mark.usefixtures("as_if_huge")
def test_deduplication_does_not_shuffle_unique_documents(spark):
    docs = spark.range(500).selectExpr("id AS doc_id", "'word' || id % 490 AS text")
    deduped_df = drop_near_duplicates(docs)
    assert sum(get_exchange_row_counts([get_executed_plan(deduped_df)])) < 100
    assert sorted(row.doc_id for row in deduped_df.collect()) == list(range(490))
