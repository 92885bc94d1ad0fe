from __future__ import annotations

import random

import pytest

from tests.comparing import to_sorted_rows
from tests.llm.plainly import apply_random_edits, generate_text, remove_duplicate_spans
from tillworks.llm import repeated_passages, suffix_index
from tillworks.llm.repeated_passages import (
    remove_windows,
    remove_repeated_passages,
    find_repeated_windows,
)
from tillworks.llm.suffix_index import SuffixIndex, iter_anchors
from tillworks.scratch import create_scratch_folder

DOCS_SCHEMA = "doc_id long, text string"


def assert_matches_brute_force(result, texts, min_length):
    actual = {
        doc_id: (spans, deduped)
        for doc_id, spans, deduped in to_sorted_rows(
            result.select("doc_id", "removed", "kept")
        )
    }
    assert len(actual) == len(texts)
    for doc_id, (spans, deduped) in enumerate(
        remove_duplicate_spans(texts, min_length)
    ):
        assert actual[doc_id] == (
            [{"start": start, "end": end} for start, end in spans],
            deduped,
        )


def test_repeated_passage_removal_matches_brute_force(frame):
    passage = generate_text(1, 200)
    boundary_text = generate_text(2, 200)
    split_text = generate_text(3, 200)
    texts = [
        *(
            None,
            "",
            "short",
            "short",
            "a" * 400,
            "b" * 401,
            "ab" * 201,
            "\0" * 900,
            "é" * 150 + "x" + "é" * 300,
        ),
        *(
            f"<{boundary_text[:399]}>",
            f"[{boundary_text[:399]}]",
            f"<{boundary_text[500:900]}>",
            f"[{boundary_text[500:900]}]",
        ),
        *(split_text[:300], split_text[300:600], split_text),
        *(
            f"{generate_text(seed, seed)} {passage[seed : 450 + 9 * seed]} {generate_text(-seed, 20)}"
            for seed in range(10, 50)
        ),
        *(apply_random_edits(generate_text(4, 600), seed, 4) for seed in range(5)),
        generate_text(5, 300) + generate_text(6, 50) + generate_text(5, 100),
        *(generate_text(7, 30_000), generate_text(7, 30_000)[65_000:66_500]),
    ]
    assert_matches_brute_force(
        remove_repeated_passages(frame(DOCS_SCHEMA, enumerate(texts))), texts, 400
    )


def test_splitting_skewed_cores_down_to_full_windows_matches_brute_force(
    frame, as_if_huge, monkeypatch
):
    monkeypatch.setattr(repeated_passages, "CROWDED_CORE", 2)
    monkeypatch.setattr(repeated_passages, "CUTS", 4)
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("ab", [5, 1], k=rng.randrange(120))) for _ in range(150)
    ]
    docs = frame(DOCS_SCHEMA, enumerate(texts))
    assert_matches_brute_force(
        remove_repeated_passages(docs, min_length=21, batches=1), texts, 21
    )


def test_index_merges_equal_sized_levels_and_resumes_after_reopening(spark, frame):
    texts = [
        f"{generate_text(seed, 30)} {generate_text(100 + seed % 4, 20)}"
        for seed in range(10)
    ]
    docs = frame(DOCS_SCHEMA, enumerate(texts))
    path = create_scratch_folder(spark)
    level_sizes = []
    for batch in range(5):
        index = SuffixIndex(spark, path, 40, shards=2)
        index.add(docs.filter(f"doc_id div 2 = {batch}"))
        level_sizes.append(index.level_sizes)
    assert level_sizes == [[1], [2], [2, 1], [4], [4, 1]]
    assert_matches_brute_force(
        remove_windows(docs, find_repeated_windows(index, docs), 40), texts, 40
    )
    with pytest.raises(ValueError, match="40 bytes"):
        SuffixIndex(spark, path, 50)

    old, new = (index._open(name) for _, name in index._state["levels"])
    plan = (
        suffix_index._merge_join_suffix_arrays(new, old, "inner")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_handles_edge_case_rows_and_column_name_collisions(frame):
    duplicate = generate_text(1, 20)
    shared = generate_text(2, 20)
    rows = [
        (1, duplicate),
        (1, duplicate),
        (None, shared),
        (2, f"äb {shared}ä"),
        (3, f"üb {shared}ü!"),
        (4, None),
    ]
    rows += [(2, generate_text(3, 30)), (None, generate_text(4, 30))]
    docs = frame(f"{DOCS_SCHEMA}, ranges int, kept int", [(*row, 5, 6) for row in rows])
    result = remove_repeated_passages(docs, min_length=40, batches=1)
    assert result.columns == [
        "doc_id",
        "text",
        "ranges",
        "removed",
        "kept",
        "kept_text",
    ]
    assert to_sorted_rows(
        result.select("doc_id", "ranges", "kept_text")
    ) == to_sorted_rows(
        [(1, 5, ""), (1, 5, ""), (None, 5, ""), (2, 5, "ä"), (3, 5, "ü!"), (4, 5, None)]
        + [(2, 5, generate_text(3, 30)), (None, 5, generate_text(4, 30))]
    )


def test_empty_input_returns_no_rows(frame):
    assert remove_repeated_passages(frame(DOCS_SCHEMA, []), batches=2).count() == 0


def test_every_window_has_one_anchor_and_anchors_are_sparse():
    text = generate_text(1, 30_000).encode()
    anchors = [entry for chunk in iter_anchors(text, 400) for entry in zip(*chunk)]
    assert [
        window for _, first, last in anchors for window in range(first, last + 1)
    ] == list(range(len(text) - 399))
    assert all(
        last <= anchor <= first + 400 - suffix_index.HEAD_BYTES
        for anchor, first, last in anchors
    )
    assert len(anchors) < len(text) / 150
