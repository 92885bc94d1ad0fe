from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.comparing import assert_same_rows, to_sorted_rows
from tillworks.llm.mixing import MixtureConfig, mix_sources, sample_mixture

DOCS_SCHEMA = "doc_id long, source string, text string"
SIZES = np.array([100.0, 1000.0, 50_000.0])
SOURCES = np.array([3.0, 2.0, 1.0])


def weights(exponent):
    powers = np.repeat(SIZES, SOURCES.astype(int)) ** exponent
    return powers / powers.sum()


def test_bisection_reaches_target_entropy():
    source_weights = weights(
        MixtureConfig(entropy=0.7, max_epochs=1000).exponent(SIZES, SOURCES)
    )
    assert -source_weights @ np.log(source_weights) == pytest.approx(0.7 * np.log(6))
    assert MixtureConfig(entropy=0.01).exponent(SIZES, SOURCES) == 1


def test_max_epochs_takes_precedence_over_target_entropy():
    source_weights = weights(
        MixtureConfig(entropy=1, max_epochs=4).exponent(SIZES, SOURCES)
    )
    assert source_weights[0] * (SOURCES @ SIZES) / SIZES[0] == pytest.approx(4)
    with pytest.raises(ValueError):
        MixtureConfig(budget=5, max_epochs=4)


def test_fills_source_budgets_with_full_epochs_and_shuffled_remainder(frame):
    source_names = ["hot"] * 16 + ["mid"] * 3 + [None]
    rows = [
        (doc_id, source_names[doc_id % 20], "w " * (1 + doc_id % 17))
        for doc_id in range(1200)
    ]
    config = MixtureConfig(entropy=0.9, block_tokens=200)
    docs = frame(DOCS_SCHEMA, rows)
    mixed_rows = to_sorted_rows(sample_mixture(docs, config))
    total_tokens = sum(len(text) // 2 for *_, text in rows)
    source_weights = {source: weight for _, source, _, _, weight, *_ in mixed_rows}
    assert -sum(
        weight * np.log(weight) for weight in source_weights.values()
    ) == pytest.approx(0.9 * np.log(3))
    for source, weight in source_weights.items():
        source_rows = sorted(
            (row for row in mixed_rows if row[1] == source), key=lambda row: row[-1]
        )
        budget, token_counts = round(weight * total_tokens), [
            row[2] for row in source_rows
        ]
        assert sum(token_counts[:-1]) < budget <= sum(token_counts)
        assert [row[-1] * budget for row in source_rows] == pytest.approx(
            np.cumsum([0, *token_counts[:-1]])
        )
        sample_counts = Counter(row[0] for row in source_rows)
        assert (
            np.ptp(
                [sample_counts[doc_id] for doc_id, name, _ in rows if name == source]
            )
            == 1
        )
    assert (
        to_sorted_rows(sample_mixture(docs.repartition(3, "text"), config))
        == mixed_rows
    )


def test_handles_edge_cases_and_column_collisions(frame):
    rows = [(1, "a", "x"), (1, "a", "x"), (None, "a", "no id"), (2, "a", None)]
    rows += [(3, None, "x " * 4), (3, "", "x\ty\nz w"), (4, None, "")]
    excluded_rows = [(5, "wordless", " ")]
    docs = frame(DOCS_SCHEMA, rows + excluded_rows).withColumns(
        {"count": lit(9), "epoch": lit("e"), "key": lit("k")}
    )
    mixed_df = mix_sources(docs, MixtureConfig(budget=2))
    assert mixed_df.columns == docs.columns
    assert_same_rows(mixed_df, [(*row, 9, "e", "k") for row in rows] * 2)
    assert mix_sources(frame(DOCS_SCHEMA, [])).count() == 0
