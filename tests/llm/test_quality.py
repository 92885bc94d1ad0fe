from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import get_column_values, to_sorted_rows
from tests.llm.plainly import generate_text
from tillworks.llm.quality import fit_quality_model, extract_text_features

DOCS = "doc_id long, text string"
LABELS = "doc_id long, quality int"


def make_labelled_example(seed: int) -> tuple[str, int]:
    """Return synthetic text and its quality label. Every third example is deliberately corrupted."""
    words = generate_text(seed, 30 + seed % 90).split()
    corrupted = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:1] * len(words)),
        "$$$ ".join(words),
    ]
    return (" ".join(words), 1) if seed % 3 else (corrupted[seed % 4], 0)


@pytest.fixture(scope="module")
def examples():
    return [make_labelled_example(seed) for seed in range(400)]


@pytest.fixture(scope="module")
def model(frame, examples):
    docs = frame(
        f"{DOCS}, quality int, x int",
        [(doc_id, text, 1, 0) for doc_id, (text, _) in enumerate(examples)],
    )
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(examples[:300])]
    return fit_quality_model(
        docs, frame(LABELS, [*labels, (301, None), (302, 7), (None, 0), (999, 0)])
    )


def test_classifies_holdout_documents_correctly(frame, model, examples):
    scored = to_sorted_rows(
        model.score(frame("text string, label int", examples[300:]))
    )
    assert all((score >= 0.5) == label for _, label, score in scored)


def test_log_odds_match_regularised_gaussian_reference(model, examples):
    texts, labels = zip(*examples[:300])
    features, labels = extract_text_features(pa.array(texts)), np.array(labels)
    class_covs = [np.cov(features[labels == label].T, bias=True) for label in (0, 1)]
    pooled_cov = (100 * class_covs[0] + 200 * class_covs[1]) / 300

    def log_weight(label):
        cov = 0.98 * (0.6 * class_covs[label] + 0.4 * pooled_cov) + 0.02 * np.diag(
            features.var(axis=0).clip(min=1e-6)
        )
        centred = features - features[labels == label].mean(axis=0)
        squared_distances = (centred @ np.linalg.inv(cov) * centred).sum(axis=1)
        return (
            np.log(sum(labels == label) + 1)
            - np.linalg.slogdet(cov)[1] / 2
            - squared_distances / 2
        )

    log_odds = model.good.log_weight(features) - model.poor.log_weight(features)
    assert log_odds == pytest.approx(log_weight(1) - log_weight(0), rel=1e-6)


def test_edge_case_texts_get_valid_probabilities(frame, model):
    texts = [
        None,
        "",
        " \n",
        "\0",
        "中文",
        "same",
        "same",
        generate_text(1, 100_000),
        "!" * 100_000,
    ]
    scores = get_column_values(
        model.score(
            frame("text string, score string", [(text, "old") for text in texts])
        ),
        "score",
    )
    assert len(scores) == len(texts) and all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] and scores[5] == scores[6]
    assert model.score(frame(DOCS, [])).collect() == []


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1), (1, 1)], 0.75), ([(1, 0), (2, 1)], 0.5)]
)
def test_score_equals_prior_with_too_few_examples(frame, labels, score):
    docs = frame(DOCS, [(1, "same"), (2, "same"), (3, None)])
    scores = get_column_values(
        fit_quality_model(docs, frame(LABELS, labels)).score(docs), "score"
    )
    assert scores == pytest.approx([score] * 3)
