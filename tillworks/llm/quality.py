"""A quality classifier using regularised quadratic discriminant analysis on document-level text features.

Each class is modelled as a Gaussian over the transformed features. Its covariance is shrunk towards the pooled
covariance and then towards a diagonal matrix (Friedman, "Regularized discriminant analysis"), so that it stays well
conditioned with few or very similar examples. The score is the posterior probability of the good class, computed
from the difference of the two log densities.

Fitting needs only per-class counts, sums and sums of products, so it uses every labelled row while collecting just
a few hundred values to the driver. Scoring takes one pass with no shuffle.
"""

from __future__ import annotations

import string
from collections import Counter
from dataclasses import dataclass
from itertools import combinations_with_replacement
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from tillworks.llm.arrays import byte_lengths, build_list_column, iter_utf8_bytes
from tillworks.llm.stages import workspace
from tillworks.session import expose_package

# Byte classes whose frequencies are used as features. Non-ASCII bytes and lowercase letters belong to no class.
BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "sentence_marks": ".,",
    "symbols": "".join(char for char in string.punctuation if char not in ".,"),
    "line_feeds": "\n",
}

# Typical feature values for prose. Each text is smoothed with PRIOR_WORDS pseudo-words at these values, so that
# extreme ratios in very short texts do not dominate the score.
FEATURE_PRIORS = {
    "words": 1.0,
    "word_length": 5.0,
    "capitals": 0.02,
    "digits": 0.0,
    "sentence_marks": 0.025,
    "symbols": 0.0,
    "line_feeds": 0.004,
    "short_words": 0.35,
    "stuttered_words": 0.005,
    "reused_words": 0.2,
    "words_in_reused_lines": 0.0,
}
PRIOR_WORDS = 20
SHORT_WORD_BYTES = 3

_BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in chars for chars in BYTE_CLASSES.values()] for byte in range(256)],
    float,
)


@dataclass(frozen=True)
class ClassDensity:
    """A class-conditional Gaussian whose covariance is stored as its inverse Cholesky factor."""

    mean: np.ndarray
    whitening: np.ndarray
    log_prior: float

    def log_weight(self, features: np.ndarray) -> np.ndarray:
        """Return the log prior plus the log density, up to a constant shared by both classes."""
        # Unlike matmul, einsum's rounding does not depend on row position, so identical texts get identical scores.
        whitened = np.einsum("ij,kj->ik", features - self.mean, self.whitening)
        mahalanobis = np.square(whitened).sum(axis=1)
        return self.log_prior + np.log(np.diag(self.whitening)).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    poor: ClassDensity
    good: ClassDensity

    def probability(self, features: np.ndarray) -> np.ndarray:
        log_odds = self.good.log_weight(features) - self.poor.log_weight(features)
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add or replace ``output_col`` with the probability that each ``text`` is of good quality.

        Every row is kept and gets a score in [0, 1] that depends only on its text. Nulls are scored as empty text.
        """
        expose_package(docs.sparkSession)

        @arrow_udf("double")
        def predict_probability(texts: pa.Array) -> pa.Array:
            return pa.array(self.probability(extract_text_features(texts)))

        # Mark the UDF as nondeterministic so that Spark does not evaluate it twice when filtering on the score.
        return docs.withColumn(
            output_col, predict_probability.asNondeterministic()("text")
        )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.4, shrinkage: float = 0.02
) -> QualityModel:
    """Fit a model on ``docs`` (doc_id, text) and ``labels`` (doc_id, quality), where 1 is good and 0 is poor.

    ``pooling`` and ``shrinkage`` weight the pooled covariance and the diagonal target in each class's covariance.
    Rows with a null id or any other label are ignored; duplicate rows count once per occurrence.
    If either class has no examples, every text gets the smoothed fraction of good labels (0.5 with no labels).
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("pooling must lie in [0, 1] and shrinkage in (0, 1]")
    moments = _compute_class_moments(docs, labels)
    counts = moments[:, 0, 0]
    log_priors = np.log((counts + 1) / (counts.sum() + 2))
    if not counts.all():
        return QualityModel(
            *(
                ClassDensity(
                    np.zeros(len(FEATURE_PRIORS)), np.eye(len(FEATURE_PRIORS)), p
                )
                for p in log_priors
            )
        )

    means, covariances = zip(*map(_compute_mean_and_covariance, moments))
    pooled_cov = np.average(covariances, axis=0, weights=counts)
    diagonal_cov = np.diag(
        np.diag(_compute_mean_and_covariance(moments.sum(axis=0))[1]).clip(min=1e-6)
    )
    densities = []
    for mean, class_cov, log_prior in zip(means, covariances, log_priors):
        covariance = (1 - shrinkage) * (
            (1 - pooling) * class_cov + pooling * pooled_cov
        ) + shrinkage * diagonal_cov
        densities.append(
            ClassDensity(mean, np.linalg.inv(np.linalg.cholesky(covariance)), log_prior)
        )
    return QualityModel(*densities)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row per text in ``FEATURE_PRIORS`` order, with log sizes and arcsine-square-root proportions."""
    counts = np.array(
        [_compute_text_counts(text) for text in iter_utf8_bytes(texts)]
    ).reshape(-1, len(FEATURE_PRIORS))
    n_words = counts[:, :1]
    n_bytes = byte_lengths(texts)[:, None]
    is_byte_feature = np.array([name in BYTE_CLASSES for name in FEATURE_PRIORS])
    prior_weight = np.where(
        is_byte_feature, PRIOR_WORDS * (FEATURE_PRIORS["word_length"] + 1), PRIOR_WORDS
    )
    rates = (counts + prior_weight * list(FEATURE_PRIORS.values())) / (
        np.where(is_byte_feature, n_bytes, n_words) + prior_weight
    )
    return np.hstack(
        [
            np.log(n_words + PRIOR_WORDS),
            np.log(rates[:, 1:2]),
            np.arcsin(np.sqrt(rates[:, 2:])),
        ]
    )


def _compute_text_counts(text: bytes) -> list[float]:
    words = text.lower().split()
    lines = text.split(b"\n")
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    return [
        len(words),
        lengths.sum(),
        *np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _BYTE_CLASS_MATRIX,
        np.count_nonzero(lengths <= SHORT_WORD_BYTES),
        sum(map(eq, words, words[1:])),
        len(words) - len(set(words)),
        sum(
            (count - 1) * len(line.split())
            for line, count in Counter(lines).items()
            if count > 1
        ),
    ]


def _compute_class_moments(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Return the per-class sum of ``outer(x, x)``, where x is a document's feature vector with a leading 1."""
    dim = len(FEATURE_PRIORS) + 1
    upper_triangle = list(combinations_with_replacement(range(dim), 2))

    @arrow_udf("array<double>")
    def build_feature_vectors(texts: pa.Array) -> pa.Array:
        return build_list_column(
            np.insert(extract_text_features(texts), 0, 1, axis=1).ravel(),
            [dim] * len(texts),
        )

    with workspace(docs.sparkSession):
        # Extract features before the join to avoid shuffling the full texts.
        features = docs.select("doc_id", build_feature_vectors("text").alias("x"))
        examples = features.join(
            labels.select("doc_id", "quality").filter("quality IN (0, 1)"), "doc_id"
        )
        sums = expr(
            f"array({', '.join(f'sum(x[{row}] * x[{column}])' for row, column in upper_triangle)})"
        )
        sums_by_class = examples.groupBy("quality").agg(sums).collect()

    moments = np.zeros((2, dim, dim))
    rows, columns = np.array(upper_triangle).T
    for quality, values in sums_by_class:
        moments[int(quality), rows, columns] = moments[int(quality), columns, rows] = (
            values
        )
    return moments


def _compute_mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)
