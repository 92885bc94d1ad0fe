"""Temperature sampling across the sources of a corpus.

A source's weight is its token share raised to an exponent, then normalised. An exponent of 1 keeps the original
distribution and 0 makes it uniform. The exponent is found by bisection. The token budget is then split by weight, and
each source fills its share with as many full epochs as fit, sampling the remainder from a permutation of its blocks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    struct,
    to_json,
    xxhash64,
)

from tillworks.folders import generate_unique_name
from tillworks.llm.numbering import apply_with_unique_ids
from tillworks.llm.stages import workspace
from tillworks.operators.lookup import lookup
from tillworks.operators.running import running_sums
from tillworks.scratch import materialize, measure

BISECTION_STEPS = 50


@dataclass(frozen=True)
class MixtureConfig:
    """Sampling configuration for a data mixture.

    ``entropy`` is the minimum entropy of the weights, as a fraction of the uniform distribution's. ``max_epochs`` caps
    the passes over any source and takes precedence if the two conflict, so an entropy of 1 gives the most uniform
    mixture within that cap. ``budget`` is the mixture size as a multiple of the corpus size.
    """

    entropy: float = 0.95
    max_epochs: float = 4.0
    budget: float = 1.0
    block_tokens: int = 250_000
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.entropy <= 1 or self.block_tokens < 1:
            raise ValueError("entropy must lie in [0, 1] and blocks must hold a token")
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError("the budget must be positive and cannot exceed max_epochs")

    def exponent(self, sizes: np.ndarray, source_counts: np.ndarray) -> float:
        """Solve for the sampling exponent, where ``source_counts[i]`` sources each have ``sizes[i]`` > 0 tokens."""

        def compute_weights(exponent: float) -> np.ndarray:
            return sizes**exponent / (source_counts @ sizes**exponent)

        def is_below_min_entropy(exponent: float) -> bool:
            entropy = -source_counts @ (
                compute_weights(exponent) * np.log(compute_weights(exponent))
            )
            return entropy < self.entropy * np.log(source_counts.sum()) - 1e-12

        def is_within_max_epochs(exponent: float) -> bool:
            return (
                self.budget
                * (source_counts @ sizes)
                * compute_weights(exponent)
                / sizes
            ).max() <= self.max_epochs

        return (
            max(_bisect(is_below_min_entropy)[0], _bisect(is_within_max_epochs)[1])
            if len(sizes)
            else 1.0
        )


def word_count(text_col: str = "text") -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text_col, lit(r"[^\x20\x09-\x0D]+")), lit(0))


def sample_mixture(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    token_count: Column | None = None,
) -> DataFrame:
    """Sample a mixture from ``docs`` (doc_id, source), returning one row per occurrence of a document.

    The columns are ``doc_id``, ``source``, ``n_tokens`` (``token_count``, by default the word count of ``text``),
    ``epoch`` (zero-based), the source's ``weight``, the ``exponent``, and ``progress``, the fraction of the source's
    budget consumed before the row. Sorting by ``progress`` interleaves the sources in proportion to their weights.

    A source exceeds its budget by less than one document. A null source is treated as a regular source. Null and
    negative token counts become 0, and a source with no tokens gets no weight and no rows. Rows with the same id and
    source are merged and their token counts summed; rows with a null id are dropped. The result is deterministic for
    a given seed and input, regardless of row order or partitioning.
    """
    n_tokens = greatest(
        (word_count() if token_count is None else token_count).cast("long"), lit(0)
    )
    with workspace(docs.sparkSession) as scratch_dir:
        # Encode the source as JSON so that a null source still has a non-null join key.
        keyed = docs.select(
            "doc_id",
            "source",
            to_json(array("source")).alias("key"),
            n_tokens.alias("n_tokens"),
        )
        grouped = keyed.filter("doc_id IS NOT NULL").groupBy("doc_id", "source", "key")
        doc_sizes = materialize(
            grouped.agg(F.sum("n_tokens").alias("n_tokens")), scratch_dir
        )
        source_totals = doc_sizes.groupBy("key").agg(
            F.sum("n_tokens").alias("size"), count("*").alias("documents")
        )
        source_budgets = _plan_source_budgets(
            materialize(source_totals.filter("size > 0"), scratch_dir), config
        )

        doc_epochs = lookup(doc_sizes, key=measure(source_budgets, scratch_dir)).filter(
            "budget > 0"
        )
        doc_epochs = doc_epochs.selectExpr(
            "*", "explode(sequence(0, int((budget - 1) div size))) AS epoch"
        )
        hashed = doc_epochs.withColumn(
            "draw", xxhash64(lit(config.seed), "epoch", "doc_id")
        )
        hashed = materialize(
            hashed.withColumn("block", pmod("draw", "blocks")), scratch_dir
        )

        block_keys = ["key", "epoch", "block"]
        block_sizes = hashed.groupBy(*block_keys).agg(
            F.sum("n_tokens").alias("block_size")
        )
        block_order = [xxhash64(lit(config.seed), *block_keys), col("block")]
        block_ends = running_sums(
            block_sizes, block_order, per=["key", "epoch"], block_end=col("block_size")
        )
        block_starts = block_ends.select(
            *block_keys, expr("block_end - block_size AS block_start")
        )

        offset = F.sum("n_tokens").over(
            Window.partitionBy(*block_keys).orderBy("draw", "doc_id")
        ) - col("n_tokens")
        doc_starts = hashed.join(block_starts, block_keys).withColumn(
            "start", expr("epoch * size + block_start") + offset
        )
        # The second condition keeps zero-token documents at the very end of a full epoch.
        sampled = doc_starts.filter("start < budget OR (epoch + 1) * size <= budget")
        columns = [
            "doc_id",
            "source",
            "n_tokens",
            "epoch",
            "weight",
            "exponent",
            "start / budget AS progress",
        ]
        return materialize(sampled.selectExpr(*columns))


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    token_count: Column | None = None,
) -> DataFrame:
    """Return each row of ``docs``, with all its columns, as many times as ``sample_mixture`` samples it.

    Every row is treated as a separate document, even if its id is duplicated or null.
    """
    token_count_col = generate_unique_name()

    def resample(df: DataFrame) -> DataFrame:
        rows = df.drop(token_count_col)
        counts = (
            sample_mixture(df, config, col(token_count_col)).groupBy("doc_id").count()
        )
        joined = rows.join(counts, rows["doc_id"] == counts["doc_id"])
        return joined.select(
            inline(array_repeat(struct(rows["*"]), counts["count"].cast("int")))
        )

    return apply_with_unique_ids(
        docs.withColumn(
            token_count_col, word_count() if token_count is None else token_count
        ),
        resample,
    )


def _plan_source_budgets(source_totals: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add each source's weight, token budget and block count."""
    # Safe to collect: T tokens allow fewer than sqrt(2 T) distinct sizes, regardless of the number of sources.
    histogram = source_totals.groupBy("size").count().toArrow().sort_by("size")
    sizes, source_counts = (column.to_numpy().astype(float) for column in histogram)
    exponent = config.exponent(sizes, source_counts)
    weight = F.pow("size", lit(exponent)) / float(source_counts @ sizes**exponent or 1)
    budget = least(
        F.round(weight * float(config.budget * (source_counts @ sizes))),
        col("size") * config.max_epochs,
    )
    num_blocks = ceil((col("size") + col("documents")) / config.block_tokens)
    return source_totals.withColumns(
        {
            "weight": weight,
            "exponent": lit(exponent),
            "budget": budget.cast("long"),
            "blocks": num_blocks,
        }
    ).drop("documents")


def _bisect(predicate: Callable[[float], bool]) -> tuple[float, float]:
    """Bracket the point in [0, 1] where ``predicate`` becomes true. Return (0, 0) if always true, (1, 1) if never."""
    if predicate(0.0):
        return 0.0, 0.0
    if not predicate(1.0):
        return 1.0, 1.0
    low, high = 0.0, 1.0
    for _ in range(BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return low, high
