"""Score a corpus with an n-gram model trained on the corpus itself.

The model is unpruned, so it grows with the corpus and is never held on one machine. Documents are hash-partitioned into
blocks of bounded size. Each block sends its distinct n-grams with their training counts and receives their corpus-wide
totals. It then builds and traverses only the part of the automaton that it can reach.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from tillworks.llm.arrays import sorted_distinct, iter_utf8_bytes
from tillworks.llm.automaton import BackoffAutomaton, Smoothing, TokenBlock
from tillworks.llm.counting import REQUEST_SCHEMA, CountExchange, unpack_response_counts
from tillworks.llm.stages import workspace
from tillworks.scratch import materialize

# Target text size per block. Each document adds a fixed overhead, which bounds the number of empty documents per block.
BLOCK_BYTES = 4 << 20
DOCUMENT_BYTES = 16

SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score_documents(
    docs: DataFrame, train: Column, smoothing: Smoothing = Smoothing(), passes: int = 2
) -> DataFrame:
    """Train on the rows of ``docs`` (doc_id, text) where ``train`` is true, and score all rows.

    Text is split on ASCII whitespace, A to Z are lowercased, and an end token is appended. The output columns are
    ``doc_id``, ``held_out`` (not trained on), ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``
    (corpus-wide), and two log10 probabilities: ``base_score`` from unigrams only, and ``score`` from the full model.

    Each input row produces one output row, even with a null or duplicate id, and duplicate rows each count in training.
    Null text is treated as empty, leaving only the end token. A null ``train`` is treated as false. With no training
    data, all tokens are unknown and all scores are 0. Other columns are ignored.

    ``passes`` sets the number of n-gram counting passes. More passes use less disk and more time, for the same result.
    """
    if passes < 1:
        raise ValueError("there must be at least one pass")
    df = docs.select(
        col("doc_id").cast("long"), "text", coalesce(train, lit(False)).alias("train")
    )
    with workspace(docs.sparkSession) as folder:
        total_bytes, max_duplicate_bytes = _compute_size_stats(df)
        exchange = CountExchange.among(ceil((total_bytes or 1) / BLOCK_BYTES))
        block_hash = xxhash64("doc_id", "text")
        if (max_duplicate_bytes or 0) > BLOCK_BYTES:
            # Duplicates would skew one block, so hash a unique row id. Materialize it to keep it stable across passes.
            df = materialize(
                df.withColumn("place", monotonically_increasing_id()), folder
            )
            block_hash = xxhash64("place")
        blocks = df.withColumn(
            "block", pmod(block_hash, lit(exchange.parties))
        ).groupBy("block")

        pass_responses = []
        for range_ids in np.array_split(
            np.arange(exchange.fan_out), min(passes, exchange.fan_out)
        ):
            build_requests = _make_request_builder(
                exchange, range(range_ids[0], range_ids[-1] + 1), smoothing.order
            )
            pass_responses.append(
                exchange.answer(
                    blocks.applyInArrow(build_requests, REQUEST_SCHEMA), folder
                )
            )
        responses = reduce(DataFrame.union, pass_responses)

        num_tokens, vocab_size = responses.agg(
            F.sum("odd_total"), F.sum("odd_keys")
        ).first()
        score_block = _make_scorer(num_tokens or 0, vocab_size or 0, smoothing)
        return materialize(
            blocks.cogroup(responses.groupBy("asker")).applyInArrow(
                score_block, SCORE_SCHEMA
            )
        )


def _compute_size_stats(df: DataFrame) -> Row:
    """Return the total bytes and the largest byte total of any duplicated id. Each is null if no rows qualify."""
    size = coalesce(octet_length("text"), lit(0)) + DOCUMENT_BYTES
    by_id = df.groupBy("doc_id").agg(
        F.sum(size).alias("size"), count("*").alias("versions")
    )
    return by_id.selectExpr(
        "sum(size)", "max(size) FILTER (WHERE versions > 1)"
    ).first()


def _make_request_builder(
    exchange: CountExchange, range_ids: range, order: int
) -> Callable[[tuple, pa.Table], pa.Table]:
    """Return a function that builds a block's requests: its n-grams in ``range_ids``, with their training counts."""

    def build_requests(block_key: tuple, docs: pa.Table) -> pa.Table:
        block = TokenBlock(iter_utf8_bytes(docs["text"]))
        is_train, ngrams = np.repeat(
            docs["train"].to_numpy(), block.lengths
        ), block.ngrams(order)
        keys, is_train = map(
            np.concatenate,
            zip(*((keys, is_train[valid_mask]) for valid_mask, keys in ngrams)),
        )
        ranges = exchange.range_of(keys)
        in_range = (ranges >= range_ids.start) & (ranges < range_ids.stop)
        distinct_keys = sorted_distinct(keys[in_range])
        train_keys = np.sort(keys[in_range & is_train])
        counts = np.diff(
            np.searchsorted(train_keys, distinct_keys), append=len(train_keys)
        )
        return exchange.questions(block_key[0].as_py(), distinct_keys, counts)

    return build_requests


def _make_scorer(
    num_tokens: int, vocab_size: int, smoothing: Smoothing
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def score_block(docs: pa.Table, responses: pa.Table) -> pa.Table:
        block = TokenBlock(iter_utf8_bytes(docs["text"]))
        automaton = BackoffAutomaton(
            block, unpack_response_counts(responses), num_tokens, vocab_size, smoothing
        )
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "held_out": ~docs["train"].to_numpy(),
                "n_tokens": block.lengths,
                "n_known": block.by_document(
                    (automaton.unigrams != automaton.root).astype(np.int64)
                ),
                "train_tokens": np.full(len(docs), num_tokens),
                "base_score": block.by_document(automaton.weight[automaton.unigrams]),
                "score": block.by_document(automaton.traverse(block.tokens)),
            }
        )

    return score_block
