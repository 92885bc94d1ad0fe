"""Exact top-k inner product search over sparse integer vectors, using term-at-a-time scoring.

Rows are partitioned into shards of bounded size. Each task builds an inverted index for one shard and accumulates each
query term's weighted postings into a dense score array, one small batch of queries at a time. Partition-based selection
finds each shard's top k, and the results are merged. There is no pruning, so all postings of all query terms are read.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, lit, size

from tillworks.llm.arrays import flatten_lists, find_run_starts
from tillworks.llm.ranking import (
    select_top_k,
    top_k_candidate_indices,
    filter_finite_vectors,
    build_results_table,
    search_tiles,
)

# Target number of postings per row shard and per query block. Each vector counts as at least MIN_POSTINGS.
SHARD_POSTINGS = 1 << 18
BLOCK_POSTINGS = 1 << 21
MIN_POSTINGS = 32

# Number of queries scored per pass over the postings. Their scores should fit in the CPU cache.
QUERY_BATCH_SIZE = 16


def quantize_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """Quantize dense vectors (vec_id, embedding) into sparse vectors with weights ``floor(scale * x)``.

    Vectors that are null or contain a null or non-finite component are dropped. Zero vectors are kept, with no terms.
    """
    weights = f"transform(embedding, (x, place) -> struct(bigint(place) AS term, floor({scale} * x) AS weight))"
    sparse = filter_finite_vectors(rows).selectExpr(
        "vec_id", f"filter({weights}, entry -> entry.weight != 0) AS entries"
    )
    return sparse.selectExpr(
        "vec_id", "entries.term AS terms", "entries.weight AS weights"
    )


def find_top_inner_products(
    queries: DataFrame, rows: DataFrame, k: int = 10, exclude_self: bool = True
) -> DataFrame:
    """Return each query's top ``k`` rows by inner product, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and the integer arrays ``terms`` and ``weights``. Every row is a candidate, even with a
    zero or negative score, except that ``exclude_self`` skips rows with the query's own id. Ties go to the smaller
    id. Scores are exact if they fit in 64 bits. Weights of duplicate terms are summed. Duplicate rows are ranked
    separately, and queries with the same id share one ranking. Vectors that contain a null or have mismatched array
    lengths are dropped, and other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _filter_valid_vectors(queries).distinct()
    rows = _filter_valid_vectors(rows)
    num_shards = _compute_num_partitions(rows, SHARD_POSTINGS)

    def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(query_block) or not len(shard):
            return build_results_table([], [], np.int64)
        index, results = _InvertedIndex(shard), []
        ids = shard["vec_id"].to_numpy()
        query_ids = query_block["query_id"].to_pylist()
        for start in range(0, len(query_block), QUERY_BATCH_SIZE):
            for scores in index.accumulate(
                _InvertedIndex(query_block.slice(start, QUERY_BATCH_SIZE))
            ):
                eligible = (
                    ids != query_ids[len(results)] if exclude_self else slice(None)
                )
                candidates = top_k_candidate_indices(scores[eligible], k)
                results.append(
                    select_top_k(
                        ids[eligible][candidates], scores[eligible][candidates], k
                    )
                )
        return build_results_table(query_ids, results, np.int64)

    shard_ids = expr(f"explode(sequence(0L, {num_shards - 1}))")
    replicated = queries.withColumnRenamed("vec_id", "query_id").withColumn(
        "shard", shard_ids
    )
    # Include the weights and input partition id in the hash so that duplicate ids do not skew one shard.
    sharded = rows.withColumn(
        "shard",
        expr(f"pmod(xxhash64(vec_id, weights, spark_partition_id()), {num_shards})"),
    )
    return search_tiles(
        replicated,
        sharded,
        _compute_num_partitions(queries, BLOCK_POSTINGS),
        search_shard,
        "long",
        k,
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.selectExpr(
        "bigint(vec_id)", "cast(terms AS array<long>)", "cast(weights AS array<long>)"
    ).dropna()
    return typed.filter(
        "size(terms) = size(weights) AND forall(terms || weights, x -> x IS NOT NULL)"
    )


def _compute_num_partitions(vectors: DataFrame, postings_per_partition: int) -> int:
    (total,) = vectors.agg(F.sum(greatest(size("terms"), lit(MIN_POSTINGS)))).first()
    return ceil((total or 1) / postings_per_partition)


class _InvertedIndex:
    """An inverted index mapping each distinct term to the rows that contain it and their weights."""

    def __init__(self, vectors: pa.Table):
        (terms, lengths), (weights, _) = flatten_lists(vectors["terms"]), flatten_lists(
            vectors["weights"]
        )
        order = np.argsort(terms, kind="stable")
        terms = terms[order]
        rows = np.repeat(np.arange(len(lengths)), lengths)[order]
        run_starts = np.union1d(find_run_starts(terms), find_run_starts(rows))
        self.size = len(lengths)
        self.rows = rows[run_starts]
        self.weights = np.add.reduceat(weights[order], run_starts)
        term_starts = find_run_starts(terms[run_starts])
        self.terms = terms[run_starts][term_starts]
        self.bounds = [*term_starts.tolist(), len(run_starts)]

    def of(self, term_index: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self.bounds[term_index], self.bounds[term_index + 1])
        return self.rows[span], self.weights[span]

    def accumulate(self, queries: _InvertedIndex) -> np.ndarray:
        """Return the matrix of inner products, with shape (queries, rows)."""
        scores = np.zeros((self.size, queries.size), np.int64)
        positions = np.searchsorted(self.terms, queries.terms)
        for term_index in np.flatnonzero(
            np.searchsorted(self.terms, queries.terms, side="right") > positions
        ):
            (rows, weights), (query_rows, query_weights) = self.of(
                positions[term_index]
            ), queries.of(term_index)
            factors = np.zeros(queries.size, np.int64)
            factors[query_rows] = query_weights
            scores[rows] = scores.take(rows, axis=0) + weights[:, None] * factors
        return scores.T.copy()
