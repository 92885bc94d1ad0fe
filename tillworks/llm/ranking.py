"""Tiled top-k vector search: run blocks of queries against vector shards and merge the per-tile results."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, row_number

from tillworks.session import expose_package, get_shuffle_partitions

TileSearch = Callable[[pa.Table, pa.Table], pa.Table]


def search_tiles(
    queries: DataFrame,
    vectors: DataFrame,
    n_query_blocks: int,
    search_fn: TileSearch,
    score_type: str,
    k: int,
) -> DataFrame:
    """Return the top ``k`` results per query (query_id, rank, vec_id, score), breaking ties by smallest id.

    Both inputs need a ``shard`` column, with shards of bounded size. Each vector belongs to one shard, and each query
    has a row per shard that it probes. ``search_fn`` receives one block of a shard's queries and that shard's
    vectors, and returns a table in the format of ``build_results_table``.
    """
    spark = vectors.sparkSession
    expose_package(spark)
    queries = queries.withColumn(
        "query_block", expr(f"pmod(xxhash64(query_id), {n_query_blocks})")
    )
    vectors = vectors.withColumn(
        "query_block", expr(f"explode(sequence(0L, {n_query_blocks - 1}L))")
    )
    # Set the partition count explicitly: Spark sizes tasks by bytes, which underestimates the search cost.
    queries, vectors = (
        df.repartition(get_shuffle_partitions(spark), "shard", "query_block").groupBy(
            "shard", "query_block"
        )
        for df in (queries, vectors)
    )
    results = queries.cogroup(vectors).applyInArrow(
        search_fn, f"query_id long, vec_id long, score {score_type}"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return results.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def top_k_candidate_indices(
    scores: np.ndarray, k: int, margin: float = 0
) -> np.ndarray:
    """Return the indices of the top ``k`` scores and any within ``margin`` of the cutoff, without a full sort."""
    if len(scores) <= k:
        return np.arange(len(scores))
    return np.flatnonzero(scores >= np.partition(scores, -k)[-k] - margin)


def select_top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and scores of the top ``k`` results, breaking ties by smallest id."""
    order = np.lexsort((~ids, scores))[-k:]
    return ids[order], scores[order]


def build_results_table(
    query_ids: list[int], results: list[tuple[np.ndarray, np.ndarray]], score_type: type
) -> pa.Table:
    """Flatten per-query ids and scores into an Arrow table (query_id, vec_id, score)."""
    return pa.table(
        {
            "query_id": np.repeat(
                np.array(query_ids, np.int64), [len(ids) for ids, _ in results]
            ),
            "vec_id": np.concatenate(
                [np.empty(0, np.int64), *(ids for ids, _ in results)]
            ),
            "score": np.concatenate(
                [np.empty(0, score_type), *(scores for _, scores in results)]
            ),
        }
    )


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and a double-precision ``embedding`` for rows with a non-null id and only finite values."""
    vectors = df.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    return vectors.filter(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(x) < double('inf'))"
    )
