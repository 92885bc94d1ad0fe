"""Approximate nearest neighbour search by cosine similarity with an inverted multi-index (Babenko and Lempitsky).

The two halves of each unit vector are quantised separately, and the pair of centroids identifies the vector's cell. A
query uses a heap to probe cells in order of summed distance until it has enough candidates, which are then reranked
by exact cosine similarity. The number of candidates needed depends on how clustered the vectors are, so it is
calibrated against brute-force search on a sample of the queries.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, pmod, spark_partition_id, xxhash64

from tillworks.llm.arrays import flatten_lists, build_list_column, find_run_starts
from tillworks.llm.ranking import (
    select_top_k,
    top_k_candidate_indices,
    filter_finite_vectors,
    build_results_table,
    search_tiles,
)
from tillworks.llm.stages import workspace
from tillworks.scratch import materialize, measure
from tillworks.session import expose_package

# Target number of entries per cell, subject to the cap on centroids per half.
ENTRIES_PER_CELL = 32
MAX_CENTROIDS = 1024
KMEANS_ITERATIONS = 12

# Vector components per index shard and per query block, and the number of scores a task holds in memory at once.
SHARD_COMPONENTS = 1 << 18
BLOCK_COMPONENTS = 1 << 20
SCORES_PER_BATCH = 1 << 21
ROUTING_BATCH_SIZE = 64

# Matrix products can round identical vectors differently, so entries this close to the top k are rescored individually.
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Codebooks:
    """Equal-sized sets of centroids for the first and second halves of a unit vector."""

    first: np.ndarray
    second: np.ndarray

    @property
    def dimensions(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def distances(
        self, embeddings: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the squared distances from each half of each vector to that half's centroids."""
        halves = np.hsplit(
            _l2_normalize(_to_scaled_matrix(embeddings, self.dimensions)),
            [self.first.shape[1]],
        )
        return _squared_distances(halves[0], self.first), _squared_distances(
            halves[1], self.second
        )

    def cells(self, embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
        first_distances, second_distances = self.distances(embeddings)
        return (
            first_distances.argmin(axis=1) * len(self.second)
            + second_distances.argmin(axis=1)
        ).astype(np.int32)


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index: ``entries`` (vec_id, embedding, cell), the codebooks and the entry count per cell."""

    entries: DataFrame
    codebooks: Codebooks
    cell_sizes: np.ndarray

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        num_centroids: int | None = None,
        sample_components: int = 1 << 21,
    ) -> MultiIndex:
        """Build an index over the valid vectors in ``rows`` (vec_id, embedding).

        The codebooks are fitted on a deterministic sample of at most ``sample_components`` vector components. Rows
        with a null id are dropped, as are vectors that are null, zero or contain a null or non-finite component.
        Shorter vectors are treated as zero-padded. Other columns are ignored.
        """
        with workspace(rows.sparkSession):
            vectors = _filter_valid_vectors(rows)
            count, max_length = vectors.agg(
                F.count("*"), F.max(F.size("embedding"))
            ).first()
            dimensions = max(max_length or 0, 2)
            num_centroids = num_centroids or min(
                MAX_CENTROIDS, ceil((max(count, 1) / ENTRIES_PER_CELL) ** 0.5)
            )
            sample = _sample(
                vectors, count, ceil(sample_components / dimensions)
            ).toArrow()
            halves = np.hsplit(
                _l2_normalize(_to_scaled_matrix(sample["embedding"], dimensions)),
                [dimensions // 2],
            )
            codebooks = Codebooks(*(_kmeans(half, num_centroids) for half in halves))

            @arrow_udf("int")
            def assign_cell(embeddings: pa.Array) -> pa.Array:
                return pa.array(codebooks.cells(embeddings))

            entries = materialize(vectors.withColumn("cell", assign_cell("embedding")))
            cells, sizes = entries.groupBy("cell").count().toArrow()
        cell_sizes = np.zeros(num_centroids**2, np.int64)
        cell_sizes[cells.to_numpy()] = sizes.to_numpy()
        return cls(entries, codebooks, cell_sizes)

    def search(
        self,
        queries: DataFrame,
        k: int,
        candidates: int | None,
        exclude_self: bool = True,
    ) -> DataFrame:
        """Find each query's ``k`` nearest neighbours among roughly ``candidates`` entries, or all entries if ``None``.

        The columns are ``query_id``, ``rank``, ``vec_id`` and ``score``, the double-precision cosine similarity of the
        original vectors. Ties are broken by the smaller id. ``exclude_self`` skips entries with the query's own id.
        Invalid queries return no rows. Duplicate entries are ranked separately, and queries with the same id share
        one ranking.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        expose_package(queries.sparkSession)
        codebooks = self.codebooks
        dimensions = self.codebooks.dimensions
        layout = _ShardLayout(
            self.cell_sizes, ceil(SHARD_COMPONENTS / max(dimensions, ENTRIES_PER_CELL))
        )
        min_candidates = (
            int(self.cell_sizes.sum()) if candidates is None else max(candidates, k + 1)
        )

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), ROUTING_BATCH_SIZE):
                    chunk = batch.slice(start, ROUTING_BATCH_SIZE)
                    distances = zip(*codebooks.distances(chunk["embedding"]))
                    probes = [
                        layout.by_shard(
                            find_nearest_cells(*pair, layout.sizes, min_candidates)
                        )
                        for pair in distances
                    ]
                    shards, cells, lengths = map(np.concatenate, zip(*probes))
                    replicated = chunk.take(
                        np.repeat(
                            np.arange(len(chunk)), [len(probe[0]) for probe in probes]
                        )
                    )
                    with_shard = replicated.append_column("shard", pa.array(shards))
                    yield with_shard.append_column(
                        "cells", build_list_column(cells, lengths)
                    )

        @arrow_udf("long")
        def assign_shard(cells: pa.Array, salts: pa.Array) -> pa.Array:
            return pa.array(layout.shard_of(cells.to_numpy(), salts.to_numpy()))

        def rerank(query_block: pa.Table, entries: pa.Table) -> pa.Table:
            if not len(query_block) or not len(entries):
                return build_results_table([], [], np.float64)
            neighbours = list(
                _rerank(query_block, entries.sort_by("cell"), k, exclude_self)
            )
            return build_results_table(
                query_block["query_id"].to_pylist(), neighbours, np.float64
            )

        valid_queries = measure(
            _filter_valid_vectors(queries).distinct().toDF("query_id", "embedding")
        )
        repartitioned = valid_queries.rows.repartition(
            ceil(max(valid_queries.row_count, 1) / (4 * ROUTING_BATCH_SIZE))
        )
        routed = repartitioned.mapInArrow(
            route_queries,
            "query_id long, embedding array<double>, shard long, cells array<int>",
        )
        # Include the embedding and input partition in the salt so that entries sharing an id also spread across shards.
        salt = xxhash64("vec_id", "embedding", spark_partition_id())
        sharded = self.entries.withColumn("shard", assign_shard("cell", salt))
        num_blocks = ceil(
            max(valid_queries.row_count, 1)
            * max(dimensions, ENTRIES_PER_CELL)
            / BLOCK_COMPONENTS
        )
        return search_tiles(routed, sharded, num_blocks, rerank, "double", k)

    def candidates_for(
        self,
        queries: DataFrame,
        k: int,
        recall: float,
        sample_size: int = 200,
        exclude_self: bool = True,
    ) -> int:
        """Estimate the number of candidates needed to reach the target ``recall``, using a sample of the queries."""
        valid_queries = _filter_valid_vectors(queries)
        with workspace(queries.sparkSession) as scratch_dir:
            sample = materialize(
                _sample(valid_queries, valid_queries.count(), sample_size), scratch_dir
            )
            cells = self.entries.select("vec_id", "cell").distinct()
            ground_truth = self.search(sample, k, None, exclude_self).join(
                cells, "vec_id"
            )
            true_cells, sample = (
                ground_truth.select("query_id", "cell").toArrow(),
                sample.toArrow(),
            )

        query_ids, true_cells = (column.to_numpy() for column in true_cells)
        candidate_counts = []
        for query_id, *half_distances in zip(
            sample["vec_id"].to_numpy(), *self.codebooks.distances(sample["embedding"])
        ):
            distances = np.add.outer(*half_distances).ravel()
            for cell in true_cells[query_ids == query_id]:
                candidate_counts.append(
                    self.cell_sizes[distances <= distances[cell]].sum()
                    - self.cell_sizes[cell]
                    + 1
                )
        return (
            int(np.quantile(candidate_counts, recall, method="higher"))
            if candidate_counts
            else k
        )


def find_nearest_neighbours(
    queries: DataFrame, rows: DataFrame, k: int = 5, recall: float = 0.97
) -> DataFrame:
    """Index ``rows`` and find each query's ``k`` nearest neighbours at roughly the target ``recall``.

    Self-matches are excluded. See ``MultiIndex``.
    """
    index = MultiIndex.build(rows)
    return index.search(queries, k, index.candidates_for(queries, k, recall))


def find_nearest_cells(
    first: np.ndarray, second: np.ndarray, cell_sizes: np.ndarray, min_candidates: int
) -> np.ndarray:
    """Return non-empty cells by increasing summed distance until they cover at least ``min_candidates`` entries.

    This is the multi-sequence algorithm. With both distance lists sorted, a pair cannot be next until the pair to its
    left (or above it, in the first column) has been popped, so the heap only needs to hold that frontier.
    """
    rows = np.argsort(first).tolist()
    columns = np.argsort(second).tolist()
    row_distances = first[rows].tolist()
    column_distances = second[columns].tolist()
    width = len(columns)
    frontier = [(row_distances[0] + column_distances[0], 0, 0)]
    cells = []
    while frontier and min_candidates > 0:
        _, row, column = heapq.heappop(frontier)
        cell = rows[row] * width + columns[column]
        if size := cell_sizes.item(cell):
            cells.append(cell)
            min_candidates -= size
        if column + 1 < width:
            heapq.heappush(
                frontier,
                (row_distances[row] + column_distances[column + 1], row, column + 1),
            )
        if column == 0 and row + 1 < len(rows):
            heapq.heappush(
                frontier, (row_distances[row + 1] + column_distances[0], row + 1, 0)
            )
    return np.array(cells, np.int32)


class _ShardLayout:
    """Range-partitions entries by cell into equal-sized shards, splitting skewed cells across several shards."""

    def __init__(self, sizes: np.ndarray, shard_entries: int):
        self.sizes = sizes
        self.starts = np.cumsum(sizes) - sizes
        self.shard_entries = shard_entries

    def shard_of(self, cells: np.ndarray, salts: np.ndarray) -> np.ndarray:
        return (self.starts[cells] + salts % self.sizes[cells]) // self.shard_entries

    def by_shard(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the shards that ``cells`` span, the cells grouped by shard, and the cell count per shard."""
        cells = np.sort(cells)
        first_shards = self.shard_of(cells, 0)
        spans = self.shard_of(cells, -1) - first_shards + 1
        shards = np.repeat(first_shards - np.cumsum(spans) + spans, spans) + np.arange(
            spans.sum()
        )
        starts = find_run_starts(shards)
        return (
            shards[starts],
            np.repeat(cells, spans),
            np.diff(starts, append=len(shards)),
        )


def _rerank(
    query_block: pa.Table, entries: pa.Table, k: int, exclude_self: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each query's top ``k`` entries from the cells it probes. ``entries`` must be sorted by cell."""
    dimensions = max(
        flatten_lists(table["embedding"])[1].max() for table in (query_block, entries)
    )
    ids = entries["vec_id"].to_numpy()
    cells = entries["cell"].to_numpy()
    vectors = _to_scaled_matrix(entries["embedding"], dimensions)
    unit_vectors = _l2_normalize(vectors)
    starts = find_run_starts(cells)
    batch_size = ceil(SCORES_PER_BATCH / len(ids))
    for start in range(0, len(query_block), batch_size):
        batch = query_block.slice(start, batch_size)
        queries, (probed_cells, lengths) = _to_scaled_matrix(
            batch["embedding"], dimensions
        ), flatten_lists(batch["cells"])
        query_indices = np.repeat(np.arange(len(batch)), lengths)
        unit_queries = _l2_normalize(queries)
        approx_scores = np.full((len(batch), len(ids)), -np.inf)
        for cell, cell_slice in zip(
            cells[starts], map(slice, starts, [*starts[1:], len(ids)])
        ):
            query_rows = query_indices[probed_cells == cell]
            approx_scores[query_rows, cell_slice] = (
                unit_queries[query_rows] @ unit_vectors[cell_slice].T
            )
        for query_id, query, scores in zip(
            batch["query_id"].to_numpy(), queries, approx_scores
        ):
            candidates = np.flatnonzero(
                np.isfinite(scores) & ~((ids == query_id) & exclude_self)
            )
            shortlist = candidates[
                top_k_candidate_indices(scores[candidates], k, ROUNDING_TOLERANCE)
            ]
            yield select_top_k(
                ids[shortlist],
                (vectors[shortlist] * query).sum(axis=1)
                / (_norms(vectors[shortlist]) * _norms(query)),
                k,
            )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    return filter_finite_vectors(rows).filter("exists(embedding, x -> x != 0)")


def _sample(vectors: DataFrame, count: int, size: int) -> DataFrame:
    """Sample at most ``size`` of the ``count`` rows by id hash, pre-filtering to reduce the number of rows sorted."""
    prefiltered = vectors.filter(
        pmod(F.hash("vec_id"), lit(max(1, count // (2 * size)))) == 0
    )
    return prefiltered.orderBy(xxhash64("vec_id"), "embedding").limit(size)


def _to_scaled_matrix(
    embeddings: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Convert embeddings to a fixed-width matrix, scaling each row by a power of two.

    The scaling avoids overflow without affecting cosine similarity.
    """
    components, lengths = flatten_lists(embeddings)
    matrix = np.zeros((len(lengths), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = components
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])[
        :, :dimensions
    ]


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors).sum(axis=-1))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / _norms(vectors).clip(min=np.finfo(float).tiny)[:, None]


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        np.square(points).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + np.square(centroids).sum(axis=1)
    )


def _kmeans(points: np.ndarray, count: int) -> np.ndarray:
    """Run Lloyd's algorithm on deduplicated points, so that duplicates of a vector do not use up several centroids."""
    points = np.random.default_rng(0).permutation(np.unique(points, axis=0))
    centroids = np.resize(points, (count, points.shape[1]))
    for _ in range(KMEANS_ITERATIONS):
        batches = np.array_split(points, len(points) * count // SCORES_PER_BATCH + 1)
        assignments = np.concatenate(
            [_squared_distances(batch, centroids).argmin(axis=1) for batch in batches]
        )
        sums = np.zeros_like(centroids)
        cluster_sizes = np.bincount(assignments, minlength=count)[:, None]
        np.add.at(sums, assignments, points)
        np.divide(sums, cluster_sizes, out=centroids, where=cluster_sizes > 0)
    return centroids
