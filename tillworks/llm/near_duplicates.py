"""Near-duplicate detection and clustering with MinHash LSH.

1. Compute a sketch of every text in one pass. Among documents with identical shingle sets, only the one with the
   smallest id (``original``) proceeds to candidate generation.
2. Treat documents that share an LSH bucket as candidates. Buckets with the same minimum id are merged into one
   *neighbourhood* (``hood``), so that documents that collide in many bands are compared once.
3. Split neighbourhoods into tiles of bounded size. Each task checks signature agreement within a tile, confirms
   matches on the full shingle sets, and emits a spanning forest rather than all pairs.
4. Find any missing edges, which can only occur in multi-tile neighbourhoods. Documents that are not yet connected
   and share enough MinHash values to pass the signature check are compared across tiles.
5. Compute connected components from the edges with the large-star/small-star algorithm.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, ceil, coalesce, col, expr
from xxhash import xxh3_128_digest

from tillworks.llm.arrays import build_list_column, iter_utf8_bytes
from tillworks.llm.minhash import MinHash
from tillworks.llm.numbering import apply_with_unique_ids
from tillworks.llm.stages import workspace
from tillworks.llm.stars import star_components
from tillworks.operators.lookup import lookup
from tillworks.operators.sieve import BloomFilter, anti_join_keys
from tillworks.scratch import SizedDataFrame, materialize, measure, measure_stored
from tillworks.session import get_shuffle_partitions

# Target shingle count per tile. Each document counts as at least MIN_LOAD, which also bounds documents per tile.
TILE_SHINGLES = 2_000_000
MIN_LOAD = 1000


def near_duplicate_groups(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Cluster ``docs`` (doc_id, text) and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Each cluster is a connected component of near duplicates, identified by its smallest id, which is marked as kept.
    Null texts and texts without words have no shingles and form singletons. Texts are never truncated, and other
    columns are ignored. Each input row with an id produces one output row; rows with the same id are treated as
    versions of one document and share a component. Rows with a null id are dropped.
    """
    docs = docs.select(col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL")
    with workspace(docs.sparkSession) as scratch_dir:
        sketches = materialize(_compute_sketches(docs, minhash), scratch_dir)
        canonical_ids = measure(
            _get_min_id_per_duplicate_key(
                sketches.filter("n_shingles > 0"), "digest", "original"
            ),
            scratch_dir,
        )
        annotated = lookup(sketches, digest=canonical_ids)
        members = _build_neighbourhoods(
            annotated.filter("n_shingles > 0 AND doc_id = coalesce(original, doc_id)"),
            scratch_dir,
        )
        # Prefilter the documents, since only candidate texts need to be shuffled to tiles.
        docs, _ = BloomFilter.of(
            measure_stored(members.select("doc_id")), scratch_dir
        ).split(docs)

        tile_counts = measure(
            members.groupBy("hood").agg(
                ceil(F.sum("load") / TILE_SHINGLES).alias("tiles")
            ),
            scratch_dir,
        )
        edges = _links(
            _assign_initial_tiles(members, tile_counts), docs, minhash
        ).union(annotated.select("doc_id", "original"))
        components = star_components(edges, scratch_dir)

        multi_tile = measure(tile_counts.rows.filter("tiles > 1"), scratch_dir)
        if multi_tile.row_count:
            labelled = _add_component_labels(
                lookup(members, hood=multi_tile).filter("tiles > 1").drop("tiles"),
                components,
            )
            candidates = _filter_by_shared_minhashes(
                materialize(labelled, scratch_dir), docs, minhash, scratch_dir
            )
            missing_edges = measure(
                _links(_build_tile_pairs(candidates, scratch_dir), docs, minhash),
                scratch_dir,
            )
            if missing_edges.row_count:
                components = star_components(
                    components.rows.union(missing_edges.rows), scratch_dir
                )

        groups = _add_component_labels(
            sketches.select("doc_id", "n_shingles"), components
        )
        return materialize(
            groups.selectExpr(
                "doc_id",
                "n_shingles",
                "label AS component_id",
                "doc_id = label AS kept",
            )
        )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Deduplicate ``docs``, keeping all columns of the row with the smallest id in each near-duplicate cluster.

    Matching is transitive. Each row is a separate document, even if its id is duplicated or null (nulls sort last),
    so one copy of a duplicated row is kept. Rows without words are always kept.
    """

    def deduplicate(keyed_docs: DataFrame) -> DataFrame:
        duplicate_ids = (
            near_duplicate_groups(keyed_docs, minhash)
            .filter("NOT kept")
            .select("doc_id")
        )
        return anti_join_keys(keyed_docs, duplicate_ids)

    return apply_with_unique_ids(docs, deduplicate)


def _compute_sketches(docs: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            shingle_sets = map(minhash.shingles, iter_utf8_bytes(batch["text"]))
            sizes, digests, signatures = zip(
                *(
                    (len(s), xxh3_128_digest(s), minhash.signature(s))
                    for s in shingle_sets
                )
            )
            buckets = build_list_column(
                minhash.buckets(np.array(signatures)).ravel(),
                [minhash.bands] * len(batch),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sizes,
                    "digest": digests,
                    "buckets": buckets,
                }
            )

    return docs.mapInArrow(
        sketch_batches,
        "doc_id long, n_shingles long, digest binary, buckets array<long>",
    )


def _get_min_id_per_duplicate_key(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Return the minimum ``doc_id``, as column ``name``, for each key shared by multiple distinct ids."""
    id_bounds = rows.groupBy(key).agg(
        F.min("doc_id").alias(name), F.max("doc_id").alias("last")
    )
    return id_bounds.filter(f"{name} < last").drop("last")


def _build_neighbourhoods(sketches: DataFrame, scratch_dir: str) -> DataFrame:
    """Return ``hood``, ``doc_id`` and ``load`` for members of shared buckets. ``hood`` is the bucket's minimum id."""
    banded = sketches.selectExpr(
        "explode(buckets) AS bucket",
        "doc_id",
        f"greatest(n_shingles, {MIN_LOAD}) AS load",
    )
    shared_buckets = measure(
        _get_min_id_per_duplicate_key(banded, "bucket", "hood"), scratch_dir
    )
    members = (
        lookup(banded, bucket=shared_buckets)
        .filter("hood IS NOT NULL")
        .select("hood", "doc_id", "load")
    )
    return materialize(members.distinct(), scratch_dir)


def _assign_initial_tiles(members: DataFrame, tile_counts: SizedDataFrame) -> DataFrame:
    """Hash each member to one tile, replicating the minimum-id member to all tiles to connect large clusters."""
    tiles_expr = "if(doc_id = hood, sequence(0L, tiles - 1), array(pmod(xxhash64(doc_id, hood), tiles)))"
    return lookup(members, hood=tile_counts).selectExpr(
        "hood", f"explode({tiles_expr}) AS tile", "doc_id", "doc_id AS label"
    )


def _add_component_labels(rows: DataFrame, components: SizedDataFrame) -> DataFrame:
    joined = rows.join(components.rows.toDF("doc_id", "label"), "doc_id", "left")
    return joined.withColumn("label", coalesce("label", "doc_id"))


def _filter_by_shared_minhashes(
    members: DataFrame, docs: DataFrame, minhash: MinHash, scratch_dir: str
) -> DataFrame:
    """Keep members that could pass the signature check against a member of another component.

    A member qualifies if enough of its MinHash values also occur in other components of its neighbourhood. This
    prunes, in linear time, documents that only share a common passage with many others.
    """

    @arrow_udf("array<int>")
    def compute_signatures(texts: pa.Array) -> pa.Array:
        signatures = [
            minhash.signature(minhash.shingles(text)).view(np.int32)
            for text in iter_utf8_bytes(texts)
        ]
        return pa.array(signatures, pa.list_(pa.int32()))

    def filter_cross_component_keys(rows: DataFrame, key: str) -> DataFrame:
        shared_keys = (
            rows.groupBy(key)
            .agg(expr("min(label) < max(label) AS mixed"))
            .filter("mixed")
        )
        return (
            lookup(rows, **{key: measure(shared_keys, scratch_dir)})
            .filter("mixed")
            .drop("mixed")
        )

    candidates = filter_cross_component_keys(members, "hood").join(docs, "doc_id")
    with_signatures = materialize(
        candidates.select(*members.columns, compute_signatures("text").alias("minima")),
        scratch_dir,
    )
    hash_values = with_signatures.selectExpr(*members.columns, "posexplode(minima)")
    hash_values = hash_values.selectExpr(
        *members.columns, "xxhash64(hood, pos, col) AS minimum"
    )
    shared_counts = (
        filter_cross_component_keys(hash_values, "minimum")
        .groupBy(*members.columns)
        .count()
    )
    return materialize(
        shared_counts.filter(col("count") >= minhash.least_agreement).drop("count"),
        scratch_dir,
    )


def _build_tile_pairs(members: DataFrame, scratch_dir: str) -> DataFrame:
    """Assign members to tile pairs so that each is compared with all members of other components.

    The component with the highest load in a neighbourhood gets dedicated tiles, which need not be paired with each
    other. One large near-duplicate cluster with a few outliers therefore takes linear time.
    """
    component_loads = members.groupBy("hood", "label").agg(F.sum("load").alias("load"))
    tile_counts = component_loads.groupBy("hood").agg(
        expr("max_by(label, struct(load, label)) AS main"),
        expr(f"ceil((sum(load) - max(load)) / {TILE_SHINGLES}) AS stray_tiles"),
        expr(f"ceil(max(load) / {TILE_SHINGLES}) AS main_tiles"),
    )
    with_counts = lookup(
        members, hood=measure(tile_counts.filter("stray_tiles > 0"), scratch_dir)
    ).filter("main IS NOT NULL")
    own_tile_expr = "if(label = main, stray_tiles + pmod(xxhash64(doc_id), main_tiles), pmod(xxhash64(doc_id), stray_tiles))"
    other_tiles_expr = "sequence(0L, stray_tiles - 1 + if(label = main, 0, main_tiles))"
    paired = with_counts.selectExpr(
        "hood",
        "doc_id",
        "label",
        f"{own_tile_expr} AS own",
        f"explode({other_tiles_expr}) AS other",
    )
    pair_id_expr = "shiftleft(least(own, other), 32) + greatest(own, other)"
    return paired.selectExpr("hood", f"{pair_id_expr} AS tile", "doc_id", "label")


def _links(tiles: DataFrame, docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return verified edges that connect the near duplicates within each tile."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        shingle_sets = [
            minhash.shingles(text) for text in iter_utf8_bytes(tile["text"])
        ]
        non_empty = np.flatnonzero([len(shingles) for shingles in shingle_sets])
        pairs = list(
            minhash.spanning_links(
                [shingle_sets[i] for i in non_empty],
                tile["label"].to_numpy()[non_empty],
            )
        )
        edges = tile["doc_id"].to_numpy()[non_empty][
            np.array(pairs, np.intp).reshape(-1, 2)
        ]
        return pa.table({"a": edges[:, 0], "b": edges[:, 1]})

    # Set the partition count explicitly: Spark sizes tasks by bytes, which underestimates the comparison cost.
    repartitioned = tiles.join(docs, "doc_id").repartition(
        get_shuffle_partitions(docs.sparkSession), "hood", "tile"
    )
    return repartitioned.groupBy("hood", "tile").applyInArrow(
        find_tile_edges, "a long, b long"
    )
