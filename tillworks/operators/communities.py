"""Community detection in a bipartite graph using label propagation.

A node adopts its neighbours' label only if it is more frequent than expected by chance, which stops high-degree
nodes from absorbing all others (compare Barber and Clark, "Detecting network communities by propagating labels
under constraints"). Each step is one join and two aggregations over the edges; same-type nodes are never paired.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    max_by,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from tillworks.operators.lookup import lookup
from tillworks.scratch import SizedDataFrame, measure
from tillworks.session import run_concurrently

# A community's votes count only if they exceed the expected count by this factor. Higher gives smaller communities.
RESOLUTION = 3

# Votes for a node with at most this many edges are aggregated in one task, with a single shuffle.
LINKS_PER_TASK = 50_000


def item_communities(pairs: DataFrame, iterations: int) -> SizedDataFrame:
    """Return ``(item, degree, community)`` from a materialized DataFrame of distinct ``(holder, item)`` pairs."""
    pairs = pairs.toDF("holder", "item")
    all_holders, all_items = run_concurrently(
        pairs.sparkSession,
        lambda: _index_nodes(pairs, "holder"),
        lambda: _index_nodes(pairs, "item"),
    )
    edges = measure(
        lookup(pairs, holder=all_holders, item=all_items).drop("holder", "item")
    )
    singletons = all_items.rows.selectExpr(
        "item", "item_number", "item_degree AS degree", "xxhash64(item) AS community"
    )
    items = measure(singletons)
    for _ in range(iterations):
        holders = _propagate_labels(
            edges, all_holders, chooser="holder", voter="item", voters=items
        )
        items = _propagate_labels(
            edges, all_items, chooser="item", voter="holder", voters=holders
        )
    return replace(items, rows=items.rows.select("item", "degree", "community"))


def _index_nodes(pairs: DataFrame, node_type: str) -> SizedDataFrame:
    """Return the nodes of one type with their degree and a numeric surrogate key used when shuffling edges."""
    degrees = pairs.groupBy(node_type).agg(count("*").alias(f"{node_type}_degree"))
    return measure(
        degrees.withColumn(f"{node_type}_number", monotonically_increasing_id())
    )


def _propagate_labels(
    edges: SizedDataFrame,
    nodes: SizedDataFrame,
    chooser: str,
    voter: str,
    voters: SizedDataFrame,
) -> SizedDataFrame:
    """Assign each ``chooser`` node to the community with the most qualifying votes, or to its own if none qualify."""
    sizes = voters.rows.groupBy("community").agg(
        F.sum("degree").alias("community_links")
    )
    # Neither DataFrame is longer or wider than the voters, so the voters' measured size is an upper bound.
    labels = replace(
        voters,
        rows=lookup(voters.rows, community=replace(voters, rows=sizes)).drop(
            "degree", voter
        ),
    )
    expected_votes_sql = f"degree * (community_links / {edges.row_count})"
    votes = expr(f"if(count > rint({RESOLUTION} * {expected_votes_sql}), count, 0)")
    # Always break ties by the higher label, so that nodes with the same neighbours can converge.
    best_label = max_by("community", votes + expr("community / pow(2, 64)"))
    id_col = f"{chooser}_number"
    degree = col(f"{chooser}_degree").alias("degree")

    def select_labels(df: DataFrame) -> DataFrame:
        vote_counts = df.groupBy(
            id_col, "degree", "community", "community_links"
        ).count()
        return vote_counts.groupBy(id_col).agg(
            when(F.max(votes) > 0, best_label).alias("community")
        )

    votes_df = lookup(edges.rows, **{f"{voter}_number": labels}).select(
        id_col, degree, "community", "community_links"
    )
    is_hub = col("degree") > LINKS_PER_TASK
    new_labels = select_labels(votes_df.filter(~is_hub).repartition(id_col)).union(
        select_labels(votes_df.filter(is_hub))
    )
    community = coalesce("community", xxhash64(chooser)).alias("community")
    return measure(
        nodes.rows.join(new_labels.hint("merge"), id_col).select(
            chooser, id_col, degree, community
        )
    )
