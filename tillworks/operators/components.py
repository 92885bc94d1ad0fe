"""Connected components by hooking and pointer jumping (Liu and Tarjan, "Simple concurrent labeling algorithms")."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from tillworks.operators.lookup import lookup
from tillworks.scratch import IterationCheckpointer, SizedDataFrame, measure


def links_by_shared_value(df: DataFrame) -> DataFrame:
    """Build edges from materialized ``(id, value)`` rows, linking each ID to the minimum ID that shares its value.

    This yields the same components as linking those IDs pairwise, with only one edge per row.
    """
    id_values = df.toDF("holder", "value").dropna()
    shared_values = (
        id_values.groupBy("value")
        .agg(
            F.min("holder").alias("first_holder"), F.max("holder").alias("last_holder")
        )
        .filter("first_holder < last_holder")
    )
    return lookup(id_values, value=measure(shared_values.drop("last_holder"))).select(
        "holder", "first_holder"
    )


def connected_components(edges_df: DataFrame) -> SizedDataFrame:
    """Return ``(node, component)`` for a two-column edge list, omitting each component's minimum node.

    Each component is labelled with its minimum ID. Paths shrink by a constant factor per iteration, the edge count
    never grows, and no node's neighbours are collected in one task, so hubs and long chains are both safe.
    """
    checkpointer = IterationCheckpointer(edges_df.sparkSession)
    edges = checkpointer.measure(_canonicalize_edges(edges_df.toDF("a", "b")))
    changed_count = edges.row_count
    while changed_count:
        observation = Observation()
        edges = checkpointer.measure(
            _canonicalize_edges(
                _shortcut_edges(edges).observe(
                    observation, count_if("moved").alias("moved")
                )
            )
        )
        changed_count = observation.get["moved"]
    return replace(edges, rows=edges.rows.toDF("node", "component"))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )


def _shortcut_edges(edges: SizedDataFrame) -> DataFrame:
    """Point each node at its grandparent, and reconnect all other edges to the parents of their endpoints.

    A node's parent is its minimum neighbour with a lower ID. No edge changes once every component is a star.
    """
    parents = edges.rows.groupBy("high").agg(F.min("low"))
    # The parent pointers are a subset of the edges, so the edges' measured size is an upper bound.
    edges_with_parents = lookup(
        edges.rows,
        high=replace(edges, rows=parents.toDF("high", "high_parent")),
        low=replace(edges, rows=parents.toDF("low", "low_parent")),
    )
    return edges_with_parents.selectExpr(
        "if(low = high_parent, high, high_parent) AS a",
        "coalesce(low_parent, low) AS b",
        "low != high_parent OR low_parent IS NOT NULL AS moved",
    )
