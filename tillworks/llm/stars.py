"""Connected components by alternating large-star and small-star.

See Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected components in MapReduce and beyond". Both
steps need only each node's minimum neighbour. It is computed by partial aggregation and joined back with salting for
hot keys, so the neighbours of a high-degree node are never shuffled to a single task.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from tillworks.operators.lookup import lookup
from tillworks.scratch import SizedDataFrame, measure


def star_components(raw_edges: DataFrame, folder: str | None = None) -> SizedDataFrame:
    """Compute the connected components of a two-column edge list as ``(node, component)`` rows.

    Each component is labelled with its minimum node id, and that node is omitted from the result. Duplicate edges,
    self-loops and edges with a null endpoint are ignored. Each step is materialized, in ``folder`` if given.
    """
    edges = measure(_canonicalize_edges(raw_edges), folder)
    unchanged_steps = 0 if edges.row_count else 2
    step, next_step = _large_star, _small_star
    while unchanged_steps < 2:
        observation = Observation()
        updated_edges = step(edges).observe(
            observation, count_if("moved").alias("moved")
        )
        edges = measure(_canonicalize_edges(updated_edges.drop("moved")), folder)
        unchanged_steps = 0 if observation.get["moved"] else unchanged_steps + 1
        step, next_step = next_step, step
    return replace(edges, rows=edges.rows.toDF("node", "component"))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )


def _with_min_neighbour(edges: SizedDataFrame, endpoint: str) -> DataFrame:
    """Add ``least``, the minimum neighbour of each edge's ``endpoint``, or null if it has no smaller neighbour."""
    min_neighbours = (
        edges.rows.groupBy("high").agg(F.min("low")).toDF(endpoint, "least")
    )
    # These rows are a subset of the edges, so the measured size of the edges is an upper bound.
    return lookup(edges.rows, **{endpoint: replace(edges, rows=min_neighbours)})


def _large_star(edges: SizedDataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _with_min_neighbour(edges, "low").selectExpr(
        "high", "coalesce(least, low)", "least IS NOT NULL AS moved"
    )


def _small_star(edges: SizedDataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    stars = _with_min_neighbour(edges, "high")
    return stars.selectExpr(
        "if(low = least, high, low)", "least", "low != least AS moved"
    )
