"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of the longest path and the edge count never increases. Each step
needs only a node's minimum neighbour, so a high-degree node's edges are never collected in one task.

Edges are directed from the larger node ID, `node`, to the smaller one, `other`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.operators.joins import lookup
from tallyard.storage.scratch import materialize, release


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _aggregate_neighbourhoods(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(
        F.least("node", F.min("other")).alias("component"), F.count("*").alias("degree")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined_df = lookup(
        edges.toDF("greater", "node"),
        _aggregate_neighbourhoods(_symmetrize_edges(edges)),
        "node",
    )
    return joined_df.select("greater", "component").toDF("node", "other")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    joined_df = lookup(edges, _aggregate_neighbourhoods(edges), "node")
    return joined_df.selectExpr(
        "IF(other = component, node, other) AS node", "component AS other"
    )


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each connected `node` with its `component`, identified by the component's minimum node ID."""
    edges = df.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("other"),
    )
    edges = materialize(edges.distinct())
    while True:
        nodes = _aggregate_neighbourhoods(_symmetrize_edges(edges))
        # Converged when every component is a star: only its minimum node has more than one edge.
        if not nodes.filter("component < node AND degree > 1").count():
            return nodes.select("node", "component")
        previous_edges = edges
        edges = materialize(_small_star(_large_star(edges)).distinct())
        release(previous_edges)
