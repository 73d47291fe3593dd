"""Connected components by alternating large-star and small-star steps.

Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and Beyond",
SoCC 2014. The number of edges never grows, and a chain of n nodes converges in about log n iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from adledger.operators.joins import lookup
from adledger.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given undirected edges `(a, b)`, return each `node` with its `component`, labeled by its minimum node.

    The minimum node of each component is omitted from the output.
    """
    directed_edges = (
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    directed_edges = materialize(directed_edges)
    while not _is_star_forest(directed_edges):
        directed_edges = materialize(
            _small_star(materialize(_large_star(directed_edges)))
        )
    return directed_edges.selectExpr("high AS node", "low AS component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(col("high").alias("node")).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup(edges, _min_neighbours(edges), {"node": "low"})
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup(edges, _min_neighbours(edges), {"node": "high"}, "inner")
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf with a single edge to its root."""
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("is_high").alias("as_high"), count("*").alias("degree")
    )
    return degrees.filter("as_high > 0 AND degree > 1").isEmpty()
