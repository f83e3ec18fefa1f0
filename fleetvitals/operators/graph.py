"""Distributed connected components for graphs too large or too deep for a single task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from fleetvitals.operators.joins import join_skewed
from fleetvitals.storage.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in the two-column ``edges`` DataFrame with its component's minimum node.

    Returns ``node`` and ``component``. Minimum nodes are their own labels and are omitted.

    Implements the alternating star algorithm (Kiveris et al., "Connected Components in MapReduce
    and Beyond", 2014). Each iteration roughly halves path lengths and never adds edges. Minima are
    aggregated and joined back, so high-degree nodes do not cause skewed groups.
    """
    current_edges = materialize(_canonicalize_edges(edges.toDF("node", "other")))
    while not _is_star_forest(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)))
    return current_edges.toDF("node", "component")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient edges from the larger node to the smaller, and deduplicate."""
    return (
        edges.filter("node <> other")
        .selectExpr("greatest(node, other) AS node", "least(node, other) AS other")
        .distinct()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour, if it has a smaller one."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "other")
    joined_df = join_skewed(edges, min_neighbours, ["other"], "left")
    return joined_df.select("node", coalesce("lowest", "other").alias("other"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    return (
        join_skewed(edges, _min_neighbours(edges), ["node"])
        .selectExpr("IF(other = lowest, node, other) AS node", "lowest AS other")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is a root (no outgoing edges) or a leaf (one out, none in)."""
    endpoints = edges.selectExpr("stack(2, node, 1, other, 0) AS (node, down)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("down").alias("down"), count("*").alias("links")
    )
    return degrees.filter("down > 0 AND links > 1").isEmpty()
