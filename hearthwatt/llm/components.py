"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from hearthwatt.llm.frames import salted_join, checkpoint_and_cleanup


def connected_components(undirected_edges: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node in `undirected_edges` (a, b). A component's root is its smallest node.

    The edge count never grows, the number of iterations is logarithmic in a component's diameter,
    and a node's neighbours are never collected in one place.
    """
    edges = _orient_edges(undirected_edges.toDF("a", "b"))
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges.toDF("node", "root")


def _orient_edges(edges: DataFrame) -> DataFrame:
    return checkpoint_and_cleanup(
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = salted_join(
        edges, _min_neighbours(edges).toDF("low", "lowest"), ["low"], "left"
    )
    return _orient_edges(joined.selectExpr("high AS a", "coalesce(lowest, low) AS b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = salted_join(edges, _min_neighbours(edges), ["high"])
    return _orient_edges(
        joined.selectExpr("if(low = lowest, high, low) AS a", "lowest AS b")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edge."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, points_down)"
    )
    nodes = endpoints.groupBy("node").agg(
        expr("bool_or(points_down) AND count(*) > 1 AS is_inner")
    )
    return nodes.filter("is_inner").isEmpty()
