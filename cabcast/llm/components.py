"""Distributed connected components, for graphs that need not fit on one machine.

Iterations alternate the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). Neither step increases the edge count, and even long chains converge quickly.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcast.llm.joins import salted_join
from cabcast.sources.workspace import materialize, scratch_tables


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component_id``, the smallest node in its connected component.

    ``raw_edges`` holds undirected edges as two integer columns. The result omits the smallest node
    of each component, as well as nodes connected only to themselves or to null.
    """
    src, dst = raw_edges.columns
    canonical_edges = raw_edges.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    with scratch_tables(raw_edges.sparkSession) as checkpoint:
        edges = checkpoint(canonical_edges.filter("high > low").distinct())
        while not _is_star_forest(edges):
            edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
        return materialize(edges.selectExpr("high AS node", "low AS component_id"))


def spanning_edges(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Run local union-find on ``nodes[left]``-``nodes[right]``, pairing non-root nodes with their component minimum."""
    nodes, ranks = np.unique(nodes, return_inverse=True)
    roots = np.arange(len(nodes))
    left, right = ranks[left], ranks[right]
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
    is_non_root = nodes != nodes[roots]
    return zip(nodes[is_non_root].tolist(), nodes[roots[is_non_root]].tolist())


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if it is smaller."""
    parents = _min_neighbours(edges).withColumnRenamed("high", "low")
    return salted_join(edges, parents, ["low"], "high", "left").selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = salted_join(edges, _min_neighbours(edges), ["high"], "low")
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.bool_or("is_high").alias("is_high")
    )
    return degrees.filter("is_high AND degree > 1").count() == 0
