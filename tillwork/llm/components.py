"""Connected components for graphs with unbounded node degree."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.operators.skew import lookup_join
from tillwork.runtime import materialise


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node of the undirected edges (a, b).

    `root` is the smallest node in the component. Implements the alternating star contraction of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014), using a min aggregation and a join
    instead of adjacency lists, so a high-degree node's neighbours are never collected. Each step is materialised.
    """
    current_edges = _materialise_edges(
        edges.selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    while not _is_star_forest(current_edges):
        current_edges = _materialise_edges(
            _small_star(_materialise_edges(_large_star(current_edges)))
        )
    return current_edges.toDF("node", "root")


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the components of each (`left`, `right`) pair of row indices with a task-local union-find.

    `roots` maps each row to the smallest row index in its component and is updated in place.
    """
    while (is_disjoint := roots[left] != roots[right]).any():
        left = left[is_disjoint]
        right = right[is_disjoint]
        roots[np.maximum(roots[left], roots[right])] = np.minimum(
            roots[left], roots[right]
        )
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _materialise_edges(edges: DataFrame) -> DataFrame:
    return materialise(edges.where("high <> low").distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, hangs)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(hangs) AND count(*) > 1 AS inner"))
        .where("`inner`")
        .isEmpty()
    )


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, "low").selectExpr(
        "high", "coalesce(smallest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = lookup_join(edges, _get_min_neighbours(edges), "high")
    return joined.selectExpr("IF(low = smallest, high, low) AS high", "smallest AS low")
