"""Connected components, each labeled with its minimum node id."""

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from larder.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce (``node``, ``root``) edges to one edge from each node to its component's minimum.

    The minimum node itself has no output row. Each iteration keeps a node's edge to its smallest
    neighbor, moves its other edges to that neighbor, and halves path lengths by pointer jumping.
    Edges point from larger to smaller ids, and minima are pre-aggregated before the shuffle. A
    high-degree root therefore skews only one side of one join, which adaptive execution splits.
    """
    edges = materialize(_normalize_edges(edges))
    while True:
        min_neighbors = edges.groupBy("node").agg(F.min("root").alias("least"))
        # Spark splits a skewed join only if neither side relies on an earlier partitioning.
        parents = materialize(min_neighbors).toDF("root", "above")
        joined = edges.join(parents.toDF("node", "least"), "node").join(
            parents, "root", "left"
        )
        observation = Observation()
        is_changed = (F.col("root") != F.col("least")) | F.col("above").isNotNull()
        updated_edges = joined.observe(
            observation, F.count_if(is_changed).alias("moves")
        ).select(
            F.expr("if(root = least, node, least) AS node"),
            F.coalesce("above", "root").alias("root"),
        )
        edges = materialize(_normalize_edges(updated_edges))
        if not observation.get.get("moves"):
            return edges


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = (
        F.greatest("node", "root").alias("node"),
        F.least("node", "root").alias("root"),
    )
    return edges.filter("node != root").select(*endpoints).distinct()


def min_reachable_ids(
    adjacency: np.ndarray, row_ids: np.ndarray, column_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum id reachable from each row and each column of an adjacency matrix."""
    ids, ranks = np.unique(np.concatenate([row_ids, column_ids]), return_inverse=True)
    rows, columns = np.nonzero(adjacency)
    left = ranks[rows]
    right = ranks[len(row_ids) + columns]
    roots = np.arange(len(ids))
    while left.size:
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    min_ids = ids[roots[ranks]]
    return min_ids[: len(row_ids)], min_ids[len(row_ids) :]
