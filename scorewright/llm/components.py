"""Connected components of a graph of integer ids, each labelled by its minimum node id."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewright import runtime
from scorewright.operators.lookup import salted_join


def connected_components(
    edges: DataFrame, scratch: runtime.ScratchDirectory
) -> DataFrame:
    """Reduce (node, parent) edges to one per non-root node, pointing to its component's minimum id.

    Input edges must satisfy parent < node. Large-star and small-star steps alternate until
    convergence (Kiveris et al., 2014), which takes a number of iterations logarithmic in the path
    length. Each iteration is materialized as a scratch table.
    """
    node = F.col("node")
    parent = F.col("parent")
    min_id = F.col("least")
    edges = scratch.table(edges.distinct())
    while True:
        min_ids = edges.groupBy(node.alias("parent")).agg(F.min(parent).alias("least"))
        large_star = salted_join(
            edges, min_ids, ["parent"], edges.groupBy("parent").count(), "left"
        )
        large_star = large_star.select(
            node,
            F.coalesce(min_id, parent).alias("parent"),
            min_id.isNotNull().alias("moved"),
        )
        small_star = large_star.withColumn(
            "least", F.min(parent).over(Window.partitionBy(node))
        ).select(
            F.when(parent == min_id, node).otherwise(parent).alias("node"),
            min_id.alias("parent"),
            (F.col("moved") | (parent != min_id)).alias("moved"),
        )
        updated = scratch.table(
            small_star.groupBy(node, parent).agg(F.bool_or("moved").alias("moved"))
        )
        edges = updated.drop("moved")
        if updated.filter("moved").isEmpty():
            return edges


def spanning_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce node pairs to at most one (node, parent) edge per node, preserving connectivity."""
    nodes, edges = np.unique(np.concatenate([left, right]), return_inverse=True)
    edges = edges.reshape(2, -1)
    root = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        edges = root[edges]
    has_parent = root != np.arange(len(nodes))
    return nodes[has_parent], nodes[root[has_parent]]
