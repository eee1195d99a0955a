"""Connected components of the near-duplicate graph."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.sources.scratch import materialize


def find_local_components(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest id in each row's component, given edges between a batch's row indices.

    This lets a task emit one edge per row instead of every pair it found.
    """
    unique_ids, node = np.unique(ids, return_inverse=True)
    root = np.arange(len(unique_ids))
    left, right = node[left], node[right]
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        unmerged = root[left] != root[right]
        left = root[left[unmerged]]
        right = root[right[unmerged]]
    return unique_ids[root[node]]


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``(node, component_id)`` rows, where the id is the component's smallest node.

    ``pairs`` is an edge list with two id columns. The smallest node of a component gets no row.
    Each iteration points a node at its smallest parent's parent (pointer jumping) and attaches its
    other parents to the smallest, so path lengths halve and the edge count never grows. All join
    inputs are materialized, so Spark can split the skewed partition of a high-degree node.
    """
    child = F.greatest(*pairs.columns)
    parent = F.least(*pairs.columns)
    edges = pairs.filter(child != parent).select(
        child.alias("node"), parent.alias("parent")
    )
    edges = materialize(edges.distinct())
    while True:
        min_parents = materialize(
            edges.groupBy("node").agg(F.min("parent").alias("lowest"))
        )
        compressed = min_parents.join(
            min_parents.toDF("lowest", "above"), "lowest", "left"
        ).select(
            "node",
            F.coalesce("above", "lowest").alias("parent"),
            F.col("above").isNotNull().alias("moved"),
        )
        reparented = (
            edges.join(min_parents, "node")
            .filter("parent != lowest")
            .select("parent", "lowest", F.lit(True))
        )
        edges = materialize(compressed.union(reparented))
        if edges.filter("moved").isEmpty():
            return min_parents.withColumnRenamed("lowest", "component_id")
