"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmesh.sources.scratch import materialise


def connected_components(
    edge_list: DataFrame, checkpoint: Callable[[DataFrame], DataFrame] = materialise
) -> DataFrame:
    """Label each ``node`` in the edge list with its ``component``, the smallest node in its connected component.

    Each edge is an undirected pair of distinct ``node`` and ``parent`` values. In each iteration, a node points to its
    smallest neighbour's parent and reassigns its other edges to that neighbour, halving path lengths. A node's
    neighbours are never collected in one task. ``checkpoint`` truncates the lineage between iterations.
    """

    def orient_edge(src: Column, dst: Column) -> list[Column]:
        return [F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")]

    node = F.col("node")
    parent = F.col("parent")
    min_parent = F.col("best")
    edges = checkpoint(edge_list.select(*orient_edge(node, parent)).distinct())
    while True:
        min_parents = checkpoint(edges.groupBy("node").agg(F.min(parent).alias("best")))
        joined = edges.join(min_parents, "node").join(
            min_parents.toDF("parent", "above"), "parent", "left"
        )
        endpoints = orient_edge(
            F.when(parent == min_parent, node).otherwise(min_parent),
            F.coalesce("above", parent),
        )
        updated = joined.select(
            *endpoints,
            ((parent != min_parent) | F.col("above").isNotNull()).alias("moved"),
        )
        deduplicated = checkpoint(
            updated.groupBy("node", "parent").agg(F.max("moved").alias("moved"))
        )
        edges = deduplicated.where(node != parent).drop("moved")
        if deduplicated.where("moved").isEmpty():
            return edges.union(
                edges.select(parent.alias("node"), parent).distinct()
            ).toDF("node", "component")
