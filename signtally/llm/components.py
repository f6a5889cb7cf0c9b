"""Connected components: a distributed algorithm, and union-find for small graphs within a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signtally.llm.skew import join_totals
from signtally.session import checkpoint_to_shared_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the smallest node in its component as its ``parent``.

    Input edges must point from a ``node`` to a smaller ``parent``. Each iteration redirects a
    node's edge from its smallest parent to its grandparent, and reattaches its other edges to that
    smallest parent (based on Liu and Tarjan, 2019). Chain lengths halve and the edge count never
    grows. The smallest node in each component has no output row.
    """
    is_min_parent = F.col("parent") == F.col("lowest")
    endpoints = F.when(is_min_parent, F.col("node")).otherwise(
        F.col("lowest")
    ), F.coalesce("next", "parent")
    has_moved = F.bool_or(~is_min_parent | F.col("next").isNotNull()).alias("moved")
    edges = checkpoint_to_shared_folder(
        edges.select("node", "parent", F.lit(True).alias("moved")).distinct()
    )
    while not edges.filter("moved").isEmpty():
        min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
        joined = join_totals(edges, min_parents, "node")
        joined = join_totals(
            joined, min_parents.toDF("parent", "next"), "parent", "left"
        )
        grouped = joined.groupBy(
            F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("parent")
        )
        edges = checkpoint_to_shared_folder(
            grouped.agg(has_moved).filter("node != parent")
        )
    return edges.drop("moved")


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union ``left``/``right`` pairs in place; ``roots[i]`` is the lowest index connected to ``i``."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
