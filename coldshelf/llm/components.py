"""Connected components over in-memory edge arrays and distributed edge DataFrames."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from coldshelf.llm.tables import materialize_with_metrics
from coldshelf.operators.joins import join_lookup


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union `left` and `right` pairwise and return each node's root, the smallest node in its component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its connected component.

    Each edge must point from `node` to a smaller node, `to`. A node's parent is its smallest neighbour.
    Each iteration redirects a node's parent edge to its grandparent, and every other edge to the parents
    of both endpoints (Liu and Tarjan, 2019). Path lengths halve, the edge count never grows, and no task
    holds a node's full adjacency list.
    """
    edges = edges.select("node", "to", lit(True).alias("moved"))
    while True:
        edges, metrics = materialize_with_metrics(
            edges.groupBy("node", "to").agg(bool_or("moved").alias("moved")),
            moved=count_if("moved"),
        )
        edges = edges.drop("moved")
        if not metrics["moved"]:
            return edges.withColumnRenamed("to", "root")
        parents = edges.groupBy("node").agg(F.min("to").alias("parent"))
        joined = join_lookup(edges, parents.toDF("to", "above"), ["to"], "left")
        joined = join_lookup(joined, parents, ["node"], "left").withColumn(
            "above", coalesce("above", "to")
        )
        source = when(col("to") == col("parent"), col("node")).otherwise(col("parent"))
        edges = joined.filter(source != col("above")).select(
            greatest(source, "above").alias("node"),
            least(source, "above").alias("to"),
            ((source != col("node")) | (col("above") != col("to"))).alias("moved"),
        )
