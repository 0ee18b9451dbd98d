"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of a component's size rather than with its diameter, and the
number of edges never increases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from marketlake.operators.lookup import skew_join
from marketlake.session import materialize


def _with_min_parent(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``lowest``, the minimum parent of the ``endpoint_col`` node, or NULL if it has none."""
    min_parents = edges.groupBy(col("node").alias(endpoint_col)).agg(
        F.min("parent").alias("lowest")
    )
    return skew_join(edges, min_parents, [endpoint_col], "left")


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    joined = _with_min_parent(edges, "parent")
    return joined.select("node", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's minimum parent."""
    node = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    joined = _with_min_parent(edges, "node")
    return joined.select(node.alias("node"), col("lowest").alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node is either a root or a leaf with exactly one parent."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.sum("is_child").alias("up"), count("*").alias("edges")
    )
    return degrees.filter("up > 0 AND edges > 1").isEmpty()


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the minimum node in its component.

    Root nodes get no row of their own.
    """
    src, dst = map(col, input_edges.columns)
    oriented_edges = input_edges.filter(src != dst).select(
        greatest(src, dst), least(src, dst)
    )
    edges = materialize(oriented_edges.toDF("node", "parent").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "root")
