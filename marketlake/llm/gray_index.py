"""Hamming-distance self-join of 64-bit fingerprints using a Gray-order hierarchical index.

Fingerprints adjacent in Gray order share most of their bits. Consecutive fingerprints are grouped
into leaves and consecutive nodes into parents, and each node stores the masked bit pattern common
to its subtree. Node pairs whose patterns differ in too many bits are pruned along with their
subtrees (Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries
over MapReduce", 2015).

Fingerprints within distance ``d`` match on at least one of ``d + 1`` bit blocks. Each block is
rotated to the front in turn and each block value gets its own tree, so a search never crosses
trees. Each level is a DataFrame with at most one leaf per row, so tree size is unbounded.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bitwise_not,
    col,
    collect_list,
    expr,
    flatten,
    inline,
    lit,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from marketlake.llm.batches import map_batches, runs
from marketlake.llm.ragged import spans
from marketlake.operators.ordered import running
from marketlake.session import materialize

_COMPARISON_BATCH_SIZE = 2**20


def _assign_gray_positions(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return a row per fingerprint and block with its ``tree``, ``position`` and tree ``size``."""
    width = 64 // (max_distance + 1)
    fingerprint = col("fingerprint")
    rotations = [
        shiftleft(fingerprint, offset).bitwiseOR(
            shiftrightunsigned(fingerprint, -offset % 64)
        )
        for offset in range(0, width * (max_distance + 1), width)
    ]
    df = fingerprints.select(
        fingerprint, posexplode(array(*rotations)).alias("block", "rank")
    )
    df = df.withColumn(
        "tree", xxhash64("block", shiftrightunsigned("rank", 64 - width))
    )
    # Convert the Gray code to its rank: each rank bit is the XOR of the code bits at or above it.
    for shift in (1, 2, 4, 8, 16, 32):
        df = df.withColumn("rank", expr(f"rank ^ (rank >>> {shift})"))
    df = df.select("tree", "rank", "fingerprint")
    ranked = running(df, ["tree"], ["rank", "fingerprint"], F.sum, {"position": lit(1)})
    return ranked.withColumnRenamed("position_overall", "size")


def _build_leaf_nodes(ranked: DataFrame, leaf_size: int) -> DataFrame:
    """Build leaves with masks of the bits set (``ones``) and unset (``zeros``) in every member."""
    node = expr(f"(position - 1) div {leaf_size}").alias("node")
    return ranked.groupBy("tree", "size", node).agg(
        bit_and("fingerprint").alias("ones"),
        bit_and(bitwise_not("fingerprint")).alias("zeros"),
        collect_list("fingerprint").alias("members"),
    )


def _build_parent_nodes(nodes: DataFrame, fanout: int) -> DataFrame:
    return nodes.groupBy("tree", "size", expr(f"node div {fanout}").alias("node")).agg(
        bit_and("ones").alias("ones"),
        bit_and("zeros").alias("zeros"),
        collect_list(struct("node", "ones", "zeros")).alias("members"),
    )


def _expand_node_pairs(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replace the node ids ``a`` and ``b`` with the members of those nodes."""
    for side in ("a", "b"):
        members = nodes.select("tree", col("node").alias(side), "members")
        pairs = (
            pairs.join(members, ["tree", side])
            .drop(side)
            .withColumnRenamed("members", side)
        )
    return pairs


def _match_child_pairs(pairs: DataFrame, max_distance: int) -> DataFrame:
    """Return child pairs whose patterns, including inherited bits, are within ``max_distance``."""

    def is_candidate(a, b):
        diff_bits = a.ones.bitwiseAND(b.zeros).bitwiseOR(a.zeros.bitwiseAND(b.ones))
        return (a.node <= b.node) & (bit_count(diff_bits) <= max_distance)

    def find_candidate_pairs(a):
        candidates = F.filter("b", lambda b: is_candidate(a, b))
        return transform(
            candidates, lambda b: struct(a.node.alias("a"), b.node.alias("b"))
        )

    return pairs.select("tree", inline(flatten(transform("a", find_candidate_pairs))))


def _reduce_to_star_edges(edges: Iterable[tuple[int, int]]) -> pa.RecordBatch:
    """Use union-find to reduce ``edges`` to one per non-root node, preserving connectivity."""
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent_node := parent.get(node)) is not None:
            parent[node] = parent.get(parent_node, parent_node)
            node = parent_node
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        if low != high:
            parent[high] = low
    endpoints = list(parent), [find_root(node) for node in parent]
    return pa.record_batch(
        [pa.array(nodes, pa.int64()) for nodes in endpoints], ["a", "b"]
    )


def _match_leaf_members(
    leaf_pairs: pa.RecordBatch, max_distance: int
) -> Iterable[tuple[int, int]]:
    a, b = (leaf_pairs[side].values.to_numpy() for side in "ab")
    a_offsets, b_offsets = (leaf_pairs[side].offsets.to_numpy() for side in "ab")
    a_sizes = np.diff(a_offsets)
    b_sizes = np.diff(b_offsets)
    for row_slice in runs(a_sizes * b_sizes, _COMPARISON_BATCH_SIZE):
        pair_counts = np.repeat(b_sizes[row_slice], a_sizes[row_slice])
        left = np.repeat(
            a[spans(a_offsets[row_slice], a_sizes[row_slice])], pair_counts
        )
        right = b[
            spans(np.repeat(b_offsets[row_slice], a_sizes[row_slice]), pair_counts)
        ]
        is_match = (
            np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        ) & (left != right)
        yield from zip(left[is_match].tolist(), right[is_match].tolist())


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, leaf_size: int = 64, fanout: int = 8
) -> DataFrame:
    """Return edges ``a``, ``b`` forming the same components as all pairs within ``max_distance``.

    The ``fingerprint`` column must contain distinct values. Each task reduces its matching pairs
    to a forest, so a dense cluster emits about one edge per member.
    """
    if not 0 <= max_distance < 64 or leaf_size < 1 or fanout < 2:
        raise ValueError(
            "needs a distance from 0 to 63, a leaf size above 0 and a fanout above 1"
        )
    ranked = _assign_gray_positions(fingerprints, max_distance).filter("size > 1")
    nodes = materialize(_build_leaf_nodes(ranked, leaf_size))
    capacity = leaf_size
    max_tree_size = nodes.agg(F.max("size")).first()[0] or 0
    levels = [(nodes, capacity)]
    while capacity < max_tree_size:
        nodes = materialize(
            _build_parent_nodes(nodes.filter(col("size") > capacity), fanout)
        )
        capacity *= fanout
        levels.append((nodes, capacity))

    pairs = None
    for nodes, capacity in reversed(levels):
        is_root = col("size") <= capacity
        root_pairs = nodes.filter(is_root).selectExpr(
            "tree", "members AS a", "members AS b"
        )
        if pairs is None:
            pairs = root_pairs
        else:
            child_pairs = _expand_node_pairs(
                _match_child_pairs(pairs, max_distance), nodes.filter(~is_root)
            )
            pairs = root_pairs.unionByName(child_pairs)

    def compare_leaves(batches):
        return (
            _reduce_to_star_edges(_match_leaf_members(batch, max_distance))
            for batch in batches
        )

    return map_batches(pairs.select("a", "b"), compare_leaves, "a long, b long")
