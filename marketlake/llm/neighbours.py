"""Cosine nearest-neighbour search using a block matrix join on 8-bit quantized vectors.

Queries and corpus are hash-partitioned into blocks, and each task processes one pair of blocks. It
multiplies int8 tiles of the unit vectors and uses each vector's known quantization error to bound
the true cosine from above and below. Only pairs whose upper bound reaches a query's k-th lower
bound are rescored in double precision for its top-k heap. No true neighbour is pruned, so recall
is 1.

Neither side is broadcast or collected. Compute cost scales with queries times corpus size, and the
corpus is shuffled once per query block.
"""

from __future__ import annotations

import heapq
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from marketlake.llm.storage import distribute_package
from marketlake.session import materialize

_QUERY_TILE, _CORPUS_TILE = 256, 4096
_ROUNDING_TOLERANCE = 1e-9
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


class QuantizedTile(NamedTuple):
    """A tile whose unit vectors are approximated by ``codes * steps``, with L2 error ``errors``."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    codes: np.ndarray
    steps: np.ndarray
    errors: np.ndarray

    @classmethod
    def quantize(cls, ids: np.ndarray, vectors: np.ndarray) -> QuantizedTile:
        # Scaling by a power of two preserves cosines and prevents overflow when squaring.
        _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
        vectors = np.ldexp(vectors.astype(np.float64), -exponents)
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        unit_vectors = vectors / norms[:, None]
        steps = np.abs(unit_vectors).max(axis=1) / 127
        codes = np.rint(unit_vectors / steps[:, None]).astype(np.int8)
        errors = (
            np.linalg.norm(unit_vectors - codes * steps[:, None], axis=1)
            + _ROUNDING_TOLERANCE
        )
        return cls(ids, vectors, norms, codes, steps, errors)


def cosine_bounds(
    queries: QuantizedTile, corpus: QuantizedTile
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper cosine bounds for every pair, using only the quantized vectors."""
    # NumPy has no fast integer matmul. Float sums are exact as long as they fit in the mantissa.
    exact_dtype = np.float32 if queries.codes.shape[1] * 127**2 < 2**24 else np.float64
    dot_products = (
        queries.codes.astype(exact_dtype) @ corpus.codes.astype(exact_dtype).T
    )
    estimate = dot_products * queries.steps[:, None] * corpus.steps
    error = np.outer(1 + queries.errors, 1 + corpus.errors) - 1
    return estimate - error, estimate + error


def _iter_tiles(block: pa.Table, tile_size: int):
    for start in range(0, len(block), tile_size):
        batch = block.slice(start, tile_size)
        values = batch["embedding"].combine_chunks().flatten().to_numpy()
        yield QuantizedTile.quantize(
            batch["vec_id"].to_numpy(), values.reshape(len(batch), -1)
        )


def _update_top_k(
    heaps: list[list],
    queries: QuantizedTile,
    corpus: QuantizedTile,
    k: int,
    exclude_self: bool,
) -> None:
    """Update each query's top-``k`` heap of ``(score, -id)`` with one corpus tile."""
    lower, upper = cosine_bounds(queries, corpus)
    if exclude_self:
        is_self = queries.ids[:, None] == corpus.ids
        lower[is_self] = upper[is_self] = -np.inf
    thresholds = np.full(len(heaps), -2.0)
    if len(corpus.ids) >= k:
        thresholds = np.maximum(thresholds, np.partition(lower, -k, axis=1)[:, -k])

    for row, heap in enumerate(heaps):
        threshold = (
            max(thresholds[row], heap[0][0]) if len(heap) == k else thresholds[row]
        )
        candidates = np.flatnonzero(upper[row] >= threshold)
        # Sum row by row so that equal vectors get bit-identical scores in any tile.
        dot_products = (corpus.vectors[candidates] * queries.vectors[row]).sum(axis=1)
        scores = dot_products / (corpus.norms[candidates] * queries.norms[row])
        ids = corpus.ids[candidates]
        top_k = np.lexsort((ids, -scores))[:k]
        for score, vec_id in zip(scores[top_k].tolist(), ids[top_k].tolist()):
            (heapq.heappush if len(heap) < k else heapq.heappushpop)(
                heap, (score, -vec_id)
            )


def _assign_blocks(
    df: DataFrame, block_size: int, block_col: str
) -> tuple[DataFrame, int]:
    """Return the valid vectors with ``dimension`` and ``block_col`` added, and the block count."""
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = isnotnull("vec_id") & is_finite & exists("embedding", lambda x: x != 0)
    by_id = df.filter(is_valid).groupBy(col("vec_id").cast("long").alias("vec_id"))
    vectors = materialize(by_id.agg(F.min("embedding").alias("embedding")))
    num_blocks = max(math.ceil(vectors.count() / block_size), 1)
    block_id = pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")
    return (
        vectors.withColumns({"dimension": size("embedding"), block_col: block_id}),
        num_blocks,
    )


def nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 5,
    exclude_self: bool = True,
    query_block_size: int = 16_384,
    corpus_block_size: int = 8192,
) -> DataFrame:
    """Find each query's ``k`` nearest neighbours by cosine similarity.

    Returns ``query_id``, one-based ``rank``, ``vec_id`` and ``score``. Both inputs need ``vec_id``
    and ``embedding``; other columns are ignored. Ties are broken by the smaller id, and only
    vectors of equal dimension are compared. Rows with a NULL id are skipped, as are vectors that
    are NULL, empty, all zero or contain a NULL or non-finite value. Duplicate ids keep their
    minimum vector. ``exclude_self`` prevents a query from matching its own id.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_vectors, num_query_blocks = _assign_blocks(
        queries, query_block_size, "query_block"
    )
    corpus_vectors, num_corpus_blocks = _assign_blocks(
        corpus, corpus_block_size, "corpus_block"
    )
    query_vectors = query_vectors.selectExpr(
        "*", f"explode(sequence(0, {num_corpus_blocks - 1})) AS corpus_block"
    )
    corpus_vectors = corpus_vectors.selectExpr(
        "*", f"explode(sequence(0, {num_query_blocks - 1})) AS query_block"
    )

    def search_block_pair(query_rows: pa.Table, corpus_rows: pa.Table) -> pa.Table:
        tile_heaps = [
            (tile, [[] for _ in tile.ids])
            for tile in _iter_tiles(query_rows, _QUERY_TILE)
        ]
        for corpus_tile in _iter_tiles(corpus_rows, _CORPUS_TILE):
            for tile, heaps in tile_heaps:
                _update_top_k(heaps, tile, corpus_tile, k, exclude_self)
        matches = [
            {"query_id": query_id, "vec_id": -negated_id, "score": score}
            for tile, heaps in tile_heaps
            for query_id, heap in zip(tile.ids.tolist(), heaps)
            for score, negated_id in heap
        ]
        return pa.Table.from_pylist(matches, _MATCH_SCHEMA)

    distribute_package(corpus.sparkSession)
    group_keys = "dimension", "query_block", "corpus_block"
    block_pairs = query_vectors.groupBy(*group_keys).cogroup(
        corpus_vectors.groupBy(*group_keys)
    )
    matches = block_pairs.applyInArrow(
        search_block_pair, "query_id long, vec_id long, score double"
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = matches.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")
