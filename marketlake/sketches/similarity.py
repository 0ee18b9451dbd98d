"""Similarity search on coin returns, using locality-sensitive hashing (LSH) to avoid a cross join.

Random hyperplanes (Charikar, 2002) bucket the return vectors in several hash tables, so similar
vectors collide at least once with high probability. Only 256-bit sketches enter the bucket join.
Pairs with a small Hamming distance are then joined to their vectors, once, for the exact cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    map_from_arrays,
    map_values,
    map_zip_with,
    pmod,
    sqrt,
    transform,
    xxhash64,
    zeroifnull,
)

from marketlake.functions.json_text import with_pushdown_barrier
from marketlake.functions.vectors import to_dense_returns
from marketlake.market.returns import build_return_vectors
from marketlake.operators.lookup import join_group_aggregates, skew_join
from marketlake.session import materialize, materialize_with_metrics

MIN_BITS = 8
_SKETCH_WORDS = 4
_SKETCH_BITS = 64 * _SKETCH_WORDS


def choose_lsh_params(
    num_coins: int, threshold: float, miss_rate: float, block_size: int
) -> tuple[int, int]:
    """Return bits per hash for buckets of about ``block_size``, and hashes for ``miss_rate``."""
    num_bits = math.ceil(math.log2(max(num_coins / block_size, 2**MIN_BITS)))
    collision_prob = (1 - math.acos(threshold) / math.pi) ** num_bits
    num_hashes = (
        1
        if collision_prob == 1
        else math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
    )
    return num_bits, num_hashes


def max_sketch_distance(threshold: float, miss_rate: float) -> int:
    """Return the Hamming distance cutoff for candidate sketches.

    A pair at ``threshold`` exceeds the cutoff with probability at most ``miss_rate``.
    """
    flip_prob = math.acos(threshold) / math.pi
    tail_prob = 0.0
    for distance in range(_SKETCH_BITS, 0, -1):
        tail_prob += (
            math.comb(_SKETCH_BITS, distance)
            * flip_prob**distance
            * (1 - flip_prob) ** (_SKETCH_BITS - distance)
        )
        if tail_prob > miss_rate:
            return distance
    return 0


def _compute_signatures(
    vectors_df: DataFrame, num_bits: int, num_hashes: int, seed: int
) -> DataFrame:
    """Compute each coin's ``sketch`` and LSH ``buckets``.

    Each bucket id packs the hash index and its sign bits into one long.
    """

    def hash_vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            days, matrix = to_dense_returns(batch)
            # Seed one generator per day, so every task draws the same hyperplanes.
            rngs = [np.random.default_rng([seed, day % 2**32]) for day in days.tolist()]
            normals = [
                rng.standard_normal(_SKETCH_BITS + num_hashes * num_bits)
                for rng in rngs
            ]
            sketch_bits, hash_bits = np.hsplit(
                matrix @ np.array(normals) > 0, [_SKETCH_BITS]
            )
            sketches = np.packbits(sketch_bits, axis=1).view(np.int64)
            hash_bits = hash_bits.reshape(len(batch), num_hashes, num_bits)
            buckets = hash_bits @ (1 << np.arange(num_bits)) + (
                np.arange(num_hashes) << num_bits
            )
            yield batch[["coin_id"]].assign(
                sketch=list(sketches), buckets=list(buckets)
            )

    schema = "coin_id string, sketch array<bigint>, buckets array<bigint>"
    return vectors_df.mapInPandas(hash_vectors, schema)


def _candidates(
    signatures_df: DataFrame, block_size: int, max_distance: int
) -> DataFrame:
    """Return distinct ``coin_a``, ``coin_b`` pairs that share a bucket and have similar sketches.

    Skewed buckets are salted into blocks and the other side is replicated to every block, which
    spreads the comparisons over many tasks without dropping any candidates.
    """
    members_df = signatures_df.select(
        "coin_id", "sketch", explode("buckets").alias("bucket")
    )
    skewed_buckets_df = (
        members_df.groupBy("bucket")
        .agg(ceil(count("*") / block_size).alias("blocks"))
        .where("blocks > 2")
    )
    members_df = join_group_aggregates(
        members_df, skewed_buckets_df, ["bucket"], "left"
    ).fillna({"blocks": 1})
    salted_df = members_df.withColumn(
        "block", pmod(xxhash64("coin_id"), "blocks")
    ).alias("a")
    replicated_df = members_df.selectExpr(
        "*", "explode(sequence(0, blocks - 1)) AS block"
    ).alias("b")
    distance_expr = " + ".join(
        f"bit_count(a.sketch[{i}] ^ b.sketch[{i}])" for i in range(_SKETCH_WORDS)
    )
    return (
        salted_df.join(replicated_df, ["bucket", "block"])
        .where(f"{distance_expr} <= {max_distance} AND a.coin_id < b.coin_id")
        .selectExpr("a.coin_id AS coin_a", "b.coin_id AS coin_b")
        .distinct()
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + zeroifnull(x))


def find_similar_coins(
    silver_df: DataFrame,
    threshold: float = 0.9,
    min_returns: int = 30,
    miss_rate: float = 0.001,
    block_size: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Find coin pairs whose return vectors have a cosine similarity of at least ``threshold``.

    Reported similarities are exact. The false negative rate is ``miss_rate`` for pairs at the
    threshold, and lower for more similar pairs.
    """
    norm = sqrt(_array_sum(transform("returns", lambda x: x * x)))
    nonzero_df = (
        build_return_vectors(silver_df, min_returns)
        .withColumn("norm", norm)
        .where("norm > 0")
    )
    vectors_df, (num_coins,) = materialize_with_metrics(nonzero_df, count("*"))
    # Split the false negative budget evenly between bucketing and the sketch filter.
    num_bits, num_hashes = choose_lsh_params(
        num_coins, threshold, miss_rate / 2, block_size
    )
    signatures_df = materialize(
        _compute_signatures(vectors_df, num_bits, num_hashes, seed)
    )
    pairs_df = _candidates(
        signatures_df, block_size, max_sketch_distance(threshold, miss_rate / 2)
    )

    returns_by_day_df = vectors_df.select(
        "coin_id", map_from_arrays("days", "returns"), "norm"
    )
    for side in ("a", "b"):
        side_df = returns_by_day_df.toDF(f"coin_{side}", side, f"norm_{side}")
        pairs_df = skew_join(pairs_df, side_df, [f"coin_{side}"], "inner")
    products = map_values(map_zip_with("a", "b", lambda _, a, b: a * b))
    cosine = least(_array_sum(products) / expr("norm_a * norm_b"), lit(1.0))
    scored_df = pairs_df.select(
        "coin_a", "coin_b", with_pushdown_barrier(cosine).alias("similarity")
    )
    return scored_df.where(col("similarity") >= threshold)
