"""Clusters of coins by size, trend and volatility."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    greatest,
    lit,
    log1p,
    max_by,
    stddev_pop,
    stddev_samp,
    struct,
)

from marketlake.market.returns import with_returns
from marketlake.session import materialize

FEATURE_COLUMNS = ("gain_share", "return_stddev", "log_cap")
_COINS_PER_TASK = 250_000


def build_coin_features(silver: DataFrame, min_returns: int = 20) -> DataFrame:
    """Per coin: the share of days it gained, the spread of its returns and its latest log cap."""
    move = col("daily_return")
    latest_cap = greatest(max_by("market_cap", "snapshot_date"), lit(0))
    return (
        with_returns(silver)
        .groupBy("coin_id")
        .agg(
            F.count(move).alias("returns"),
            avg((move > 0).cast("double")).alias("gain_share"),
            stddev_samp(move).alias("return_stddev"),
            log1p(latest_cap).alias("log_cap"),
        )
        .filter(col("returns") >= min_returns)
        .drop("returns")
    )


def segment_coins(silver: DataFrame, segments: int = 5, seed: int = 0) -> DataFrame:
    """``coin_traits`` with each coin's k-means ``segment`` over the standardised traits."""
    coins = materialize(build_coin_features(silver))
    moments = [struct(avg(name), stddev_pop(name)) for name in FEATURE_COLUMNS]
    count, *scales = coins.agg(F.count("*"), *moments).first()
    standardised = [
        F.round((col(name) - mean) / spread, 9)
        for name, (mean, spread) in zip(FEATURE_COLUMNS, scales)
        if count and spread > 1e-12
    ]
    if not standardised:
        return coins.withColumn("segment", lit(0))
    # K-means samples its starting centres by position. A layout that follows from the coins alone
    # makes the grouping the same on any cluster and for any order of the input.
    points = (
        coins.withColumn("features", array_to_vector(array(*standardised)))
        .repartition(max(math.ceil(count / _COINS_PER_TASK), 4), "coin_id")
        .sortWithinPartitions("coin_id")
    )
    model = KMeans(
        k=segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
    ).fit(points)
    return model.transform(points).drop("features")
