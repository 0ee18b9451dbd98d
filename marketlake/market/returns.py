"""Daily log returns and the risk metrics derived from them."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    datediff,
    desc,
    greatest,
    least,
    lit,
    log,
    size,
    sort_array,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    unix_date,
    var_pop,
    when,
)

from marketlake.functions.decimals import safe_divide
from marketlake.operators.calendar import (
    join_per_date,
    trailing_days_window,
    with_previous_snapshot,
)
from marketlake.session import materialize

# An absolute log return above this is treated as a bad tick, such as a price in the wrong unit.
MAX_RETURN = 1.0
# Differences between returns below this tolerance are treated as floating-point error.
_VARIATION_TOLERANCE = 1e-14


def with_returns(silver: DataFrame) -> DataFrame:
    """Add ``daily_return`` and ``previous_cap``.

    ``daily_return`` is the log return since the previous calendar day. It is NULL if that day is
    missing, either price is not positive, or the move is a bad tick.
    """
    price = col("current_price")
    previous_price = col("previous_price")
    lagged = with_previous_snapshot(
        silver,
        previous_date="snapshot_date",
        previous_price="current_price",
        previous_cap="market_cap",
    )
    is_comparable = (
        (datediff("snapshot_date", "previous_date") == 1)
        & (price > 0)
        & (previous_price > 0)
    )
    raw_return = col("daily_return")
    return (
        lagged.withColumn(
            "daily_return", when(is_comparable, log(safe_divide(price, previous_price)))
        )
        .withColumn("daily_return", when(F.abs(raw_return) <= MAX_RETURN, raw_return))
        .drop("previous_date", "previous_price")
    )


def daily_returns(silver: DataFrame) -> DataFrame:
    """Compute daily returns and drop the snapshots where the return is NULL."""
    return with_returns(silver).filter(col("daily_return").isNotNull())


def build_return_vectors(silver: DataFrame, min_returns: int) -> DataFrame:
    """Build a sparse vector per coin: ``days`` since the Unix epoch and their ``returns``."""
    point = struct(
        unix_date("snapshot_date").alias("days"), col("daily_return").alias("returns")
    )
    return (
        daily_returns(silver)
        .groupBy("coin_id")
        .agg(sort_array(collect_list(point)).alias("points"))
        .filter(size("points") >= min_returns)
        .select("coin_id", "points.days", "points.returns")
    )


def _is_non_constant(series: str) -> Column:
    return F.max(series) - F.min(series) > _VARIATION_TOLERANCE


def _correlation(x: str, y: str) -> Column:
    """Return a Pearson correlation aggregate that is NULL if either series is constant."""
    pearson = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(
        _is_non_constant(x) & _is_non_constant(y),
        greatest(least(pearson, lit(1.0)), lit(-1.0)),
    )


def volatility(silver: DataFrame, days: int = 30, min_returns: int = 10) -> DataFrame:
    """Compute the annualised standard deviation of each coin's returns over the last ``days``."""
    observations = count("daily_return").over(trailing_days_window(days))
    rolling_stddev = stddev_samp("daily_return").over(trailing_days_window(days))
    return with_returns(silver).select(
        "coin_id",
        "snapshot_date",
        "daily_return",
        observations.cast("int").alias("observations"),
        when(observations >= min_returns, rolling_stddev * math.sqrt(365)).alias(
            "volatility"
        ),
    )


def compute_betas(silver: DataFrame, min_returns: int = 20) -> DataFrame:
    """Regress each coin's returns on the cap-weighted market return using least squares."""
    columns = "coin_id", "snapshot_date", "daily_return", "previous_cap"
    projected = daily_returns(silver).select(*columns)
    returns = materialize(projected)
    coin_return = "daily_return"
    market_return = "market_return"
    weight = col("previous_cap").cast("double")
    daily_market_returns = (
        returns.filter(weight > 0)
        .groupBy("snapshot_date")
        .agg((F.sum(weight * col(coin_return)) / F.sum(weight)).alias(market_return))
    )
    beta = when(
        _is_non_constant(market_return),
        try_divide(covar_pop(coin_return, market_return), var_pop(market_return)),
    )
    return (
        join_per_date(returns, daily_market_returns)
        .groupBy("coin_id")
        .agg(
            count("*").alias("observations"),
            beta.alias("beta"),
            (avg(coin_return) - beta * avg(market_return)).alias("alpha"),
            _correlation(coin_return, market_return).alias("correlation"),
        )
        .filter(col("observations") >= min_returns)
    )


def compute_top_coin_correlations(
    silver: DataFrame, top_n: int = 20, min_returns: int = 20
) -> DataFrame:
    """Correlate each coin's returns with those of the latest date's ``top_n`` largest coins."""
    top_coins = (
        silver.orderBy(desc("snapshot_date"), desc("market_cap"), "coin_id")
        .select("snapshot_date", "coin_id")
        .take(top_n)
    )
    top_coin_ids = [
        row.coin_id
        for row in top_coins
        if row.snapshot_date == top_coins[0].snapshot_date
    ]
    top_coin_returns = daily_returns(
        silver.filter(col("coin_id").isin(top_coin_ids))
    ).select(
        "snapshot_date",
        col("coin_id").alias("leader_coin_id"),
        col("daily_return").alias("leader_return"),
    )
    # The returns are already partitioned by coin, so aggregating the joined rows needs no shuffle.
    return (
        join_per_date(daily_returns(silver), top_coin_returns)
        .filter(col("coin_id") != col("leader_coin_id"))
        .groupBy("leader_coin_id", "coin_id")
        .agg(
            count("*").alias("observations"),
            _correlation("daily_return", "leader_return").alias("correlation"),
        )
        .filter(col("observations") >= min_returns)
    )
