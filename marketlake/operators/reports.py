"""The three gold reports: daily summary, price moves and market share."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct

from marketlake.functions.decimals import mean_price, percent, sum_market_cap
from marketlake.functions.market import (
    change,
    change_pct,
    direction,
    market_cap_desc,
    tier,
)
from marketlake.operators.calendar import join_per_date, with_previous_snapshot
from marketlake.operators.lookup import join_group_aggregates
from marketlake.operators.merge import upsert
from marketlake.schemas import DOMINANCE, NAME_COLUMNS, PERFORMERS, SUMMARY, Table

# Columns that keep their original value when a report row is upserted.
_PRESERVED_COLUMNS = {
    SUMMARY: (),
    PERFORMERS: (*NAME_COLUMNS, "market_cap_rank"),
    DOMINANCE: NAME_COLUMNS,
}


def top_coin(silver: DataFrame) -> DataFrame:
    """Return each date's coin with reported rank 1, if any, breaking ties by largest market cap."""
    coin = struct(
        col("coin_id").alias("top_coin_id"),
        col("market_cap").alias("top_coin_market_cap"),
    )
    return (
        silver.filter(col("market_cap_rank") == 1)
        .groupBy("snapshot_date")
        .agg(min_by(coin, market_cap_desc()).alias("top"))
        .select("snapshot_date", "top.*")
    )


def market_summary(silver: DataFrame, contenders: DataFrame | None = None) -> DataFrame:
    """Compute each date's coin count, total market cap, mean, max and min price, and top coin.

    The top coin is selected from ``contenders``, which defaults to ``silver``.
    """
    daily_stats = silver.groupBy("snapshot_date").agg(
        count("*").alias("total_coins"),
        sum_market_cap("market_cap").alias("total_market_cap"),
        mean_price(F.sum("current_price"), count("*")).alias("avg_price"),
        F.max("current_price").alias("highest_price"),
        F.min("current_price").alias("lowest_price"),
    )
    return join_per_date(
        daily_stats, top_coin(silver if contenders is None else contenders), "left"
    )


def performers(silver: DataFrame) -> DataFrame:
    """Add the price change since each coin's previous snapshot, regardless of its age."""
    current = col("current_price")
    previous = col("previous_price")
    return with_previous_snapshot(silver, previous_price="current_price").withColumns(
        {
            "price_change": change(current, previous),
            "price_change_pct": change_pct(current, previous),
            "performance_label": direction(current, previous),
        }
    )


def compute_performers_since(
    silver: DataFrame, start_date: date, lookback_days: int = 3
) -> DataFrame:
    """Compute ``performers`` from ``start_date`` onward without shuffling the full history.

    Nearly every coin has a previous snapshot within ``lookback_days``. Older dates are scanned
    only for new or returning coins, and are not read at all if there are none.
    """
    day = col("snapshot_date")
    is_recent = day >= start_date - timedelta(lookback_days)
    prices = silver.select("coin_id", day, "current_price")
    first_seen = (
        prices.filter(is_recent).groupBy("coin_id").agg(F.min(day).alias("earliest"))
    )
    new_or_returning = first_seen.filter(col("earliest") >= start_date).select(
        "coin_id"
    )
    older_prices = join_group_aggregates(
        prices.filter(~is_recent), new_or_returning, ["coin_id"], "left_semi"
    )
    prior_prices = prices.filter(is_recent & (day < start_date)).union(older_prices)
    history = silver.filter(day >= start_date).unionByName(
        prior_prices, allowMissingColumns=True
    )
    return performers(history).filter(day >= start_date)


def with_total_market_cap(silver: DataFrame) -> DataFrame:
    """Add the date's ``total_market_cap`` to each row, without shuffling the rows."""
    totals = silver.groupBy("snapshot_date").agg(
        sum_market_cap("market_cap").alias("total_market_cap")
    )
    return join_per_date(silver, totals)


def dominance(silver: DataFrame) -> DataFrame:
    """Add each snapshot's share of the daily total market cap, and its market cap tier."""
    return with_total_market_cap(silver).withColumns(
        {
            "dominance_pct": percent(col("market_cap"), col("total_market_cap")),
            "market_cap_tier": tier(col("market_cap_rank")),
        }
    )


def merge_report(target: DataFrame, updates: DataFrame, report: Table) -> DataFrame:
    """Upsert ``updates`` into a report without overwriting its key or preserved columns."""
    preserved = {*report.key, *_PRESERVED_COLUMNS[report]}
    return upsert(
        target,
        updates,
        report.key,
        [name for name in target.columns if name not in preserved],
    )


def join_reports(
    summary: DataFrame, price_moves: DataFrame, market_shares: DataFrame
) -> DataFrame:
    """Join the main metrics of the three reports into one row per coin and date."""
    coin_metrics = price_moves.join(
        market_shares.drop("total_market_cap"), list(PERFORMERS.key)
    )
    return join_per_date(coin_metrics, summary).select(
        *PERFORMERS.key,
        "previous_price",
        "price_change_pct",
        "performance_label",
        "dominance_pct",
        "market_cap_tier",
        "total_coins",
        "total_market_cap",
        "avg_price",
        "top_coin_id",
    )
