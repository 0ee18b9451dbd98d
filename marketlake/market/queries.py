"""Entry points for the market reports, reading an input folder or a warehouse built from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.market import breadth, returns, structure, trends
from marketlake.sources.layers import read_silver


def top_movers(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Return each day's top ten gainers and losers."""
    return breadth.find_top_movers(read_silver(spark, folder, warehouse))


def market_breadth(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Return daily gainer and loser counts, the advance-decline line, and new highs and lows."""
    return breadth.compute_breadth(read_silver(spark, folder, warehouse))


def tier_rollup(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Return daily size, market share, gainers and losers for the large, mid and small tiers."""
    return breadth.aggregate_by_tier(read_silver(spark, folder, warehouse))


def tier_transitions(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Return monthly counts of transitions between market cap tiers."""
    return breadth.count_tier_transitions(read_silver(spark, folder, warehouse))


def market_concentration(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Return daily market cap concentration metrics."""
    return structure.compute_concentration(read_silver(spark, folder, warehouse))


def dominance_shift(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Return each coin's week-over-week change in market share, rank and tier."""
    return structure.compute_share_changes(read_silver(spark, folder, warehouse))


def cap_weighted_index(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Return a cap-weighted market price index that is unaffected by listings and delistings."""
    return structure.compute_chained_index(read_silver(spark, folder, warehouse))


def capped_index_weights(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Return daily index weights by market cap, capped at 10% per coin."""
    return structure.compute_capped_weights(read_silver(spark, folder, warehouse))


def moving_average_crossovers(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Return each coin's 7-day and 30-day moving average prices and their crossovers."""
    return trends.compute_crossovers(read_silver(spark, folder, warehouse))


def price_ema(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Return each coin's exponential moving averages and relative strength index."""
    return trends.compute_smoothed_indicators(read_silver(spark, folder, warehouse))


def max_drawdown(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Return each coin's maximum peak-to-trough drawdown and its recovery date."""
    return trends.compute_max_drawdowns(read_silver(spark, folder, warehouse))


def price_streaks(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Return streaks of three or more consecutive gains or losses per coin."""
    return trends.find_streaks(read_silver(spark, folder, warehouse))


def period_returns(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Return weekly and monthly rollups of the daily history, with period-over-period returns."""
    return trends.aggregate_by_period(read_silver(spark, folder, warehouse))


def rolling_volatility(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Return the annualised 30-day rolling volatility per coin and date."""
    return returns.volatility(read_silver(spark, folder, warehouse))


def coin_beta(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Return each coin's beta, alpha and correlation against the overall market."""
    return returns.compute_betas(read_silver(spark, folder, warehouse))


def top_coin_correlations(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Return the correlation of every coin's daily returns with each of the 20 largest coins."""
    return returns.compute_top_coin_correlations(read_silver(spark, folder, warehouse))
