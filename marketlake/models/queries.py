"""Entry points that run the models on an input folder or a warehouse built from it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketlake.models import anomalies, factors, forecasts, ranks, segments
from marketlake.sources.layers import read_landing, read_silver

# Default end date of the training period.
CUTOFF = date(2025, 3, 10)


def price_direction_model(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Predict each coin's probability of a next-day gain for every day from ``cutoff`` on."""
    return forecasts.next_day_gains(read_silver(spark, folder, warehouse), cutoff)


def volatility_forecast(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Return each coin's predicted and actual mean absolute daily return over the next week."""
    return forecasts.coming_moves(read_silver(spark, folder, warehouse), cutoff)


def delisting_risk(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Predict the probability that each coin has left the feed three weeks after ``cutoff``."""
    return forecasts.dropout_risk(read_silver(spark, folder, warehouse), cutoff)


def coin_segments(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Group coins into five clusters by cap, trend and volatility, an alternative to rank tiers."""
    return segments.segment_coins(read_silver(spark, folder, warehouse))


def market_factors(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Compute the top three principal factors of daily returns across all coins."""
    return factors.compute_principal_factors(read_silver(spark, folder, warehouse))


def missing_rank_estimate(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Impute ranks from market cap for quotes rejected only because their rank is missing."""
    return ranks.estimate_missing_ranks(read_landing(spark, folder, warehouse))


def quote_anomaly_scores(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Score each valid quote for inconsistencies between price, market cap, rank and volume."""
    landing = read_landing(spark, folder, warehouse)
    return anomalies.score_quotes(landing, read_silver(spark, folder, warehouse))
