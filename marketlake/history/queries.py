"""Entry points for the history reports, read from an input folder or a warehouse built from it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from marketlake.history import coverage, identity, intraday
from marketlake.schemas import BRONZE
from marketlake.sources.layers import read_layer, read_quotes, read_silver

MONDAY_MORNINGS = (
    datetime(2025, 4, 7, 9),
    datetime(2025, 4, 14, 9),
    datetime(2025, 4, 21, 9),
)


def market_as_of(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    timestamps: tuple[datetime, ...] = MONDAY_MORNINGS,
) -> DataFrame:
    """Return the current-state table as of each timestamp."""
    return intraday.state_as_of(read_quotes(spark, folder, warehouse), timestamps)


def daily_candles(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Return daily OHLC candles per coin, aggregated from all intraday quotes."""
    return intraday.build_daily_candles(read_quotes(spark, folder, warehouse))


def late_quote_restatement(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Return snapshots that change when late-arriving quotes are dated by extraction time."""
    return intraday.find_restatements(read_quotes(spark, folder, warehouse))


def gold_cursor_drift(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Return the daily drift between incrementally refreshed and fully recomputed reports."""
    return intraday.compute_cursor_drift(read_quotes(spark, folder, warehouse))


def gold_as_published(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Compare each coin's price change and dominance under incremental and full refresh."""
    return intraday.replay_incremental_refresh(read_quotes(spark, folder, warehouse))


def prices_in_top_coin(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Return each quote in units of the top-ranked coin, as of the quote's extraction time."""
    return intraday.convert_to_top_coin_units(read_quotes(spark, folder, warehouse))


def snapshot_gaps(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Return the gaps in each coin's daily history, distinguishing feed-wide outages."""
    return coverage.find_gaps(read_silver(spark, folder, warehouse))


def snapshot_forward_fill(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Return the daily history with missing snapshots forward-filled."""
    return coverage.forward_fill(read_silver(spark, folder, warehouse))


def listing_churn(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Count the coins that enter, return to and leave the feed each day."""
    return coverage.compute_churn(read_silver(spark, folder, warehouse))


def coin_identity_history(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Return the history of each coin's symbol and name, with validity ranges."""
    return identity.build_name_history(read_silver(spark, folder, warehouse))


def symbol_collisions(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Return ticker symbols shared by multiple coins, with the leading coin for each."""
    return identity.find_shared_symbols(read_layer(spark, folder, BRONZE, warehouse))


def coin_alias_groups(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Group coin ids connected by shared names to identify migrations and duplicates."""
    return identity.find_alias_groups(read_silver(spark, folder, warehouse))
