"""Entry points for approximate reports over an input directory or a warehouse built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.sketches import similarity, summaries
from marketlake.sources.layers import read_landing, read_quotes, read_silver


def approx_distinct_coins(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Estimate the number of distinct coins quoted per day, per week and overall."""
    return summaries.distinct_coins(read_quotes(spark, folder, warehouse))


def approx_cap_quantiles(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Estimate daily market cap and price quantiles to show the spread the summary's mean hides."""
    return summaries.estimate_daily_quantiles(read_silver(spark, folder, warehouse))


def approx_frequent_coins(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Find each day's most frequent coin ids (heavy hitters) in the landing log."""
    return summaries.find_frequent_coins(read_landing(spark, folder, warehouse))


def approx_correlated_coins(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Find pairs of coins with highly similar returns, such as wrapped or tracking coins."""
    return similarity.find_similar_coins(read_silver(spark, folder, warehouse))
