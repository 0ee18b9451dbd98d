"""Historical reports reconstructed from the full log of typed quotes.

The log can be heavily skewed towards one coin, so these transforms use aggregations or range
partitioning and never a window partitioned by coin over the quotes.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from marketlake.functions.clock import to_utc_date, stamp
from marketlake.functions.decimals import percent, safe_divide, sum_market_cap
from marketlake.functions.market import change_pct
from marketlake.operators.layers import opening_quote
from marketlake.operators.lookup import join_group_aggregates
from marketlake.operators.ordered import as_of_join
from marketlake.operators.reports import dominance, performers
from marketlake.session import cached, materialize

_FETCH_ORDER = ("extraction_timestamp", "ingestion_id")


def state_as_of(quotes: DataFrame, timestamps: Iterable[datetime]) -> DataFrame:
    """Reconstruct the current-state table as of each timestamp in one pass over the log."""
    quote = struct(
        "symbol",
        "coin_name",
        "current_price",
        "market_cap",
        "market_cap_rank",
        "ingestion_id",
        col("created_at").alias("landed_at"),
    )
    as_of_times = array(*map(stamp, timestamps))
    return (
        quotes.filter(col("created_at") <= array_max(as_of_times))
        .withColumn("as_of", explode(as_of_times))
        .filter(col("created_at") <= col("as_of"))
        .groupBy("as_of", "coin_id")
        .agg(max_by(quote, "ingestion_id").alias("quote"))
        .select("as_of", "coin_id", "quote.*")
    )


def build_daily_candles(quotes: DataFrame) -> DataFrame:
    """Aggregate quotes into OHLC candles per coin and extraction date."""
    sort_key = struct(*_FETCH_ORDER)
    return quotes.groupBy(
        "coin_id", to_utc_date("extraction_timestamp").alias("quote_date")
    ).agg(
        min_by("current_price", sort_key).alias("open_price"),
        F.max("current_price").alias("high_price"),
        F.min("current_price").alias("low_price"),
        max_by("current_price", sort_key).alias("close_price"),
        max_by("market_cap", sort_key).alias("close_market_cap"),
        count("*").alias("quotes"),
    )


def find_restatements(quotes: DataFrame) -> DataFrame:
    """Find snapshots that change when quotes are dated by extraction instead of ingestion time."""
    snapshot_date = col("snapshot_date")
    load_date = to_utc_date("created_at")
    fetch_date = to_utc_date("extraction_timestamp")
    quote = struct("ingestion_id", "current_price")
    booked = col("booked")
    restated = col("restated")
    change_kind = (
        when(booked.isNull(), "added")
        .when(restated.isNull(), "removed")
        .otherwise("replaced")
    )
    return (
        quotes.withColumn(
            "snapshot_date", explode(array_distinct(array(load_date, fetch_date)))
        )
        .groupBy("coin_id", snapshot_date)
        .agg(
            F.max(when(load_date == snapshot_date, quote)).alias("booked"),
            max_by(
                quote, when(fetch_date == snapshot_date, struct(*_FETCH_ORDER))
            ).alias("restated"),
        )
        .filter(~booked.eqNullSafe(restated))
        .select(
            "coin_id",
            snapshot_date,
            change_kind.alias("change_kind"),
            booked["ingestion_id"].alias("booked_ingestion_id"),
            booked["current_price"].alias("booked_price"),
            restated["ingestion_id"].alias("restated_ingestion_id"),
            restated["current_price"].alias("restated_price"),
        )
    )


def _get_daily_open_close(quotes: DataFrame) -> DataFrame:
    """Return the opening and closing price and market cap per coin and snapshot date."""
    opening = opening_quote(
        col("created_at").alias("opened_at"),
        col("current_price").alias("opening_price"),
        col("market_cap").alias("opening_cap"),
    )
    closing = max_by(
        struct("current_price", "market_cap", "market_cap_rank"), "ingestion_id"
    )
    return (
        quotes.groupBy("coin_id", to_utc_date("created_at").alias("snapshot_date"))
        .agg(opening.alias("opening"), closing.alias("closing"))
        .select("coin_id", "snapshot_date", "opening.*", "closing.*")
    )


def compute_cursor_drift(quotes: DataFrame) -> DataFrame:
    """Compare each day's incrementally refreshed summary with a full recomputation.

    Each incremental refresh overwrites the summary with only the coins whose snapshots opened in
    that batch, so the final summary reflects the last batch that opened a snapshot.
    """
    batch_totals = (
        _get_daily_open_close(quotes)
        .groupBy("snapshot_date", "opened_at")
        .agg(
            count("*").alias("coins"),
            F.sum("opening_cap").alias("opening_cap"),
            F.sum("market_cap").alias("closing_cap"),
            count_if(col("opening_price") != col("current_price")).alias("stale"),
        )
    )
    return batch_totals.groupBy("snapshot_date").agg(
        max_by("coins", "opened_at").alias("cursor_coins"),
        max_by("opening_cap", "opened_at").alias("cursor_market_cap"),
        F.sum("coins").alias("true_coins"),
        F.sum("closing_cap").alias("true_market_cap"),
        F.sum("stale").alias("stale_prices"),
        count("*").alias("summary_writes"),
    )


def replay_incremental_refresh(quotes: DataFrame) -> DataFrame:
    """Compute each snapshot's price change and dominance under per-batch incremental refresh.

    An incremental refresh processes a snapshot only once, when it opens: its opening price is
    compared with the previous close, and its dominance is relative to the coins that opened in the
    same batch. The fully recomputed values are included for comparison. A single pass produces the
    same result as replaying every batch.
    """
    snapshots = materialize(_get_daily_open_close(quotes))
    cohort_keys = ["snapshot_date", "opened_at"]
    cohort_caps = snapshots.groupBy(*cohort_keys).agg(
        sum_market_cap("opening_cap").alias("cohort_cap")
    )
    recomputed = join_group_aggregates(
        performers(dominance(snapshots)), cohort_caps, cohort_keys
    )
    return recomputed.select(
        "snapshot_date",
        "coin_id",
        change_pct(col("opening_price"), col("previous_price")).alias(
            "published_change_pct"
        ),
        "price_change_pct",
        percent(col("opening_cap"), col("cohort_cap")).alias("published_dominance_pct"),
        "dominance_pct",
    )


def convert_to_top_coin_units(
    quotes: DataFrame, max_age: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Express each price in units of the latest rank-1 quote fetched up to ``max_age`` earlier."""
    is_base = (col("market_cap_rank") == 1) & (col("current_price") > 0)
    prices = quotes.select(
        *_FETCH_ORDER, "coin_id", "current_price", is_base.alias("is_base")
    )
    with cached(prices):
        base_quotes = prices.filter("is_base").select(*_FETCH_ORDER, "current_price")
        joined = as_of_join(
            prices.drop("is_base"), base_quotes, _FETCH_ORDER, _FETCH_ORDER, "base"
        )
    base_age = col("extraction_timestamp") - col("base.extraction_timestamp")
    base = when(base_age <= lit(max_age), col("base"))
    return joined.select(
        "ingestion_id",
        "coin_id",
        "current_price",
        base["ingestion_id"].alias("base_ingestion_id"),
        base["current_price"].alias("base_price"),
        safe_divide(col("current_price"), base["current_price"]).alias(
            "relative_price"
        ),
    )
