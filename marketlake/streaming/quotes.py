"""Streaming jobs over typed quotes: deduplication, price alerts and sessionization."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from marketlake.functions.clock import seconds_between, stamp
from marketlake.functions.decimals import PRICE_TYPE, safe_divide
from marketlake.functions.market import direction
from marketlake.operators.calendar import before, cumulative_window
from marketlake.operators.lookup import split_by_keys
from marketlake.operators.merge import filter_new_rows, latest_per_key
from marketlake.operators.ordered import running
from marketlake.operators.quotes import project_quotes_with_source_time, project_quotes
from marketlake.schemas import (
    BY_COIN_SHARD,
    BY_LOAD,
    COIN_ID,
    CURRENT_PRICE,
    INGESTION_ID,
    MARKET_CAP,
    MEASURE_COLUMNS,
    RANK,
    TIMESTAMP_TYPE,
    Field,
    Table,
)
from marketlake.session import cached
from marketlake.sources.store import TableStore, get_load_range
from marketlake.streaming.runner import each_batch

DISTINCT_QUOTES = Table(
    "live",
    "distinct_quotes",
    (
        COIN_ID,
        Field("extraction_timestamp", TIMESTAMP_TYPE),
        Field("source_time", "string"),
        CURRENT_PRICE,
        MARKET_CAP,
        RANK,
    ),
    key=("coin_id", "extraction_timestamp", "source_time", *MEASURE_COLUMNS),
    partition=Field("quote_date", "date", default="CAST(extraction_timestamp AS date)"),
)

LAST_PRICES = Table(
    "live",
    "last_prices",
    (COIN_ID, INGESTION_ID, CURRENT_PRICE),
    key=("coin_id",),
    partition=BY_COIN_SHARD,
)

PRICE_ALERTS = Table(
    "live",
    "price_alerts",
    (
        INGESTION_ID,
        COIN_ID,
        Field("previous_ingestion_id", "bigint"),
        Field("previous_price", PRICE_TYPE),
        CURRENT_PRICE,
        Field("change_pct", "double"),
        Field("performance_label", "string"),
    ),
    key=("ingestion_id",),
    partition=BY_LOAD,
)

FEED_SESSIONS = Table(
    "live",
    "feed_sessions",
    (
        COIN_ID,
        Field("first_seen", TIMESTAMP_TYPE),
        Field("last_seen", TIMESTAMP_TYPE),
        Field("quotes", "bigint"),
        Field("low_price", PRICE_TYPE),
        Field("high_price", PRICE_TYPE),
    ),
    key=("coin_id", "first_seen"),
    partition=BY_COIN_SHARD,
    # The coin's highest ingestion id in the last micro-batch containing it, used to detect replays.
    tracking=(Field("receipt", "bigint"),),
)


def deduplicate(landing: DataFrame, store: TableStore) -> DataStreamWriter:
    """Append each distinct quote once, regardless of how late its duplicates arrive.

    Each micro-batch is deduplicated against only the affected date partitions of the output table.
    ``dropDuplicates`` would keep every quote in the state store indefinitely and shuffle all
    duplicates of a quote to one task.
    """

    def write_batch(batch_store: TableStore, batch: DataFrame) -> None:
        with cached(
            project_quotes_with_source_time(batch)
            .select(*DISTINCT_QUOTES.key)
            .distinct()
        ) as quotes:
            existing = batch_store.read(
                DISTINCT_QUOTES, batch_store.touched(DISTINCT_QUOTES, quotes)
            )
            batch_store.append(
                DISTINCT_QUOTES, filter_new_rows(existing, quotes, DISTINCT_QUOTES.key)
            )

    return each_batch(landing, store, "deduplicate", write_batch)


def detect_price_jumps(prices: DataFrame, threshold_pct: int) -> DataFrame:
    """Return quotes that differ from the coin's previous price by at least ``threshold_pct``."""
    value_columns = {"previous": struct("ingestion_id", "current_price")}
    with_previous = running(
        prices, ["coin_id"], ["ingestion_id"], F.max, value_columns, inclusive=False
    )
    price = col("current_price")
    prev_price = col("previous.current_price")
    is_jump = (prev_price > 0) & (
        F.abs(price - prev_price) * 100 >= prev_price * threshold_pct
    )
    return with_previous.filter(is_jump).select(
        "ingestion_id",
        "coin_id",
        col("previous.ingestion_id").alias("previous_ingestion_id"),
        prev_price.alias("previous_price"),
        price,
        (safe_divide(price - prev_price, prev_price) * 100).alias("change_pct"),
        direction(price, prev_price).alias("performance_label"),
    )


def alert_on_jumps(
    landing: DataFrame, store: TableStore, threshold_pct: int = 20
) -> DataStreamWriter:
    """Append an alert for each price jump. Fails if micro-batches are not in ingestion id order.

    Each coin's latest price is persisted in a table between micro-batches. Per-key streaming state
    would shuffle all quotes for a hot key to one task for sorting.
    """

    def write_batch(batch_store: TableStore, batch: DataFrame) -> None:
        with cached(project_quotes(batch).select(*LAST_PRICES.columns)) as quotes:
            load = get_load_range(quotes)
            if load is None:
                return
            (max_stored_id,) = (
                batch_store.read(LAST_PRICES).agg(F.max("ingestion_id")).first()
            )
            if max_stored_id is None or max_stored_id <= load.after:
                shard_prices = batch_store.read(
                    LAST_PRICES, batch_store.touched(LAST_PRICES, quotes)
                )
                existing, _ = split_by_keys(
                    shard_prices, quotes.select("coin_id").distinct()
                )
                alerts = detect_price_jumps(quotes.unionByName(existing), threshold_pct)
                batch_store.append_absent(PRICE_ALERTS, alerts, load)
            # Prices are written last, so if a replayed batch's prices are stored, so are its alerts.
            elif quotes.filter(col("ingestion_id") == max_stored_id).isEmpty():
                raise ValueError(
                    f"quote {load.after + 1} arrived after quote {max_stored_id}"
                )
            latest = latest_per_key(quotes, LAST_PRICES.key, ["ingestion_id"])
            batch_store.merge(
                LAST_PRICES, latest, lambda _, updates: updates, by=LAST_PRICES.key
            )

    return each_batch(landing, store, "alert_on_jumps", write_batch)


def _merge_intervals(stretches: DataFrame, session_key: Column) -> DataFrame:
    return (
        stretches.groupBy("coin_id", session_key.alias("session"))
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("quotes").alias("quotes"),
            F.min("low_price").alias("low_price"),
            F.max("high_price").alias("high_price"),
            F.max("receipt").alias("receipt"),
        )
        .drop("session")
    )


def _aggregate_quote_intervals(quotes: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate quotes into ``gap``-sized buckets, so the time range bounds the rows per coin."""
    point_intervals = quotes.selectExpr(
        "coin_id",
        "extraction_timestamp AS first_seen",
        "extraction_timestamp AS last_seen",
        "1 AS quotes",
        "current_price AS low_price",
        "current_price AS high_price",
        "ingestion_id AS receipt",
    )
    elapsed = seconds_between(stamp(datetime(2000, 1, 1)), col("first_seen"))
    return _merge_intervals(point_intervals, floor(elapsed / gap.total_seconds()))


def _extend_sessions(
    stored: DataFrame, stretches: DataFrame, gap: timedelta
) -> DataFrame:
    """Merge new intervals into each coin's sessions, skipping replays detected by ``receipt``."""
    coin_window = Window.partitionBy("coin_id")
    is_new = col("is_new")
    ordered_window = coin_window.orderBy("first_seen", "last_seen", "is_new")
    max_id_columns = {
        name: F.max(when(condition, col("receipt"))).over(coin_window)
        for name, condition in (("receipt", is_new), ("old_receipt", ~is_new))
    }
    exceeds_gap = col("first_seen") > F.max("last_seen").over(
        before(ordered_window)
    ) + lit(gap)
    sessionized = (
        stored.withColumn("is_new", lit(False))
        .unionByName(stretches.withColumn("is_new", lit(True)))
        .withColumns(max_id_columns)
        .filter("NOT (is_new AND receipt <=> old_receipt)")
        .withColumn("paused", exceeds_gap)
        .withColumn(
            "number", count_if("paused").over(cumulative_window(ordered_window))
        )
    )
    return _merge_intervals(sessionized, col("number"))


def track_sessions(
    landing: DataFrame, store: TableStore, gap: timedelta = timedelta(hours=9)
) -> DataStreamWriter:
    """Sessionize each coin's quotes, starting a new session after inactivity longer than ``gap``.

    A late quote can bridge two sessions of any age, so each micro-batch is merged with all stored
    sessions, but only for the coins it contains.
    """

    def write_batch(batch_store: TableStore, batch: DataFrame) -> None:
        intervals = _aggregate_quote_intervals(project_quotes(batch), gap)
        batch_store.merge(
            FEED_SESSIONS, intervals, partial(_extend_sessions, gap=gap), by=["coin_id"]
        )

    return each_batch(landing, store, "track_sessions", write_batch)
