"""Streaming entry points that process the available input files and return the output table.

When rerun with the same ``warehouse``, each job resumes from its checkpoint and reads only new
files. ``max_bytes`` limits the total size of the files in a micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators.layers import CURRENT_STATE_COLUMNS
from marketlake.schemas import (
    API_PAGES,
    BRONZE,
    LANDING,
    QUARANTINE,
    RUN_EVENTS,
    SUMMARY,
)
from marketlake.sources.store import TableStore
from marketlake.sources.tables import MAX_BATCH_BYTES
from marketlake.streaming import health, layers, quotes
from marketlake.streaming.runner import run_available_now, stream_table


def stream_medallion(
    spark: SparkSession,
    input_dir: str,
    warehouse: str | None = None,
    max_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Process new API page files through all layers and return the daily summary."""
    store = TableStore(spark, warehouse)
    run_available_now(
        layers.follow_pages(stream_table(spark, input_dir, API_PAGES, max_bytes), store)
    )
    return store.read(SUMMARY).select(*SUMMARY.columns)


def stream_quarantine(
    spark: SparkSession,
    input_dir: str,
    warehouse: str | None = None,
    max_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Route landing rows to staging or quarantine and return the quarantine table."""
    store = TableStore(spark, warehouse)
    run_available_now(
        layers.route_quotes(stream_table(spark, input_dir, LANDING, max_bytes), store)
    )
    return store.read(QUARANTINE)


def stream_current_state(
    spark: SparkSession,
    input_dir: str,
    warehouse: str | None = None,
    max_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Upsert landing quotes into the current-state table and return it."""
    store = TableStore(spark, warehouse, opening=input_dir)
    run_available_now(
        layers.track_coins(stream_table(spark, input_dir, LANDING, max_bytes), store)
    )
    return store.read(BRONZE).select(*CURRENT_STATE_COLUMNS)


def stream_quality_windows(
    spark: SparkSession,
    input_dir: str,
    warehouse: str | None = None,
    max_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Return each source's quality score per 24-hour sliding window of extraction time."""
    store = TableStore(spark, warehouse)
    run_available_now(
        health.watch_quality(stream_table(spark, input_dir, LANDING, max_bytes), store)
    )
    return store.read(health.QUALITY_WINDOWS)


def stream_run_ledger(
    spark: SparkSession,
    input_dir: str,
    warehouse: str | None = None,
    max_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Return the current status of each run, derived from its start and end events."""
    store = TableStore(spark, warehouse)
    run_available_now(
        health.track_runs(stream_table(spark, input_dir, RUN_EVENTS, max_bytes), store)
    )
    return store.read(health.RUN_STATUS)


def stream_dedup_quotes(
    spark: SparkSession,
    input_dir: str,
    warehouse: str | None = None,
    max_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Return the deduplicated quotes from the landing table."""
    store = TableStore(spark, warehouse)
    run_available_now(
        quotes.deduplicate(stream_table(spark, input_dir, LANDING, max_bytes), store)
    )
    return store.read(quotes.DISTINCT_QUOTES)


def stream_price_alerts(
    spark: SparkSession,
    input_dir: str,
    warehouse: str | None = None,
    max_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Return an alert for each price that differs by 20% or more from the coin's previous quote."""
    store = TableStore(spark, warehouse)
    run_available_now(
        quotes.alert_on_jumps(stream_table(spark, input_dir, LANDING, max_bytes), store)
    )
    return store.read(quotes.PRICE_ALERTS)


def stream_feed_sessions(
    spark: SparkSession,
    input_dir: str,
    warehouse: str | None = None,
    max_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Sessionize each coin's quotes by inactivity gap and return the sessions."""
    store = TableStore(spark, warehouse)
    run_available_now(
        quotes.track_sessions(stream_table(spark, input_dir, LANDING, max_bytes), store)
    )
    return store.read(quotes.FEED_SESSIONS).select(*quotes.FEED_SESSIONS.columns)
