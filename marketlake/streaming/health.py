"""Streaming jobs that monitor the feed: data quality over a sliding window, and run status."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import DataStreamWriter

from marketlake.functions.decimals import SCORE_TYPE
from marketlake.operators.lookup import split_by_keys
from marketlake.operators.merge import filter_new_rows, upsert
from marketlake.operators.runs import aggregate_run_events
from marketlake.operators.validation import MIN_SCORE, evaluate_quality_gate, validate
from marketlake.schemas import (
    BY_RUN_SHARD,
    RUN_EVENTS,
    RUN_FIELDS,
    SOURCE_NAME,
    TIMESTAMP_TYPE,
    Field,
    Table,
)
from marketlake.session import materialize
from marketlake.sources.store import TableStore
from marketlake.streaming.runner import each_batch

QUALITY_WINDOWS = Table(
    "live",
    "quality_windows",
    (
        Field("window_start", TIMESTAMP_TYPE),
        SOURCE_NAME,
        Field("total_records", "bigint"),
        Field("invalid_records", "bigint"),
        Field("quality_score", SCORE_TYPE),
        Field("alert", "boolean"),
    ),
    key=("window_start", "source_name"),
    partition=Field(
        "window_month", "date", default="trunc(CAST(window_start AS date), 'month')"
    ),
)

RUN_STATUS = Table(
    "audit",
    "run_status",
    (*RUN_FIELDS, Field("events", "bigint")),
    key=("run_id",),
    partition=BY_RUN_SHARD,
)


def watch_quality(
    landing: DataFrame,
    store: TableStore,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
    min_score: float = MIN_SCORE,
) -> DataStreamWriter:
    """Upsert a quality score and alert flag per source and sliding window of extraction time.

    The state is two counters per source and window, small enough to retain indefinitely.
    """
    counts = (
        validate(landing)
        .groupBy(
            window("extraction_timestamp", window_duration, slide_duration),
            "source_name",
        )
        .agg(
            count("*").alias("total_records"), count_if("valid").alias("valid_records")
        )
    )
    scores = evaluate_quality_gate(counts, min_score).withColumns(
        {"window_start": col("window.start"), "alert": ~col("passed")}
    )
    upsert_scores = partial(
        upsert, keys=QUALITY_WINDOWS.key, update=QUALITY_WINDOWS.columns
    )

    def write_batch(batch_store: TableStore, updates: DataFrame) -> None:
        batch_store.merge(QUALITY_WINDOWS, updates, upsert_scores)

    return each_batch(scores, store, "watch_quality", write_batch).outputMode("update")


def track_runs(events: DataFrame, store: TableStore) -> DataStreamWriter:
    """Maintain one status row per run.

    Events are deduplicated and stored, and the affected runs are re-aggregated, so duplicate or
    out-of-order events do not change the result.
    """

    def write_batch(batch_store: TableStore, batch: DataFrame) -> None:
        batch_events = materialize(batch.distinct())
        shard_events = batch_store.read(
            RUN_EVENTS, batch_store.touched(RUN_EVENTS, batch_events)
        )
        existing, _ = split_by_keys(
            shard_events, batch_events.select("run_id").distinct()
        )
        new_events = materialize(
            filter_new_rows(existing, batch_events, RUN_EVENTS.key)
        )
        batch_store.append(RUN_EVENTS, new_events)
        runs = aggregate_run_events(
            existing.unionByName(new_events), count("*").alias("events")
        )
        batch_store.merge(
            RUN_STATUS, runs, lambda _, updates: updates, by=RUN_STATUS.key
        )

    return each_batch(events, store, "track_runs", write_batch)
