"""Streaming jobs that incrementally update the medallion layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from marketlake.operators.layers import absorb_coins, coins_of
from marketlake.operators.quotes import project_quotes
from marketlake.operators.validation import MIN_SCORE
from marketlake.plans.medallion import run_catch_up
from marketlake.plans.quality import inspect_rows, route_validated_rows
from marketlake.schemas import BRONZE
from marketlake.session import cached
from marketlake.sources.store import TableStore, get_load_range
from marketlake.sources.warehouse import Warehouse
from marketlake.streaming.runner import each_batch


def follow_pages(
    pages: DataFrame, store: TableStore, min_score: float = MIN_SCORE
) -> DataStreamWriter:
    """Process each micro-batch of API pages through all layers as one audited run."""

    def write_batch(warehouse: Warehouse, batch: DataFrame) -> None:
        run_catch_up(warehouse, pages=batch, min_score=min_score)

    return each_batch(pages, store, "follow_pages", write_batch)


def route_quotes(landing: DataFrame, store: TableStore) -> DataStreamWriter:
    """Validate landing rows and route each to staging or quarantine."""

    def write_batch(warehouse: Warehouse, batch: DataFrame) -> None:
        with cached(inspect_rows(batch, col("created_at"))) as validated:
            if load := get_load_range(validated):
                route_validated_rows(warehouse, validated, load)

    return each_batch(landing, store, "route_quotes", write_batch)


def track_coins(landing: DataFrame, store: TableStore) -> DataStreamWriter:
    """Upsert landing quotes into the current-state table, tolerating out-of-order arrival."""

    def write_batch(warehouse: Warehouse, batch: DataFrame) -> None:
        warehouse.merge(
            BRONZE, coins_of(project_quotes(batch)), absorb_coins, by=BRONZE.key
        )

    return each_batch(landing, store, "track_coins", write_batch)
