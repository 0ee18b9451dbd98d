"""Retract batches that were published despite failing the quality gate."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, to_date, when

from marketlake.operators.calendar import join_per_date
from marketlake.operators.layers import coins_of, days_of
from marketlake.operators.lookup import split_by_keys, make_key_splitter
from marketlake.operators.merge import insert_if_absent
from marketlake.operators.quotes import fits
from marketlake.plans.gold import restate_gold
from marketlake.schemas import (
    BRONZE,
    BY_DATE,
    COIN_ID,
    DOMINANCE,
    PERFORMERS,
    QUALITY_METRICS,
    SILVER,
    STAGING,
    SUMMARY,
    Table,
)
from marketlake.session import run_concurrently, materialize
from marketlake.sources.store import TableStore
from marketlake.sources.warehouse import Warehouse

# Keys of the snapshots affected by a retraction.
RETRACTED = Table("audit", "retracted_snapshots", (COIN_ID, BY_DATE), key=SILVER.key)


def find_failed_batches(store: TableStore) -> DataFrame:
    """Return the ``created_at`` of every batch recorded as failing the quality gate."""
    return (
        store.read(QUALITY_METRICS)
        .filter("NOT passed")
        .selectExpr("batch_ts AS created_at")
    )


def _rebuild_rows_for_keys(
    warehouse: Warehouse,
    table: Table,
    partitions: list,
    keys: DataFrame,
    quotes_df: DataFrame,
    build_rows: Callable[[DataFrame], DataFrame],
) -> None:
    """Rebuild the stored rows matching ``keys`` by applying ``build_rows`` to their quotes."""
    if partitions:
        split_rows = make_key_splitter(keys)
        rebuilt_df = build_rows(split_rows(quotes_df)[0])
        _, unchanged_df = split_rows(warehouse.read(table, partitions))
        warehouse.replace(
            table, unchanged_df.unionByName(rebuilt_df), emptying=partitions
        )


def _find_stale_coins(bronze_df: DataFrame, retracted_df: DataFrame) -> DataFrame:
    """Return coins whose first or last quote may be retracted. Only those quotes affect bronze."""
    bounds_df = retracted_df.groupBy("coin_id").agg(
        F.min("created_at").alias("earliest"), F.max("ingestion_id").alias("highest")
    )
    is_unaffected = [
        bounds_df.coin_id == bronze_df.coin_id,
        bounds_df.earliest > bronze_df.created_at,
        bounds_df.highest < bronze_df.ingestion_id,
    ]
    return bounds_df.join(bronze_df, is_unaffected, "left_anti").select("coin_id")


def retract_batches(warehouse: Warehouse, batches: DataFrame, clock: datetime) -> None:
    """Roll back ``batches`` from staging, bronze, silver and gold, leaving landing unchanged.

    Only the affected coins and dates are rebuilt, from the quotes that remain in staging, so the
    warehouse must have been loaded by ``run_catch_up`` without seed (``opening``) tables. Staging
    is updated last, so an interrupted call can be retried and repeating a completed one is a no-op.
    """
    if any(map(warehouse.opens_with, (STAGING, BRONZE, SILVER))):
        raise ValueError("opening tables cannot be rebuilt from the quotes in staging")
    staging_df = warehouse.appended(STAGING)
    if staging_df is None:
        return
    split_by_batch = make_key_splitter(batches)
    date_col = to_date("created_at").alias("snapshot_date")
    # Only the bronze rebuild may need quotes from outside the retracted batches' dates.
    same_day_df, _ = split_by_keys(
        staging_df.drop("payload").select("*", date_col), batches.select(date_col)
    )
    matched_df, unmatched_df = split_by_batch(materialize(same_day_df))
    retracted_df = matched_df.filter(fits())
    retained_df = unmatched_df.filter(fits())
    snapshot_keys_df = materialize(days_of(retracted_df).select(*SILVER.key))
    if dates := warehouse.touched(SILVER, snapshot_keys_df):
        coins_df, shards = warehouse.staged(
            BRONZE, _find_stale_coins(warehouse.read(BRONZE), retracted_df)
        )
        _, all_retained_df = split_by_batch(staging_df.filter(fits()))
        warehouse.record(settled_before=None)
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.merge(RETRACTED, snapshot_keys_df, _add_snapshots),
            lambda: _rebuild_rows_for_keys(
                warehouse, BRONZE, shards, coins_df, all_retained_df, coins_of
            ),
            lambda: _rebuild_rows_for_keys(
                warehouse, SILVER, dates, snapshot_keys_df, retained_df, days_of
            ),
        )
        restate_gold(warehouse, snapshot_keys_df, dates, clock)
    warehouse.withdraw(STAGING, matched_df, keep=lambda df: split_by_batch(df)[1])


def _add_snapshots(known: DataFrame, snapshots: DataFrame) -> DataFrame:
    return insert_if_absent(known, snapshots, RETRACTED.key)


def build_retraction_report(store: TableStore) -> DataFrame:
    """Label every current or retracted snapshot as kept, repaired or removed, with its metrics."""
    join_keys = list(SILVER.key)
    outcome = (
        when(isnull("ingestion_id"), "removed")
        .when(col("retracted"), "repaired")
        .otherwise("kept")
    )
    performers_df = store.read(PERFORMERS).select(
        *join_keys, "previous_price", "performance_label"
    )
    bronze_df = store.read(BRONZE).selectExpr(
        "coin_id", "ingestion_id AS bronze_ingestion_id"
    )
    snapshots_df = (
        store.read(SILVER)
        .join(
            store.read(RETRACTED).withColumn("retracted", lit(True)), join_keys, "full"
        )
        .join(performers_df, join_keys, "left")
        .join(
            store.read(DOMINANCE).select(*join_keys, "dominance_pct"), join_keys, "left"
        )
        .join(bronze_df, "coin_id", "left")
    )
    return join_per_date(snapshots_df, store.read(SUMMARY), "left").select(
        "snapshot_date",
        "coin_id",
        outcome.alias("outcome"),
        "current_price",
        "ingestion_id",
        "previous_price",
        "performance_label",
        "dominance_pct",
        "total_coins",
        "total_market_cap",
        "bronze_ingestion_id",
    )
