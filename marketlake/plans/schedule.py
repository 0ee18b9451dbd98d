"""Replay scheduled runs from their saved pages and read the resulting tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marketlake.functions.clock import stamp
from marketlake.operators.calendar import join_per_date
from marketlake.plans.gold import REPORTS
from marketlake.plans.landing import FetchError
from marketlake.plans.medallion import run_scheduled_load
from marketlake.plans.quality import QualityGateError
from marketlake.schemas import (
    BRONZE,
    DOMINANCE,
    NAME_COLUMNS,
    PERFORMERS,
    SILVER,
    SUMMARY,
    Table,
)
from marketlake.session import run_concurrently
from marketlake.sources.store import TableStore
from marketlake.sources.tables import read_table
from marketlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Table names of the exported reports in an input folder.
_EXPORT_NAMES = {
    SUMMARY: "stored_summary",
    PERFORMERS: "stored_performers",
    DOMINANCE: "stored_dominance",
}
EXPORTED_REPORTS = {
    report: replace(
        report, name=name, fields=report.fields + report.tracking, tracking=()
    )
    for report, name in _EXPORT_NAMES.items()
}


def import_reports(store: TableStore, folder: str) -> None:
    """Seed each gold table that has no partitions yet from its export in ``folder``."""

    def seed_report(report: Table):
        if not store.partitions(report):
            store.replace(
                report, read_table(store.spark, folder, EXPORTED_REPORTS[report])
            )

    run_concurrently(
        store.spark, *[lambda report=report: seed_report(report) for report in REPORTS]
    )


def replay_runs(
    warehouse: Warehouse, pages_df: DataFrame, run_times: Sequence[datetime], **options
) -> None:
    """Call ``run_scheduled_load`` for each run time, continuing after fetch or gate failures.

    Each page is assigned to the first run at or after its ``fetched_at``, or else to the last run.
    """
    run_times = sorted(run_times)
    fetched_at = col("fetched_at")
    for previous, run_time in pairwise([None, *run_times]):
        batch_df = (
            pages_df
            if previous is None
            else pages_df.filter(fetched_at > stamp(previous))
        )
        batch_df = (
            batch_df
            if run_time == run_times[-1]
            else batch_df.filter(fetched_at <= stamp(run_time))
        )
        try:
            run_scheduled_load(
                warehouse, lambda batch_df=batch_df: batch_df, run_time, **options
            )
        except (FetchError, QualityGateError) as error:
            log.error("the run of %s failed: %s", run_time, error)


def join_layers(store: TableStore) -> DataFrame:
    """Left join each silver snapshot to the bronze and gold tables on coin, date or both."""

    def read_prefixed(table: Table, prefix: str, *columns: str) -> DataFrame:
        prefixed_columns = [
            col(name).alias(prefix + name.removeprefix(prefix)) for name in columns
        ]
        return store.read(table).select(*table.key, *prefixed_columns)

    price = "current_price"
    rank = "market_cap_rank"
    ingestion_id = "ingestion_id"
    generated_at = "generated_at"
    bronze_df = read_prefixed(
        BRONZE,
        "bronze_",
        "coin_name",
        price,
        ingestion_id,
        "last_updated",
        "updated_at",
    )
    silver_df = read_prefixed(
        SILVER, "silver_", *NAME_COLUMNS, price, rank, ingestion_id, "processed_at"
    )
    performers_df = read_prefixed(
        PERFORMERS,
        "performers_",
        *NAME_COLUMNS,
        rank,
        price,
        "price_change_pct",
        generated_at,
    )
    dominance_df = read_prefixed(
        DOMINANCE, "dominance_", *NAME_COLUMNS, rank, "dominance_pct", generated_at
    )
    summary_df = read_prefixed(
        SUMMARY,
        "summary_",
        "total_coins",
        "total_market_cap",
        "top_coin_id",
        generated_at,
    )

    join_keys = list(PERFORMERS.key)
    joined_df = (
        silver_df.join(performers_df, join_keys, "left")
        .join(dominance_df, join_keys, "left")
        .join(bronze_df, "coin_id", "left")
    )
    layer_dfs = bronze_df, silver_df, performers_df, dominance_df, summary_df
    value_columns = [
        name for df in layer_dfs for name in df.columns if name not in join_keys
    ]
    return join_per_date(joined_df, summary_df, "left").select(
        *join_keys, *value_columns
    )
