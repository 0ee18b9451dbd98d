"""Fault injection for recovery testing, and daily reconciliation to find lost or duplicate rows."""

from __future__ import annotations

from contextlib import suppress
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from marketlake.functions.clock import to_utc_date
from marketlake.plans.medallion import run_catch_up
from marketlake.schemas import (
    DOMINANCE,
    LANDING,
    QUALITY_METRICS,
    QUARANTINE,
    SILVER,
    STAGING,
    SUMMARY,
)
from marketlake.sources.store import TableStore
from marketlake.sources.warehouse import Warehouse


class PlannedStop(RuntimeError):
    """Raised when an injected failure interrupts the run."""


class FaultInjectingWarehouse(Warehouse):
    """A warehouse that fails after a stage writes its data but before it commits its cursor."""

    def __init__(
        self, spark: SparkSession, root: str, stage: str, opening: str | None = None
    ):
        super().__init__(spark, root, opening)
        self.stop_stage = stage

    def move_cursor(self, stage: str, position: int) -> None:
        if stage == self.stop_stage:
            raise PlannedStop(f"stopped before the {stage} cursor moved")
        super().move_cursor(stage, position)


def load_with_injected_failures(
    spark: SparkSession, root: str, quotes_df: DataFrame, *stages: str
) -> None:
    """Load the quotes, failing once in each of ``stages``. Restarts use only persisted state."""
    for stage in stages:
        with suppress(PlannedStop):
            run_catch_up(FaultInjectingWarehouse(spark, root, stage), quotes=quotes_df)
    run_catch_up(Warehouse(spark, root), quotes=quotes_df)


def reconcile_daily_totals(store: TableStore) -> DataFrame:
    """Return each layer's row count and the summary's total market cap per load date.

    In a consistent warehouse, ``landed`` equals ``staged`` plus ``quarantined``, and
    ``dominance_rows`` equals ``snapshots``.
    """
    count_sources = {
        "landed": (store.read(LANDING), "created_at"),
        "staged": (store.read(STAGING), "created_at"),
        "quarantined": (store.read(QUARANTINE), "rejected_at"),
        "metric_rows": (store.read(QUALITY_METRICS), "batch_ts"),
        "snapshots": (store.read(SILVER), "snapshot_date"),
        "dominance_rows": (store.read(DOMINANCE), "snapshot_date"),
    }
    tagged_dfs = [
        df.select(to_utc_date(date_col).alias("load_date"), lit(name).alias("counter"))
        for name, (df, date_col) in count_sources.items()
    ]
    market_cap_df = store.read(SUMMARY).select(
        col("snapshot_date").alias("load_date"), "total_market_cap"
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [*tagged_dfs, market_cap_df],
    )
    return combined_df.groupBy("load_date").agg(
        *[count_if(col("counter") == name).alias(name) for name in count_sources],
        F.max("total_market_cap").alias("total_market_cap"),
    )
