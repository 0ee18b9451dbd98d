"""Gold stage: keep the three reports in sync with the daily history in silver."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from enum import StrEnum
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from marketlake.functions.clock import stamp
from marketlake.operators.calendar import with_previous_snapshot
from marketlake.operators.merge import latest_per_key
from marketlake.operators.reports import (
    dominance,
    market_summary,
    merge_report,
    performers,
    compute_performers_since,
    join_reports,
)
from marketlake.schemas import (
    DOMINANCE,
    PERFORMERS,
    SETTLED_PRICES,
    SILVER,
    SUMMARY,
    SINGLE_PARTITION_VALUE,
    Table,
)
from marketlake.session import run_concurrently
from marketlake.sources.store import TableStore
from marketlake.sources.warehouse import GOLD_STAGE, Warehouse

REPORTS = {SUMMARY: market_summary, PERFORMERS: performers, DOMINANCE: dominance}
# How late a snapshot can arrive and still be refreshed without a full history scan.
GRACE_PERIOD = timedelta(days=3)


class RefreshScope(StrEnum):
    """Which of a date's rows an incremental refresh processes."""

    TOUCHED_DATES = "touched_dates"
    """Recompute every date with a new or updated snapshot. Equivalent to a full recompute."""
    NEW_ROWS = "new_rows"
    """Process new snapshots only. Same-day updates are missed and totals can be partial."""


def _snapshot_date_in(dates: list[date]) -> Column:
    return col("snapshot_date").isin(dates)


def write_report(
    store: TableStore,
    report: Table,
    rows: DataFrame,
    clock: datetime,
    emptying: Sequence = (),
) -> None:
    """Overwrite the report dates in ``rows``, clearing dates in ``emptying`` that have no rows."""
    rows = rows.withColumn("generated_at", stamp(clock))
    if report == SUMMARY:
        rows = merge_report(
            store.read(SUMMARY).filter(~_snapshot_date_in(list(emptying))),
            rows,
            SUMMARY,
        )
        emptying = store.partitions(SUMMARY) if emptying else ()
    store.replace(report, rows, emptying)


def _upsert_report(
    store: TableStore,
    report: Table,
    rows: DataFrame,
    clock: datetime,
    dates: list[date],
) -> None:
    target = store.read(report, None if report == SUMMARY else dates)
    updates = rows.withColumn("generated_at", stamp(clock))
    store.replace(report, merge_report(target, updates, report))


def _find_dependent_dates(
    snapshots: DataFrame, changed: DataFrame, dates: list[date]
) -> list[date]:
    """Find other dates where a coin's previous snapshot is in ``changed``, e.g. a late arrival."""
    if snapshots.filter(~_snapshot_date_in(dates)).isEmpty():
        return []
    changed_keys = changed.select(*SILVER.key, lit(True).alias("changed"))
    timeline = snapshots.select(*SILVER.key).join(
        changed_keys, list(SILVER.key), "full"
    )
    lagged = with_previous_snapshot(timeline, follows_change="changed")
    stale_dates = (
        lagged.filter(col("follows_change") & ~_snapshot_date_in(dates))
        .select("snapshot_date")
        .distinct()
    )
    return [day for (day,) in stale_dates.collect()]


def _get_settled_horizon(warehouse: Warehouse) -> date | None:
    cutoff = warehouse.progress.settled_before
    return (
        date.fromisoformat(cutoff)
        if cutoff and warehouse.partitions(SETTLED_PRICES)
        else None
    )


def _read_compacted_history(warehouse: Warehouse) -> DataFrame:
    """Read the daily history, replacing each coin's pre-cutoff snapshots with its settled price."""
    if (cutoff := _get_settled_horizon(warehouse)) is None:
        return warehouse.read(SILVER)
    recent = warehouse.read_from(SILVER, cutoff)
    return recent.unionByName(warehouse.read(SETTLED_PRICES), allowMissingColumns=True)


def _compute_price_moves_since(warehouse: Warehouse, start_date: date) -> DataFrame:
    cutoff = _get_settled_horizon(warehouse)
    if cutoff and cutoff <= start_date:
        return performers(_read_compacted_history(warehouse)).filter(
            col("snapshot_date") >= start_date
        )
    warehouse.record(settled_before=None)
    return compute_performers_since(warehouse.read(SILVER), start_date)


def _update_settled_prices(warehouse: Warehouse, cutoff: date) -> None:
    """Store each coin's latest price before ``cutoff`` as its settled price, once per day."""
    if cutoff <= (_get_settled_horizon(warehouse) or date.min):
        return
    older = _read_compacted_history(warehouse).filter(col("snapshot_date") < cutoff)
    prices = latest_per_key(
        older.select(*SETTLED_PRICES.columns), ["coin_id"], ["snapshot_date"]
    )
    # Clear the cutoff first: if the write is interrupted, the next refresh falls back to silver.
    warehouse.record(settled_before=None)
    warehouse.replace(SETTLED_PRICES, prices, [SINGLE_PARTITION_VALUE])
    warehouse.record(settled_before=cutoff.isoformat())


def refresh_gold(
    warehouse: Warehouse,
    clock: datetime,
    scope: RefreshScope = RefreshScope.TOUCHED_DATES,
    repair_later: bool = True,
) -> list[date]:
    """Incrementally refresh the reports from silver and return the dates that changed.

    Reads only the dates that silver marked as changed and the last few days. ``repair_later`` also
    rewrites the price moves of unchanged dates that depend on a recomputed snapshot.
    """
    cursor = warehouse.cursor(GOLD_STAGE)
    is_changed = col("ingestion_id") > cursor
    latest_id = col("ingestion_id")
    if RefreshScope(scope) == RefreshScope.TOUCHED_DATES:
        is_changed |= col("last_ingestion_id") > cursor
        latest_id = greatest(latest_id, "last_ingestion_id")
    changed_rows = warehouse.read(SILVER, warehouse.announced_dates()).filter(
        is_changed
    )
    max_id_by_date = dict(
        changed_rows.groupBy("snapshot_date").agg(F.max(latest_id)).collect()
    )
    dates = sorted(max_id_by_date)
    if not dates:
        return []

    partition_rows = warehouse.read(SILVER, dates)
    price_moves = _compute_price_moves_since(warehouse, dates[0])
    if scope == RefreshScope.NEW_ROWS:
        write = partial(_upsert_report, warehouse, clock=clock, dates=dates)
        results = {
            SUMMARY: market_summary(
                partition_rows.filter(is_changed), contenders=partition_rows
            ),
            PERFORMERS: price_moves.filter(is_changed),
            DOMINANCE: dominance(partition_rows.filter(is_changed)),
        }
    else:
        write = partial(write_report, warehouse, clock=clock)
        snapshots = warehouse.read_from(SILVER, dates[0])
        dependent_dates = (
            _find_dependent_dates(snapshots, changed_rows, dates)
            if repair_later
            else []
        )
        results = {
            SUMMARY: market_summary(partition_rows),
            PERFORMERS: price_moves.filter(_snapshot_date_in(dates + dependent_dates)),
            DOMINANCE: dominance(partition_rows),
        }
    run_concurrently(
        warehouse.spark, *[partial(write, *result) for result in results.items()]
    )
    _update_settled_prices(warehouse, dates[-1] - GRACE_PERIOD)
    warehouse.move_cursor(GOLD_STAGE, max(max_id_by_date.values()))
    warehouse.clear_dates()
    return dates


def restate_gold(
    warehouse: Warehouse, snapshots: DataFrame, dates: list[date], clock: datetime
) -> None:
    """Restate the reports after ``snapshots`` on ``dates`` were updated or deleted in silver."""
    dates = sorted(dates)
    partition_rows = warehouse.read(SILVER, dates)
    dependent_dates = _find_dependent_dates(
        warehouse.read_from(SILVER, dates[0]), snapshots, dates
    )
    results = {
        SUMMARY: market_summary(partition_rows),
        PERFORMERS: _compute_price_moves_since(warehouse, dates[0]).filter(
            _snapshot_date_in(dates + dependent_dates)
        ),
        DOMINANCE: dominance(partition_rows),
    }
    write = partial(write_report, warehouse, clock=clock, emptying=dates)
    run_concurrently(
        warehouse.spark, *[partial(write, *result) for result in results.items()]
    )


def rebuild_gold(warehouse: Warehouse, clock: datetime) -> None:
    """Fully recompute the reports from the silver history up to the gold cursor.

    This bootstraps a warehouse that was seeded with history but no reports.
    """
    processed = warehouse.read(SILVER).filter(
        col("ingestion_id") <= warehouse.cursor(GOLD_STAGE)
    )
    writes = [
        partial(write_report, warehouse, report, compute(processed), clock)
        for report, compute in REPORTS.items()
    ]
    run_concurrently(warehouse.spark, *writes)


def read_stored_reports(
    store: TableStore,
    dates: list[date] | None = None,
    written_at: datetime | None = None,
) -> DataFrame:
    """Read and join the reports, optionally filtered to ``dates`` or to one refresh's coins."""
    price_moves = store.read(PERFORMERS, dates)
    if written_at is not None:
        price_moves = price_moves.filter(col("generated_at") == stamp(written_at))
    return join_reports(store.read(SUMMARY), price_moves, store.read(DOMINANCE, dates))
