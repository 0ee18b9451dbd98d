"""The bronze and silver stages: upsert staged quotes into the current state and daily history."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marketlake.functions.clock import as_utc, stamp
from marketlake.operators.backlog import scan_since
from marketlake.operators.constraints import Check, not_null_checks
from marketlake.operators.layers import (
    absorb_coins,
    merge_daily_aggregates,
    coins_of,
    aggregate_days_by_coin,
    current_state,
    upsert_daily_snapshot,
    days_of,
)
from marketlake.operators.merge import latest_per_key
from marketlake.operators.quotes import (
    QUOTE_COLUMNS,
    parse_and_validate_quotes,
    quote_constraint_checks,
    is_valid_quote,
    set_aside,
)
from marketlake.schemas import BRONZE, CURSORS, SET_ASIDE, SILVER, STAGING
from marketlake.session import run_concurrently, materialize
from marketlake.sources.store import Load, TableStore
from marketlake.sources.tables import repartition_small_scan
from marketlake.sources.warehouse import BRONZE_STAGE, SILVER_STAGE, Warehouse


def _ensure_typed_columns(store: TableStore, staging_df: DataFrame) -> DataFrame:
    """Return staged rows with ``valid`` and typed columns. Only seed rows still need parsing."""
    columns = [*QUOTE_COLUMNS, "ingestion_id", "page_id", "created_at"]
    typed_df = staging_df.filter("typed").selectExpr(*columns, "true AS valid")
    raw_df = staging_df.filter("NOT typed")
    if not store.opens_with(STAGING) or raw_df.isEmpty():
        return typed_df
    parsed_df = parse_and_validate_quotes(
        repartition_small_scan(raw_df, "ingestion_id")
    ).select(*typed_df.columns)
    return typed_df.union(materialize(parsed_df))


def record_rejected_rows(
    store: TableStore, validated_df: DataFrame, load: Load
) -> None:
    """Record rows that are invalid or exceed bronze's length or numeric limits in ``SET_ASIDE``."""
    is_valid = col("valid")
    checks = [
        check._replace(broken=is_valid & check.broken)
        for check in quote_constraint_checks()
    ]
    checks.append(Check("payload", "invalid", ~is_valid))
    store.append_absent(SET_ASIDE, set_aside(validated_df, checks, BRONZE.layer), load)


def update_bronze(warehouse: Warehouse, clock: datetime) -> None:
    """Upsert unprocessed staging rows into the bronze current-state table."""
    staging_df, load = warehouse.next_load(BRONZE_STAGE)
    if load is None:
        return
    validated_df = _ensure_typed_columns(warehouse, staging_df)
    latest_df = latest_per_key(
        validated_df.filter(is_valid_quote()), BRONZE.key, ["ingestion_id"]
    )
    run_concurrently(
        warehouse.spark,
        lambda: record_rejected_rows(warehouse, validated_df, load),
        lambda: warehouse.merge(
            BRONZE, latest_df, partial(current_state, clock=stamp(clock))
        ),
    )
    warehouse.move_cursor(BRONZE_STAGE, load.through)


def _write_silver_load(warehouse: Warehouse, load: Load, clock: datetime) -> None:
    warehouse.announce_dates([as_utc(clock).date()])
    warehouse.record(filing=[as_utc(clock).isoformat(), load.through])
    changed_df = warehouse.unread(SILVER_STAGE).filter(
        col("ingestion_id") <= load.through
    )
    incomplete_df = set_aside(changed_df, not_null_checks(QUOTE_COLUMNS), SILVER.layer)
    existing_df = warehouse.read(SILVER, [as_utc(clock).date()])
    merged_df = upsert_daily_snapshot(
        existing_df, changed_df.dropna(subset=QUOTE_COLUMNS), stamp(clock)
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.append_absent(SET_ASIDE, incomplete_df, load),
        lambda: warehouse.replace(SILVER, merged_df),
    )
    warehouse.move_cursor(SILVER_STAGE, load.through)


def _resume_silver_load(warehouse: Warehouse) -> None:
    """Complete an interrupted silver load using its original run timestamp."""
    if warehouse.progress.filing:
        clock, end_id = warehouse.progress.filing
        load = Load(warehouse.cursor(SILVER_STAGE), end_id)
        _write_silver_load(warehouse, load, datetime.fromisoformat(clock))


def update_silver(warehouse: Warehouse, clock: datetime) -> None:
    """Upsert changed bronze rows into silver, reading and writing only the run date's partition.

    The run timestamp and load range are saved before the write, so a retry on a later day does not
    duplicate the quotes under a second date. Raises ``ClockError`` if ``clock`` moves backwards.
    """
    warehouse.advance_clock(clock)
    _resume_silver_load(warehouse)
    _, load = warehouse.next_load(SILVER_STAGE)
    if load is not None:
        _write_silver_load(warehouse, load, clock)


def _read_staged_load(
    warehouse: Warehouse, cursor: int
) -> tuple[DataFrame, Load | None]:
    """Return the staged rows after ``cursor`` and their load range.

    The latest partition is named after its highest id, unless that row was rejected. Checking
    from that id first lets Parquet predicate pushdown skip nearly all rows.
    """
    latest_partition = warehouse.highest_partition(STAGING)
    if latest_partition is not None and latest_partition > cursor:
        _, tail_load = warehouse.next_load(BRONZE_STAGE, after=latest_partition - 1)
        if tail_load is not None:
            return warehouse.read_since(STAGING, cursor), Load(
                cursor, tail_load.through
            )
    return warehouse.next_load(BRONZE_STAGE, after=cursor)


def _upsert_daily_aggregates(
    warehouse: Warehouse, daily_df: DataFrame, dates: list[date]
) -> None:
    warehouse.announce_dates(dates)
    warehouse.replace(
        SILVER, merge_daily_aggregates(warehouse.read(SILVER, dates), daily_df)
    )


def merge_staged_quotes(warehouse: Warehouse) -> None:
    """Upsert staged quotes into bronze and silver using the quotes' original timestamps.

    A load can span many days and bronze keeps only the latest state, so silver reads directly
    from staging. If both cursors match, bronze is derived from the same daily aggregation.
    """
    _resume_silver_load(warehouse)
    cursors = {stage: warehouse.cursor(stage) for stage in (BRONZE_STAGE, SILVER_STAGE)}
    staging_df, load = _read_staged_load(warehouse, min(cursors.values()))
    if load is None:
        return
    validated_df = _ensure_typed_columns(warehouse, staging_df)
    quotes_by_stage = {
        stage: scan_since(validated_df.filter(is_valid_quote()), cursor)
        for stage, cursor in cursors.items()
    }
    cursors_match = cursors[BRONZE_STAGE] == cursors[SILVER_STAGE]
    daily_df, dates = warehouse.staged(
        SILVER, days_of(quotes_by_stage[SILVER_STAGE], last_names=cursors_match)
    )
    coins_df = (
        aggregate_days_by_coin(daily_df)
        if cursors_match
        else coins_of(quotes_by_stage[BRONZE_STAGE])
    )
    writes = [lambda: _upsert_daily_aggregates(warehouse, daily_df, dates)]
    # Bronze may have committed before an interruption, but a seeded cursor does not guarantee
    # that rejected rows were recorded.
    if cursors[BRONZE_STAGE] < load.through or warehouse.opens_with(CURSORS):
        writes += [
            lambda: record_rejected_rows(warehouse, validated_df, load),
            lambda: warehouse.merge(BRONZE, coins_df, absorb_coins),
        ]
    run_concurrently(warehouse.spark, *writes)
    for stage, position in cursors.items():
        if position < load.through:
            warehouse.move_cursor(stage, load.through)
