"""Entry points for the warehouse jobs. Each reads an input folder and returns its results.

The input folder is never modified. Results are written to ``warehouse``, by default a new folder
under ``spark.checkpoint.dir``. The run timestamp, ``clock``, has a fixed default so that results
are reproducible; production callers pass their own.
"""

from __future__ import annotations

import logging
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, zeroifnull

from marketlake.functions.clock import to_utc_date, stamp, utc_now
from marketlake.functions.json_text import string_field, with_payload_fields
from marketlake.functions.text import rejection_reason
from marketlake.operators.backlog import pending
from marketlake.operators.layers import CURRENT_STATE_COLUMNS, coins_of, days_of
from marketlake.operators.quotes import (
    QUOTE_COLUMNS,
    candidate_quotes,
    fits,
    project_quotes,
)
from marketlake.operators.runs import (
    build_run_audit,
    build_run_ledger,
    build_run_history,
)
from marketlake.operators.validation import (
    MIN_SCORE,
    evaluate_quality_gate,
    quality_metrics,
    validate,
)
from marketlake.plans.gold import (
    REPORTS,
    RefreshScope,
    rebuild_gold,
    refresh_gold,
    read_stored_reports,
    write_report,
)
from marketlake.plans.guarded import RUN_STARTS, append_loads
from marketlake.plans.landing import land_pages
from marketlake.plans.medallion import run_catch_up, split_into_loads, run_batch
from marketlake.plans.quality import (
    GatePolicy,
    QualityGateError,
    check_quality,
    enforce_gate,
    inspect_rows,
)
from marketlake.plans.recovery import (
    reconcile_daily_totals,
    load_with_injected_failures,
)
from marketlake.plans.refine import record_rejected_rows, update_bronze, update_silver
from marketlake.plans.retraction import (
    find_failed_batches,
    retract_batches,
    build_retraction_report,
)
from marketlake.plans.schedule import import_reports, join_layers, replay_runs
from marketlake.schemas import (
    BATCH_QUALITY,
    BRONZE,
    DAY_PAGES,
    DOMINANCE,
    LANDING,
    PERFORMERS,
    QUALITY_LOG,
    RUN_AUDIT,
    RUN_EVENTS,
    NUM_SHARDS,
    SILVER,
    STAGING,
    SUMMARY,
    WAREHOUSE_RUNS,
    Table,
)
from marketlake.session import run_concurrently, materialize
from marketlake.sources.layers import read_quality_log, read_landing, read_run_events
from marketlake.sources.store import TableStore, get_load_range
from marketlake.sources.tables import read_pages, read_table, repartition_small_scan
from marketlake.sources.warehouse import (
    QUALITY_STAGE,
    SILVER_STAGE,
    STAGE_INPUTS,
    Warehouse,
)

log = logging.getLogger(__name__)

DAILY_RUN_TIMES = tuple(datetime(2025, 4, 30, hour, 30) for hour in (0, 6, 12, 18))


def _open_verified_warehouse(
    spark: SparkSession, folder: str, warehouse: str | None
) -> Warehouse:
    store = Warehouse(spark, warehouse, opening=folder)
    store.require_intact()
    return store


def medallion_run(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    clock: datetime = datetime(2025, 4, 30),
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Run all stages once and return the gold rows written, or no rows if the gate failed."""
    store = TableStore(spark, warehouse)
    try:
        run = run_batch(
            spark, folder, store.root, clock, min_score, scope=RefreshScope.NEW_ROWS
        )
    except QualityGateError as error:
        log.error("the run stopped before bronze: %s", error)
        return read_stored_reports(store, dates=[])
    return read_stored_reports(store, run.gold_dates, written_at=clock)


def landing_load(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    clock: datetime = datetime(2025, 4, 30),
) -> DataFrame:
    """Split saved pages into raw quotes with ingestion ids and return the new landing rows."""
    store = TableStore(spark, warehouse, opening=folder)
    report = land_pages(store, read_pages(spark, folder), stamp(clock))
    return with_payload_fields(
        store.read_since(LANDING, report.load.after), strings=("id",)
    ).select(
        "ingestion_id",
        "page_id",
        "position",
        "source_name",
        "extraction_timestamp",
        "payload",
        string_field("id").alias("coin_id"),
        "created_at",
    )


def quality_check(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    clock: datetime = datetime(2025, 4, 30),
    min_score: float = MIN_SCORE,
    gate: GatePolicy = GatePolicy.WARN,
) -> DataFrame:
    """Stage or quarantine unprocessed landing rows and return the load's counts and gate result."""
    store = _open_verified_warehouse(spark, folder, warehouse)
    initial_staging_count = store.read(STAGING).count()
    report = check_quality(store, stamp(clock), min_score)
    enforce_gate(store, report, gate, min_score)
    total, valid = report[:2] if report else (0, 0)
    counts_df = store.read(STAGING).agg(
        lit(total).cast("bigint").alias("total_records"),
        lit(valid).cast("bigint").alias("valid_records"),
        count("*").alias("staging_rows"),
    )
    return evaluate_quality_gate(
        counts_df.filter("total_records > 0"), min_score
    ).select(
        "total_records",
        "valid_records",
        "invalid_records",
        "quality_score",
        "passed",
        (col("staging_rows") - initial_staging_count).alias("newly_staged"),
        "staging_rows",
        lit(store.cursor(QUALITY_STAGE)).cast("bigint").alias("new_cursor"),
    )


def staging_replay(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    clock: datetime = datetime(2025, 4, 25),
) -> DataFrame:
    """Reset the quality cursor, revalidate the full landing log and return all staging rows."""
    store = Warehouse(spark, warehouse, opening=folder)
    existing_ids_df = store.read(STAGING).select(
        "ingestion_id", lit(False).alias("inserted")
    )
    if full_range := get_load_range(store.read(LANDING)):
        store.move_cursor(QUALITY_STAGE, full_range.after)
        check_quality(store, stamp(clock))
    staging_df = store.read(STAGING).select(*STAGING.columns)
    return staging_df.join(existing_ids_df, "ingestion_id", "left").fillna(
        {"inserted": True}
    )


def bronze_upsert(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    clock: datetime = datetime(2025, 4, 1, 6, 30),
) -> DataFrame:
    """Upsert newly staged quotes into bronze and return the full current-state table."""
    store = _open_verified_warehouse(spark, folder, warehouse)
    update_bronze(store, clock)
    return store.read(BRONZE).select(*BRONZE.columns)


def silver_upsert(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    clock: datetime = datetime(2025, 3, 31, 6, 30),
) -> DataFrame:
    """Upsert changed coins into the run date's partition and return the full daily history."""
    store = _open_verified_warehouse(spark, folder, warehouse)
    update_silver(store, clock)
    return store.read(SILVER).select(*SILVER.columns)


def gold_upsert(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    clock: datetime = datetime(2025, 4, 30),
) -> DataFrame:
    """Upsert the three reports from new snapshots only and return the rows written."""
    store = _open_verified_warehouse(spark, folder, warehouse)
    return read_stored_reports(
        store, refresh_gold(store, clock, RefreshScope.NEW_ROWS), written_at=clock
    )


def gold_refresh_touched_dates(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    clock: datetime = datetime(2025, 4, 30),
) -> DataFrame:
    """Recompute the reports for every date with a new snapshot and return those dates' rows."""
    store = _open_verified_warehouse(spark, folder, warehouse)
    if not store.partitions(SUMMARY):
        rebuild_gold(store, clock)
    return read_stored_reports(store, refresh_gold(store, clock, repair_later=False))


def _build_full_report(
    spark: SparkSession, folder: str, warehouse: str | None, report: Table
) -> DataFrame:
    store = TableStore(spark, warehouse, opening=folder)
    write_report(store, report, REPORTS[report](store.read(SILVER)), utc_now())
    return store.read(report).select(*report.columns)


def gold_market_summary(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Write each day's coin count, total market cap, price statistics and top-ranked coin."""
    return _build_full_report(spark, folder, warehouse, SUMMARY)


def gold_top_performers(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Write each coin's price change between consecutive snapshots, with a performance label."""
    return _build_full_report(spark, folder, warehouse, PERFORMERS)


def gold_market_dominance(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Write every snapshot's share of the day's total market cap, with its size tier."""
    return _build_full_report(spark, folder, warehouse, DOMINANCE)


def _read_landing(store: TableStore) -> DataFrame:
    return repartition_small_scan(store.read(LANDING), "ingestion_id")


def bronze_rebuild(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Overwrite bronze with each coin's latest valid quote in the landing log."""
    store = TableStore(spark, warehouse, opening=folder)
    store.replace(
        BRONZE,
        coins_of(project_quotes(_read_landing(store))),
        emptying=range(NUM_SHARDS),
    )
    return store.own_tables().read(BRONZE).select(*CURRENT_STATE_COLUMNS)


def silver_backfill(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Backfill the dates in the landing log, as if each batch had been processed on arrival."""
    store = Warehouse(spark, warehouse, opening=folder)
    store.record(changed_dates=None, settled_before=None)
    store.replace(SILVER, days_of(project_quotes(_read_landing(store))))
    return store.own_tables().read(SILVER).select(*SILVER.columns, "last_ingestion_id")


def medallion_incremental(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    cutoffs: tuple[datetime, ...] = (
        datetime(2025, 4, 9, 9),
        datetime(2025, 4, 17, 15),
    ),
) -> DataFrame:
    """Load the landing log incrementally into an empty warehouse and return the gold reports."""
    store = Warehouse(spark, warehouse)
    for load_df in split_into_loads(read_table(spark, folder, LANDING), *cutoffs):
        run_catch_up(store, quotes=load_df)
    return read_stored_reports(store)


def medallion_restart(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    cutoff: datetime = datetime(2025, 4, 13, 9),
) -> DataFrame:
    """Run two loads, injecting two failures into the second, and return daily counts per layer."""
    store = Warehouse(spark, warehouse)
    *initial_loads, last_load_df = split_into_loads(
        read_table(spark, folder, LANDING), cutoff
    )
    for load_df in initial_loads:
        run_catch_up(store, quotes=load_df)
    load_with_injected_failures(
        spark, store.root, last_load_df, QUALITY_STAGE, SILVER_STAGE
    )
    return reconcile_daily_totals(store)


def stage_backlog(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Return each stage's pending row count and next cursor position."""
    store = Warehouse(spark, warehouse, opening=folder)
    store.seed_cursors()
    backlog_dfs = [
        pending(store.unread(stage), store.cursor(stage)).select(
            lit(stage).alias("stage_name"),
            lit(store.cursor(stage)).cast("bigint").alias("last_ingestion_id"),
            "*",
        )
        for stage in STAGE_INPUTS
    ]
    return reduce(DataFrame.union, backlog_dfs).withColumn(
        "will_run", col("pending_rows") > 0
    )


def quote_validation(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Validate each landing row against the six rules and return its result and all errors."""
    reason = rejection_reason(col("errors")).alias("rejection_reason")
    validated_df = validate(read_landing(spark, folder, warehouse))
    return validated_df.select("ingestion_id", "valid", "errors", reason)


def typed_quotes(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Return valid landing rows as typed quotes, routing constraint violations to ``SET_ASIDE``."""
    store = TableStore(spark, warehouse, opening=folder)
    columns = [
        "ingestion_id",
        *QUOTE_COLUMNS,
        "source_name",
        "extraction_timestamp",
        "created_at",
    ]
    candidates_df = materialize(candidate_quotes(_read_landing(store)).select(*columns))
    if load := get_load_range(candidates_df):
        record_rejected_rows(store, candidates_df.withColumn("valid", lit(True)), load)
    return candidates_df.filter(fits())


def batch_quality_metrics(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Write the counts, quality score and gate result of every batch in the landing log."""
    store = TableStore(spark, warehouse, opening=folder)
    store.replace(
        BATCH_QUALITY, quality_metrics(validate(_read_landing(store)), min_score)
    )
    return store.read(BATCH_QUALITY)


def run_audit(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Write one audit row per run, with the latest quality counts as of the run's end."""
    store = TableStore(spark, warehouse)
    events_df = read_table(spark, folder, RUN_EVENTS)
    counts_df = read_table(spark, folder, QUALITY_LOG)
    store.replace(RUN_AUDIT, build_run_audit(events_df, counts_df))
    return store.read(RUN_AUDIT)


def run_ledger(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Return one row per run with its own quality counts, flagging mismatches with the audit."""
    source_args = spark, folder, warehouse
    return build_run_ledger(
        read_run_events(*source_args), read_quality_log(*source_args)
    )


def medallion_successive_runs(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    run_times: tuple[datetime, ...] = DAILY_RUN_TIMES,
) -> DataFrame:
    """Replay a day of runs on existing tables, showing which values the upserts update or keep."""
    store = Warehouse(spark, warehouse, opening=folder)
    import_reports(store, folder)
    replay_runs(
        store,
        read_table(spark, folder, DAY_PAGES),
        run_times,
        scope=RefreshScope.NEW_ROWS,
    )
    return join_layers(store)


def warehouse_run_history(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    run_times: tuple[datetime, ...] = DAILY_RUN_TIMES,
) -> DataFrame:
    """Replay a day of runs, failing any with no usable page; return outcomes and recovery times."""
    store = Warehouse(spark, warehouse)
    pages_df = read_table(spark, folder, DAY_PAGES)
    replay_runs(
        store, pages_df, run_times, scope=RefreshScope.NEW_ROWS, require_pages=True
    )
    counts_df = (
        store.read(SILVER).groupBy(col("processed_at").alias("run_clock")).count()
    )
    runs_df = build_run_history(store.read(WAREHOUSE_RUNS))
    *outcome_columns, recovered_at = runs_df.columns
    snapshot_count = zeroifnull("count").alias("snapshots")
    return runs_df.join(counts_df, "run_clock", "left").select(
        *outcome_columns, snapshot_count, recovered_at
    )


def batch_retraction(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Load the log, retract batches that failed the gate and return each snapshot's outcome."""
    store = Warehouse(spark, warehouse)
    run_catch_up(store, quotes=read_table(spark, folder, LANDING))
    retract_batches(store, find_failed_batches(store), utc_now())
    return build_retraction_report(store)


def guarded_append(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Append each feed's daily quote and run-start loads, except any that would duplicate a key."""
    store = TableStore(spark, warehouse, opening=folder)
    quotes_df = inspect_rows(
        _read_landing(store), col("created_at"), "source_name"
    ).filter("valid")
    run_starts_df = read_table(spark, folder, RUN_EVENTS).filter("status = 'running'")

    def try_append(
        target: str, table: Table, df: DataFrame, feed_col: str, ts_col: str
    ) -> DataFrame:
        loads_df = df.withColumns(
            {"feed": col(feed_col), "load_date": to_utc_date(ts_col)}
        )
        return append_loads(store, table, loads_df).select(
            lit(target).alias("target"), "*"
        )

    staging_result_df, runs_result_df = run_concurrently(
        spark,
        lambda: try_append("staging", STAGING, quotes_df, "source_name", "created_at"),
        lambda: try_append("runs", RUN_STARTS, run_starts_df, "dag_id", "event_ts"),
    )
    return staging_result_df.union(runs_result_df)
