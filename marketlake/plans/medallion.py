"""End-to-end pipelines through the landing, quality, bronze, silver and gold stages."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from marketlake.functions.clock import stamp, utc_now
from marketlake.operators.validation import MIN_SCORE
from marketlake.plans.audit import Run, audited_run
from marketlake.plans.gold import RefreshScope, refresh_gold
from marketlake.plans.landing import land_pages, land_quotes
from marketlake.plans.quality import (
    GatePolicy,
    check_quality,
    enforce_gate,
    resume_quality,
)
from marketlake.plans.refine import merge_staged_quotes, update_bronze, update_silver
from marketlake.sources.tables import read_pages
from marketlake.sources.warehouse import (
    BRONZE_STAGE,
    GOLD_STAGE,
    QUALITY_STAGE,
    SILVER_STAGE,
    Warehouse,
)

FEED = "market_quotes"
LANDING_TASK = "landing_load"


def run_scheduled_load(
    warehouse: Warehouse,
    fetch_pages: Callable[[], DataFrame],
    clock: datetime,
    min_score: float = MIN_SCORE,
    *,
    gate: GatePolicy = GatePolicy.HALT,
    scope: RefreshScope = RefreshScope.TOUCHED_DATES,
    feed: str = FEED,
    require_pages: bool = False,
) -> Run:
    """Process the fetched pages and any backlog in one audited run at logical time ``clock``.

    A load that scores below ``min_score`` raises ``QualityGateError`` before bronze, after staging,
    quarantine and the metric are written. Three errors are raised before any layer is modified:
    ``MissingPartitionError``, ``ClockError`` if ``clock`` is earlier than a previous run's, and
    ``FetchError`` if ``require_pages`` is set and no usable new page has arrived.
    """
    warehouse.initialize()
    with audited_run(warehouse, feed, clock) as run:
        warehouse.require_intact()
        warehouse.advance_clock(clock)
        run.task = LANDING_TASK
        run.landing = land_pages(warehouse, fetch_pages(), stamp(clock))
        if require_pages:
            run.landing.require_quotes()
        run.task = QUALITY_STAGE
        run.quality = check_quality(warehouse, stamp(clock), min_score)
        enforce_gate(warehouse, run.quality, gate, min_score)
        run.task = BRONZE_STAGE
        update_bronze(warehouse, clock)
        run.task = SILVER_STAGE
        update_silver(warehouse, clock)
        run.task = GOLD_STAGE
        run.gold_dates = refresh_gold(warehouse, clock, scope)
    return run


def run_batch(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str,
    clock: datetime,
    min_score: float = MIN_SCORE,
    *,
    page_reader: Callable[[SparkSession, str], DataFrame] = read_pages,
    **options,
) -> Run:
    """Load ``input_dir`` into ``warehouse_dir``, passing ``options`` to ``run_scheduled_load``.

    ``input_dir`` holds the saved pages and any seed tables, and is never modified.
    """
    warehouse = Warehouse(spark, warehouse_dir, opening=input_dir)
    fetch_pages = partial(page_reader, spark, input_dir)
    return run_scheduled_load(warehouse, fetch_pages, clock, min_score, **options)


def run_catch_up(
    warehouse: Warehouse,
    *,
    pages: DataFrame | None = None,
    quotes: DataFrame | None = None,
    min_score: float = MIN_SCORE,
    feed: str = FEED,
) -> Run:
    """Run one backfill or streaming batch, preserving each quote's own timestamp.

    The input is ``pages``, dated by ``fetched_at``, or the next ``quotes`` of a log with assigned
    ids, dated by ``created_at``. The quality gate only warns. The resulting tables match a full
    recompute regardless of how the input is split into runs.
    """
    warehouse.initialize()
    with audited_run(warehouse, feed) as run:
        warehouse.require_intact()
        run.task = LANDING_TASK
        if quotes is not None:
            land_quotes(warehouse, quotes)
        if pages is not None:
            run.landing = land_pages(warehouse, pages, col("fetched_at"))
        run.task = QUALITY_STAGE
        resumed_report = resume_quality(warehouse, min_score)
        run.quality = resumed_report or check_quality(
            warehouse, col("created_at"), min_score
        )
        enforce_gate(warehouse, run.quality, GatePolicy.WARN, min_score)
        run.task = f"{BRONZE_STAGE}, {SILVER_STAGE}"
        merge_staged_quotes(warehouse)
        run.task = GOLD_STAGE
        run.gold_dates = refresh_gold(warehouse, utc_now())
    return run


def split_into_loads(landing: DataFrame, *cutoffs: datetime) -> list[DataFrame]:
    """Split the log into consecutive id ranges at the highest id created before each cutoff."""
    ingestion_id = col("ingestion_id")
    end_id_aggs = [
        F.max(when(col("created_at") < stamp(cutoff), ingestion_id))
        for cutoff in sorted(cutoffs)
    ]
    loads, remaining = [], landing
    for end_id in landing.agg(*end_id_aggs).first() if end_id_aggs else ():
        if end_id is not None:
            loads.append(remaining.filter(ingestion_id <= end_id))
            remaining = landing.filter(ingestion_id > end_id)
    return [*loads, remaining]
