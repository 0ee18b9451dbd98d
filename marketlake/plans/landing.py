"""Landing stage: ingest raw quotes into the append-only log."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, desc, isnull, when

from marketlake.operators.constraints import ConstraintError
from marketlake.operators.lookup import join_group_aggregates
from marketlake.operators.merge import filter_new_rows
from marketlake.operators.pages import assign_ids, classify_pages, explode_page_records
from marketlake.schemas import LANDING, PAGE_LOG
from marketlake.session import materialize, materialize_with_metrics
from marketlake.sources.store import Load, TableStore
from marketlake.sources.tables import repartition_small_scan
from marketlake.sources.warehouse import (
    GOLD_STAGE,
    QUALITY_STAGE,
    STAGE_INPUTS,
    Warehouse,
)

log = logging.getLogger(__name__)


class FetchError(RuntimeError):
    """Raised when a run expects new quotes but receives no usable page."""


class LandingReport(NamedTuple):
    """The ingested id range and the number of rejected pages per reason."""

    load: Load
    refused: dict[str, int]

    def require_quotes(self) -> None:
        """Raise ``FetchError`` if no quotes were ingested."""
        if self.load.through == self.load.after:
            reasons = ", ".join(
                f"{count} {reason}" for reason, count in sorted(self.refused.items())
            )
            raise FetchError(f"no usable page: {reasons or 'none arrived'}")


def _get_max_ingestion_id(store: TableStore) -> int:
    max_id = store.highest_partition(LANDING)
    if max_id is None and store.opens_with(LANDING):
        ids = store.read(LANDING).select("ingestion_id")
        (max_id,) = ids.orderBy(desc("ingestion_id")).first() or (None,)
    return max_id or 0


def _find_pending_pages(
    store: TableStore, pages: DataFrame, landed: int
) -> DataFrame | None:
    """Find the pages that have not been rejected or ingested yet, comparing keys only."""
    key = PAGE_LOG.key
    processed = store.read(PAGE_LOG).filter(
        isnull("last_id") | (col("last_id") <= landed)
    )
    min_duplicate = F.min(when(col("count") > 1, concat_ws(" ", *key)))
    pending_keys, (min_page_id, max_page_id, duplicate_key) = materialize_with_metrics(
        filter_new_rows(processed, pages.groupBy(*key).count(), key),
        F.min("page_id"),
        F.max("page_id"),
        min_duplicate,
    )
    if duplicate_key:
        raise ConstraintError(f"duplicate key in the saved pages: {duplicate_key}")
    if min_page_id is None:
        return None
    # The range predicate is pushed down to the scan, which skips the files of older pages.
    recent = pages.filter(col("page_id").between(min_page_id, max_page_id))
    pending_pages = join_group_aggregates(
        recent, pending_keys.select(*key), key, "left_semi"
    )
    return repartition_small_scan(pending_pages, "page_id", sized_like=recent)


def land_pages(store: TableStore, pages: DataFrame, clock: Column) -> LandingReport:
    """Append the records of usable pages that have not been ingested yet.

    Pages are keyed by source and id; duplicate keys among new pages raise ``ConstraintError``
    before anything is written. Each new page is first recorded in the page log with its rejection
    reason or reserved id range. Retries reuse the reservation, so each page is assigned ids and
    ingested exactly once.
    """
    max_landed_id = _get_max_ingestion_id(store)
    max_logged_id = store.highest_partition(PAGE_LOG)
    max_reserved_id = (
        max_landed_id if max_logged_id is None else max(max_logged_id, max_landed_id)
    )
    pending_pages = _find_pending_pages(store, pages, max_landed_id)
    if pending_pages is None:
        return LandingReport(Load(max_landed_id, max_landed_id), {})

    def read_reservations() -> DataFrame:
        partitions = [
            end_id
            for end_id in map(int, store.partitions(PAGE_LOG))
            if end_id > max_landed_id
        ]
        return store.read(PAGE_LOG, partitions).select(
            *PAGE_LOG.key, "first_id", "created_at"
        )

    metadata_cols = *PAGE_LOG.key, "fetched_at", "outcome", "records"
    parsed = materialize(
        classify_pages(pending_pages).select(*metadata_cols, "elements")
    )
    new_pages = filter_new_rows(
        read_reservations(),
        parsed.select(*metadata_cols, clock.alias("created_at")),
        PAGE_LOG.key,
    )
    outcomes = (
        new_pages.groupBy("outcome").agg(F.count("*"), F.sum("records")).collect()
    )
    load = Load(
        max_landed_id, max_reserved_id + sum(records or 0 for _, _, records in outcomes)
    )
    store.append(PAGE_LOG, assign_ids(new_pages, after=max_reserved_id), load)
    if load.through > load.after:
        store.append(
            LANDING,
            explode_page_records(
                join_group_aggregates(parsed, read_reservations(), PAGE_LOG.key)
            ),
            load,
        )

    rejected_counts = {
        outcome: count for outcome, count, _ in outcomes if outcome != "ok"
    }
    if rejected_counts:
        log.error(
            "unusable pages, listed in %s: %s", store.path(PAGE_LOG), rejected_counts
        )
    return LandingReport(load, rejected_counts)


def _get_validated_load(quotes: DataFrame) -> Load | None:
    """Return the id range of ``quotes``, checking for duplicate ids in the same scan."""
    ingestion_id = col("ingestion_id")
    min_duplicate = F.min(when(col("count") > 1, ingestion_id))
    id_counts = quotes.groupBy(ingestion_id).count()
    min_id, max_id, duplicate_id = id_counts.agg(
        F.min(ingestion_id), F.max(ingestion_id), min_duplicate
    ).first()
    if duplicate_id is not None:
        raise ConstraintError(
            f"duplicate key for {LANDING.name}: ingestion_id {duplicate_id}"
        )
    return None if max_id is None else Load(min_id - 1, max_id)


def _is_retry_of_unfinished_load(warehouse: Warehouse, quotes: DataFrame) -> bool:
    """Return whether ``quotes`` only replay an unfinished load, based on their ids alone."""
    max_landed_id = warehouse.highest_partition(LANDING)
    has_unvalidated_rows = (
        max_landed_id is not None and max_landed_id > warehouse.cursor(QUALITY_STAGE)
    )
    if not has_unvalidated_rows and not warehouse.announced_dates():
        return False
    unfinished = warehouse.own_tables().read_since(
        LANDING, warehouse.cursor(GOLD_STAGE)
    )
    # Ids in the log are unique, so exceptAll returns duplicate ids as well as new ones.
    return (
        quotes.select(*LANDING.key).exceptAll(unfinished.select(*LANDING.key)).isEmpty()
    )


def land_quotes(warehouse: Warehouse, quotes: DataFrame) -> None:
    """Append raw quotes that already have ingestion ids, such as the next part of an exported log.

    Duplicate ids in ``quotes`` raise ``ConstraintError`` before anything is written.
    """
    if _is_retry_of_unfinished_load(warehouse, quotes):
        return
    load = _get_validated_load(quotes)
    if load is None:
        return
    if load.after < 0 and warehouse.read(LANDING).isEmpty():
        # Cursors start at 0, so rewind them to avoid skipping ids of 0 or below.
        for stage in STAGE_INPUTS:
            warehouse.move_cursor(stage, load.after)
    warehouse.append_absent(LANDING, quotes, load)
