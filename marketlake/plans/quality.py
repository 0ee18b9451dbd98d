"""The quality stage: route landing rows to staging or quarantine, and score the load."""

from __future__ import annotations

import logging
from decimal import Decimal
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, desc, lit

from marketlake.operators.backlog import scan_since
from marketlake.operators.constraints import enforce_unique_key
from marketlake.operators.quotes import parse_and_validate_quotes
from marketlake.operators.validation import (
    MIN_SCORE,
    evaluate_quality_gate,
    quality_metrics,
    split,
    merge_batch_metrics,
)
from marketlake.schemas import QUALITY_METRICS, QUARANTINE, STAGING
from marketlake.session import run_concurrently, materialize_with_metrics
from marketlake.sources.store import Load, TableStore
from marketlake.sources.tables import repartition_small_scan
from marketlake.sources.warehouse import QUALITY_STAGE, Warehouse

log = logging.getLogger(__name__)


class GatePolicy(StrEnum):
    """How to handle a score below the minimum. Valid rows stay in staging under every policy."""

    WARN = "warn"
    """Log a warning and continue."""
    HALT = "halt"
    """Fail this run. A later run with no new rows to validate continues."""
    HOLD = "hold"
    """Fail this run and every later one, until a load passes."""


class QualityGateError(RuntimeError):
    """Raised when a load's quality score is below the minimum."""


class QualityReport(NamedTuple):
    """Record counts and quality gate result for one load."""

    total_records: int
    valid_records: int
    invalid_records: int
    quality_score: Decimal
    passed: bool


def inspect_rows(rows: DataFrame, clock: Column, *carried: str) -> DataFrame:
    """Parse and validate landing rows for routing, setting ``created_at`` to ``clock``."""
    parsed_df = parse_and_validate_quotes(rows).withColumns(
        {"created_at": clock, "typed": lit(True)}
    )
    return parsed_df.selectExpr(*STAGING.all_columns, "valid", "errors", *carried)


def route_validated_rows(
    store: TableStore, validated_df: DataFrame, load: Load
) -> None:
    """Append valid rows to staging and invalid rows to quarantine, skipping existing ids.

    Duplicate ids within ``validated_df`` raise ``ConstraintError`` before either write.
    """
    valid_df, rejected_df = split(enforce_unique_key(validated_df, STAGING))
    run_concurrently(
        store.spark,
        lambda: store.append_absent(STAGING, valid_df, load),
        lambda: store.append_absent(QUARANTINE, rejected_df, load),
    )


def record_metrics(
    store: TableStore, validated_df: DataFrame, min_score: float
) -> None:
    """Upsert one metrics row per batch, skipping rows already counted by an earlier attempt."""
    existing_df = store.read(QUALITY_METRICS)
    if latest_metric := existing_df.orderBy(desc("max_ingestion_id")).first():
        validated_df = scan_since(validated_df, latest_metric.max_ingestion_id)
    metrics_df = existing_df.unionByName(quality_metrics(validated_df, min_score))
    store.replace(QUALITY_METRICS, merge_batch_metrics(metrics_df, min_score))


def _build_quality_report(
    store: TableStore, total: int, valid: int, min_score: float
) -> QualityReport:
    counts_df = store.spark.sql(
        f"VALUES ({total}L, {valid}L) AS counts(total_records, valid_records)"
    )
    return QualityReport(**evaluate_quality_gate(counts_df, min_score).first().asDict())


def check_quality(
    warehouse: Warehouse, clock: Column, min_score: float = MIN_SCORE
) -> QualityReport | None:
    """Validate, route and score the unprocessed landing rows. Return None if there are none.

    All output is written regardless of the score; pass the report to ``enforce_gate`` afterwards.
    """
    landing_df, load = warehouse.next_load(QUALITY_STAGE)
    if load is None:
        return None
    parsed_df = inspect_rows(repartition_small_scan(landing_df, "ingestion_id"), clock)
    validated_df, counts = materialize_with_metrics(
        parsed_df, count("*"), count_if("valid")
    )
    route_validated_rows(warehouse, validated_df, load)
    record_metrics(warehouse, validated_df, min_score)
    warehouse.record(last_counts=counts)
    warehouse.move_cursor(QUALITY_STAGE, load.through)
    return _build_quality_report(warehouse, *counts, min_score)


def resume_quality(
    warehouse: Warehouse, min_score: float = MIN_SCORE
) -> QualityReport | None:
    """Commit a load that an interrupted run already routed and scored, without reparsing it.

    Return None and change nothing unless the stored tables cover every unprocessed landing row.
    """
    cursor = warehouse.cursor(QUALITY_STAGE)
    written_partitions = [
        *warehouse.partitions(STAGING),
        *warehouse.partitions(QUARANTINE),
    ]
    end_id = max(map(int, written_partitions), default=cursor)
    if end_id <= cursor:
        return None
    if (
        warehouse.read(QUALITY_METRICS)
        .filter(col("max_ingestion_id") == end_id)
        .isEmpty()
    ):
        return None
    output_store = warehouse.own_tables()
    total = warehouse.unread(QUALITY_STAGE).count()
    valid = scan_since(output_store.read(STAGING, [end_id]), cursor).count()
    rejected = scan_since(output_store.read(QUARANTINE, [end_id]), cursor).count()
    if valid + rejected != total:
        return None
    warehouse.record(last_counts=[total, valid])
    warehouse.move_cursor(QUALITY_STAGE, end_id)
    return _build_quality_report(warehouse, total, valid, min_score)


def get_latest_quality_report(
    warehouse: Warehouse, min_score: float = MIN_SCORE
) -> QualityReport | None:
    """Evaluate the most recent load's stored counts against ``min_score``."""
    counts = warehouse.progress.last_counts
    return counts and _build_quality_report(warehouse, *counts, min_score)


def enforce_gate(
    warehouse: Warehouse,
    report: QualityReport | None,
    gate: GatePolicy,
    min_score: float = MIN_SCORE,
) -> None:
    """Apply the ``gate`` policy to a failed report: raise ``QualityGateError`` or log a warning."""
    if report is None and gate == GatePolicy.HOLD:
        report = get_latest_quality_report(warehouse, min_score)
    if report is None or report.passed:
        return
    message = (
        f"quality score {report.quality_score} is under the minimum of {min_score}"
    )
    if gate != GatePolicy.WARN:
        raise QualityGateError(message)
    log.warning(message)
