"""Entry points for monitoring reports on an input folder or a warehouse built from it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marketlake.monitoring import delivery, feeds, payloads, rejections, snapshots
from marketlake.operators.constraints import violations
from marketlake.operators.quotes import project_quotes_with_source_time
from marketlake.operators.runs import latest_metrics
from marketlake.schemas import BRONZE, LANDING, SILVER, STAGING
from marketlake.sources.layers import (
    read_quality_log,
    read_landing,
    read_layer,
    read_run_events,
    read_quotes,
    read_silver,
)
from marketlake.sources.tables import read_pages, repartition_small_scan
from marketlake.sources.warehouse import SILVER_STAGE, Warehouse


def page_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit saved API responses for failed, malformed, empty, short or duplicate pages."""
    return payloads.audit_pages(
        repartition_small_scan(read_pages(spark, folder), "page_id")
    )


def payload_normalize(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Normalize raw JSON payloads, preserving unknown keys, nulls and numeric precision."""
    return payloads.normalize_payloads(read_landing(spark, folder, warehouse))


def payload_schema_drift(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Report payload keys, their JSON types and when they were first seen."""
    return payloads.detect_schema_drift(read_landing(spark, folder, warehouse))


def schema_violations(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Count rows that would violate the next layer's length, range, key or NOT NULL constraints."""
    bronze = read_layer(spark, folder, BRONZE, warehouse)
    return payloads.count_pending_violations(
        read_landing(spark, folder, warehouse), bronze
    )


def table_integrity(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Validate the stored layers against their key, NOT NULL and length constraints."""
    store = Warehouse(spark, warehouse, opening=folder)
    reports = [
        violations(store.read(table), table).select(
            lit(table.name).alias("table_name"), "*"
        )
        for table in (LANDING, STAGING, BRONZE, SILVER)
    ]
    return reduce(DataFrame.union, reports)


def rejection_breakdown(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Count validation failures by day, source and field."""
    return rejections.count_failures_by_field(read_landing(spark, folder, warehouse))


def quarantine_repair(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Recover quotes rejected only because numbers were encoded as strings."""
    return rejections.repair_quoted_numbers(read_landing(spark, folder, warehouse))


def quarantine_sample(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Return a deterministic sample of rejected payloads, stratified by failed fields."""
    return rejections.sample_rejections(read_landing(spark, folder, warehouse))


def quality_gate_release(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Report the quotes each passing batch releases when the quality gate defers failed batches."""
    return rejections.simulate_quality_gate(read_landing(spark, folder, warehouse))


def repeated_quotes(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Find duplicate observations and flag those with conflicting values."""
    return delivery.find_duplicate_observations(
        project_quotes_with_source_time(read_landing(spark, folder, warehouse))
    )


def quote_freshness(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Report quote age at ingestion, per day and source."""
    return delivery.compute_freshness(
        project_quotes_with_source_time(read_landing(spark, folder, warehouse))
    )


def batch_completeness(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Count ingested rows per source and six-hour slot, flagging missing and low-volume loads."""
    return delivery.compute_completeness(read_layer(spark, folder, LANDING, warehouse))


def source_disagreement(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Find coins whose price differs by 2% or more between sources within a six-hour slot."""
    return delivery.find_price_discrepancies(read_quotes(spark, folder, warehouse))


def top_coin_check(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Check whether each day's rank 1 coin is missing, tied or not the largest by market cap."""
    return snapshots.check_top_coin(read_silver(spark, folder, warehouse))


def rank_consistency(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Find reported ranks that are tied or inconsistent with the stored market caps."""
    return snapshots.find_rank_mismatches(read_silver(spark, folder, warehouse))


def layer_reconciliation(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Compare each coin's current state with its latest daily snapshot."""
    store = Warehouse(spark, warehouse, opening=folder)
    return snapshots.reconcile(
        store.read(BRONZE), store.read(SILVER), store.cursor(SILVER_STAGE)
    )


def price_spikes(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Find validated prices that are outliers against the surrounding days, such as unit errors."""
    return snapshots.find_spikes(read_silver(spark, folder, warehouse))


def latest_quality_metrics(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Return each feed's latest quality counts and all-time quality score."""
    read_args = spark, folder, warehouse
    return feeds.summarize_feed_quality(
        read_run_events(*read_args), read_quality_log(*read_args)
    )


def newest_quality_counts(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Return counts from the latest quality log row across all feeds, or zeros if there is none."""
    return latest_metrics(read_quality_log(spark, folder, warehouse))


def run_reliability(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Summarize run outcomes, durations, the most often failing task and missed slots per feed."""
    return feeds.summarize_reliability(read_run_events(spark, folder, warehouse))


def run_outages(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Report outages (consecutive failed runs) and time to recovery per feed."""
    return feeds.find_outages(read_run_events(spark, folder, warehouse))
