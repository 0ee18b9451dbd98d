"""Layer readers for reports, backed by an input directory or a warehouse built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators.quotes import project_quotes
from marketlake.operators.runs import runs_to_quality_log, runs_to_events
from marketlake.schemas import (
    LANDING,
    QUALITY_LOG,
    RUN_EVENTS,
    SILVER,
    WAREHOUSE_RUNS,
    Table,
)
from marketlake.sources.tables import read_table, repartition_small_scan
from marketlake.sources.warehouse import Warehouse


def read_layer(
    spark: SparkSession, folder: str, table: Table, warehouse: str | None = None
) -> DataFrame:
    """Read ``table`` from the input directory, including any later writes in ``warehouse``."""
    if warehouse is None:
        return read_table(spark, folder, table)
    store = Warehouse(spark, warehouse, opening=folder)
    store.require_folder(warehouse)
    store.require_intact()
    return store.read(table)


def read_landing(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Read the landing log, repartitioning small scans for parallel parsing."""
    return repartition_small_scan(
        read_layer(spark, folder, LANDING, warehouse), "ingestion_id"
    )


def read_quotes(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Read the landing rows that pass validation and schema constraints as typed quotes."""
    return project_quotes(read_landing(spark, folder, warehouse))


def read_silver(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Read the daily snapshot history."""
    return read_layer(spark, folder, SILVER, warehouse)


def read_run_events(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Read run start and end events from ``warehouse`` if given, else from the input directory."""
    if warehouse is None:
        return read_table(spark, folder, RUN_EVENTS)
    return runs_to_events(_read_warehouse_runs(spark, warehouse))


def read_quality_log(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Read the quality metrics for the same runs as ``read_run_events``."""
    if warehouse is None:
        return read_table(spark, folder, QUALITY_LOG)
    return runs_to_quality_log(_read_warehouse_runs(spark, warehouse))


def _read_warehouse_runs(spark: SparkSession, warehouse: str) -> DataFrame:
    store = Warehouse(spark, warehouse)
    store.require_folder(warehouse)
    return store.read(WAREHOUSE_RUNS)
