"""Tests that a restart reuses a failed run's output and reprocesses anything possibly incomplete."""

from unittest.mock import Mock

import pytest

from marketlake.operators.constraints import ConstraintError
from marketlake.plans import quality
from marketlake.plans.landing import land_quotes
from marketlake.plans.medallion import run_catch_up
from marketlake.plans.recovery import (
    PlannedStop,
    FaultInjectingWarehouse,
    reconcile_daily_totals,
    load_with_injected_failures,
)
from marketlake.schemas import LANDING, QUARANTINE, SET_ASIDE, STAGING, WAREHOUSE_RUNS
from marketlake.sources.warehouse import QUALITY_STAGE, SILVER_STAGE, Warehouse
from tests.support import BASE_TIME, frame, landed, payload, sorted_tuples


def test_load_interrupted_twice_is_parsed_and_appended_once(spark, root, monkeypatch):
    # Synthetic data: a valid quote, a null payload, a missing coin id and an overlong symbol.
    payloads = [payload(), None, payload(id=None), payload(symbol="s" * 51)]
    quotes_df = frame(
        spark, LANDING, [landed(n, text) for n, text in enumerate(payloads, 2)]
    )
    run_catch_up(
        Warehouse(spark, root), quotes=frame(spark, LANDING, [landed(1, payload())])
    )
    parse_spy = Mock(wraps=quality.inspect_rows)
    original_append = Warehouse.append
    appended_tables = []

    def record_append(store, table, *args):
        appended_tables.append(table)
        original_append(store, table, *args)

    monkeypatch.setattr(quality, "inspect_rows", parse_spy)
    monkeypatch.setattr(Warehouse, "append", record_append)
    load_with_injected_failures(spark, root, quotes_df, QUALITY_STAGE, SILVER_STAGE)

    assert parse_spy.call_count == 1
    assert [
        appended_tables.count(table)
        for table in (LANDING, STAGING, QUARANTINE, SET_ASIDE)
    ] == [1] * 4
    warehouse = Warehouse(spark, root)
    assert sorted_tuples(reconcile_daily_totals(warehouse)) == [
        (BASE_TIME.date(), 5, 3, 2, 1, 1, 1, 6000)
    ]
    assert sorted_tuples(warehouse.read(SET_ASIDE), "ingestion_id") == [(5,)]
    runs = sorted_tuples(
        warehouse.read(WAREHOUSE_RUNS), "run_id", "status", "quality_score"
    )
    assert runs[1:] == [(2, "failed", None), (3, "failed", 50), (4, "success", None)]


def test_late_row_filling_gap_in_interrupted_load_is_validated(spark, root):
    rows = [landed(n, payload(price=n)) for n in (1, 2, 3)]
    failing_warehouse = FaultInjectingWarehouse(spark, root, QUALITY_STAGE)
    with pytest.raises(PlannedStop):
        run_catch_up(failing_warehouse, quotes=frame(spark, LANDING, rows[::2]))
    warehouse = Warehouse(spark, root)
    assert run_catch_up(warehouse, quotes=frame(spark, LANDING, rows)).quality[:2] == (
        3,
        3,
    )
    assert sorted_tuples(warehouse.read(STAGING), "ingestion_id") == [(1,), (2,), (3,)]


def test_restart_handles_duplicate_ids_null_ids_and_empty_input_like_normal_run(
    spark, root
):
    warehouse = Warehouse(spark, root)

    def land_ids(*ids):
        land_quotes(
            warehouse, frame(spark, LANDING, [landed(n, payload()) for n in ids])
        )

    land_ids(1, 2)
    with pytest.raises(ConstraintError, match="ingestion_id 2"):
        land_ids(1, 2, 2)
    land_ids()
    land_ids(1, 2, None)
    assert sorted_tuples(warehouse.read(LANDING), "ingestion_id") == [
        (None,),
        (1,),
        (2,),
    ]
