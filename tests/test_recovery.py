"""Recovery tests: retries on a later day, missing partitions, duplicate keys and scan pruning."""

import shutil
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest

from marketlake.functions.clock import stamp
from marketlake.operators.constraints import ConstraintError
from marketlake.plans import landing, queries
from marketlake.plans.gold import refresh_gold
from marketlake.plans.landing import land_pages
from marketlake.plans.medallion import run_catch_up, run_batch
from marketlake.plans.recovery import PlannedStop, reconcile_daily_totals
from marketlake.schemas import (
    API_PAGES,
    BRONZE,
    CURSORS,
    LANDING,
    PAGE_LOG,
    PERFORMERS,
    QUALITY_METRICS,
    SILVER,
    STAGING,
    SUMMARY,
)
from marketlake.sources.responses import read_response_files
from marketlake.sources.warehouse import (
    QUALITY_STAGE,
    ClockError,
    MissingPartitionError,
    Warehouse,
)
from tests.support import (
    BASE_TIME,
    add_rows,
    day,
    final_plan,
    frame,
    hour,
    landed,
    make_page,
    payload,
    settings,
    make_snapshot,
    sorted_tuples,
)


def test_next_day_retries_after_post_write_failures_store_each_quote_once(
    spark, tmp_path, root, monkeypatch
):
    folder = add_rows(tmp_path, api_pages=[make_page(1, payload("alpha"))])
    tables_to_fail = [
        PAGE_LOG,
        LANDING,
        STAGING,
        QUALITY_METRICS,
        BRONZE,
        SILVER,
        PERFORMERS,
    ]
    original_write = Warehouse._write

    def write_then_fail(store, table, *args):
        original_write(store, table, *args)
        if table in tables_to_fail:
            tables_to_fail.remove(table)
            raise PlannedStop(table.name)

    monkeypatch.setattr(Warehouse, "_write", write_then_fail)
    for attempt in range(7):
        with pytest.raises(PlannedStop):
            run_batch(spark, folder, root, hour(24 * attempt))
    run_batch(spark, folder, root, hour(24 * 7))

    warehouse = Warehouse(spark, root)
    expected_date = hour(24 * 5).date()
    for table in (SILVER, PERFORMERS, SUMMARY):
        assert sorted_tuples(warehouse.read(table), "snapshot_date") == [
            (expected_date,)
        ]
    assert sorted_tuples(warehouse.read(QUALITY_METRICS), "total_records") == [(1,)]
    with pytest.raises(ClockError):
        run_batch(spark, folder, root, hour(24 * 7) - timedelta(seconds=1))


def test_missing_partition_blocks_runs_until_rebuilt(spark, tmp_path, root):
    folder = add_rows(
        tmp_path, api_pages=[make_page(1, payload("alpha"), payload("beta"))]
    )
    run_batch(spark, folder, root, BASE_TIME)
    warehouse = Warehouse(spark, root)
    rebuild_jobs = {
        BRONZE: queries.bronze_rebuild,
        SILVER: queries.silver_backfill,
        SUMMARY: queries.gold_market_summary,
    }
    for table, rebuild in rebuild_jobs.items():
        original_rows = sorted_tuples(warehouse.read(table), *table.columns)
        shutil.rmtree(next(Path(warehouse.path(table)).glob("*=*")))
        with pytest.raises(MissingPartitionError, match=table.name):
            run_batch(spark, folder, root, hour(6))
        rebuild(spark, folder, root)
        assert sorted_tuples(warehouse.read(table), *table.columns) == original_rows
    run_batch(spark, folder, root, hour(6))

    shutil.rmtree(warehouse.path(QUALITY_METRICS))
    with pytest.raises(MissingPartitionError):
        Warehouse(spark, root).require_intact()
    Warehouse(spark, root).accept_losses()
    Warehouse(spark, root).require_intact()


def test_progress_uses_two_files_and_recovers_from_torn_write(spark, root):
    warehouse = Warehouse(spark, root)
    for position in range(1, 51):
        warehouse.move_cursor(QUALITY_STAGE, position)
    files = sorted(Path(warehouse.path(CURSORS)).glob("progress-*"))
    assert len(files) == 2 and Warehouse(spark, root).cursor(QUALITY_STAGE) == 50
    # Simulate a crash just after the file is opened for writing, which leaves it empty.
    files[warehouse.progress.revision % 2].write_bytes(b"")
    assert Warehouse(spark, root).cursor(QUALITY_STAGE) == 49


def test_page_ids_must_be_unique_only_within_a_source(spark, tmp_path, root):
    warehouse = Warehouse(spark, root)
    for source in ("east", "west"):
        (tmp_path / "in" / source).mkdir(parents=True)
        (tmp_path / "in" / source / "markets-7.json").write_text(f"[{payload(source)}]")
        pages_df = read_response_files(spark, str(tmp_path / "in" / source), source)
        land_pages(warehouse, pages_df, stamp(BASE_TIME))
    with pytest.raises(ConstraintError, match="both 7"):
        land_pages(
            warehouse,
            read_response_files(spark, str(tmp_path / "in"), "both"),
            stamp(BASE_TIME),
        )
    assert sorted_tuples(warehouse.read(LANDING), "ingestion_id", "source_name") == [
        (1, "east"),
        (2, "west"),
    ]
    assert warehouse.read(PAGE_LOG).count() == 2


def test_ingested_page_bodies_are_not_rescanned_or_shuffled(spark, tmp_path, root):
    warehouse = Warehouse(spark, root)
    pages = [make_page(page_id, payload()) for page_id in range(1, 6)]
    land_pages(warehouse, frame(spark, API_PAGES, pages[:3]), stamp(BASE_TIME))
    pages_df = spark.read.parquet(
        f"{add_rows(tmp_path, api_pages=pages)}/api_pages.parquet"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pending_df = landing._find_pending_pages(warehouse, pages_df, landed=3)
        join_subplan = final_plan(pending_df).partition("BroadcastHashJoin")[2]
    assert sorted_tuples(pending_df, "page_id") == [(4,), (5,)]
    assert (
        "GreaterThanOrEqual(page_id,4)" in join_subplan
        and "hashpartitioning" not in join_subplan
    )


def test_writes_reject_duplicate_keys(spark, tmp_path, root):
    warehouse = Warehouse(spark, root)
    with pytest.raises(ConstraintError, match="duplicate key"):
        run_catch_up(
            warehouse, quotes=frame(spark, LANDING, [landed(1, payload())] * 2)
        )
    duplicates = {
        "landing_quotes": [landed(1, payload())] * 2,
        "bronze_coins": [make_snapshot("a", 1)] * 2,
    }
    folder = add_rows(tmp_path, **duplicates)
    for job in (queries.quality_check, queries.silver_upsert):
        with pytest.raises(Exception, match="duplicate key"):
            job(spark, folder, root)
    assert [warehouse.partitions(table) for table in (LANDING, STAGING, SILVER)] == [
        [],
        [],
        [],
    ]


def test_refresh_skips_old_partitions_for_new_and_returning_coins(spark, root):
    make_quotes_df = partial(frame, spark, LANDING)
    history = [landed(n + 2, payload("steady", n + 1), hour(24 * n)) for n in range(90)]
    warehouse = Warehouse(spark, root)
    run_catch_up(
        warehouse, quotes=make_quotes_df([landed(1, payload("away", 7)), *history])
    )
    # Corrupt the older files so that reading any of them fails the run.
    for file in sorted(Path(warehouse.path(SILVER)).glob("*/*.parquet"))[:-4]:
        file.write_bytes(b"no longer Parquet")

    coins = ["away", "brand-new", "steady"]
    new_rows = [
        landed(n, payload(coin), hour(24 * 90)) for n, coin in enumerate(coins, 100)
    ]
    run = run_catch_up(Warehouse(spark, root), quotes=make_quotes_df(new_rows))
    previous_prices = sorted_tuples(
        warehouse.read(PERFORMERS, run.gold_dates), "coin_id", "previous_price"
    )
    assert previous_prices == [("away", 7), ("brand-new", None), ("steady", 90)]


@pytest.mark.parametrize(("repair_later", "looks_back_at"), [(True, 2), (False, 1)])
def test_recomputing_later_dates_after_backfill_is_optional(
    spark, tmp_path, root, repair_later, looks_back_at
):
    folder = add_rows(
        tmp_path, silver_snapshots=[make_snapshot("a", 0, 1), make_snapshot("a", 2, 3)]
    )
    refresh_gold(Warehouse(spark, root, folder), BASE_TIME)
    add_rows(folder, silver_snapshots=[make_snapshot("a", 1, 2, ingestion_id=9)])
    if repair_later:
        refresh_gold(Warehouse(spark, root, folder), BASE_TIME)
    else:
        queries.gold_refresh_touched_dates(spark, folder, root)
    last_day_df = Warehouse(spark, root).read(PERFORMERS, [day(2)])
    assert sorted_tuples(last_day_df, "previous_price") == [(looks_back_at,)]


@pytest.mark.parametrize("step", [1, -1])
def test_batch_report_and_quality_stage_are_independent(spark, tmp_path, root, step):
    folder = add_rows(
        tmp_path, landing_quotes=[landed(n, payload(), hour(n)) for n in (1, 2, 3)]
    )
    jobs = [queries.quality_check, queries.batch_quality_metrics]
    results = {
        job: sorted_tuples(job(spark, folder, root), "total_records")
        for job in jobs[::step]
    }
    assert [results[job] for job in jobs] == [[(3,)], [(1,)] * 3]
    assert sorted_tuples(
        Warehouse(spark, root).read(QUALITY_METRICS), "total_records"
    ) == [(3,)]


def test_split_batch_has_one_metrics_row_and_reconciliation_counts_duplicates(
    spark, root
):
    warehouse = Warehouse(spark, root)
    for row in (landed(1, payload()), landed(2, payload(price=0))):
        run_catch_up(warehouse, quotes=frame(spark, LANDING, [row]))
    metrics_df = warehouse.read(QUALITY_METRICS)
    assert sorted_tuples(metrics_df) == [(BASE_TIME, 2, 1, 1, 50, False, 2)]
    warehouse.replace(QUALITY_METRICS, metrics_df.union(metrics_df))
    assert sorted_tuples(reconcile_daily_totals(warehouse), "metric_rows") == [(2,)]
