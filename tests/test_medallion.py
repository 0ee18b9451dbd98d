"""End-to-end pipeline tests: a worked example, the quality gate, idempotency and recovery."""

from decimal import Decimal
from pathlib import Path

import pytest

from marketlake.history.intraday import replay_incremental_refresh
from marketlake.market.queries import top_movers
from marketlake.operators.quotes import project_quotes
from marketlake.operators.reports import merge_report
from marketlake.plans import queries
from marketlake.plans.gold import RefreshScope, refresh_gold, read_stored_reports
from marketlake.plans.medallion import run_catch_up, run_batch
from marketlake.plans.quality import GatePolicy, QualityGateError
from marketlake.plans.recovery import (
    PlannedStop,
    FaultInjectingWarehouse,
    reconcile_daily_totals,
)
from marketlake.schemas import (
    BRONZE,
    CURSORS,
    DOMINANCE,
    LANDING,
    MEDALLION_TABLES,
    PERFORMERS,
    QUALITY_METRICS,
    QUARANTINE,
    SET_ASIDE,
    SILVER,
    STAGING,
    SUMMARY,
    WAREHOUSE_RUNS,
)
from marketlake.sources.warehouse import (
    BRONZE_STAGE,
    QUALITY_STAGE,
    SILVER_STAGE,
    STAGE_INPUTS,
    Warehouse,
)
from tests.support import (
    add_rows,
    assert_matches_definition,
    day,
    frame,
    hour,
    landed,
    make_page,
    payload,
    run_cases_concurrently,
    make_snapshot,
    sorted_tuples,
)

DATA_TABLES = [
    table for table in MEDALLION_TABLES if table not in (CURSORS, WAREHOUSE_RUNS)
]
FIRST, THIRD = hour(0).date(), hour(48).date()
FOUR_RUNS = {
    0: [
        payload("alpha", 100, 6000, 1),
        payload("beta", 10, 3000, 11),
        payload("gamma", 1, 1000, 51),
    ],
    6: [payload("alpha", 110, 6600, 1, name="Alpha II"), payload("beta", 8, 2400, 10)],
    12: [payload("omega", 2, 500, 50)],
    48: [
        payload("alpha", 121, 7260, 1, name="Alpha II"),
        payload("beta", 6, 1800, 11),
        payload("gamma", 1, 1000, 51),
    ],
}


def data_file_mtimes(folder, pattern="**/*.parquet") -> dict[str, int]:
    """Return the modification time of each data file, used to detect rewrites."""
    files = [
        path
        for path in Path(folder).glob(pattern)
        if "warehouse_runs" not in path.parts
    ]
    return {str(path): path.stat().st_mtime_ns for path in files}


@pytest.fixture(scope="module")
def warehouses(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("four_runs")

    def build_warehouse(scope):
        folder, root = (
            str(base_dir / scope / subdir) for subdir in ("input", "warehouse")
        )
        for run_hour, quotes in FOUR_RUNS.items():
            add_rows(folder, api_pages=[make_page(run_hour, *quotes)])
            run_batch(spark, folder, root, hour(run_hour), scope=scope)
        return Warehouse(spark, root, folder)

    return run_cases_concurrently(build_warehouse, [(scope,) for scope in RefreshScope])


@pytest.fixture(params=list(RefreshScope))
def four_runs(warehouses, request):
    return warehouses[request.param,].result(), request.param


def test_bronze_keeps_latest_quote_and_first_seen_timestamp(four_runs):
    columns = ("coin_name", "ingestion_id", "last_updated", "updated_at")
    assert sorted_tuples(four_runs[0].read(BRONZE), *columns) == [
        ("Alpha II", 7, hour(0), hour(48)),
        ("Beta", 8, hour(0), hour(48)),
        ("Gamma", 9, hour(0), hour(48)),
        ("Omega", 6, hour(12), hour(12)),
    ]


def test_silver_keeps_earliest_name_and_latest_price_per_day(four_runs):
    columns = ("snapshot_date", "coin_name", "current_price", "ingestion_id")
    assert sorted_tuples(four_runs[0].read(SILVER), *columns) == [
        (FIRST, "Alpha", 110, 1),
        (FIRST, "Beta", 8, 2),
        (FIRST, "Gamma", 1, 3),
        (FIRST, "Omega", 2, 6),
        (THIRD, "Alpha II", 121, 7),
        (THIRD, "Beta", 6, 8),
        (THIRD, "Gamma", 1, 9),
    ]


def test_refresh_scopes_differ_on_day_with_multiple_runs(four_runs):
    warehouse, scope = four_runs
    first_day_summary, shares, alpha_price = {
        RefreshScope.NEW_ROWS: (
            (1, 500, 2, 6600),
            "60.0000 30.0000 10.0000 100.0000",
            100,
        ),
        RefreshScope.TOUCHED_DATES: (
            (4, 10500, 30.25, 6600),
            "62.8571 22.8571 9.5238 4.7619",
            110,
        ),
    }[scope]
    metric_columns = (
        "total_coins",
        "total_market_cap",
        "avg_price",
        "top_coin_market_cap",
    )
    assert sorted_tuples(warehouse.read(SUMMARY), "snapshot_date", *metric_columns) == [
        (FIRST, *first_day_summary),
        (THIRD, 3, 10060, Decimal("42.66666667"), 7260),
    ]
    stored_rows = sorted_tuples(
        warehouse.read(DOMINANCE), "snapshot_date", "coin_id", "dominance_pct"
    )
    assert (
        " ".join(str(row[2]) for row in stored_rows)
        == f"{shares} 72.1670 17.8926 9.9404"
    )
    alpha_df = warehouse.read(PERFORMERS).filter("coin_id = 'alpha'")
    price_columns = (
        "current_price",
        "price_change",
        "price_change_pct",
        "performance_label",
    )
    assert sorted_tuples(alpha_df, *price_columns) == [
        (alpha_price, None, None, "neutral"),
        (121, 11, 10, "gainer"),
    ]


def test_single_pass_replay_matches_incremental_runs(four_runs):
    warehouse, scope = four_runs
    replayed_df = replay_incremental_refresh(project_quotes(warehouse.read(LANDING)))
    metric_columns = ("price_change_pct", "dominance_pct")
    published_columns = ("published_change_pct", "published_dominance_pct")
    replay_columns = (
        published_columns if scope == RefreshScope.NEW_ROWS else metric_columns
    )
    stored_rows = sorted_tuples(
        read_stored_reports(warehouse), *PERFORMERS.key, *metric_columns
    )
    assert sorted_tuples(replayed_df, *PERFORMERS.key, *replay_columns) == stored_rows


def test_reports_read_from_warehouse(spark, four_runs):
    warehouse, _ = four_runs
    movers_df = top_movers(spark, warehouse.opening, warehouse.root)
    assert sorted_tuples(movers_df, "coin_id", "price_change_pct") == [
        ("alpha", 10),
        ("beta", -25),
    ]
    with pytest.raises(FileNotFoundError):
        top_movers(spark, warehouse.opening, warehouse.root + "-mistyped")


def test_runs_are_audited_and_cursors_advance(four_runs):
    warehouse, _ = four_runs
    runs_df = warehouse.read(WAREHOUSE_RUNS).filter(
        "run_id <= 4 AND duration_seconds >= 0"
    )
    columns = ("run_id", "status", "records_valid", "records_invalid", "error_message")
    assert sorted_tuples(runs_df, *columns) == [
        (run_id, "success", count, 0, None)
        for run_id, count in enumerate([3, 2, 1, 3], start=1)
    ]
    assert [warehouse.cursor(stage) for stage in STAGE_INPUTS] == [9, 9, 9, 9]


def test_run_without_new_pages_leaves_data_files_unchanged(spark, four_runs):
    warehouse, scope = four_runs
    mtimes_before = data_file_mtimes(warehouse.root), data_file_mtimes(
        warehouse.opening
    )
    run = run_batch(spark, warehouse.opening, warehouse.root, hour(54), scope=scope)
    assert (run.quality, run.gold_dates) == (None, [])
    assert (
        data_file_mtimes(warehouse.root),
        data_file_mtimes(warehouse.opening),
    ) == mtimes_before


def test_quality_gate_fails_run_after_writing_quality_tables(spark, tmp_path, root):
    folder = add_rows(
        tmp_path, api_pages=[make_page(1, payload("alpha"), payload("beta", price=0))]
    )
    assert queries.medallion_run(spark, folder, root, hour(0)).isEmpty()
    warehouse = Warehouse(spark, root)
    tables = (STAGING, QUARANTINE, QUALITY_METRICS, BRONZE)
    assert [warehouse.read(table).count() for table in tables] == [1, 1, 1, 0]
    runs_df = warehouse.read(WAREHOUSE_RUNS)
    assert sorted_tuples(runs_df, "status", "records_extracted", "error_message") == [
        (
            "failed",
            2,
            "[task: quality_check] quality score 50.00 is under the minimum of 95.0",
        )
    ]

    with pytest.raises(QualityGateError):
        run_batch(spark, folder, root, hour(1), gate=GatePolicy.HOLD)
    run_batch(spark, folder, root, hour(2), gate=GatePolicy.HALT)
    assert sorted_tuples(warehouse.read(BRONZE), "coin_id") == [("alpha",)]


def test_recovery_from_failure_after_each_write_matches_uninterrupted_run(
    spark, tmp_path, monkeypatch
):
    quotes = [
        payload("alpha"),
        payload("beta", price=0),
        payload("gamma", symbol="g" * 51),
    ]
    folder = add_rows(tmp_path, api_pages=[make_page(1, *quotes)])
    baseline, recovered = (
        Warehouse(spark, str(tmp_path / name)) for name in ("calm", "shaken")
    )
    run_batch(spark, folder, baseline.root, hour(0), gate=GatePolicy.WARN)

    tables_to_fail = set(DATA_TABLES)

    def inject_failure(write):
        def write_then_fail(store, table, *args):
            write(store, table, *args)
            if table in tables_to_fail:
                tables_to_fail.remove(table)
                raise PlannedStop(table.name)

        return write_then_fail

    monkeypatch.setattr(Warehouse, "append", inject_failure(Warehouse.append))
    monkeypatch.setattr(Warehouse, "replace", inject_failure(Warehouse.replace))
    while tables_to_fail:
        with pytest.raises(PlannedStop):
            run_batch(spark, folder, recovered.root, hour(0), gate=GatePolicy.WARN)
    run_batch(spark, folder, recovered.root, hour(0), gate=GatePolicy.WARN)
    for table in DATA_TABLES:
        assert (
            sorted_tuples(recovered.read(table))
            == sorted_tuples(baseline.read(table))
            != []
        ), table.name


def test_restart_processes_rows_that_arrived_after_failure(spark, tmp_path, root):
    payloads = [
        payload("a", 1),
        payload("b", 0),
        payload("a", 2),
        payload("b", 3),
        payload("a", 4),
    ]
    rows = [
        landed(n, text, hour(n // 4 * 24)) for n, text in enumerate(payloads, start=1)
    ]
    for stage, row_count in ((QUALITY_STAGE, 2), (SILVER_STAGE, 4)):
        quotes_df = frame(spark, LANDING, rows[:row_count])
        with pytest.raises(PlannedStop):
            run_catch_up(FaultInjectingWarehouse(spark, root, stage), quotes=quotes_df)
    warehouse = Warehouse(spark, root)
    run_catch_up(warehouse, quotes=frame(spark, LANDING, rows))

    folder = add_rows(tmp_path, landing_quotes=rows)
    assert_matches_definition(
        reconcile_daily_totals(warehouse), folder, "medallion_restart"
    )
    assert_matches_definition(
        read_stored_reports(warehouse), folder, "medallion_incremental"
    )
    assert (
        sum(
            count
            for (count,) in sorted_tuples(
                warehouse.read(QUALITY_METRICS), "total_records"
            )
        )
        == 5
    )
    attempts = sorted_tuples(warehouse.read(WAREHOUSE_RUNS), "run_id", "status")
    assert attempts == [(1, "failed"), (2, "failed"), (3, "success")]


def test_staging_replay_is_idempotent(spark, odd, root):
    staged_count = queries.staging_replay(spark, odd, root).count()
    replayed_df = queries.staging_replay(spark, odd, root)
    assert (replayed_df.count(), replayed_df.filter("inserted").count()) == (
        staged_count,
        0,
    )
    rejected_df = queries.quote_validation(spark, odd).filter("NOT valid")
    quarantine_df = Warehouse(spark, root).read(QUARANTINE)
    assert sorted_tuples(quarantine_df, "ingestion_id") == sorted_tuples(
        rejected_df, "ingestion_id"
    )


def test_bronze_stage_reports_rejected_rows_and_is_idempotent(spark, tmp_path, root):
    payloads = [payload(price=1), payload(price=0), payload(symbol="s" * 51)]
    folder = add_rows(
        tmp_path, staging_quotes=[landed(n, text) for n, text in enumerate(payloads, 1)]
    )
    first_run_rows = sorted_tuples(queries.bronze_upsert(spark, folder, root, hour(0)))
    assert (
        sorted_tuples(queries.bronze_upsert(spark, folder, root, hour(6)))
        == first_run_rows
    )

    warehouse = Warehouse(spark, root)
    assert sorted_tuples(warehouse.read(BRONZE), "ingestion_id") == [(1,)]
    assert sorted_tuples(warehouse.read(SET_ASIDE), "ingestion_id", "violations") == [
        (2, ["payload: invalid"]),
        (3, ["symbol: bad_text"]),
    ]
    assert warehouse.cursor(BRONZE_STAGE) == 3


def test_silver_stage_writes_one_partition_and_reports_incomplete_coins(
    spark, tmp_path, root
):
    bronze_rows = [
        make_snapshot("whole", 5),
        make_snapshot("nameless", 6, coin_name=None, market_cap=None),
    ]
    history = [make_snapshot("old", 0), make_snapshot("old", 1)]
    folder = add_rows(tmp_path, bronze_coins=bronze_rows, silver_snapshots=history)
    result_df = queries.silver_upsert(spark, folder, root, history[1]["processed_at"])

    warehouse = Warehouse(spark, root)
    assert sorted_tuples(result_df, *SILVER.key) == [
        ("old", day(0)),
        ("old", day(1)),
        ("whole", day(1)),
    ]
    assert warehouse.partitions(SILVER) == [str(day(1))]
    assert sorted_tuples(warehouse.read(SET_ASIDE)) == [
        ("silver", 7, "nameless", ["coin_name: missing", "market_cap: missing"])
    ]
    assert warehouse.cursor(SILVER_STAGE) == 7


def test_refresh_does_not_rewrite_unaffected_partitions(spark, tmp_path, root):
    folder = add_rows(
        tmp_path, silver_snapshots=[make_snapshot("a", 0), make_snapshot("a", 1)]
    )
    refresh_gold(Warehouse(spark, root, folder), hour(0))
    mtimes_before = data_file_mtimes(root, f"gold/*/snapshot_date={day(0)}/*.parquet")

    add_rows(folder, silver_snapshots=[make_snapshot("b", 1, ingestion_id=9)])
    warehouse = Warehouse(spark, root, folder)
    assert refresh_gold(warehouse, hour(6)) == [day(1)]
    assert (
        len(mtimes_before) == 2
        and mtimes_before.items() <= data_file_mtimes(root).items()
    )
    summary_df = warehouse.read(SUMMARY)
    assert sorted_tuples(summary_df, "total_coins", "generated_at") == [
        (1, hour(0)),
        (2, hour(6)),
    ]
    assert refresh_gold(warehouse, hour(12)) == []


@pytest.mark.parametrize(
    ("report", "kept"),
    [
        (SUMMARY, set()),
        (PERFORMERS, {"symbol", "coin_name", "market_cap_rank"}),
        (DOMINANCE, {"symbol", "coin_name"}),
    ],
)
def test_merge_preserves_report_specific_columns_on_conflict(spark, report, kept):
    def make_report_df(value):
        values = ["key" if name in report.key else value for name in report.columns]
        return spark.createDataFrame([values], report.columns)

    (merged_row,) = merge_report(
        make_report_df("old"), make_report_df("new"), report
    ).collect()
    assert {
        name for name, value in merged_row.asDict().items() if value == "old"
    } == kept


def test_cursors_are_seeded_once_and_unknown_stages_are_rejected(spark, tmp_path, root):
    existing_cursor = {"stage_name": SILVER_STAGE, "last_ingestion_id": 7}
    folder = add_rows(tmp_path, stage_cursors=[existing_cursor])
    for _ in range(2):
        warehouse = Warehouse(spark, root, folder)
        warehouse.initialize()
    progress = Warehouse(spark, root).progress
    assert progress.cursors == {**dict.fromkeys(STAGE_INPUTS, 0), SILVER_STAGE: 7}
    assert progress.revision == 1
    assert all(Path(warehouse.path(table)).is_dir() for table in MEDALLION_TABLES)
    with pytest.raises(ValueError, match="unknown stage"):
        warehouse.cursor("export")
