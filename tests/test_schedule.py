"""Test a day of scheduled runs, retractions and guarded appends against hand-computed results."""

from datetime import timedelta

import pytest

from marketlake.monitoring import queries as monitoring
from marketlake.plans import queries
from marketlake.plans.guarded import REFUSED_KEYS, RUN_STARTS
from marketlake.schemas import (
    BRONZE,
    DOMINANCE,
    LANDING,
    PERFORMERS,
    SILVER,
    STAGING,
    SUMMARY,
)
from marketlake.sources.warehouse import Warehouse
from tests.support import (
    add_rows,
    hour,
    landed,
    make_page,
    payload,
    make_snapshot,
    sorted_tuples,
)

NIGHT, MORNING, NOON, EVENING = queries.DAILY_RUN_TIMES
PAGES = [
    make_page(
        1,
        payload("alpha", 110, 600, 1, name="Alpha II"),
        payload("beta", 5, 400, 2),
        at=NIGHT,
    ),
    make_page(2, payload(), at=NIGHT + timedelta(seconds=1), http_status=429),
    make_page(3, at=MORNING),
    make_page(
        4, payload("alpha", 120, 700, 2, name="Alpha III"), payload(price=0), at=NOON
    ),
    make_page(5, payload("gamma", 2, 50, 1), at=EVENING + timedelta(hours=9)),
]


def test_successive_runs_apply_each_tables_upsert_rules(spark, tmp_path):
    manual_overrides = {
        "coin_name": "By hand",
        "market_cap_rank": 9,
        "generated_at": hour(0),
    }
    reports = [make_snapshot("alpha", n, 77, **manual_overrides) for n in (0, 1)]
    folder = add_rows(
        tmp_path,
        day_pages=PAGES,
        silver_snapshots=[
            make_snapshot("alpha", 0, 50),
            make_snapshot("alpha", 1, 100),
        ],
        stage_cursors=[{"stage_name": "gold_upsert", "last_ingestion_id": 1}],
        landing_quotes=[landed(10, payload("alpha"))],
        stored_performers=reports,
        stored_dominance=reports,
    )
    result = queries.medallion_successive_runs(spark, folder)

    def collect_columns(*columns):
        return [
            row[2:]
            for row in sorted_tuples(result, "snapshot_date", "coin_id", *columns)
        ]

    assert collect_columns(
        "bronze_coin_name", "bronze_last_updated", "bronze_updated_at"
    )[2:] == [
        ("Alpha III", NIGHT, EVENING),
        ("Beta", NIGHT, NIGHT),
        ("Gamma", EVENING, EVENING),
    ]
    assert collect_columns(
        "silver_coin_name", "silver_current_price", "silver_ingestion_id"
    )[2:] == [
        ("Alpha II", 120, 11),
        ("Beta", 5, 12),
        ("Gamma", 2, 15),
    ]
    performer_cols = (
        "coin_name",
        "market_cap_rank",
        "current_price",
        "price_change_pct",
        "generated_at",
    )
    assert collect_columns(*[f"performers_{name}" for name in performer_cols]) == [
        ("By hand", 9, 77, None, hour(0)),
        ("By hand", 9, 100, 100, NIGHT),
        ("Alpha II", 1, 110, 10, NIGHT),
        ("Beta", 2, 5, None, NIGHT),
        ("Gamma", 1, 2, None, EVENING),
    ]
    assert collect_columns(
        "dominance_pct", "summary_total_market_cap", "summary_top_coin_id"
    ) == [
        (None, None, None),
        (100, 1000, "alpha"),
        (60, 50, "gamma"),
        (40, 50, "gamma"),
        (100, 50, "gamma"),
    ]


@pytest.fixture(scope="module")
def day_of_runs(spark, tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("day")
    folder = add_rows(tmp_dir, day_pages=PAGES)
    root = str(tmp_dir / "warehouse")
    return sorted_tuples(queries.warehouse_run_history(spark, folder, root)), (
        spark,
        folder,
        root,
    )


def test_run_fails_without_usable_pages(day_of_runs):
    assert day_of_runs[0] == [
        (NIGHT, "success", None, 0, 100, 2, 2, 0, 1, None),
        (MORNING, "failed", "landing_load", 2, None, 2, 2, None, 0, EVENING),
        (NOON, "failed", "quality_check", 0, 50, 2, 1, 1, 0, EVENING),
        (EVENING, "success", None, 0, 100, 1, 1, 0, 2, None),
    ]


def test_monitoring_reports_read_warehouse_run_history(day_of_runs):
    query_args = day_of_runs[1]
    reliability = monitoring.run_reliability(*query_args)
    assert sorted_tuples(reliability, "runs", "failures", "worst_task") == [
        (4, 2, "landing_load")
    ]
    assert sorted_tuples(
        monitoring.run_outages(*query_args), "first_run_id", "failed_runs"
    ) == [(2, 2)]
    assert sorted_tuples(monitoring.newest_quality_counts(*query_args)) == [(1, 1, 0)]
    assert sorted_tuples(
        monitoring.latest_quality_metrics(*query_args), "overall_score"
    ) == [(80.0,)]
    ledger = queries.run_ledger(*query_args).filter("misattributed")
    assert sorted_tuples(ledger, "run_id", "error_message") == [
        (2, "[task: landing_load] no usable page: 1 empty, 1 http_error")
    ]


def test_all_runs_fail_without_pages(spark, empty):
    assert sorted_tuples(queries.warehouse_run_history(spark, empty)) == [
        (run_time, "failed", "landing_load", 0, None, None, None, None, 0, None)
        for run_time in queries.DAILY_RUN_TIMES
    ]


def test_retraction_clears_date_and_recomputes_next_price_change(spark, tmp_path, root):
    batches = {
        0: [payload("a", 10)],
        6: [payload("a", 99), payload("ghost"), "{}"],
        24: [payload("a", 98), "{}"],
        48: [payload("a", 20)],
    }
    quotes = [
        (text, hour(offset))
        for offset, payloads in batches.items()
        for text in payloads
    ]
    folder = add_rows(
        tmp_path, landing_quotes=[landed(n, *q) for n, q in enumerate(quotes, 1)]
    )
    first_date, second_date, third_date = (
        hour(offset).date() for offset in (0, 24, 48)
    )
    for _ in range(2):
        assert sorted_tuples(queries.batch_retraction(spark, folder, root)) == [
            (first_date, "a", "repaired", 10, 1, None, "neutral", 100, 1, 6000, 7),
            (first_date, "ghost", "removed", *[None] * 5, 1, 6000, None),
            (second_date, "a", "removed", *[None] * 7, 7),
            (third_date, "a", "kept", 20, 7, 10, "gainer", 100, 1, 6000, 7),
        ]
    tables = LANDING, STAGING, BRONZE, SILVER, SUMMARY, PERFORMERS, DOMINANCE
    assert [Warehouse(spark, root).read(t).count() for t in tables] == [
        7,
        2,
        1,
        2,
        2,
        2,
        2,
    ]


def test_duplicate_key_rejects_entire_load(spark, tmp_path, root):
    run_starts = [(1, "x"), (2, "x"), (2, None), (3, "y")]
    folder = add_rows(
        tmp_path,
        landing_quotes=[landed(n, payload(), source=s) for n, s in enumerate("xxy", 1)],
        staging_quotes=[landed(1, "stored")],
        run_events=[
            dict(
                event_id=n,
                run_id=run_id,
                dag_id=feed,
                event_ts=hour(0),
                status="running",
            )
            for n, (run_id, feed) in enumerate(run_starts)
        ],
    )
    assert sorted_tuples(
        queries.guarded_append(spark, folder, root).drop("load_date")
    ) == [
        ("runs", None, 1, 0, 1, False, 0),
        ("runs", "x", 2, 0, 1, False, 0),
        ("runs", "y", 1, 0, 0, True, 1),
        ("staging", "x", 2, 1, 0, False, 0),
        ("staging", "y", 1, 0, 0, True, 1),
    ]
    store = Warehouse(spark, root, folder)
    assert sorted_tuples(store.read(STAGING), "ingestion_id", "payload") == [
        (1, "stored"),
        (3, payload()),
    ]
    assert sorted_tuples(store.read(RUN_STARTS), "run_id") == [(3,)]
    assert sorted_tuples(store.read(REFUSED_KEYS), "feed", "key") == [
        (None, "2"),
        ("x", "1"),
        ("x", "2"),
    ]
