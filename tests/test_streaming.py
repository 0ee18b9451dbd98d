"""Test that streams match batch results regardless of how input is split, ordered or replayed."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from marketlake.catalog import discover_queries
from marketlake.plans.queries import landing_load
from marketlake.plans.recovery import PlannedStop, reconcile_daily_totals
from marketlake.schemas import BRONZE, QUARANTINE, STAGING
from marketlake.sources.store import TableStore
from marketlake.streaming import health, layers, quotes, runner
from marketlake.streaming.queries import stream_price_alerts
from tests.support import (
    BASE_TIME,
    add_rows,
    assert_matches_definition,
    landed,
    payload,
    read_rows,
    selected_cases,
    run_cases_concurrently,
    sorted_tuples,
)

SOURCES = {
    "stream_medallion": "api_pages",
    "stream_quarantine": "landing_quotes",
    "stream_current_state": "landing_quotes",
    "stream_quality_windows": "landing_quotes",
    "stream_dedup_quotes": "landing_quotes",
    "stream_price_alerts": "landing_quotes",
    "stream_feed_sessions": "landing_quotes",
    "stream_run_ledger": "run_events",
}


@pytest.fixture(scope="module")
def restarted(request, spark, odd, tmp_path_factory):
    """Run each stream on three input batches, failing the second after its write to force a replay."""
    roots_to_fail = set()

    def each_batch_with_failure(stream, store, name, write):
        def write_then_fail(tables, batch):
            write(tables, batch)
            if store.root in roots_to_fail:
                roots_to_fail.remove(store.root)
                raise PlannedStop(name)

        return runner.each_batch(stream, store, name, write_then_fail)

    def run_stream(name):
        query = discover_queries()[name]
        source = SOURCES[name]
        folder, root = (
            str(tmp_dir / name / subdir) for subdir in ("input", "warehouse")
        )
        rows = read_rows(odd, source)
        if name == "stream_price_alerts":
            rows.sort(key=lambda row: row["ingestion_id"])
        chunk_size = len(rows) // 3

        add_rows(
            folder,
            bronze_coins=read_rows(odd, "bronze_coins"),
            **{source: rows[:chunk_size]},
        )
        query(spark, folder, root)
        add_rows(folder, **{source: rows[chunk_size:-chunk_size]})
        roots_to_fail.add(root)
        with pytest.raises(StreamingQueryException, match="PlannedStop"):
            query(spark, folder, root)
        add_rows(folder, **{source: rows[-chunk_size:]})
        return query(spark, folder, root), TableStore(spark, root)

    tmp_dir = tmp_path_factory.mktemp("streams")
    with pytest.MonkeyPatch.context() as patch:
        for module in (health, layers, quotes):
            patch.setattr(module, "each_batch", each_batch_with_failure)
        return run_cases_concurrently(run_stream, selected_cases(request))


@pytest.mark.parametrize("name", SOURCES)
def test_stream_resumes_and_handles_micro_batch_replay(restarted, odd, name):
    result, _ = restarted[name,].result()
    assert_matches_definition(result, odd, name)


@pytest.mark.parametrize("name", ["stream_quarantine"])
def test_streamed_rows_are_staged_or_quarantined_exactly_once(restarted, odd, name):
    _, store = restarted[name,].result()
    routed_ids = [
        sorted_tuples(store.read(table), "ingestion_id")
        for table in (STAGING, QUARANTINE)
    ]
    landing_ids = [(row["ingestion_id"],) for row in read_rows(odd, "landing_quotes")]
    assert sorted(routed_ids[0] + routed_ids[1]) == sorted(landing_ids)


@pytest.mark.parametrize("name", ["stream_medallion"])
def test_streamed_pages_are_ingested_and_validated_exactly_once(
    spark, restarted, odd, name
):
    _, store = restarted[name,].result()
    daily_totals = reconcile_daily_totals(store).collect()
    assert sum(day.landed for day in daily_totals) == landing_load(spark, odd).count()
    assert all(day.landed == day.staged + day.quarantined for day in daily_totals)


@pytest.fixture(scope="module")
def bounded(request, spark, odd, tmp_path_factory):
    """Run each stream once on a backlog of three files, each exceeding the micro-batch size limit."""

    def run_stream(name):
        source, (folder, root) = SOURCES[name], (
            tmp_dir / name / x for x in ("input", "warehouse")
        )
        rows = sorted(read_rows(odd, source), key=lambda row: next(iter(row.values())))
        chunk_size = len(rows) // 3 + 1
        add_rows(
            folder,
            bronze_coins=read_rows(odd, "bronze_coins"),
            **{source: rows[:chunk_size]},
        )
        for index in (1, 2):
            add_rows(folder, **{source: rows[index * chunk_size :][:chunk_size]})
        for index, file in enumerate(sorted(folder.glob(f"{source}.parquet/*"))):
            os.utime(file, (index + 1, index + 1))
        result = discover_queries()[name](spark, str(folder), str(root), max_bytes=1)
        return result, len(list(root.glob("checkpoints/*/commits/[0-9]*")))

    tmp_dir = tmp_path_factory.mktemp("bounded")
    return run_cases_concurrently(run_stream, selected_cases(request))


@pytest.mark.parametrize("name", SOURCES)
def test_backlog_is_processed_in_bounded_micro_batches(bounded, odd, name):
    result, num_micro_batches = bounded[name,].result()
    assert num_micro_batches == 3
    assert_matches_definition(result, odd, name)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_current_state", BRONZE),
        ("stream_price_alerts", quotes.LAST_PRICES),
        ("stream_feed_sessions", quotes.FEED_SESSIONS),
        ("stream_run_ledger", health.RUN_STATUS),
    ],
)
def test_single_row_batch_rewrites_one_shard(spark, tmp_path, root, name, table):
    def ingest_and_list_files(ids):
        run_event = {"event_ts": BASE_TIME, "status": "running"}
        rows = [
            landed(n, payload(f"c{n}")) | dict(run_event, event_id=n, run_id=n)
            for n in ids
        ]
        discover_queries()[name](
            spark, add_rows(tmp_path, **{SOURCES[name]: rows}), root
        )
        return set(Path(store.path(table)).glob("*/*.parquet"))

    store = TableStore(spark, root)
    before = ingest_and_list_files(range(1, 60))
    after = ingest_and_list_files([60])
    assert (
        len({file.parent for file in before}) > 10 and store.read(table).count() == 60
    )
    assert len({file.parent for file in before ^ after}) == 1


def test_alerts_recover_from_failure_between_writes_and_reject_out_of_order_quotes(
    spark, tmp_path, root, monkeypatch
):
    def fail_merge(*_, **__):
        raise PlannedStop("before the last prices were stored")

    rows = [landed(5, payload(price=10)), landed(6, payload(price=12))]
    folder = add_rows(tmp_path, landing_quotes=rows)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Planned"
    ):
        patch.setattr(TableStore, "merge", fail_merge)
        stream_price_alerts(spark, folder, root)
    alerts = stream_price_alerts(spark, folder, root)
    assert sorted_tuples(alerts, "ingestion_id", "change_pct") == [(6, 20.0)]

    add_rows(folder, landing_quotes=[landed(4, payload())])
    with pytest.raises(StreamingQueryException, match="quote 4 arrived after quote 6"):
        stream_price_alerts(spark, folder, root)
