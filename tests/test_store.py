"""Test TableStore seed data, partition overwrites and uncommitted output from killed jobs."""

from pathlib import Path

import pyarrow.parquet as pq

from marketlake.schemas import LANDING, SILVER
from marketlake.sources.store import Load, TableStore
from tests.support import (
    add_rows,
    to_arrow_table,
    day,
    frame,
    landed,
    payload,
    make_snapshot,
    sorted_tuples,
)


def test_append_preserves_seed_rows_and_skips_existing_ids(spark, tmp_path, root):
    store = TableStore(
        spark, root, add_rows(tmp_path, landing_quotes=[landed(1, "old")])
    )
    incoming_df = frame(spark, LANDING, [landed(1, "new"), landed(2, "new")])
    for _ in range(2):
        store.append_absent(LANDING, incoming_df, Load(0, 2))
    assert sorted_tuples(store.read(LANDING), "ingestion_id", "payload") == [
        (1, "old"),
        (2, "new"),
    ]


def test_written_partition_overrides_seed_partition(spark, tmp_path, root):
    folder = add_rows(
        tmp_path, silver_snapshots=[make_snapshot("old", 0), make_snapshot("old", 1)]
    )
    store = TableStore(spark, root, folder)
    for coin_id in ("new", "newer"):
        store.replace(SILVER, frame(spark, SILVER, [make_snapshot(coin_id, 1)]))
    assert sorted_tuples(store.read(SILVER), *SILVER.key) == [
        ("newer", day(1)),
        ("old", day(0)),
    ]
    assert sorted_tuples(store.read(SILVER, [day(0)]), "coin_id") == [("old",)]


def test_append_does_not_commit_orphaned_output_from_killed_job(spark, root):
    store = TableStore(spark, root)
    rows = [landed(1, payload())]
    # Simulate the output of a task that finished just before its application was killed.
    orphan_dir = Path(
        store.path(LANDING), "_temporary/0/task_20250401_0001_m_000000/load_end=1"
    )
    orphan_dir.mkdir(parents=True)
    pq.write_table(to_arrow_table(LANDING, rows), orphan_dir / "part-00000.parquet")

    store.append_absent(LANDING, frame(spark, LANDING, rows), Load(0, 1))
    assert sorted_tuples(store.read(LANDING), "ingestion_id") == [(1,)]
