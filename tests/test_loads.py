"""Test that a single pass over a staged load produces both the daily history and the current state."""

from marketlake.operators.layers import coins_of, aggregate_days_by_coin, days_of
from marketlake.plans.refine import merge_staged_quotes
from marketlake.schemas import BRONZE, STAGING
from marketlake.sources.store import Load
from marketlake.sources.warehouse import BRONZE_STAGE, SILVER_STAGE, Warehouse
from tests.support import hour, sorted_tuples


def quotes(spark, *rows):
    schema = "ingestion_id long, page_id long, coin_id string, created_at timestamp_ntz"
    return spark.createDataFrame(list(rows), schema).selectExpr(
        "*",
        "concat('s', ingestion_id) AS symbol",
        "concat('name ', ingestion_id) AS coin_name",
        "ingestion_id AS current_price",
        "ingestion_id * 10 AS market_cap",
        "1 AS market_cap_rank",
        "true AS typed",
    )


def test_daily_rollup_matches_direct_aggregation_with_late_pages_nulls_and_duplicates(
    spark,
):
    quotes_df = quotes(
        spark,
        (1, 5, "late page", hour(30)),
        (2, 6, "late page", hour(31)),
        (3, 1, "late page", hour(0)),
        (4, None, "backdated", hour(50)),
        *[(5, None, "backdated", hour(1))] * 2,
        (6, None, None, hour(2)),
        (7, None, None, None),
    )
    for df in (quotes_df, quotes_df.limit(0)):
        assert sorted_tuples(
            aggregate_days_by_coin(days_of(df, last_names=True))
        ) == sorted_tuples(coins_of(df))


def test_bronze_reads_staging_only_if_its_cursor_differs(spark, root, monkeypatch):
    warehouse = Warehouse(spark, root)
    original_merge = Warehouse.merge
    reads_files = []

    def merge_spy(store, table, rows, combine):
        reads_files.append(bool(rows.inputFiles()))
        original_merge(store, table, rows, combine)

    def ingest_and_verify(load, *ids):
        warehouse.append(
            STAGING, quotes(spark, *[(n, None, "a", hour(n)) for n in ids]), load
        )
        merge_staged_quotes(warehouse)
        bronze_rows = sorted_tuples(warehouse.read(BRONZE), "coin_name", "last_updated")
        assert bronze_rows == [(f"name {ids[-1]}", hour(1))]
        assert (
            warehouse.cursor(BRONZE_STAGE) == warehouse.cursor(SILVER_STAGE) == ids[-1]
        )

    monkeypatch.setattr(Warehouse, "merge", merge_spy)
    ingest_and_verify(Load(0, 2), 1, 2)
    warehouse.move_cursor(BRONZE_STAGE, 0)
    # The last row of this load was rejected, so it is not in staging.
    ingest_and_verify(Load(2, 4), 3)
    assert reads_files == [False, True]
