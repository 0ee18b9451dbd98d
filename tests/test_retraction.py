"""Retraction rewrites only affected partitions and matches a build without the retracted batches."""

from pathlib import Path

from marketlake.plans import queries
from marketlake.plans.medallion import run_catch_up
from marketlake.plans.retraction import find_failed_batches, retract_batches
from marketlake.schemas import BRONZE, LANDING, SILVER, STAGING
from marketlake.sources.warehouse import Warehouse
from tests.support import BASE_TIME, frame, hour, landed, payload, sorted_tuples


def filled(spark, root: str, batches: dict) -> Warehouse:
    quotes = [
        (text, created_at)
        for created_at, payloads in batches.items()
        for text in payloads
    ]
    rows = [landed(n, *quote) for n, quote in enumerate(quotes, 1)]
    warehouse = Warehouse(spark, root)
    run_catch_up(warehouse, quotes=frame(spark, LANDING, rows))
    return warehouse


def test_bronze_is_rebuilt_only_when_first_or_last_quote_is_retracted(spark, root):
    batches = {
        hour(0): [payload("early", 9), None],
        hour(24): [payload("early", 1), payload("inner", 2), payload("late", 3)],
        hour(48): [payload("inner", 9), payload("inner", 9), payload("late", 9), None],
        hour(72): [payload("inner", 4)],
    }
    warehouse = filled(spark, root, batches)
    (shard,) = warehouse.touched(
        BRONZE, warehouse.read(BRONZE).filter("coin_id = 'inner'")
    )
    unaffected_partition = Path(warehouse.path(BRONZE), f"coin_shard={shard}")
    files_before = sorted(unaffected_partition.iterdir())

    retract_batches(warehouse, find_failed_batches(warehouse), BASE_TIME)
    assert sorted_tuples(
        warehouse.read(BRONZE), "coin_id", "current_price", "last_updated"
    ) == [
        ("early", 1, hour(24)),
        ("inner", 4, hour(24)),
        ("late", 3, hour(24)),
    ]
    assert sorted_tuples(warehouse.read(SILVER), "ingestion_id") == [
        (3,),
        (4,),
        (5,),
        (10,),
    ]
    assert sorted(unaffected_partition.iterdir()) == files_before


def test_retraction_removes_staging_rows_with_null_coin_id_or_timestamp(spark, root):
    # Synthetic case: the id passes validation but is too long, so it is staged as NULL.
    oversized = payload("c" * 101)
    batches = {
        hour(0): [payload(), oversized],
        hour(24): [oversized, None],
        None: [oversized, None],
    }
    warehouse = filled(spark, root, batches)
    retract_batches(warehouse, find_failed_batches(warehouse), BASE_TIME)
    assert sorted_tuples(warehouse.read(STAGING), "ingestion_id", "coin_id") == [
        (1, "alpha"),
        (2, None),
    ]


def test_retraction_returns_no_rows_for_empty_input(spark, empty):
    assert queries.batch_retraction(spark, empty).isEmpty()
