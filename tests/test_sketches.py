"""Test that approximate queries match exact results within their documented error bounds."""

from collections import Counter
from datetime import timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, col, desc, struct, to_json, when

from marketlake.definitions import definition
from marketlake.functions.clock import stamp
from marketlake.monitoring.queries import quarantine_sample
from marketlake.monitoring.rejections import sample_rejections
from marketlake.schemas import LANDING, SILVER
from marketlake.sketches import queries
from marketlake.sketches.similarity import choose_lsh_params, find_similar_coins
from marketlake.sketches.summaries import (
    distinct_coins,
    find_frequent_coins,
    estimate_daily_quantiles,
)
from tests.support import (
    BASE_TIME,
    add_rows,
    frame,
    group_rows_by,
    landed,
    payload,
    read_rows,
    build_returns_matrix,
    make_snapshot,
    sql,
    sorted_tuples,
)


def checked_rows(folder) -> list[dict]:
    return sql(folder, definition("checked_rows")).to_arrow_table().to_pylist()


def assert_finds_similar_pairs(pairs_df, folder):
    returns = build_returns_matrix(folder)
    returns = returns[returns.any(axis=1)]
    unit_vectors = returns.div(np.linalg.norm(returns, axis=1), axis=0)
    cosines = (unit_vectors @ unit_vectors.T).rename_axis(columns="other").stack()
    exact = {
        (a, b): value for (a, b), value in cosines[cosines >= 0.9].items() if a < b
    }
    rows = pairs_df.collect()
    assert len({(a, b) for a, b, _ in rows}) == len(rows) >= 0.9 * len(exact) > 0
    assert all(similarity == pytest.approx(exact[a, b]) for a, b, similarity in rows)


def test_distinct_coins_per_period(spark, folder):
    quotes = [row for row in checked_rows(folder) if row["valid"] and row["fits"]]
    first_date = min(row["created_at"] for row in quotes).date()
    coins_by_period = {}
    for row in quotes:
        date = row["created_at"].date()
        for period in (
            ("day", date),
            ("week", date - timedelta(date.weekday())),
            ("all", first_date),
        ):
            coins_by_period.setdefault(period, []).append(row["coin_id"])
    expected = sorted(
        (*period, len(ids), len(set(ids))) for period, ids in coins_by_period.items()
    )
    assert sorted_tuples(queries.approx_distinct_coins(spark, folder)) == expected


def test_distinct_estimate_is_within_tolerance_and_ignores_duplicates(spark):
    quotes = spark.range(200_000).select(
        col("id").cast("string").alias("coin_id"), stamp(BASE_TIME).alias("created_at")
    )
    baseline = sorted_tuples(distinct_coins(quotes), "distinct_coins")
    assert (
        sorted_tuples(
            distinct_coins(quotes.union(quotes).repartition(3)), "distinct_coins"
        )
        == baseline
    )
    assert all(estimate == pytest.approx(200_000, rel=0.05) for (estimate,) in baseline)


def test_quantiles_are_input_values_within_rank_error_bound(spark, folder):
    snapshots_by_date = group_rows_by(
        read_rows(folder, "silver_snapshots"), "snapshot_date"
    )
    rows = queries.approx_cap_quantiles(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        product(snapshots_by_date, (1, 25, 50, 75, 99))
    )
    for row in rows:
        for column in ("market_cap", "current_price"):
            values = sorted(
                coin[column] for coin in snapshots_by_date[row.snapshot_date]
            )
            target_rank = row.percentile * len(values) / 100
            rank_errors = [
                abs(n - target_rank)
                for n, value in enumerate(values, 1)
                if value == row[column]
            ]
            assert (
                row.coins == len(values) and min(rank_errors) <= len(values) / 1000 + 1
            )


def test_quantiles_distinguish_decimals_beyond_double_precision(spark):
    silver = frame(
        spark,
        SILVER,
        [make_snapshot(f"c{n}", 0, cap=10**20 + n) for n in range(1, 1001)],
    )
    quantiles = sorted_tuples(estimate_daily_quantiles(silver), "market_cap")
    assert [cap - 10**20 for (cap,) in quantiles] == [10, 250, 500, 750, 990]


def test_frequent_coins_include_all_heavy_hitters_and_exclude_rare_ids(spark, folder):
    keys = [
        (row["created_at"].date(), row["texts"][0])
        for row in checked_rows(folder)
        if row["kinds"][0] == "VARCHAR" and row["texts"][0]
    ]
    counts = Counter(keys)
    totals = Counter(date for date, _ in keys)
    actual = {
        row[:2]: row[2:]
        for row in queries.approx_frequent_coins(spark, folder).collect()
    }
    assert {
        key for key, count in counts.items() if count >= 0.02 * totals[key[0]]
    } <= actual.keys()
    for key, (day_rows, estimate) in actual.items():
        assert day_rows == totals[key[0]] and counts[key] >= 0.01 * day_rows
        assert abs(estimate - counts[key]) <= 0.005 * day_rows


def test_frequent_coins_with_more_ids_than_counters(spark):
    coin_col = when(col("id") % 50 == 0, "heavy").when(col("id") % 101 == 0, "light")
    json_col = to_json(struct(coalesce(coin_col, col("id").cast("string")).alias("id")))
    landing = spark.range(200_000).select(
        json_col.alias("payload"), stamp(BASE_TIME).alias("created_at")
    )
    ((_, coin_id, day_rows, estimate),) = find_frequent_coins(landing).collect()
    assert (coin_id, day_rows) == ("heavy", 200_000) and abs(estimate - 4000) <= 1000


def test_finds_correlated_coins_in_sample_data(spark, large_sample):
    pairs_df = queries.approx_correlated_coins(spark, large_sample)
    assert_finds_similar_pairs(pairs_df, large_sample)


def test_skewed_lsh_bucket_is_split_into_blocks_without_losing_pairs(spark, tmp_path):
    rng = np.random.default_rng(1)
    log_returns = rng.normal(0, 0.05, (240, 40))
    log_returns[:80] = log_returns[0] + rng.normal(0, 0.015, (80, 40))
    log_returns[80] = 0
    rows = [
        make_snapshot(f"c{coin}", date, price)
        for (coin, date), price in np.ndenumerate(np.exp(log_returns.cumsum(axis=1)))
        if rng.random() > 0.02
    ]
    pairs_df = find_similar_coins(frame(spark, SILVER, rows), block_size=16)
    assert_finds_similar_pairs(pairs_df, add_rows(tmp_path, silver_snapshots=rows))


def test_lsh_params_grow_sublinearly_with_coin_count():
    assert (
        choose_lsh_params(0, 0.9, 0.001, 1024)
        == choose_lsh_params(1024, 0.9, 0.001, 1024)
        == (8, 21)
    )
    num_bits, num_hashes = choose_lsh_params(10**9, 0.9, 0.001, 1024)
    assert num_bits == 20 and num_hashes < 200


def test_stratified_sample_covers_every_failure_type(spark, folder):
    strata = {}
    for row in checked_rows(folder):
        strata.setdefault(",".join(row["failed_fields"]), {})[row["ingestion_id"]] = (
            row["payload"]
        )
    del strata[""]
    samples = group_rows_by(quarantine_sample(spark, folder).collect(), "failed_fields")
    assert samples.keys() == strata.keys()
    for name, rows in samples.items():
        size = min(20, len(strata[name]))
        assert sorted(row.draw_no for row in rows) == list(range(1, size + 1))
        assert {row.stratum_rows for row in rows} == {len(strata[name])}
        assert (
            len(
                {(row.ingestion_id, row.payload) for row in rows} & strata[name].items()
            )
            == size
        )


def test_sample_is_uniform_and_independent_of_partitioning(spark):
    landing = frame(spark, LANDING, [landed(n, payload(price=0)) for n in range(4000)])
    sample = sorted_tuples(
        sample_rejections(landing, size=400), "draw_no", "ingestion_id"
    )
    reordered = landing.repartition(5).sortWithinPartitions(desc("ingestion_id"))
    assert (
        sorted_tuples(sample_rejections(reordered, size=400), "draw_no", "ingestion_id")
        == sample
    )
    quartile_counts = Counter(ingestion_id // 1000 for _, ingestion_id in sample)
    assert all(70 <= quartile_counts[quartile] <= 130 for quartile in range(4))
