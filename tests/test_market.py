"""Test recursive market metrics against iterative reference implementations."""

import pytest

from marketlake.market.queries import capped_index_weights, price_ema
from marketlake.market.structure import compute_capped_weights, compute_concentration
from marketlake.market.trends import compute_max_drawdowns
from marketlake.schemas import SILVER
from tests.support import (
    assert_same_rows,
    day,
    frame,
    group_rows_by,
    read_rows,
    make_snapshot,
    sorted_tuples,
)


def update_ema(previous, value, alpha):
    return value if previous is None else alpha * value + (1 - alpha) * previous


def reference_capped_weights(rows: list[dict], limit: float) -> list[tuple]:
    expected = []
    constituents = [row for row in rows if row["market_cap"] > 0]
    for date, coins in group_rows_by(constituents, "snapshot_date").items():
        total_cap = sum(row["market_cap"] for row in coins)
        raw_weights = [float(row["market_cap"] / total_cap) for row in coins]
        weights = (
            raw_weights
            if len(raw_weights) * limit > 1
            else [1 / len(raw_weights)] * len(raw_weights)
        )
        while len(raw_weights) * limit > 1 and max(weights) > limit:
            uncapped_total = sum(weight for weight in weights if weight < limit)
            remaining_weight = 1 - limit * sum(weight >= limit for weight in weights)
            weights = [
                limit if weight >= limit else weight * remaining_weight / uncapped_total
                for weight in weights
            ]
        expected += [
            (date, row["coin_id"], *pair)
            for row, *pair in zip(coins, raw_weights, weights)
        ]
    return expected


def test_ema_and_rsi_match_iterative_reference(spark, folder):
    expected = []
    for coin_id, history in group_rows_by(
        read_rows(folder, "silver_snapshots"), "coin_id"
    ).items():
        fast_ema = slow_ema = avg_gain = avg_loss = prev_price = None
        for row in sorted(history, key=lambda row: row["snapshot_date"]):
            price = row["current_price"]
            fast_ema = update_ema(fast_ema, float(price), 2 / 13)
            slow_ema = update_ema(slow_ema, float(price), 2 / 27)
            if prev_price is not None:
                avg_gain = update_ema(
                    avg_gain, float(max(price - prev_price, 0)), 1 / 14
                )
                avg_loss = update_ema(
                    avg_loss, float(max(prev_price - price, 0)), 1 / 14
                )
            rsi = (
                100 * avg_gain / (avg_gain + avg_loss) if avg_gain or avg_loss else None
            )
            expected.append((coin_id, row["snapshot_date"], fast_ema, slow_ema, rsi))
            prev_price = price
    assert_same_rows(price_ema(spark, folder).collect(), expected)


def test_capped_weights_match_iterative_redistribution(spark, folder):
    expected = reference_capped_weights(read_rows(folder, "silver_snapshots"), 0.1)
    assert_same_rows(capped_index_weights(spark, folder).collect(), expected)


@pytest.mark.parametrize("limit", [0.1, 0.3])
def test_capped_weights_with_few_coins_and_with_cascading_caps(spark, limit):
    caps_by_day = {
        0: [5, 1],
        1: [4**n for n in range(10)],
        2: [4**n for n in range(11)],
        3: [7] * 12,
    }
    rows = [
        make_snapshot(f"c{n}", date, cap=cap)
        for date in caps_by_day
        for n, cap in enumerate(caps_by_day[date])
    ]
    weights_df = compute_capped_weights(frame(spark, SILVER, rows), limit)
    assert_same_rows(weights_df.collect(), reference_capped_weights(rows, limit))


def test_ninety_percent_threshold_is_exact_with_tied_market_caps(spark):
    caps_by_day = {0: ["0.10"] * 30, 1: ["0.90", "0.10"], 2: ["8.99", "1.01"]}
    rows = [
        make_snapshot(f"c{n}", date, cap=cap)
        for date in caps_by_day
        for n, cap in enumerate(caps_by_day[date])
    ]
    actual = sorted_tuples(
        compute_concentration(frame(spark, SILVER, rows)),
        "snapshot_date",
        "coins_for_90",
    )
    assert actual == [(day(0), 27), (day(1), 1), (day(2), 2)]


def test_max_drawdown_breaks_ties_by_earliest_date(spark):
    prices = ["0.3", "0.3", "0.1", "0", "0.3", "3", "1"]
    rows = [make_snapshot("a", date, price) for date, price in enumerate(prices)]
    drawdowns_df = compute_max_drawdowns(frame(spark, SILVER, rows))
    assert sorted_tuples(drawdowns_df, "peak_date", "trough_date", "recovery_date") == [
        (day(0), day(2), day(4))
    ]
