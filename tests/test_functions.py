"""Test scalar column expressions against exact arithmetic in Python."""

import math
import random
from datetime import UTC, datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import array, col, lit

from marketlake.functions.clock import duration_seconds, fetch_slot, parse_utc, stamp
from marketlake.functions.decimals import mean_price, percent
from marketlake.functions.market import change_pct, direction, tier
from marketlake.functions.text import failure_text, match_key
from tests.support import settings


def evaluate(spark, schema, rows, function):
    input_df = spark.createDataFrame(rows, schema)
    return [
        value
        for (value,) in input_df.select(function(*map(col, input_df.columns))).collect()
    ]


def to_scaled_decimal(unscaled: int, scale: int) -> Decimal:
    return Decimal(f"{unscaled}e-{scale}")


def round_half_away_from_zero(value: Fraction, scale: int) -> Decimal:
    unscaled = math.floor(abs(value) * 10**scale + Fraction(1, 2))
    return to_scaled_decimal(unscaled if value > 0 else -unscaled, scale)


def exact_percent(part: int, whole: int) -> Decimal | None:
    result = (
        round_half_away_from_zero(Fraction(100 * part, whole), 4) if whole else None
    )
    return result if result is not None and abs(result) < 10**6 else None


def near_ties(precision: int) -> list[tuple[int, int]]:
    """Generate (part, whole) pairs whose percentages are at, just below and just above a rounding tie."""
    rng, pairs = random.Random(precision), []
    for _ in range(100):
        factor = rng.randrange(1, 10 ** (precision - 7))
        part, sign = factor * (2 * rng.randrange(10**6) + 1), rng.choice([1, -1])
        pairs += [(sign * (part + offset), factor * 2 * 10**6) for offset in (-1, 0, 1)]
    return pairs


def test_percent_avoids_double_rounding(spark):
    pairs = near_ties(30) + [
        (123454996, 10**10),
        (1, 0),
        (0, 0),
        (1, -3),
        (10**30 - 1, 1),
    ]
    rows = [
        (to_scaled_decimal(part, 2), to_scaled_decimal(whole, 2))
        for part, whole in pairs
    ]
    percentages = evaluate(
        spark, "part decimal(30,2), whole decimal(30,2)", rows, percent
    )
    assert percentages == [exact_percent(*pair) for pair in pairs]


def test_change_pct_avoids_double_rounding_and_is_null_on_overflow(spark):
    boundary_pairs = [(10**12 - offset, 10**8) for offset in (0, 50, 51)]
    pairs = near_ties(20) + boundary_pairs + [(5, 0), (10**20 - 2, 1)]
    rows = [
        (to_scaled_decimal(previous + delta, 8), to_scaled_decimal(previous, 8))
        for delta, previous in pairs
    ]
    changes = evaluate(
        spark, "now decimal(20,8), before decimal(20,8)", rows, change_pct
    )
    assert changes == [exact_percent(*pair) for pair in pairs]


def test_mean_price_avoids_double_rounding_with_large_counts(spark):
    pairs = [(1, 2), (-1, 2), (4, 3), (0, 5), (3 * (10**20 - 1), 3)]
    pairs += [(123 * 10**10 + 5 * 10**9 + offset, 10**10) for offset in (-1, 0, 1)]
    rows = [(to_scaled_decimal(total, 8), count) for total, count in pairs]
    means = evaluate(spark, "total decimal(30,8), coins bigint", rows, mean_price)
    assert means == [
        round_half_away_from_zero(Fraction(total, count * 10**8), 8)
        for total, count in pairs
    ]


def test_tier_and_direction_labels(spark):
    ranks = [(0,), (10,), (11,), (50,), (51,)]
    assert evaluate(spark, "rank int", ranks, tier) == [
        "large",
        "large",
        "mid",
        "mid",
        "small",
    ]
    price_pairs = [(1, 0), (1, 2), (1, 1), (1, None)]
    labels = evaluate(spark, "now int, before int", price_pairs, direction)
    assert labels == ["gainer", "loser", "neutral", "neutral"]


def test_match_key_only_trims_spaces_and_lowercases_ascii(spark):
    texts = [("  BtC ",), ("\tÉA",), ("   ",), (None,)]
    assert evaluate(spark, "text string", texts, match_key) == [
        "btc",
        "\tÉa",
        None,
        None,
    ]


def test_failure_text_uses_defaults_for_nulls(spark):
    failures = [("load", ""), (None, None)]
    messages = evaluate(spark, "task string, error string", failures, failure_text)
    assert messages == ["[task: load] ", "[task: unknown] Unknown error"]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_time_arithmetic_ignores_session_time_zone(spark, zone):
    # In New York this hour is skipped by daylight saving.
    start = datetime(2025, 3, 9, 2, 30)
    end_times = [
        start + timedelta(seconds=seconds) for seconds in (2.5, 3.5, 12.6, -2.5, 3600)
    ]
    fetch_times = [
        datetime(2025, 3, 9, 5, 59, 59, 999999),
        datetime(2025, 3, 9, 6, tzinfo=UTC),
    ]
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        result_df = spark.range(1).select(
            array(*[duration_seconds(stamp(start), stamp(end)) for end in end_times]),
            array(
                *[
                    fetch_slot(stamp(ts)) - fetch_slot(stamp(start))
                    for ts in fetch_times
                ]
            ),
            parse_utc(lit("2025-03-09T02:30:00.000Z")),
            stamp(datetime(2025, 3, 9, 4, 30, tzinfo=timezone(timedelta(hours=2)))),
        )
        assert tuple(result_df.first()) == ([2, 4, 13, -2, 3600], [0, 1], start, start)


def test_parse_utc_returns_null_for_invalid_timestamps_and_formats(spark):
    texts = [
        "2025-02-29T00:00:00.000Z",
        "2025-04-01T24:00:00.000Z",
        "2025-04-01T00:00:00Z",
        "2025-04-01T00:00:00.0000Z",
        "2025-04-01T00:00:00.000Z\n",
        "unknown",
    ]
    assert (
        evaluate(spark, "text string", [(text,) for text in texts], parse_utc)
        == [None] * 6
    )
