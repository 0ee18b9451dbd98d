"""Per-coin forecasts of next-day direction, next-week volatility and delisting risk.

Each is a backtest split at ``cutoff``. Models are trained only on snapshots up to the cutoff,
features use only trailing data, and predictions are returned with the actual outcomes.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    first,
    greatest,
    lit,
    log1p,
    nanvl,
    when,
    zeroifnull,
)

from marketlake.market.returns import daily_returns, with_returns
from marketlake.models.linear import fit_logistic_regression, fit_linear_regression
from marketlake.operators.calendar import day_range_window, trailing_days_window
from marketlake.session import materialize

_KEY_COLUMNS = ("coin_id", "snapshot_date")


def _trailing_mean(value: Column, days: int) -> Column:
    return zeroifnull(avg(value.cast("double")).over(trailing_days_window(days)))


def _build_examples(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    return df.select(
        *_KEY_COLUMNS, *[value.alias(name) for name, value in columns.items()]
    )


def next_day_gains(silver: DataFrame, cutoff: date) -> DataFrame:
    """Predict the probability of a next-day gain from ``cutoff`` on, with the actual outcome.

    Momentum features cover several windows and are scaled by the coin's mean absolute return.
    """
    daily_return = col("daily_return")
    day = col("snapshot_date")
    volatility = _trailing_mean(F.abs(daily_return), 30) + 1e-4
    features = {
        f"momentum_{days}": _trailing_mean(daily_return, days) / volatility
        for days in (1, 3, 7, 21)
    }
    features["gain_share"] = _trailing_mean(daily_return > 0, 21)
    features["flat_share"] = _trailing_mean(daily_return == 0, 7)
    label = first(daily_return).over(day_range_window(1, 1)) > 0
    examples = materialize(
        _build_examples(daily_returns(silver), {**features, "gained": label}).dropna()
    )
    probability = fit_logistic_regression(
        examples.filter(day < cutoff), list(features), col("gained")
    )
    return examples.filter(day >= cutoff).select(
        *_KEY_COLUMNS, "gained", probability.alias("probability")
    )


def coming_moves(silver: DataFrame, cutoff: date, horizon: int = 7) -> DataFrame:
    """Forecast each coin's mean absolute daily return over the next ``horizon`` days.

    Returns predicted and actual values from ``cutoff`` on. ``baseline_move``, the mean over all
    training examples, is a naive benchmark.
    """
    abs_return = F.abs("daily_return")
    day = col("snapshot_date")
    horizon_window = day_range_window(1, horizon)
    label = when(
        count("*").over(horizon_window) == horizon, avg(abs_return).over(horizon_window)
    )
    features = {
        f"move_{days}": _trailing_mean(abs_return, days) for days in (5, 14, 60)
    }
    examples = materialize(
        _build_examples(
            daily_returns(silver), {**features, "actual_move": label}
        ).dropna()
    )
    training = examples.filter(day <= cutoff - timedelta(horizon))
    (baseline,) = training.agg(avg("actual_move")).first()
    forecast = fit_linear_regression(
        training, list(features), col("actual_move"), col("move_60")
    )
    return examples.filter(day >= cutoff).select(
        *_KEY_COLUMNS,
        "actual_move",
        lit(baseline).cast("double").alias("baseline_move"),
        greatest(nanvl(forecast, col("move_60")), lit(0.0)).alias("predicted_move"),
    )


def dropout_risk(
    silver: DataFrame, cutoff: date, absent: tuple[int, int] = (15, 21)
) -> DataFrame:
    """Predict the probability that each coin quoted on ``cutoff`` is delisted from the feed.

    A coin counts as delisted if it has no snapshot in the ``absent`` range of days after that date.
    Delisted coins tend to be small and declining, so the features are market cap, trend, volatility
    and how regularly the coin has been quoted.
    """
    daily_return = col("daily_return")
    day = col("snapshot_date")
    features = {
        f"trend_{days}": _trailing_mean(daily_return, days) for days in (7, 14, 30)
    }
    features |= {
        "gain_share": _trailing_mean(daily_return > 0, 14),
        "flat_share": _trailing_mean(daily_return == 0, 7),
        "turbulence": _trailing_mean(F.abs(daily_return), 30),
        "log_cap": log1p(greatest("market_cap", lit(0))),
        "broken_days": _trailing_mean(daily_return.isNull(), 14),
    }
    label = count("*").over(day_range_window(*absent)) == 0
    is_label_known = day <= cutoff - timedelta(absent[1])
    examples = materialize(
        _build_examples(with_returns(silver), {**features, "gone": label}).filter(
            is_label_known | (day == cutoff)
        )
    )
    risk = fit_logistic_regression(
        examples.filter(is_label_known), list(features), col("gone")
    )
    return examples.filter(day == cutoff).select("coin_id", "gone", risk.alias("risk"))
