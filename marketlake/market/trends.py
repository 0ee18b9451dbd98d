"""Price trends per coin: moving averages, streaks, drawdowns and period returns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    count,
    date_from_unix_date,
    inline,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    nullifzero,
    sort_array,
    struct,
    trunc,
    unix_date,
    when,
    zeroifnull,
)

from marketlake.functions.decimals import safe_divide
from marketlake.operators.calendar import (
    before,
    coin_history_window,
    trailing_days_window,
    cumulative_window,
    with_streak_no,
)
from marketlake.operators.reports import performers


def compute_crossovers(
    silver: DataFrame, short_days: int = 7, long_days: int = 30
) -> DataFrame:
    """Compute short and long moving averages over calendar days and flag their crossovers."""
    sums = {
        f"sum_{days}": F.sum("current_price").over(trailing_days_window(days))
        for days in (short_days, long_days)
    }
    counts = {
        f"count_{days}": count("*").over(trailing_days_window(days))
        for days in (short_days, long_days)
    }
    windowed = silver.withColumns(sums | counts)
    short_sum, long_sum = map(col, sums)
    short_count, long_count = (col(name).cast("decimal(6,0)") for name in counts)
    # Cross-multiplied decimals compare the means exactly, so a constant price has no crossovers.
    scaled_diff = short_sum * long_count - long_sum * short_count
    trend = col("trend")
    previous_trend = last(nullifzero(trend), ignorenulls=True).over(
        before(coin_history_window())
    )
    crossover = when(
        trend * previous_trend == -1, when(trend == 1, "up").otherwise("down")
    )
    return windowed.select(
        "coin_id",
        "snapshot_date",
        safe_divide(short_sum, short_count).alias(f"mean_{short_days}"),
        safe_divide(long_sum, long_count).alias(f"mean_{long_days}"),
        when(scaled_diff > 0, 1).when(scaled_diff < 0, -1).otherwise(0).alias("trend"),
    ).withColumn("crossover", crossover)


def compute_smoothed_indicators(
    silver: DataFrame, spans: tuple[int, ...] = (12, 26), rsi_period: int = 14
) -> DataFrame:
    """Compute exponential moving averages and the relative strength index for each coin.

    Both are recursive, so window functions cannot express them. Each coin's history is collected
    into an array, and NumPy computes one time step at a time, vectorized over thousands of coins.
    """
    ema_columns = [f"ema_{span}" for span in spans]
    smoothed_columns = [*ema_columns, "gain", "loss"]
    alphas = np.array([2 / (span + 1) for span in spans] + [1 / rsi_period] * 2)

    def smooth_histories(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths = batch["days"].map(len).to_numpy()
            offsets = lengths.cumsum() - lengths
            days, prices, deltas = (
                np.concatenate(batch[name].to_numpy())
                for name in ("days", "prices", "moves")
            )
            series = np.column_stack(
                [prices] * len(spans) + [deltas.clip(0), (-deltas).clip(0)]
            )
            for step in range(1, lengths.max()):
                indices = offsets[lengths > step] + step
                current = series[indices]
                previous = series[indices - 1]
                # Gains and losses are NaN on the first snapshot, so smoothing starts on the second.
                series[indices] = np.where(
                    np.isnan(previous),
                    current,
                    alphas * current + (1 - alphas) * previous,
                )
            coin_ids = batch["coin_id"].to_numpy().repeat(lengths)
            yield pd.DataFrame(series, columns=smoothed_columns).assign(
                coin_id=coin_ids, day=days
            )

    price = col("current_price")
    point = struct(
        unix_date("snapshot_date").alias("days"),
        price.cast("double").alias("prices"),
        (price - lag(price).over(coin_history_window())).cast("double").alias("moves"),
    )
    histories = (
        silver.select("coin_id", point.alias("point"))
        .groupBy("coin_id")
        .agg(sort_array(collect_list("point")).alias("points"))
        .select("coin_id", "points.days", "points.prices", "points.moves")
    )
    smoothed_schema = ", ".join(f"{name} double" for name in smoothed_columns)
    return histories.mapInPandas(
        smooth_histories, f"coin_id string, day int, {smoothed_schema}"
    ).select(
        "coin_id",
        date_from_unix_date("day").alias("snapshot_date"),
        *ema_columns,
        (safe_divide(col("gain"), col("gain") + col("loss")) * 100).alias("rsi"),
    )


def compute_max_drawdowns(silver: DataFrame) -> DataFrame:
    """Compute each coin's maximum drawdown, with its peak, trough and recovery dates."""
    price = col("current_price")
    day = col("snapshot_date")
    peak = col("peak_price")
    coin_window = Window.partitionBy("coin_id")
    # Decimals, unlike doubles, make equal drawdowns tie. Scaling first keeps 24 decimal places.
    price_to_peak = (price * 10**8).cast("decimal(20,0)") * 10**10 / peak
    drawdown = when(price < peak, struct(price_to_peak, day, price, peak))
    drawdown_peak = col("worst.peak_price")
    trough_date = col("worst.snapshot_date")
    max_drawdowns = (
        silver.where(price > 0)
        .withColumn(
            "peak_price", F.max(price).over(cumulative_window(coin_history_window()))
        )
        .withColumn("worst", F.min(drawdown).over(coin_window))
        .groupBy("coin_id", "worst")
        .agg(
            F.min(when(price == drawdown_peak, day)).alias("peak_date"),
            F.min(when((day > trough_date) & (price >= drawdown_peak), day)).alias(
                "recovery_date"
            ),
        )
    )
    trough = col("worst.current_price")
    return max_drawdowns.select(
        "coin_id",
        zeroifnull(safe_divide(drawdown_peak - trough, drawdown_peak)).alias(
            "max_drawdown"
        ),
        "peak_date",
        drawdown_peak,
        trough_date.alias("trough_date"),
        trough.alias("trough_price"),
        "recovery_date",
    )


def find_streaks(silver: DataFrame, min_length: int = 3) -> DataFrame:
    """Find each coin's streaks of at least ``min_length`` consecutive gains or losses."""
    date_column = "snapshot_date"
    performance = performers(silver).withColumn(
        "is_last", lead(date_column).over(coin_history_window()).isNull()
    )
    return (
        with_streak_no(performance, "stretch", col("performance_label"))
        .where(col("performance_label") != "neutral")
        .groupBy("coin_id", "stretch", "performance_label")
        .agg(
            F.min(date_column).alias("start_date"),
            F.max(date_column).alias("end_date"),
            count("*").cast("int").alias("snapshots"),
            min_by("previous_price", date_column).alias("price_before"),
            max_by("current_price", date_column).alias("end_price"),
            bool_or("is_last").alias("ongoing"),
        )
        .where(col("snapshots") >= min_length)
        .select(
            "coin_id",
            "start_date",
            "end_date",
            "performance_label",
            "snapshots",
            "price_before",
            "end_price",
            "ongoing",
        )
    )


def aggregate_by_period(
    silver: DataFrame, period_kinds: tuple[str, ...] = ("week", "month")
) -> DataFrame:
    """Compute close, high, low and period-over-period return per coin and calendar period."""
    period_starts = [
        struct(
            lit(kind).alias("period_kind"),
            trunc("snapshot_date", kind).alias("period_start"),
        )
        for kind in period_kinds
    ]
    # Repartition by coin so the aggregation and the lag window share a single shuffle.
    aggregated = (
        silver.repartition("coin_id")
        .select("*", inline(array(*period_starts)))
        .groupBy("coin_id", "period_kind", "period_start")
        .agg(
            count("*").alias("snapshots"),
            max_by("current_price", "snapshot_date").alias("close_price"),
            F.max("current_price").alias("high_price"),
            F.min("current_price").alias("low_price"),
        )
    )
    period_window = Window.partitionBy("coin_id", "period_kind").orderBy("period_start")
    close = col("close_price")
    previous_close = col("previous_close")
    return aggregated.withColumn(
        "previous_close", lag(close).over(period_window)
    ).withColumn(
        "return_pct", safe_divide(close - previous_close, previous_close) * 100
    )
