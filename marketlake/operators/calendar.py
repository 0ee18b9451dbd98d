"""Windows and joins whose size is bounded by the number of calendar dates.

The daily history has at most one row per coin and date. A century has 36,525 dates, so a single
coin's history and a per-date table both stay small regardless of the number of coins. The number
of coins per date is unbounded, so no window in this module is partitioned by date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import broadcast, count_if, lag, row_number, unix_date


def coin_history_window() -> WindowSpec:
    """Return a window partitioned by coin and ordered by snapshot date."""
    return Window.partitionBy("coin_id").orderBy("snapshot_date")


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Set the frame of ``window`` to all preceding rows and the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(window: WindowSpec) -> WindowSpec:
    """Set the frame of ``window`` to all preceding rows, excluding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def day_range_window(start: int, end: int) -> WindowSpec:
    """Return a per-coin window from ``start`` to ``end`` calendar days after the current row."""
    window = Window.partitionBy("coin_id").orderBy(unix_date("snapshot_date"))
    return window.rangeBetween(start, end)


def trailing_days_window(days: int) -> WindowSpec:
    """Return a per-coin window of ``days`` calendar days ending on the current row's date."""
    return day_range_window(1 - days, 0)


def global_date_window() -> WindowSpec:
    """Return an unpartitioned window ordered by date. Use only on data with one row per date."""
    return Window.orderBy("snapshot_date")


def join_per_date(
    df: DataFrame,
    date_lookup: DataFrame,
    how: str = "inner",
    date_col: str = "snapshot_date",
) -> DataFrame:
    """Broadcast join ``date_lookup``, which has a fixed number of rows per date, to ``df``."""
    return df.join(broadcast(date_lookup), date_col, how)


def with_date_no(silver: DataFrame) -> DataFrame:
    """Add ``date_no``, a sequential index of snapshot dates that skips dates with no data."""
    dates = silver.select("snapshot_date").distinct()
    return join_per_date(
        silver, dates.withColumn("date_no", row_number().over(global_date_window()))
    )


def with_previous_snapshot(silver: DataFrame, **columns: str) -> DataFrame:
    """Add per-coin lagged columns, given as ``new_name="column"``, regardless of date gaps."""
    window = coin_history_window()
    return silver.withColumns(
        {
            output_col: lag(input_col).over(window)
            for output_col, input_col in columns.items()
        }
    )


def with_streak_no(silver: DataFrame, output_col: str, value: Column) -> DataFrame:
    """Number each coin's streaks of consecutive snapshots with equal ``value``, starting at 1."""
    is_streak_start = ~value.eqNullSafe(lag(value).over(coin_history_window()))
    streak_no = (
        count_if(output_col).over(cumulative_window(coin_history_window())).cast("int")
    )
    return silver.withColumn(output_col, is_streak_start).withColumn(
        output_col, streak_no
    )
