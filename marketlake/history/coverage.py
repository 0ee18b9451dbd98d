"""Coin coverage in the daily history: gap detection, forward fill and churn."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    lag,
    lead,
    lit,
    sequence,
)

from marketlake.operators.calendar import (
    global_date_window,
    coin_history_window,
    with_date_no,
    with_previous_snapshot,
)
from marketlake.schemas import MEASURE_COLUMNS


def find_gaps(silver_df: DataFrame) -> DataFrame:
    """Find gaps in each coin's history and count their feed outage days (no coin was quoted)."""
    lagged_df = with_previous_snapshot(
        with_date_no(silver_df),
        date_before="snapshot_date",
        date_no_before="date_no",
        price_before="current_price",
    )
    missing_days = datediff("snapshot_date", "date_before") - 1
    feed_active_days = col("date_no") - col("date_no_before") - 1
    return lagged_df.filter(missing_days > 0).select(
        "coin_id",
        date_add("date_before", 1).alias("gap_start"),
        date_sub("snapshot_date", 1).alias("gap_end"),
        missing_days.alias("missing_days"),
        (missing_days - feed_active_days).alias("feed_outage_days"),
        "price_before",
        col("current_price").alias("price_after"),
    )


def forward_fill(silver_df: DataFrame) -> DataFrame:
    """Forward-fill each coin's history to one row per day from its first snapshot to its last."""
    days_until_next = datediff(
        lead("snapshot_date").over(coin_history_window()), "snapshot_date"
    )
    return (
        silver_df.withColumn("days_held", coalesce(days_until_next, lit(1)))
        .withColumn("days_stale", explode(sequence(lit(0), col("days_held") - 1)))
        .select(
            "coin_id",
            date_add("snapshot_date", "days_stale").alias("snapshot_date"),
            *MEASURE_COLUMNS,
            col("snapshot_date").alias("source_date"),
            "days_stale",
        )
    )


def compute_churn(silver_df: DataFrame) -> DataFrame:
    """Count new, retained, returning and dropped coins per date, versus the previous snapshot."""
    date_no_diff = col("date_no") - lag("date_no").over(coin_history_window())
    flagged_df = with_date_no(silver_df).withColumns(
        {
            "absence": date_no_diff,
            "is_last": lead("date_no").over(coin_history_window()).isNull(),
        }
    )
    daily_counts_df = flagged_df.groupBy("snapshot_date").agg(
        count("*").alias("coins"),
        count_if(col("absence").isNull()).alias("new_coins"),
        count_if(col("absence") == 1).alias("stayed"),
        count_if(col("absence") > 1).alias("returned"),
        count_if("is_last").alias("leaving"),
    )
    return daily_counts_df.withColumns(
        {
            "dropped": lag("coins", default=0).over(global_date_window())
            - col("stayed"),
            "dropped_for_good": lag("leaving", default=0).over(global_date_window()),
        }
    ).drop("leaving")
