"""Market breadth and price direction: by coin, overall and by market cap tier."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    row_number,
    trunc,
    try_sum,
    when,
)

from marketlake.functions.decimals import safe_divide
from marketlake.functions.market import tier
from marketlake.operators.calendar import (
    global_date_window,
    before,
    coin_history_window,
    cumulative_window,
    with_previous_snapshot,
)
from marketlake.operators.ordered import median_of, rank_distinct_values
from marketlake.operators.reports import performers


def find_top_movers(silver: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` gainers and losers, breaking ties by market cap rank."""
    label = col("performance_label")
    change_pct = col("price_change_pct")
    movers = performers(silver).filter((label != "neutral") & change_pct.isNotNull())
    # Spark applies the row_number limit within each task first, which avoids shuffling every row.
    rank_window = Window.partitionBy("snapshot_date", label).orderBy(
        when(label == "gainer", -change_pct).otherwise(change_pct),
        "market_cap_rank",
        "coin_id",
    )
    return (
        movers.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "snapshot_date",
            "performance_label",
            "place",
            "coin_id",
            "current_price",
            "previous_price",
            "price_change_pct",
            "market_cap_rank",
        )
    )


def compute_breadth(silver: DataFrame) -> DataFrame:
    """Compute daily gainer/loser counts, advance-decline line, median change and new highs/lows."""
    price = col("current_price")
    label = col("performance_label")
    flags = {
        "gainers": label == "gainer",
        "losers": label == "loser",
        "neutrals": label == "neutral",
        "new_highs": price > F.max(price).over(before(coin_history_window())),
        "new_lows": price < F.min(price).over(before(coin_history_window())),
    }
    ranked_changes = rank_distinct_values(
        performers(silver).withColumns(flags),
        ["snapshot_date"],
        "price_change_pct",
        *[count_if(name).alias(name) for name in flags],
    )
    daily_stats = ranked_changes.groupBy("snapshot_date").agg(
        median_of("price_change_pct").alias("median_change_pct"),
        *[F.sum(name).alias(name) for name in flags],
    )
    advance_decline = F.sum(col("gainers") - col("losers")).over(
        cumulative_window(global_date_window())
    )
    return daily_stats.select(
        "snapshot_date",
        "gainers",
        "losers",
        "neutrals",
        advance_decline.alias("advance_decline"),
        "median_change_pct",
        "new_highs",
        "new_lows",
    )


def aggregate_by_tier(silver: DataFrame) -> DataFrame:
    """Aggregate daily size, market share, gainers and losers by tier, with an ``all`` total row."""
    label = col("performance_label")
    tier_stats = (
        performers(silver)
        .withColumn("tier", tier(col("market_cap_rank")))
        .groupingSets(
            [["snapshot_date", "tier"], ["snapshot_date"]], "snapshot_date", "tier"
        )
        .agg(
            count("*").alias("coins"),
            try_sum("market_cap").alias("market_cap"),
            count_if(label == "gainer").alias("gainers"),
            count_if(label == "loser").alias("losers"),
        )
    )
    # After aggregation, each date's window partition has at most four rows.
    daily_total_cap = F.max(when(col("tier").isNull(), col("market_cap"))).over(
        Window.partitionBy("snapshot_date")
    )
    return tier_stats.select(
        "snapshot_date",
        coalesce("tier", lit("all")).alias("market_cap_tier"),
        "coins",
        "market_cap",
        (safe_divide(col("market_cap"), daily_total_cap) * 100).alias("share_pct"),
        "gainers",
        "losers",
    )


def count_tier_transitions(silver: DataFrame) -> DataFrame:
    """Count monthly tier transitions between consecutive snapshots, including unchanged tiers."""
    lagged = with_previous_snapshot(
        silver.withColumn("to_tier", tier(col("market_cap_rank"))), from_tier="to_tier"
    )
    transition_keys = ["month_start", "from_tier", "to_tier"]
    # The data is still partitioned by coin, so the first count needs no shuffle.
    counts = (
        lagged.filter(col("from_tier").isNotNull())
        .withColumn("month_start", trunc("snapshot_date", "month"))
        .groupBy("coin_id", *transition_keys)
        .count()
        .groupBy(*transition_keys)
        .agg(F.sum("count").alias("transitions"), count("*").alias("coins"))
    )
    from_tier_total = F.sum("transitions").over(
        Window.partitionBy("month_start", "from_tier")
    )
    return counts.withColumn("probability", col("transitions") / from_tier_total)
