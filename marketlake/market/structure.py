"""Market concentration, market share and cap-weighted indexes."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    first,
    greatest,
    least,
    lit,
    product,
    row_number,
    struct,
    when,
)

from marketlake.functions.decimals import PERCENT_TYPE, safe_divide
from marketlake.operators.calendar import (
    global_date_window,
    day_range_window,
    join_per_date,
    cumulative_window,
    with_date_no,
    with_previous_snapshot,
)
from marketlake.operators.ordered import running
from marketlake.operators.reports import dominance


def compute_concentration(silver: DataFrame) -> DataFrame:
    """Compute daily Herfindahl index, top-ten share, coins needed for 90% of market cap, and Gini.

    Coins with equal market cap are pre-aggregated, so a frequent value cannot cause task skew.
    """
    cap = col("market_cap")
    group_size = col("copies")
    cap_groups = (
        silver.filter(cap > 0)
        .groupBy("snapshot_date", cap)
        .agg(count("*").alias("copies"), F.sum(cap).alias("block_cap"))
    )
    running_totals = running(
        cap_groups,
        ["snapshot_date"],
        [cap.desc()],
        F.sum,
        {"through": group_size, "covered": col("block_cap")},
    )
    n_coins = col("through_overall")
    n_larger = col("through") - group_size
    share = safe_divide(cap, col("covered_overall"))
    n_in_top_ten = greatest(least(group_size, 10 - n_larger), lit(0))

    # The larger coins' shortfall from 90% (scaled by 10), and how many of this group cover it.
    shortfall = col("covered_overall") * 9 - (col("covered") - col("block_cap")) * 10
    n_needed = call_function("div", shortfall, cap * 10) + (
        shortfall % (cap * 10) > 0
    ).cast("int")
    crosses_threshold = (shortfall > 0) & (shortfall <= col("block_cap") * 10)

    return running_totals.groupBy("snapshot_date").agg(
        F.sum(group_size).alias("coins"),
        F.sum(share * share * group_size).alias("hhi"),
        F.sum(share * n_in_top_ten).alias("top_ten_share"),
        F.min(when(crosses_threshold, n_larger + n_needed)).alias("coins_for_90"),
        F.sum(
            share * group_size * (n_coins - 2 * n_larger - group_size) / n_coins
        ).alias("gini"),
    )


def compute_share_changes(silver: DataFrame, days: int = 7) -> DataFrame:
    """Compare each coin's market share, rank and tier to its snapshot exactly ``days`` earlier."""
    metrics = struct("dominance_pct", "market_cap_rank", "market_cap_tier")
    previous = col("then")
    rank_gain = previous["market_cap_rank"].cast("bigint") - col("market_cap_rank")
    return (
        dominance(silver)
        .withColumn("then", first(metrics).over(day_range_window(-days, -days)))
        .filter(previous.isNotNull())
        .select(
            "snapshot_date",
            "coin_id",
            "dominance_pct",
            (col("dominance_pct") - previous["dominance_pct"])
            .try_cast(PERCENT_TYPE)
            .alias("dominance_change"),
            rank_gain.alias("rank_gain"),
            "market_cap_tier",
            previous["market_cap_tier"].alias("previous_tier"),
        )
    )


def compute_chained_index(
    silver: DataFrame, base: float = 1000.0, max_ratio: int = 5
) -> DataFrame:
    """Compute a chain-linked, cap-weighted price index over coins priced on consecutive dates.

    A price move of more than a factor of ``max_ratio`` is a bad tick and is excluded for that date.
    """
    price = col("current_price")
    previous_price = col("last_price")
    weight = col("last_cap")
    lagged = with_previous_snapshot(
        with_date_no(silver),
        last_no="date_no",
        last_price="current_price",
        last_cap="market_cap",
    )
    is_constituent = (
        (col("last_no") == col("date_no") - 1)
        & (previous_price > 0)
        & (weight > 0)
        & (price <= previous_price * max_ratio)
        & (price * max_ratio >= previous_price)
    )
    growth = safe_divide(
        F.sum(when(is_constituent, safe_divide(price, previous_price) * weight)),
        F.sum(when(is_constituent, weight.cast("double"))),
    )
    daily_growth = lagged.groupBy("snapshot_date").agg(
        count_if(is_constituent).alias("members"),
        coalesce(growth, lit(1.0)).alias("growth"),
    )
    index_level = base * product("growth").over(cumulative_window(global_date_window()))
    return daily_growth.withColumn("index_level", index_level)


def compute_capped_weights(silver: DataFrame, max_weight: float = 0.1) -> DataFrame:
    """Compute market cap index weights capped at ``max_weight``, redistributing the excess.

    No iteration is needed. If the m largest coins are capped, the rest share ``1 - m * max_weight``
    pro rata, and redistribution converges at the m that maximises their scale factor.
    """
    max_capped_coins = math.floor(1 / max_weight)
    cap = col("market_cap")
    coins = silver.filter(cap > 0)

    # Spark applies the row_number limit within each task first, which avoids shuffling every row.
    rank_window = Window.partitionBy("snapshot_date").orderBy(cap.desc(), "coin_id")
    top_coins = coins.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= max_capped_coins
    )
    daily_totals = coins.groupBy("snapshot_date").agg(
        F.sum(cap).alias("total"), count("*").alias("coins")
    )
    remaining_cap = col("total") - F.sum(cap).over(cumulative_window(rank_window))
    scale_factors = (
        join_per_date(top_coins, daily_totals)
        .withColumn("scale", safe_divide(1 - col("place") * max_weight, remaining_cap))
        .groupBy("snapshot_date", "total", "coins")
        .agg(greatest(F.max("scale"), safe_divide(lit(1), col("total"))).alias("scale"))
    )
    capped_weight = when(col("coins") <= max_capped_coins, 1 / col("coins")).otherwise(
        least(lit(max_weight), col("scale") * cap)
    )
    return join_per_date(coins, scale_factors).select(
        "snapshot_date",
        "coin_id",
        safe_divide(cap, col("total")).alias("raw_weight"),
        capped_weight.alias("capped_weight"),
    )
