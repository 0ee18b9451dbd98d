"""Consistency checks on stored layers: ranks, bronze/silver reconciliation and price outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    get,
    lit,
    min_by,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from marketlake.functions.market import market_cap_desc
from marketlake.operators.calendar import day_range_window
from marketlake.operators.lookup import join_group_aggregates
from marketlake.operators.merge import latest_per_key
from marketlake.operators.ordered import running
from marketlake.schemas import MEASURE_COLUMNS


def check_top_coin(silver: DataFrame) -> DataFrame:
    """Check whether each date's rank 1 coin is missing, tied or not the largest by market cap."""
    is_rank_one = col("market_cap_rank") == 1
    verdict = (
        when(col("rank_one_rows") == 0, "missing")
        .when(col("rank_one_rows") > 1, "shared")
        .when(col("top_coin_id") != col("largest_coin_id"), "not_largest")
        .otherwise("ok")
    )
    return (
        silver.groupBy("snapshot_date")
        .agg(
            count_if(is_rank_one).alias("rank_one_rows"),
            min_by("coin_id", when(is_rank_one, market_cap_desc())).alias(
                "top_coin_id"
            ),
            min_by("coin_id", market_cap_desc()).alias("largest_coin_id"),
        )
        .withColumn("verdict", verdict)
    )


def find_rank_mismatches(silver: DataFrame) -> DataFrame:
    """Find snapshots whose reported rank is tied or differs from the computed market cap rank."""
    rank_keys = ["snapshot_date", "market_cap_rank"]
    # Explode each coin into two rows: adds=0 reads the running count and adds=1 increments it. For
    # equal caps all reads sort first, so ties get the same rank without being sent to one task.
    running_counts = running(
        silver.select(
            *rank_keys, "coin_id", "market_cap", explode(lit([0, 1])).alias("adds")
        ),
        ["snapshot_date"],
        [desc("market_cap"), "adds", "coin_id"],
        F.sum,
        {"larger": col("adds")},
    )
    ranked = running_counts.filter("adds = 0").withColumn(
        "computed_rank", col("larger") + 1
    )
    tied_ranks = (
        silver.groupBy(*rank_keys).agg(count("*").alias("coins")).filter("coins > 1")
    )
    return (
        join_group_aggregates(ranked, tied_ranks, rank_keys, "left")
        .select(
            "snapshot_date",
            "coin_id",
            "market_cap_rank",
            "computed_rank",
            (col("market_cap_rank") - col("computed_rank")).alias("rank_gap"),
            coalesce("coins", lit(1)).alias("coins_at_rank"),
        )
        .filter("rank_gap <> 0 OR coins_at_rank > 1")
    )


def reconcile(bronze: DataFrame, silver: DataFrame, silver_cursor: int) -> DataFrame:
    """Compare each coin's current state in bronze with its latest snapshot in silver."""
    measures = struct(*MEASURE_COLUMNS)
    current_state = bronze.select("coin_id", "ingestion_id", measures.alias("bronze"))
    history = silver.select("coin_id", "snapshot_date", measures.alias("silver"))
    verdict = (
        when(col("bronze").isNull(), "missing_in_bronze")
        .when(col("ingestion_id") > silver_cursor, "pending")
        .when(col("silver").isNull(), "missing_in_silver")
        .when(col("bronze") == col("silver"), "equal")
        .otherwise("different")
    )
    latest_snapshots = latest_per_key(history, ["coin_id"], ["snapshot_date"])
    return current_state.join(latest_snapshots, "coin_id", "full").select(
        "coin_id",
        verdict.alias("verdict"),
        col("bronze.current_price").alias("bronze_price"),
        col("silver.current_price").alias("silver_price"),
        "snapshot_date",
    )


def find_spikes(
    silver: DataFrame, days: int = 3, factor: int = 5, min_neighbours: int = 3
) -> DataFrame:
    """Find prices at least ``factor`` times above or below the surrounding ``days``' median."""
    price = col("current_price")
    neighbour_prices = col("nearby")
    neighbour_count = size("nearby")
    preceding_prices = collect_list(price).over(day_range_window(-days, -1))
    following_prices = collect_list(price).over(day_range_window(1, days))
    # Use twice the median, which still has eight decimal places, to keep the comparisons exact.
    middle_pair_sum = get(neighbour_prices, shiftright(neighbour_count - 1, 1)) + get(
        neighbour_prices, shiftright(neighbour_count, 1)
    )
    twice_median = col("twice_median")
    direction = when(price * 2 >= twice_median * factor, "up").when(
        price * 2 * factor <= twice_median, "down"
    )
    return (
        silver.withColumn(
            "nearby", sort_array(concat(preceding_prices, following_prices))
        )
        .withColumn("twice_median", middle_pair_sum)
        .filter(
            (neighbour_count >= min_neighbours)
            & (twice_median > 0)
            & direction.isNotNull()
        )
        .select(
            "coin_id",
            "snapshot_date",
            price,
            (twice_median.cast("double") / 2).alias("median_price"),
            neighbour_count.alias("neighbours"),
            direction.alias("direction"),
        )
    )
