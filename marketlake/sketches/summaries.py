"""Distinct counts, quantiles and heavy hitters from fixed-size sketches.

Each task keeps one sketch per date, so only sketches are shuffled, never rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
)

from marketlake.functions.clock import to_utc_date
from marketlake.functions.json_text import string_field, with_payload_fields
from marketlake.operators.calendar import join_per_date
from marketlake.operators.ordered import running


def distinct_coins(quotes_df: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Estimate the number of distinct coins quoted per day, per week and overall.

    A theta sketch keeps the ``2 ** lg_nom_entries`` smallest hashes. It is exact up to that many
    coins, has a standard error of 0.8% beyond that, and is unaffected by duplicates or row order.
    Weekly and overall counts come from unions of the daily sketches.
    """
    daily_df = quotes_df.groupBy(to_utc_date("created_at").alias("day")).agg(
        count("*").alias("quotes"),
        theta_sketch_agg("coin_id", lg_nom_entries).alias("sketch"),
    )
    period_starts = {
        "day": col("day"),
        "week": trunc("day", "week"),
        "all": lit(None).cast("date"),
    }
    periods = [
        struct(lit(k).alias("period_kind"), v.alias("start"))
        for k, v in period_starts.items()
    ]
    return (
        daily_df.select("*", inline(array(*periods)))
        .groupBy("period_kind", "start")
        .agg(
            coalesce("start", F.min("day")).alias("period_start"),
            F.sum("quotes").alias("quotes"),
            theta_sketch_estimate(theta_union_agg("sketch", lg_nom_entries)).alias(
                "distinct_coins"
            ),
        )
        .drop("start")
    )


def estimate_daily_quantiles(
    silver_df: DataFrame,
    percentiles: tuple[int, ...] = (1, 25, 50, 75, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate daily market cap and price percentiles with relative rank error ``1 / accuracy``.

    The sketch stores doubles, and many high-precision decimals can round to the same double. A
    second scan counts the rows below each estimate and picks among the tied decimals by exact rank.
    """
    measures = ("market_cap", "current_price")
    fractions = [percentile / 100 for percentile in percentiles]
    estimates_df = silver_df.groupBy("snapshot_date").agg(
        count("*").alias("coins"),
        *[
            percentile_approx(col(name).cast("double"), fractions, accuracy).alias(
                f"{name}_at"
            )
            for name in measures
        ],
    )

    def build_rank_entry(name: str, index: int) -> Column:
        """Build a struct for ranking a value against the estimate, or NULL if it is greater.

        Values below the estimate are nulled out, so they aggregate into a single row.
        """
        estimate = col(f"{name}_at")[index]
        value = col(f"{name}_double")
        tied_values = [
            when((value == estimate) & lit(m == name), col(m)).alias(m)
            for m in measures
        ]
        labels = lit(percentiles[index]).alias("percentile"), lit(name).alias("measure")
        return when(value <= estimate, struct(*labels, *tied_values))

    double_cols = {f"{name}_double": col(name).cast("double") for name in measures}
    rank_entries = [
        build_rank_entry(name, index)
        for name in measures
        for index in range(len(percentiles))
    ]
    group_keys = ["snapshot_date", "percentile", "coins"]
    counts_df = (
        join_per_date(silver_df.withColumns(double_cols), estimates_df)
        .select("snapshot_date", "coins", inline(array(*rank_entries)))
        .filter(isnotnull("measure"))
        .groupBy(*group_keys, "measure", *measures)
        .count()
    )
    ranked_df = running(
        counts_df, [*group_keys, "measure"], measures, F.sum, {"position": col("count")}
    )
    reaches_rank = expr("position * 100 >= percentile * coins")
    quantile_cols = [
        coalesce(F.min(when(reaches_rank, col(m))), F.max(m)).alias(m) for m in measures
    ]
    return ranked_df.groupBy(*group_keys).agg(*quantile_cols)


def find_frequent_coins(landing_df: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Find coin ids with about ``min_share`` or more of a day's landing rows, valid or not.

    The frequent-items sketch uses 10,000 counters, so its error is at most 0.03% of the day's rows.
    """
    coin_ids_df = with_payload_fields(landing_df, strings=("id",)).select(
        to_utc_date("created_at").alias("load_date"),
        string_field("id").alias("coin_id"),
    )
    top_k = call_function(
        "approx_top_k", "coin_id", lit(int(2 / min_share)), lit(10_000)
    )
    return (
        coin_ids_df.filter(col("coin_id") != "")
        .groupBy("load_date")
        .agg(count("*").alias("day_rows"), top_k.alias("top"))
        .select(
            "load_date", "day_rows", inline("top").alias("coin_id", "estimated_rows")
        )
        .filter(col("estimated_rows") >= col("day_rows") * min_share)
        .select("load_date", "coin_id", "day_rows", "estimated_rows")
    )
