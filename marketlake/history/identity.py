"""Coin identity: name history, shared symbols and alias groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lead, min_by, struct

from marketlake.functions.decimals import safe_divide
from marketlake.functions.market import market_cap_desc
from marketlake.functions.text import match_key
from marketlake.operators.calendar import with_streak_no
from marketlake.operators.components import connected_components
from marketlake.operators.lookup import join_group_aggregates
from marketlake.schemas import NAME_COLUMNS
from marketlake.session import materialize


def build_name_history(silver_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each coin's symbol and name. ``valid_to`` is exclusive."""
    valid_to = lead("valid_from").over(
        Window.partitionBy("coin_id").orderBy("version_no")
    )
    return (
        with_streak_no(silver_df, "version_no", struct(*NAME_COLUMNS))
        .groupBy("coin_id", "version_no", *NAME_COLUMNS)
        .agg(F.min("snapshot_date").alias("valid_from"), count("*").alias("snapshots"))
        .select(
            "coin_id",
            "version_no",
            *NAME_COLUMNS,
            "valid_from",
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
            "snapshots",
        )
    )


def find_shared_symbols(bronze_df: DataFrame) -> DataFrame:
    """Find coins that share a ticker, with its largest coin and each coin's market cap share."""
    coins_df = bronze_df.select(
        "coin_id", match_key(col("symbol")).alias("symbol_key"), "market_cap"
    )
    coins_df = coins_df.filter(col("symbol_key").isNotNull())
    symbol_stats_df = coins_df.groupBy("symbol_key").agg(
        count("*").alias("coins"),
        min_by("coin_id", market_cap_desc()).alias("leader_coin_id"),
        F.sum("market_cap").alias("symbol_cap"),
    )
    cap_share = safe_divide(col("market_cap"), col("symbol_cap"))
    return join_group_aggregates(
        coins_df, symbol_stats_df.filter("coins > 1"), ["symbol_key"]
    ).select(
        "coin_id", "symbol_key", "coins", "leader_coin_id", cap_share.alias("cap_share")
    )


def find_alias_groups(silver_df: DataFrame) -> DataFrame:
    """Group coins into connected components linked by any name they have ever shared.

    Each name is represented by its smallest ``coin_id``, and only renamed coins add edges between
    representatives. A name shared by a million coins is therefore a single node in the graph.
    """
    names_df = materialize(
        silver_df.select("coin_id", "coin_name")
        .distinct()
        .select("coin_id", match_key(col("coin_name")).alias("name_key"))
        .distinct()
    )
    representatives_df = (
        names_df.dropna().groupBy("name_key").agg(F.min("coin_id").alias("bearer"))
    )
    coin_representatives_df = materialize(
        join_group_aggregates(names_df, representatives_df, ["name_key"], "left").drop(
            "name_key"
        )
    )

    # A coin has at most one name per date, so the window partitions stay small.
    min_representative = (
        F.min("bearer").over(Window.partitionBy("coin_id")).alias("anchor")
    )
    components_df = connected_components(
        coin_representatives_df.select("bearer", min_representative)
    ).toDF("anchor", "root")
    coins_df = coin_representatives_df.groupBy("coin_id").agg(
        coalesce(F.min("bearer"), "coin_id").alias("anchor"),
        count_if(col("bearer") == col("coin_id")).alias("names_represented"),
    )
    members_df = join_group_aggregates(
        coins_df, components_df, ["anchor"], "left"
    ).withColumn("group_id", coalesce("root", "anchor"))
    group_stats_df = members_df.groupBy("group_id").agg(
        count("*").alias("group_size"), F.sum("names_represented").alias("group_names")
    )
    return join_group_aggregates(
        members_df.select("coin_id", "group_id"), group_stats_df, ["group_id"]
    )
