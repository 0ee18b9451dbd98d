"""Daily regression of rank on market cap, and imputation of missing ranks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log1p, percentile_approx

from marketlake.functions.clock import to_utc_date
from marketlake.functions.json_text import field_text
from marketlake.operators.lookup import join_group_aggregates
from marketlake.operators.quotes import QUOTE_COLUMNS, with_quote_columns
from marketlake.operators.validation import meets, quote_rules, with_rule_fields
from marketlake.session import materialize

_RANK_COLUMN = "market_cap_rank"
# Each bin spans about 1% of market cap, so even the largest possible cap has an index below 6,500.
_BINS_PER_LOG_UNIT = 100


def with_expected_rank(df: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add the rank expected from each row's market cap and date to ``df``, a subset of ``quotes``.

    For each ``load_date``, an isotonic regression is fitted to the median rank of each market cap
    bin, so the expected rank never increases with market cap. Quotes with a NULL rank are excluded
    from the fit, and a date with no ranked quotes gets NULL.
    """

    def fit_isotonic_curve(bins: pd.DataFrame) -> pd.DataFrame:
        ranked_bins = bins[bins["ranked"] > 0].sort_values("cap_bin")
        if ranked_bins.empty:
            return bins[["load_date", "cap_bin"]].assign(expected_rank=None)
        # Pool adjacent violators: merge with the previous pool while rank would increase with cap.
        pools = []
        for rank, count in zip(ranked_bins["typical"], ranked_bins["ranked"]):
            log_rank = np.log(max(rank, 1))
            weight = np.sqrt(count)
            width = 1
            while pools and pools[-1][0] < log_rank:
                prev_log_rank, prev_weight, prev_width = pools.pop()
                log_rank = (log_rank * weight + prev_log_rank * prev_weight) / (
                    weight + prev_weight
                )
                weight = weight + prev_weight
                width = width + prev_width
            pools.append((log_rank, weight, width))
        log_ranks, _, widths = zip(*pools)
        curve = np.interp(
            bins["cap_bin"], ranked_bins["cap_bin"], np.repeat(log_ranks, widths)
        )
        return bins[["load_date", "cap_bin"]].assign(expected_rank=np.exp(curve))

    cap_bin = floor(log1p("market_cap") * _BINS_PER_LOG_UNIT)
    curves = (
        quotes.groupBy("load_date", cap_bin.alias("cap_bin"))
        .agg(
            percentile_approx(_RANK_COLUMN, 0.5, 100).alias("typical"),
            F.count(_RANK_COLUMN).alias("ranked"),
        )
        .groupBy("load_date")
        .applyInPandas(
            fit_isotonic_curve, "load_date date, cap_bin bigint, expected_rank double"
        )
    )
    return join_group_aggregates(
        df.withColumn("cap_bin", cap_bin), curves, ["load_date", "cap_bin"]
    )


def estimate_missing_ranks(landing: DataFrame) -> DataFrame:
    """Impute a rank for each payload that was rejected only because its rank is missing."""
    rules = quote_rules()
    non_rank_rules = [rule for rule in rules if rule.key != _RANK_COLUMN]
    is_rank_missing = field_text(_RANK_COLUMN).isNull()
    quotes = materialize(
        with_quote_columns(
            with_rule_fields(landing, rules).where(meets(non_rank_rules))
        )
        .dropna(subset=[name for name in QUOTE_COLUMNS if name != _RANK_COLUMN])
        .where(is_rank_missing | (meets(rules) & col(_RANK_COLUMN).isNotNull()))
        .withColumn("load_date", to_utc_date("created_at"))
        .select("ingestion_id", "coin_id", "load_date", "market_cap", _RANK_COLUMN)
    )
    estimated_rank = F.round("expected_rank").cast("int").alias("estimated_rank")
    return with_expected_rank(quotes.where(col(_RANK_COLUMN).isNull()), quotes).select(
        "ingestion_id", "coin_id", "load_date", "market_cap", estimated_rank
    )
