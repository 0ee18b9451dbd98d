"""Anomaly detection for quotes that pass validation but have inconsistent values.

Prices and market caps fluctuate, but three relationships between a quote's values are stable:

* ``supply``: market cap divided by price is the circulating supply, which is stable per coin;
* ``rank``: on a given day, rank follows market cap;
* ``turnover``: volume is a fairly stable, coin-specific fraction of market cap.

Baselines are estimated with medians so that the anomalies themselves do not skew them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    log,
    log1p,
    percentile_approx,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from marketlake.functions.clock import to_utc_date
from marketlake.functions.decimals import safe_divide
from marketlake.functions.json_text import field_text
from marketlake.models.ranks import with_expected_rank
from marketlake.operators.lookup import join_group_aggregates
from marketlake.operators.quotes import project_quotes
from marketlake.session import materialize

SIGNALS = ("supply", "rank", "turnover")
# Floor each signal's robust standard deviation at 5%, however stable the signal has been.
_MIN_SPREAD = 0.05
# Interdecile range of a normal distribution, in standard deviations.
_INTERDECILE = 2.563
# Stored prices have eight decimal places; below this they are too imprecise to derive supply.
_MIN_PRECISE_PRICE = 1e-6


def _extract_observations(landing: DataFrame) -> DataFrame:
    log_cap = log1p("market_cap")
    volume = field_text("total_volume").try_cast("double")
    return project_quotes(landing, numbers=("total_volume",)).select(
        "ingestion_id",
        "coin_id",
        to_utc_date("created_at").alias("load_date"),
        "current_price",
        "market_cap",
        "market_cap_rank",
        (log_cap - log(field_text("current_price").try_cast("double"))).alias(
            "log_supply"
        ),
        when((volume >= 0) & (volume < float("inf")), log1p(volume) - log_cap).alias(
            "turnover"
        ),
    )


def _compute_baselines(observations: DataFrame, silver: DataFrame) -> DataFrame:
    """Compute each coin's median turnover and log supply; supply also uses the silver history."""
    history = silver.filter(col("current_price") >= _MIN_PRECISE_PRICE).select(
        "coin_id",
        log(safe_divide(col("market_cap"), col("current_price"))).alias("log_supply"),
    )
    quote_metrics = observations.select("coin_id", "log_supply", "turnover")
    return (
        quote_metrics.unionByName(history, allowMissingColumns=True)
        .groupBy("coin_id")
        .agg(
            percentile_approx("log_supply", 0.5).alias("usual_supply"),
            percentile_approx("turnover", 0.5).alias("usual_turnover"),
        )
    )


def score_quotes(
    landing: DataFrame, silver: DataFrame, threshold: float = 6.0
) -> DataFrame:
    """Score every typed quote with a robust z-score for each signal.

    ``anomaly_score`` is the Euclidean norm of the three z-scores, and ``main_signal`` names the
    largest in magnitude. A signal with missing inputs is NULL and does not contribute to the score.
    """
    observations = materialize(_extract_observations(landing))
    with_baselines = join_group_aggregates(
        with_expected_rank(observations, observations),
        _compute_baselines(observations, silver),
        ["coin_id"],
    )
    # Offset ranks by five so that a swap between the top ranks does not count as a doubling.
    rank_residual = log((col("market_cap_rank") + 5.0) / (col("expected_rank") + 5.0))
    residual_exprs = {
        "supply": "log_supply - usual_supply",
        "turnover": "turnover - usual_turnover",
    }
    residuals = materialize(
        with_baselines.withColumns(
            {"rank": rank_residual}
            | {name: F.expr(expr) for name, expr in residual_exprs.items()}
        ).drop(
            "log_supply", "usual_supply", "usual_turnover", "cap_bin", "expected_rank"
        )
    )

    deciles = residuals.agg(
        *[percentile_approx(name, [0.1, 0.5, 0.9]) for name in SIGNALS]
    ).first()
    z_scores = {}
    for name, signal_deciles in zip(SIGNALS, deciles):
        p10, median, p90 = (round(value, 2) for value in signal_deciles or (0, 0, 0))
        robust_stddev = max((p90 - p10) / _INTERDECILE, _MIN_SPREAD)
        z_scores[f"{name}_deviation"] = (col(name) - median) / robust_stddev

    abs_z_scores = [F.abs(zeroifnull(name)) for name in z_scores]
    score = sqrt(sum(z * z for z in abs_z_scores))
    signal_structs = [
        struct(z.alias("size"), lit(name).alias("name"))
        for z, name in zip(abs_z_scores, SIGNALS)
    ]
    anomaly_columns = {
        "anomaly_score": score,
        "main_signal": greatest(*signal_structs)["name"],
        "is_anomaly": score >= threshold,
    }
    return residuals.withColumns(z_scores).withColumns(anomaly_columns).drop(*SIGNALS)
