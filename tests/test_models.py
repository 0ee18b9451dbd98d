"""Model tests: accuracy on held-out dates, absence of look-ahead bias, and reproducibility."""

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from marketlake.definitions import definition
from marketlake.models import forecasts, queries
from marketlake.models.anomalies import score_quotes
from marketlake.models.factors import compute_principal_factors
from marketlake.models.queries import CUTOFF
from marketlake.models.ranks import estimate_missing_ranks
from marketlake.models.segments import FEATURE_COLUMNS, segment_coins
from marketlake.operators.quotes import QUOTE_COLUMNS
from marketlake.schemas import LANDING, SILVER
from marketlake.sources.layers import read_silver
from tests.support import (
    assert_same_rows,
    frame,
    group_rows_by,
    hour,
    landed,
    payload,
    read_rows,
    build_returns_matrix,
    make_snapshot,
    sql,
    sorted_tuples,
)


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    n_pos = labels.sum()
    return (
        (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2)
        / n_pos
        / (len(labels) - n_pos)
    )


def returns_by_key(folder) -> dict:
    return {
        row[:2]: row[3] for row in sql(folder, definition("log_returns")).fetchall()
    }


def test_direction_model_beats_chance(spark, large_sample):
    result_pdf = queries.price_direction_model(spark, large_sample).toPandas()
    assert area_under_curve(result_pdf.gained, result_pdf.probability) >= 0.56


def test_direction_model_labels_and_probability_range(spark, folder):
    returns = returns_by_key(folder)
    expected = [
        (coin, date, returns[coin, date + timedelta(1)] > 0)
        for coin, date in returns
        if date >= CUTOFF and (coin, date + timedelta(1)) in returns
    ]
    rows = queries.price_direction_model(spark, folder).collect()
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(0 <= row.probability <= 1 for row in rows)


def test_volatility_forecast_beats_baseline(spark, large_sample):
    result_pdf = queries.volatility_forecast(spark, large_sample).toPandas()
    predictions_pdf = result_pdf[["predicted_move", "baseline_move"]]
    mae = predictions_pdf.sub(result_pdf.actual_move, axis=0).abs().mean()
    assert mae.predicted_move <= 0.85 * mae.baseline_move


def test_volatility_forecast_targets_baseline_and_prediction_range(spark, folder):
    returns, targets = returns_by_key(folder), {}
    for coin, date in returns:
        forward_returns = [
            returns.get((coin, date + timedelta(offset))) for offset in range(1, 8)
        ]
        if None not in forward_returns:
            targets[coin, date] = float(np.abs(forward_returns).mean())
    train_targets = [
        target for (_, date), target in targets.items() if date <= CUTOFF - timedelta(7)
    ]
    baseline = sum(train_targets) / len(train_targets)
    rows = queries.volatility_forecast(spark, folder).collect()
    expected = [
        (*key, target, baseline) for key, target in targets.items() if key[1] >= CUTOFF
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(0 <= row.predicted_move < math.inf for row in rows)


def test_delisting_risk_beats_chance(spark, large_sample):
    result_pdf = queries.delisting_risk(spark, large_sample).toPandas()
    assert area_under_curve(result_pdf.gone, result_pdf.risk) >= 0.65


def test_delisting_labels_and_risk_range(spark, folder):
    expected = []
    for coin, history in group_rows_by(
        read_rows(folder, "silver_snapshots"), "coin_id"
    ).items():
        offsets = {(row["snapshot_date"] - CUTOFF).days for row in history}
        if 0 in offsets:
            expected.append((coin, offsets.isdisjoint(range(15, 22))))
    rows = queries.delisting_risk(spark, folder).collect()
    assert_same_rows([row[:2] for row in rows], expected)
    assert all(0 <= row.risk <= 1 for row in rows)


@pytest.mark.parametrize(
    "forecast",
    [forecasts.next_day_gains, forecasts.coming_moves, forecasts.dropout_risk],
)
def test_predictions_have_no_look_ahead_bias(spark, sample, forecast):
    def predict_at_cutoff(silver_df):
        result_df = forecast(silver_df, CUTOFF)
        if "snapshot_date" in result_df.columns:
            result_df = result_df.where(col("snapshot_date") == CUTOFF)
        return dict(sorted_tuples(result_df, "coin_id", result_df.columns[-1]))

    silver_df = read_silver(spark, sample)
    price = when(col("snapshot_date") > CUTOFF, col("current_price") * 1.25)
    price = price.otherwise(col("current_price")).cast("decimal(20,8)")
    perturbed_df = silver_df.withColumn("current_price", price)
    original = predict_at_cutoff(silver_df)
    perturbed = predict_at_cutoff(perturbed_df.repartition(3))
    shared_coins = original.keys() & perturbed.keys()
    assert len(shared_coins) > 50 and all(
        original[coin] == perturbed[coin] for coin in shared_coins
    )


@pytest.mark.parametrize("first_day", [40, 68])
def test_forecasts_handle_constant_labels_or_empty_training_set(spark, first_day):
    silver_df = frame(
        spark, SILVER, [make_snapshot("flat", date) for date in range(first_day, 90)]
    )
    for forecast in (
        forecasts.next_day_gains,
        forecasts.coming_moves,
        forecasts.dropout_risk,
    ):
        predictions = [row[-1] for row in forecast(silver_df, CUTOFF).collect()]
        assert predictions and all(0 <= value <= 0.5 for value in predictions)


def test_segments_are_compact_and_deterministic(spark, folder):
    result_pdf = (
        queries.coin_segments(spark, folder)
        .toPandas()
        .set_index("coin_id")
        .sort_index()
    )
    returns = (
        sql(folder, definition("log_returns")).df().groupby("coin_id").daily_return
    )
    has_min_history = returns.size() >= 20
    assert np.allclose(result_pdf.return_stddev, returns.std()[has_min_history])
    assert np.allclose(
        result_pdf.gain_share, returns.agg(lambda x: (x > 0).mean())[has_min_history]
    )

    features = result_pdf[list(FEATURE_COLUMNS)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(result_pdf.segment).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (
        centroids.index[distances.argmin(axis=1)] == result_pdf.segment
    ).mean() >= 0.95
    inertia = (
        (scaled.to_numpy() - centroids.loc[result_pdf.segment].to_numpy()) ** 2
    ).sum()
    assert (
        result_pdf.segment.between(0, 4).all()
        and inertia <= 0.55 * (scaled.to_numpy() ** 2).sum()
    )

    rerun_df = segment_coins(read_silver(spark, folder).repartition(5))
    assert (
        dict(sorted_tuples(rerun_df, "coin_id", "segment"))
        == result_pdf.segment.to_dict()
    )


def test_identical_coins_form_one_segment(spark):
    rows = [make_snapshot(coin, date) for coin in "ab" for date in range(25)]
    assert sorted_tuples(segment_coins(frame(spark, SILVER, rows)), "segment") == [
        (0,),
        (0,),
    ]


def test_factors_match_numpy_svd(spark, folder):
    returns = build_returns_matrix(folder)
    _, singular_values, components = np.linalg.svd(returns, full_matrices=False)
    result_pdf = (
        queries.market_factors(spark, folder).toPandas().sort_values("snapshot_date")
    )
    assert len(result_pdf) == 3 * returns.shape[1]
    for factor_no, factor in result_pdf.groupby("factor_no"):
        assert np.allclose(
            factor.variance_share,
            singular_values[factor_no - 1] ** 2 / (singular_values**2).sum(),
        )
        assert abs(factor.loading @ components[factor_no - 1]) == pytest.approx(1)


def test_factors_beyond_matrix_rank_are_excluded(spark):
    rows = [
        make_snapshot(coin, date, 2 + date % 3) for coin in "abcd" for date in range(35)
    ]
    rows += [make_snapshot("flat", date) for date in range(35)]
    factors_df = compute_principal_factors(frame(spark, SILVER, rows))
    assert sorted_tuples(factors_df.groupBy("factor_no").count()) == [(1, 34)]


def test_rank_estimates_are_monotonic_and_close_to_nearest_neighbour(spark, sample):
    checked_pdf = (
        sql(sample, definition("checked_rows")).df().sort_values("ingestion_id")
    )
    checked_pdf["load_date"] = checked_pdf.created_at.dt.date
    has_other_fields = (
        checked_pdf[QUOTE_COLUMNS].drop(columns="market_cap_rank").notna().all(axis=1)
    )
    is_unranked = checked_pdf.errors.map(list).map(
        ["invalid market_cap_rank: None"].__eq__
    )
    result_pdf = queries.missing_rank_estimate(spark, sample).toPandas()
    assert sorted(result_pdf.ingestion_id) == list(
        checked_pdf.ingestion_id[has_other_fields & is_unranked]
    )

    within_tolerance = []
    for date, estimates_pdf in result_pdf.groupby("load_date"):
        assert estimates_pdf.sort_values(
            "market_cap"
        ).estimated_rank.is_monotonic_decreasing
        quotes_pdf = checked_pdf[
            checked_pdf.valid & checked_pdf.fits & (checked_pdf.load_date == date)
        ]
        for cap, rank in zip(estimates_pdf.market_cap, estimates_pdf.estimated_rank):
            neighbour_rank = quotes_pdf.market_cap_rank[
                (quotes_pdf.market_cap - float(cap)).abs().idxmin()
            ]
            within_tolerance.append(abs(rank - neighbour_rank) <= 0.25 * neighbour_rank)
    assert len(within_tolerance) >= 20 and np.mean(within_tolerance) >= 0.9


def test_rank_estimate_requires_ranked_quote_on_same_date(spark):
    quotes = [(1000, 0.4), (100, 9), (10, 3), (10**9, None), (1, None)]
    rows = [
        landed(n, payload(cap=cap, rank=rank)) for n, (cap, rank) in enumerate(quotes)
    ]
    rows.append(landed(5, payload(rank=None), hour(24)))
    estimates_df = estimate_missing_ranks(frame(spark, LANDING, rows))
    assert sorted_tuples(estimates_df, "ingestion_id", "estimated_rank") == [
        (3, 1),
        (4, 5),
        (5, None),
    ]


def test_injected_anomalies_are_flagged(spark):
    rng, rows = np.random.default_rng(1), []
    anomalies = {3: "supply", 100: "rank", 200: "turnover"}
    zero_volume_rank = 70
    for ingestion_id in range(480):
        rank, anomaly = ingestion_id % 80 + 1, anomalies.get(ingestion_id)
        cap = round(10**10 * 0.9**rank * rng.uniform(0.999, 1.001))
        turnover = 5000 if anomaly == "turnover" else rng.uniform(0.02, 0.1)
        quote_json = payload(
            f"c{rank}",
            cap / 10**6 * (1000 if anomaly == "supply" else 1),
            cap,
            900 if anomaly == "rank" else rank,
            total_volume=0 if rank == zero_volume_rank else cap * turnover,
        )
        rows.append(landed(ingestion_id, quote_json))
    rows.append(landed(480, payload("newcomer", 1, 2_000_000, 81)))
    history = [
        make_snapshot(f"c{rank}", 0, price=1, cap=10**6) for rank in range(1, 60)
    ]

    scores_df = score_quotes(frame(spark, LANDING, rows), frame(spark, SILVER, history))
    assert (
        dict(
            sorted_tuples(scores_df.where("is_anomaly"), "ingestion_id", "main_signal")
        )
        == anomalies
    )
    assert scores_df.where("anomaly_score >= 0").count() == len(rows)


def test_every_typed_quote_gets_a_finite_score(spark, folder):
    scores_pdf = queries.quote_anomaly_scores(spark, folder).toPandas()
    quotes_pdf = sql(folder, definition("typed_quotes")).df()
    assert sorted(scores_pdf.ingestion_id) == sorted(quotes_pdf.ingestion_id)
    assert np.isfinite(scores_pdf.anomaly_score).all()
