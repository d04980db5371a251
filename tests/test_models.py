"""Test the models using held-out accuracy and brute-force reference results."""

import logging
import math
import random
from datetime import UTC, date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from quotemill.models.anomalies import (
    build_review_queue,
    score_tickers,
    ticker_anomaly_model,
)
from quotemill.models.clusters import (
    behaviour_profiles,
    cluster_profiles,
    symbol_clusters,
)
from quotemill.models.factors import compute_factor_exposures, return_factors
from quotemill.models.linear import FIRST_TEST_DATE, read_backtest_metrics
from quotemill.models.neighbours import find_nearest_neighbours, similar_price_paths
from quotemill.models.risk import downside_risk_model
from quotemill.models.trend import (
    backtest_trend,
    fit_ticker_model,
    next_day_trend_model,
    score_ticker_messages,
    stream_trend_scoring,
)
from quotemill.models.volume import volume_forecast
from quotemill.operators.daily import daily_returns
from quotemill.sources.tables import HISTORY, MESSAGES
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    read_rows,
    collect_records,
    make_returns_df,
    run_reference_sql,
    stored,
    collect_sorted_tuples,
    write_tables,
)

FORECAST_COLUMNS = {
    next_day_trend_model: "p_rise",
    volume_forecast: "predicted_level",
    downside_risk_model: "predicted_floor",
}


def area_under_roc(scores, labels):
    ranks = pd.Series(scores).rank().to_numpy()
    labels = np.array(labels)
    n_pos = labels.sum()
    return (ranks[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * (~labels).sum())


def with_previous_day_value(table, value_col):
    """Return ``(symbol, date, previous value, value)`` for test dates with a previous-day row."""
    values = {
        row[:2]: row[2]
        for row in collect_sorted_tuples(table, "symbol", "close_date", value_col)
    }
    return [
        (symbol, day, values[symbol, day - timedelta(1)], value)
        for (symbol, day), value in values.items()
        if day >= FIRST_TEST_DATE and (symbol, day - timedelta(1)) in values
    ]


def load_unit_vectors(data_dir):
    returns = run_reference_sql("daily_returns", data_dir).to_pandas()
    vectors = returns.pivot(index="symbol", columns="close_date", values="log_return")
    vectors = vectors[vectors.count(axis=1) >= 30].fillna(0)
    vectors = vectors[vectors.any(axis=1)]
    return vectors.div(np.linalg.norm(vectors, axis=1), axis=0)


@pytest.mark.parametrize("tables", ["small_dir", "medium_dir"])
def test_trend_model_beats_random_baseline_on_test_dates(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    backtest = backtest_trend(HISTORY.read(spark, data_dir))
    result = collect_sorted_tuples(backtest.predictions)
    expected = with_previous_day_value(
        run_reference_sql("daily_changes", data_dir), "trend"
    )
    assert [row[:3] for row in result] == [
        (symbol, day, label) for symbol, day, _, label in expected
    ]
    auc = area_under_roc([row[3] for row in result], [row[2] for row in result])
    assert auc >= 0.55
    assert backtest.quality["area_under_roc"] == pytest.approx(auc, abs=1e-3)


@pytest.mark.parametrize("tables", ["small_dir", "medium_dir"])
def test_stream_scores_predict_next_day_trend(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    tickers = collect_sorted_tuples(
        run_reference_sql("ticker_etl", data_dir), "close_time", "trend", "symbol"
    )
    trends = {(symbol, time.date()): trend for time, trend, symbol in tickers if time}
    scored = collect_sorted_tuples(stream_trend_scoring(spark, data_dir))
    assert len(scored) == len(tickers)
    labelled = [
        (p_rise, trends[symbol, time.date() + timedelta(1)])
        for _, symbol, time, p_rise in scored
        if time and (symbol, time.date() + timedelta(1)) in trends
    ]
    assert area_under_roc(*zip(*labelled)) >= 0.53


def test_stream_and_batch_scores_match_and_are_never_null(spark, odd_dir):
    model = fit_ticker_model(HISTORY.read(spark, odd_dir))
    stream_scores = stream_trend_scoring(spark, odd_dir)
    assert_same_rows(
        stream_scores, score_ticker_messages(MESSAGES.read(spark, odd_dir), model)
    )
    assert all(0 < row["p_rise"] < 1 for row in collect_records(stream_scores))


@pytest.mark.parametrize("tables", ["small_dir", "medium_dir"])
def test_volume_forecast_beats_previous_day_baseline(spark, request, tables, caplog):
    data_dir = request.getfixturevalue(tables)
    with caplog.at_level(logging.INFO, "quotemill"):
        result = collect_sorted_tuples(volume_forecast(spark, data_dir))
    expected = with_previous_day_value(
        run_reference_sql("daily_turnovers", data_dir), "turnover"
    )
    assert [row[:2] for row in result] == [row[:2] for row in expected]
    log_turnovers = np.array([row[2:] for row in result])
    assert np.allclose(
        log_turnovers[:, :2],
        np.log(np.array([row[2:] for row in expected], dtype=float)),
    )
    previous, actual, predicted = log_turnovers.T
    assert np.linalg.norm(predicted - actual) <= 0.97 * np.linalg.norm(
        previous - actual
    )
    assert "baseline_rmse" in caplog.text


@pytest.fixture
def faulty_dir(small_dir, tmp_path):
    """Write the sample history with synthetic errors: 5% of prices are copied from random rows."""
    rng = random.Random(6)
    rows = read_rows(small_dir, "ticker_history")
    for row in rng.sample(rows, len(rows) // 20):
        row["last_price"] = rng.choice(rows)["last_price"]
    return write_tables(tmp_path, ticker_history=rows)


@pytest.mark.parametrize("tables", ["small_dir", "medium_dir", "faulty_dir"])
def test_value_at_risk_is_calibrated_and_beats_constant_baseline(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    returns = collect_sorted_tuples(run_reference_sql("daily_returns", data_dir))
    result = collect_sorted_tuples(downside_risk_model(spark, data_dir))
    assert [row[:2] for row in result] == [
        row[:2] for row in returns if row[1] >= FIRST_TEST_DATE
    ]
    actual, predicted_floor, breached = np.array([row[2:] for row in result]).T
    assert (breached == (actual < predicted_floor)).all()
    assert 0.02 <= breached.mean() <= 0.10

    def pinball_loss(prediction):
        return (
            abs(actual - prediction) * np.where(actual < prediction, 0.95, 0.05)
        ).mean()

    train_returns = [value for _, day, value in returns if day < FIRST_TEST_DATE]
    assert pinball_loss(predicted_floor) < pinball_loss(
        np.quantile(train_returns, 0.05)
    )


@pytest.mark.parametrize("job", FORECAST_COLUMNS)
def test_forecasts_have_no_lookahead_bias(spark, odd_dir, tmp_path, job):
    cutoff = datetime(2025, 1, 15, tzinfo=UTC)
    rows = read_rows(odd_dir, "ticker_history")
    for row in rows:
        if row["close_time"] and row["close_time"] >= cutoff:
            for name, divisor in [
                ("price_change", -1),
                ("quote_volume", 2),
                ("last_price", 2),
            ]:
                row[name] = row[name] and round(row[name] / divisor, 8)

    def get_forecasts(data_dir):
        result = job(spark, data_dir).select(
            "symbol", "target_date", FORECAST_COLUMNS[job]
        )
        return result.where(result.target_date <= cutoff.date())

    assert_same_rows(
        get_forecasts(write_tables(tmp_path, ticker_history=rows)),
        get_forecasts(odd_dir),
    )


@pytest.mark.parametrize("job", FORECAST_COLUMNS)
@pytest.mark.parametrize("first_test_date", [date(2025, 1, 1), date(2025, 1, 30)])
def test_forecasts_are_finite_with_degenerate_training_data(
    spark, tmp_path, job, first_test_date
):
    rows = [stored("A", at(days=day), last_price=1, quote_volume=1) for day in range(6)]
    result = job(spark, write_tables(tmp_path, ticker_history=rows), first_test_date)
    forecasts = [row[FORECAST_COLUMNS[job]] for row in collect_records(result)]
    assert forecasts and all(map(math.isfinite, forecasts))


@pytest.mark.parametrize("tables", ["small_dir", "medium_dir", "odd_dir"])
def test_clusters_are_compact_and_stable(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = symbol_clusters(spark, data_dir).toArrow()
    assert_same_rows(
        result.drop_columns("cluster_id"),
        run_reference_sql("behaviour_profiles", data_dir),
    )
    labels = result["cluster_id"].to_numpy()
    features = result.to_pandas()[["median_return", "median_move", "up_share"]]
    points = (
        ((features - features.mean()) / features.std(ddof=0)).clip(-3, 3).to_numpy()
    )
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    inertia = ((points - centroids[labels]) ** 2).sum()
    assert inertia <= 0.45 * ((points - points.mean(axis=0)) ** 2).sum()


def test_identical_symbols_share_one_cluster(spark):
    returns = make_returns_df(spark, dict.fromkeys("ABC", [0.1, -0.1] * 10))
    assert (
        collect_sorted_tuples(
            cluster_profiles(behaviour_profiles(returns)), "cluster_id"
        )
        == [(0,)] * 3
    )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_factors_match_numpy_svd(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    vectors = load_unit_vectors(data_dir)
    left_vectors, singular_values, _ = np.linalg.svd(
        vectors.to_numpy(), full_matrices=False
    )
    result = return_factors(spark, data_dir).toArrow().to_pandas()
    assert len(result) == 3 * len(vectors)
    for factor_no, factor in result.groupby("factor_no"):
        exposures = factor.set_index("symbol")["exposure"][vectors.index].to_numpy()
        expected = left_vectors[:, factor_no - 1] * singular_values[factor_no - 1]
        assert np.allclose(
            exposures, expected * np.sign(expected @ exposures), atol=1e-9
        )
        assert np.allclose(factor["explained_share"], (expected**2).mean())


def test_factors_match_numpy_svd_with_9000_dates(spark):
    rng = np.random.default_rng(0)
    matrix = np.zeros((200, 9000))
    for row, start in zip(matrix, rng.integers(200, size=200)):
        row[start : start + 60] = rng.normal(size=60)
    matrix[0] = rng.normal(size=9000)
    series = {
        f"S{n:03}": [value or None for value in row] for n, row in enumerate(matrix)
    }
    result = np.array(
        [
            row[3]
            for row in collect_sorted_tuples(
                compute_factor_exposures(make_returns_df(spark, series))
            )
        ]
    )
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    left_vectors, singular_values, _ = np.linalg.svd(unit_vectors, full_matrices=False)
    assert np.allclose(
        abs(result.reshape(200, 3)),
        abs(left_vectors * singular_values)[:, :3],
        atol=1e-7,
    )


def assert_neighbour_recall(result, data_dir, min_recall):
    vectors = load_unit_vectors(data_dir)
    cosine_matrix = vectors @ vectors.T
    result = result.toArrow().to_pandas().sort_values(["symbol", "place"])
    assert result["place"].tolist() == [1, 2, 3, 4, 5] * len(vectors)
    hits = 0
    for symbol, rows in result.groupby("symbol"):
        similarities = cosine_matrix[symbol].drop(symbol)
        assert np.allclose(rows["similarity"], similarities[rows["neighbour"]])
        assert (
            rows["similarity"].is_monotonic_decreasing and rows["neighbour"].is_unique
        )
        hits += (rows["similarity"] >= similarities.nlargest(5).min() - 1e-9).sum()
    assert hits >= min_recall * len(result)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_neighbour_search_is_exact_on_small_inputs(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_neighbour_recall(similar_price_paths(spark, data_dir), data_dir, 1.0)


def test_neighbour_search_has_high_recall_with_multiple_buckets(spark, medium_dir):
    assert_neighbour_recall(similar_price_paths(spark, medium_dir), medium_dir, 0.93)


def test_low_recall_search_still_returns_five_neighbours_per_symbol(spark, medium_dir):
    returns = daily_returns(HISTORY.read(spark, medium_dir))
    assert_neighbour_recall(
        find_nearest_neighbours(returns, recall=0.01, bucket_size=11), medium_dir, 0.0
    )


def test_neighbour_search_returns_all_candidates_when_fewer_than_k(spark):
    series = {"A": [1.0] * 30, "B": [2.0] * 30, "C": [1.0] * 30, "FLAT": [0.0] * 30}
    result = collect_sorted_tuples(
        find_nearest_neighbours(make_returns_df(spark, series)),
        "symbol",
        "place",
        "neighbour",
    )
    assert ["".join(map(str, row)) for row in result] == [
        "A1B",
        "A2C",
        "B1A",
        "B2C",
        "C1A",
        "C2B",
    ]


def test_injected_anomalies_rank_highest_in_review_queue(spark):
    rng = random.Random(11)
    # Synthetic anomalies: (symbol, day) -> (expected main signal, multipliers by column).
    anomalies = {
        ("S1", 10): ("move", {"last_price": 10}),
        ("S2", 20): ("spread", {"bid_price": 1.05}),
        ("S3", 30): ("turnover", {"quote_volume": 200}),
        ("S4", 40): ("trades", {"count": 200}),
    }
    rows = []
    for scale in range(1, 13):
        for day in range(60):
            activity = 4**scale * math.exp(rng.gauss(0, 0.4))
            values = {
                "open_price": 100,
                "last_price": 100 * math.exp(rng.gauss(0, 0.01 * scale)),
                "bid_price": 100,
                "ask_price": 100 + 0.1 * scale * math.exp(rng.gauss(0, 0.3)),
                "quote_volume": activity,
                "count": round(100 * activity * math.exp(rng.gauss(0, 0.1))),
            }
            multipliers = anomalies.get((f"S{scale}", day), (None, {}))[1]
            values = {
                name: value * multipliers.get(name, 1) for name, value in values.items()
            }
            rows += [stored(f"S{scale}", at(days=day), **values)] * 2
    queue = collect_records(
        build_review_queue(score_tickers(make_df(spark, "ticker_history", rows)))
    )
    top_rows = sorted(queue, key=lambda row: -row["score"])[: len(anomalies)]
    assert {
        (row["symbol"], row["close_time"], row["main_signal"]) for row in top_rows
    } == {
        (symbol, at(days=day), signal)
        for (symbol, day), (signal, _) in anomalies.items()
    }
    assert len(queue) < 0.03 * len(rows) / 2


def test_anomaly_scores_are_finite_on_edge_case_rows(spark, odd_dir):
    queue = collect_records(ticker_anomaly_model(spark, odd_dir))
    assert queue and all(math.isfinite(row["score"]) for row in queue)


def test_all_flagged_tickers_are_ranked_and_new_pairs_use_market_baseline(spark):
    baseline = [
        stored("OLD", at(minutes=n), open_price=100, last_price=99 + n % 3)
        for n in range(400)
    ]
    spikes = [
        stored(f"NEW{n}", at(), open_price=100, last_price=900 - n) for n in range(60)
    ]
    queue = build_review_queue(
        score_tickers(make_df(spark, "ticker_history", baseline + spikes))
    )
    assert collect_sorted_tuples(queue, "place", "symbol") == [
        (n + 1, f"NEW{n}") for n in range(60)
    ]


@pytest.mark.parametrize(
    ("job", "figures"),
    [
        (next_day_trend_model, {"area_under_roc"}),
        (volume_forecast, {"rmse", "baseline_rmse"}),
        (downside_risk_model, {"breach_share", "loss", "baseline_loss"}),
    ],
)
def test_backtest_metrics_can_be_read_back(spark, tiny_dir, job, figures):
    job(spark, tiny_dir)
    metrics = read_backtest_metrics(spark, job.__name__)
    assert set(metrics) == figures and all(value > 0 for value in metrics.values())
