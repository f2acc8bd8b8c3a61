"""Validate models against dense linear algebra, holdout days and injected signals."""

import math
import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import unix_millis

from tests import by_hand
from tests.compare import assert_matches_sql, assert_rows, rows_of
from tests.made_up import (
    MONDAY,
    make_dataframe,
    millis_to_datetime,
    make_trade_record,
    trades,
)
from tickloom.functions.clock import DAY, HOUR, MINUTE, to_millis
from tickloom.models import anomalies, factors, forecasts, patterns, returns
from tickloom.plans import inputs, research
from tickloom.plans.sql import expected_sql

CUTOFF = to_millis(research.TRAINING_CUTOFF)


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def load_hourly_trades(data_dir):
    hourly_trades = defaultdict(list)
    for symbol, history in by_hand.load_trades_by_symbol(data_dir).items():
        for trade in history:
            hourly_trades[symbol, trade.time // HOUR * HOUR].append(trade)
    return hourly_trades


def assert_factors_match_numpy(spark, data_dir):
    returns_by_symbol = {}
    for symbol, history in by_hand.load_trades_by_symbol(data_dir).items():
        closes = by_hand.get_closing_prices(history, HOUR)
        log_returns = {
            hour: math.log(close / closes[hour - HOUR])
            for hour, close in closes.items()
            if hour - HOUR in closes
        }
        returns_by_symbol[symbol] = {
            hour: log_return
            for hour, log_return in log_returns.items()
            if abs(log_return) <= 0.1
        }
    matrix = pd.DataFrame(
        {
            symbol: log_returns
            for symbol, log_returns in returns_by_symbol.items()
            if len(log_returns) >= 20
        }
    ).fillna(0)
    eigenvalues, eigenvectors = np.linalg.eigh(matrix.cov())
    expected = [
        (
            factor,
            symbol,
            float(eigenvalues[-factor] / eigenvalues.sum()),
            float(loading),
        )
        for factor in (1, 2, 3)
        for symbol, loading in zip(
            matrix.columns,
            eigenvectors[:, -factor] * np.sign(eigenvectors[:, -factor].sum()),
        )
    ]
    assert_rows(research.return_factors(spark, data_dir), expected, margin=1e-6)


def test_return_factors(spark, market):
    assert_factors_match_numpy(spark, market)


def test_factors_converge_with_fewer_block_vectors_than_symbols(
    spark, odd_market, monkeypatch
):
    monkeypatch.setattr(factors, "BLOCK_VECTORS", 3)
    assert_factors_match_numpy(spark, odd_market)


def test_correlations_match_sql_across_blocks_and_chunks(
    spark, odd_market, monkeypatch
):
    monkeypatch.setattr(returns, "SYMBOLS_PER_BLOCK", 3)
    monkeypatch.setattr(returns, "HOURS_PER_CHUNK", 16)
    assert_matches_sql(
        research.return_correlation(spark, odd_market),
        odd_market,
        expected_sql("return_correlation"),
    )


def test_correlation_threshold_is_applied_inside_map_in_pandas(
    spark, odd_market, capsys
):
    returns_df = returns.hourly_returns(inputs.stored_trades(spark, odd_market))
    correlated_pairs_df = returns.pairwise_correlations(returns_df, at_least=0.6)
    correlated_pairs_df.explain()
    assert "MapInPandas" in capsys.readouterr().out.splitlines()[2]
    assert_rows(
        correlated_pairs_df,
        rows_of(returns.pairwise_correlations(returns_df).where("correlation >= 0.6")),
    )


def test_constant_series_yields_null_correlation_and_regression_statistics(spark):
    rows = [
        row
        for hour in range(30)
        for row in [("STEADY", hour, 0.0123), ("WILD", hour, hour % 7 / 99)]
    ]
    returns_df = spark.createDataFrame(
        rows, "symbol string, hour long, log_return double"
    )
    assert_rows(
        returns.pairwise_correlations(returns_df), [("STEADY", "WILD", 30, None)]
    )
    assert_rows(
        returns.market_betas(returns_df),
        [("STEADY", 30, 0.0123, 0.0, None), ("WILD", 30, None, None, None)],
    )


def test_clusters_converge_and_explain_profile_variance(spark, market):
    sessions = by_hand.rows(market, "market_sessions")
    session_ranges = [
        range(to_millis(row["opens_at"]), to_millis(row["closes_at"]))
        for row in sessions
    ]
    counts = {}
    for symbol, history in by_hand.load_trades_by_symbol(market).items():
        buckets = [
            13 * span.index(time) // len(span)
            for time, *_ in history
            for span in session_ranges
            if time in span
        ]
        if len(buckets) >= 50:
            counts[symbol] = np.bincount(buckets, minlength=13)
    counts = pd.DataFrame(counts).T.sort_index()
    profiles = counts.div(counts.sum(axis=1), axis=0)

    clusters = (
        research.cluster_trading_patterns(spark, market)
        .toPandas()
        .set_index("symbol")
        .sort_index()
    )
    assert clusters["trades"].to_dict() == counts.sum(axis=1).to_dict()
    centroids = profiles.groupby(clusters["cluster"]).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert np.allclose(
        clusters["distance"], distances[np.arange(len(clusters)), clusters["cluster"]]
    )
    assert np.allclose(clusters["distance"], distances.min(axis=1))
    assert (clusters["distance"] ** 2).sum() <= 0.8 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize("distinct", [0, 1, 2])
def test_cluster_count_does_not_exceed_distinct_profiles(spark, distinct):
    rows = [
        (f"S{profile_id}{copy}", 50, [float(profile_id), 1.0 - profile_id])
        for profile_id in range(distinct)
        for copy in range(3)
    ]
    clusters_df = patterns.cluster_profiles(
        spark.createDataFrame(rows, "symbol string, trades long, profile array<double>")
    )
    assert_rows(
        clusters_df.select("cluster", "distance"),
        [(cluster, 0.0) for cluster in range(distinct)] * 3,
    )


def test_volume_forecast_beats_baseline_on_holdout(spark, sample_market):
    hourly_trades = load_hourly_trades(sample_market)
    log_volumes = {
        key: math.log1p(sum(trade.volume for trade in group))
        for key, group in hourly_trades.items()
    }
    training = pd.Series(
        {key: value for key, value in log_volumes.items() if key[1] < CUTOFF}
    )
    means = training.groupby(level=0).mean()
    expected = [
        (*key, value, float(means.get(key[0], training.mean())))
        for key, value in log_volumes.items()
        if key[1] >= CUTOFF
    ]
    forecast_df = research.forecast_hourly_volume(spark, sample_market)
    forecast_df = forecast_df.withColumn("hour_start", unix_millis("hour_start"))
    assert_rows(forecast_df.drop("predicted"), expected)
    result = forecast_df.toPandas()
    assert np.isfinite(result["predicted"]).all()
    assert ((result["predicted"] - result["actual"]) ** 2).mean() < (
        (result["baseline"] - result["actual"]) ** 2
    ).mean()


def test_wide_range_classifier_meets_auc_threshold_on_holdout(spark, sample_market):
    expected = [
        (
            *key,
            max(trade.price for trade in group) * 200
            >= min(trade.price for trade in group) * 201,
        )
        for key, group in load_hourly_trades(sample_market).items()
        if key[1] >= CUTOFF
    ]
    forecast_df = research.predict_wide_ranges(spark, sample_market).withColumn(
        "hour_start", unix_millis("hour_start")
    )
    assert_rows(forecast_df.drop("probability"), expected)
    result = forecast_df.toPandas()
    assert (
        result["probability"].between(0, 1).all()
        and compute_roc_auc(result["wide"], result["probability"]) >= 0.7
    )


def test_direction_forecast_beats_chance_on_holdout(spark, sample_market):
    result = (
        research.forecast_price_direction(spark, sample_market)
        .where("went_up IS NOT NULL")
        .toPandas()
    )
    # With about 5,000 bars, a random classifier's AUC stays within 0.025 of 0.5.
    assert compute_roc_auc(result["went_up"], result["probability_up"]) > 0.53
    assert (
        set(result["feature_set"]) == {"own_bars_and_market"}
        and result["validation_auc"].min() > 0.5
    )


def test_direction_forecast_learns_injected_momentum(spark):
    rng, records = random.Random(0), []
    for symbol in "ABC":
        price, step = 1000, 1
        for bar in range(600):
            step *= -1 if rng.random() < 0.1 else 1
            price += step
            records.append(make_trade_record(symbol, price, MONDAY + bar * 5 * MINUTE))
    result = forecasts.forecast_direction(
        trades(spark, records), millis_to_datetime(MONDAY + DAY)
    ).toPandas()
    assert (
        len(result) == 3 * (600 - 288)
        and (result["predicted_up"] == result["went_up"]).mean() > 0.85
    )


@pytest.mark.parametrize(
    ("forecast", "column"),
    [
        (forecasts.forecast_volume, "predicted"),
        (forecasts.forecast_wide_ranges, "probability"),
        (forecasts.forecast_direction, "probability_up"),
    ],
)
def test_forecasts_have_no_leakage_from_current_or_future_bars(
    spark, odd_market, forecast, column
):
    now = MONDAY + 15 * DAY + 17 * HOUR
    stored_df = inputs.stored_trades(spark, odd_market)
    outliers_df = trades(
        spark,
        [
            make_trade_record(price=500 + step, time=now + step * MINUTE, volume=10**6)
            for step in range(200)
        ],
    )

    def forecast_until_now(trades_df):
        forecast_df = forecast(trades_df, research.TRAINING_CUTOFF)
        return forecast_df.where(unix_millis(forecast_df[1]) <= now).select(
            "symbol", forecast_df[1], column
        )

    assert_rows(
        forecast_until_now(stored_df.unionByName(outliers_df)),
        rows_of(forecast_until_now(stored_df)),
        margin=1e-6,
    )


@pytest.mark.parametrize("training_hours", [0, 5])
def test_forecasts_handle_empty_or_constant_training_data(spark, training_hours):
    constant_df = trades(
        spark,
        [
            make_trade_record(time=MONDAY + hour * HOUR)
            for hour in range(training_hours + 2)
        ],
    )
    cutoff = millis_to_datetime(MONDAY + training_hours * HOUR)
    assert (
        forecasts.forecast_wide_ranges(constant_df, cutoff)
        .where("probability BETWEEN 0 AND 1")
        .count()
        == 2
    )
    assert (
        forecasts.forecast_volume(constant_df, cutoff)
        .where("predicted BETWEEN 0 AND 1")
        .count()
        == 2
    )


def test_injected_anomalies_rank_first_with_correct_cause(spark):
    rng = random.Random(0)
    baselines = {"SMALL": (5, 10), "LARGE": (500, 100_000)}
    records = [
        make_trade_record(
            symbol,
            price=round(price * rng.uniform(1, 1.002), 4),
            time=MONDAY + minute * MINUTE + step,
            volume=rng.randint(size, 2 * size),
            conditions="['1']",
        )
        for symbol, (price, size) in baselines.items()
        for minute in range(300)
        for step in range(rng.randint(3, 5))
    ]
    # Inject a volume that is normal only for the other symbol, a price spike, and an unseen trade condition.
    records.append(
        make_trade_record("SMALL", 5.005, MONDAY + 50 * MINUTE, 100_000, "['1']")
    )
    records.append(
        make_trade_record("LARGE", 600, MONDAY + 100 * MINUTE + 1, 100_000, "['1']")
    )
    records.append(
        make_trade_record("LARGE", 500.5, MONDAY + 200 * MINUTE, 100_000, "['9']")
    )
    sessions_df = make_dataframe(
        spark,
        "market_sessions",
        [
            (
                millis_to_datetime(MONDAY).date(),
                millis_to_datetime(MONDAY),
                millis_to_datetime(MONDAY + 5 * HOUR),
            )
        ],
    )
    scored_df = anomalies.score_minutes(
        anomalies.compute_minute_measures(trades(spark, records), sessions_df)
    )
    top_anomalies_df = anomalies.rank_minutes(scored_df).where("place <= 3")
    top_anomalies_df = top_anomalies_df.select(
        "symbol", unix_millis("minute_start") - MONDAY, "cause"
    )
    injected = [
        ("SMALL", 50, "volume"),
        ("LARGE", 100, "price_move"),
        ("LARGE", 200, "conditions"),
    ]
    assert_rows(
        top_anomalies_df,
        [(symbol, minute * MINUTE, cause) for symbol, minute, cause in injected],
    )


def test_ranks_all_anomalies_inside_and_outside_sessions(spark):
    rng = random.Random(0)
    injected = {
        (f"S{symbol_id}", 840 + 3 * minute)
        for symbol_id in range(30)
        for minute in rng.sample(range(100), 5)
    }
    injected.add(("COIN", 180))
    minutes = [
        (f"S{symbol_id}", minute)
        for symbol_id in range(30)
        for minute in range(840, 1140)
    ]
    records = [
        make_trade_record(
            symbol,
            100,
            MONDAY + minute * MINUTE,
            10**6 if (symbol, minute) in injected else rng.randint(10, 20),
        )
        for symbol, minute in [*minutes, *(("COIN", minute) for minute in range(1440))]
    ]
    sessions = [
        (
            millis_to_datetime(MONDAY).date(),
            millis_to_datetime(MONDAY + 14 * HOUR),
            millis_to_datetime(MONDAY + 19 * HOUR),
        )
    ]
    measures_df = anomalies.compute_minute_measures(
        trades(spark, records), make_dataframe(spark, "market_sessions", sessions)
    )
    top_anomalies_df = anomalies.rank_minutes(
        anomalies.score_minutes(measures_df)
    ).where("place <= 151")
    expected = [
        (symbol, MONDAY + minute * MINUTE, symbol != "COIN")
        for symbol, minute in injected
    ]
    assert_rows(
        top_anomalies_df.select("symbol", unix_millis("minute_start"), "in_session"),
        expected,
    )


def test_every_traded_minute_is_ranked_within_its_day(spark, market):
    histories = by_hand.load_trades_by_symbol(market).items()
    minutes = {
        (symbol, trade.time // MINUTE * MINUTE)
        for symbol, history in histories
        for trade in history
    }
    result = research.detect_unusual_trading(spark, market).withColumn(
        "minute_start", unix_millis("minute_start")
    )
    result = result.toPandas().sort_values("place")
    assert (
        sorted(zip(result["symbol"], result["minute_start"])) == sorted(minutes)
        and np.isfinite(result["score"]).all()
    )
    for _, ranking in result.groupby("trade_date"):
        assert (
            list(ranking["place"]) == list(range(1, len(ranking) + 1))
            and ranking["score"].is_monotonic_decreasing
        )
