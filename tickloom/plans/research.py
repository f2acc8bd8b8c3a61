"""Models fitted to the trade table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.models import anomalies, forecasts, patterns, returns
from tickloom.models.factors import compute_principal_factors
from tickloom.plans import inputs

TRAINING_CUTOFF = datetime(2025, 3, 19, tzinfo=UTC)


def _load_hourly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.hourly_returns(inputs.stored_trades(spark, data_dir))


def return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of hourly returns for a heat map."""
    return returns.pairwise_correlations(_load_hourly_returns(spark, data_dir))


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols whose returns move together, directly or transitively, into connected components."""
    return returns.comovement_groups(_load_hourly_returns(spark, data_dir))


def market_betas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's beta by regressing its hourly returns on those of the rest of the market."""
    return returns.market_betas(_load_hourly_returns(spark, data_dir))


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three principal factors of hourly returns."""
    return compute_principal_factors(_load_hourly_returns(spark, data_dir))


def cluster_trading_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into four clusters by their intraday trading profiles."""
    trades = inputs.stored_trades(spark, data_dir)
    sessions = inputs.sessions(spark, data_dir)
    return patterns.cluster_profiles(patterns.build_trading_profiles(trades, sessions))


def forecast_hourly_volume(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast each symbol's hourly volume from ``cutoff`` onward, alongside actuals and a baseline."""
    return forecasts.forecast_volume(inputs.stored_trades(spark, data_dir), cutoff)


def predict_wide_ranges(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that an hourly price range reaches 0.5% from ``cutoff`` onward, alongside actuals."""
    return forecasts.forecast_wide_ranges(inputs.stored_trades(spark, data_dir), cutoff)


def forecast_price_direction(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that a five-minute bar closes higher from ``cutoff`` onward, alongside actuals."""
    return forecasts.forecast_direction(inputs.stored_trades(spark, data_dir), cutoff)


def detect_unusual_trading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's traded minutes by anomaly score against the symbol's baseline, and report the cause."""
    minute_metrics = anomalies.compute_minute_measures(
        inputs.stored_trades(spark, data_dir), inputs.sessions(spark, data_dir)
    )
    return anomalies.rank_minutes(anomalies.score_minutes(minute_metrics))
