"""Bars, price charts and technical indicators computed from the trade table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.functions.clock import DAY, HOUR, MINUTE
from tickloom.operators import charts, indicators, sessions
from tickloom.operators.backtests import crossover_trips
from tickloom.operators.bars import (
    multi_resolution_bars,
    to_candlesticks,
    closing_prices,
    time_bars,
)
from tickloom.operators.step_marks import step_marks
from tickloom.plans import inputs
from tickloom.sources.datasets import read_dataset
from tickloom.sources.scratch import scratch_folder
from tickloom.sources.tables import Table


def latest_price_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest price, change since the previous close and daily volume."""
    return charts.price_board(time_bars(inputs.stored_trades(spark, data_dir), DAY))


def minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute candlesticks with volume and VWAP."""
    return to_candlesticks(time_bars(inputs.stored_trades(spark, data_dir), MINUTE))


def multi_interval_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store five-minute, hourly and daily bars partitioned by interval, so charts can zoom without scanning trades."""
    bars = to_candlesticks(
        multi_resolution_bars(inputs.stored_trades(spark, data_dir), (5, 60, 1440)),
        "width_minutes",
    )
    table = Table(
        spark,
        scratch_folder(spark, "bars"),
        bars.schema.toDDL(),
        ("width_minutes", col("width_minutes")),
    )
    table.append(bars, "all-trades")
    return table.read()


def session_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily regular-session bars, using condition codes to decide which trades update price and volume."""
    condition_codes = read_dataset(spark, data_dir, "condition_codes")
    return sessions.session_bars(
        inputs.stored_trades(spark, data_dir),
        inputs.sessions(spark, data_dir),
        condition_codes,
    )


def gap_filled_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample prices to 15-minute intervals within each session, forward-filling intervals with no trades."""
    return sessions.gap_filled_prices(
        inputs.stored_trades(spark, data_dir), inputs.sessions(spark, data_dir)
    )


def price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebase each subscribed symbol's prices to 100 for side-by-side comparison."""
    return charts.rebase_prices(inputs.stored_trades(spark, data_dir))


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each symbol's full price series to at most 2,000 points, preserving its shape and spikes."""
    return charts.downsample(inputs.stored_trades(spark, data_dir))


def split_adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust daily closes and volumes for stock splits to avoid artificial jumps in long-range charts."""
    splits = read_dataset(spark, data_dir, "stock_splits")
    return charts.adjust_for_splits(
        time_bars(inputs.stored_trades(spark, data_dir), DAY), splits
    )


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and losers for each day."""
    daily_bars = time_bars(inputs.stored_trades(spark, data_dir), DAY)
    return charts.top_movers(daily_bars, inputs.instruments(spark, data_dir))


def bar_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-minute closes with their price change, 20-bar moving average and deviation bands."""
    return indicators.moving_average(
        closing_prices(inputs.stored_trades(spark, data_dir), MINUTE)
    )


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages and MACD over each symbol's full history of five-minute closes."""
    return indicators.macd(
        closing_prices(inputs.stored_trades(spark, data_dir), 5 * MINUTE)
    )


def relative_strength_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index (RSI) of hourly closes."""
    hourly_closes = closing_prices(inputs.stored_trades(spark, data_dir), HOUR)
    return indicators.relative_strength(hourly_closes).withColumnRenamed(
        "bar_start", "hour_start"
    )


def daily_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realized volatility and maximum drawdown per symbol and day from five-minute closes."""
    return indicators.daily_risk(
        closing_prices(inputs.stored_trades(spark, data_dir), 5 * MINUTE)
    )


def price_step_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a marker whenever the price moves 1% from the previous marker, so alerts do not repeat."""
    return step_marks(inputs.stored_trades(spark, data_dir))


def backtest_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest three intraday moving-average crossover strategies on each symbol's five-minute bars."""
    return crossover_trips(inputs.stored_trades(spark, data_dir))
