"""Volume, turnover and trading activity metrics computed from the trade table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import timestamp_millis

from tickloom.functions.clock import DAY
from tickloom.operators import sectors, sessions, sketches, volume
from tickloom.operators.bars import time_bars
from tickloom.plans import inputs
from tickloom.sources.datasets import read_dataset
from tickloom.sources.scratch import scratch_folder
from tickloom.sources.tables import Table


def volume_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trade count and volume by symbol and trade condition."""
    condition_codes = read_dataset(spark, data_dir, "condition_codes")
    return volume.volume_by_condition(
        inputs.stored_trades(spark, data_dir), condition_codes
    )


def intraday_volume_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's volume distribution across the 30-minute intervals of a session."""
    return sessions.intraday_volume_curve(
        inputs.stored_trades(spark, data_dir), inputs.sessions(spark, data_dir)
    )


def running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade with its cumulative daily VWAP and trailing five-minute VWAP."""
    return volume.running_vwap(inputs.stored_trades(spark, data_dir))


def largest_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three largest trades per symbol and day, with their share of daily volume."""
    return volume.largest_trades(inputs.stored_trades(spark, data_dir))


def tick_rule_order_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split hourly volume into buys and sells using the tick rule (the direction of the last price change)."""
    return volume.order_flow(inputs.stored_trades(spark, data_dir)).select(
        "symbol",
        timestamp_millis("start_ms").alias("hour_start"),
        "buy_volume",
        "sell_volume",
        "unsigned_volume",
    )


def block_trade_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade of size 1,000 or more with the preceding price and the prices one and 30 minutes later."""
    return volume.block_trade_impact(inputs.stored_trades(spark, data_dir))


def sector_turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily turnover at the symbol, sector and market levels."""
    daily_bars = time_bars(inputs.stored_trades(spark, data_dir), DAY)
    return sectors.turnover_rollup(daily_bars, inputs.instruments(spark, data_dir))


def sector_market_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sector's market value at every session close."""
    trades = inputs.stored_trades(spark, data_dir)
    return sectors.market_values(
        trades, inputs.instruments(spark, data_dir), inputs.sessions(spark, data_dir)
    )


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of trade size per symbol."""
    return sketches.volume_quantiles(inputs.stored_trades(spark, data_dir))


def approx_distinct_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct price counts per symbol from stored daily sketches."""
    table = Table(
        spark, scratch_folder(spark, "price-sketches"), sketches.PRICE_SKETCH_SCHEMA
    )
    table.append(
        sketches.daily_price_sketches(inputs.stored_trades(spark, data_dir)),
        "all-trades",
    )
    return sketches.estimate_cumulative_distinct_prices(table.read())


def approx_busiest_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequently traded price levels across the market."""
    return sketches.frequent_price_levels(inputs.stored_trades(spark, data_dir))


def stratified_trade_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Sample up to 100 trades per symbol reproducibly, so heavily traded symbols do not dominate scatter plots."""
    return sketches.stratified_sample(inputs.stored_trades(spark, data_dir), seed=seed)
