"""Incrementally maintained chart data. Each trade is read only once."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.clock import DAY, HOUR, floor_to, utc_date
from tickloom.operators.bars import bar_schema, merge_bars, time_bars
from tickloom.operators.rows import spread
from tickloom.operators.trades import message_trades, valid_trades
from tickloom.sources.catalog import Namespace
from tickloom.sources.scratch import cached
from tickloom.sources.tables import Table
from tickloom.streaming.runner import BatchJob, LiveJob

# Data points for the saved dashboard: three tiles, three hourly series and three daily series per symbol.
SAVED_CHARTS_SQL = f"""
    WITH hours AS (SELECT * FROM {{rows}}),
    days AS (
        SELECT symbol, start_ms - pmod(start_ms, {DAY}) AS day_ms, max(closing) AS closing, max(high) AS high,
               min(low) AS low, sum(volume) AS volume, sum(trades) AS trades
        FROM hours
        GROUP BY ALL
    ),
    aged_days AS (
        SELECT *, row_number() OVER newest_first AS age, lead(closing.price) OVER newest_first AS previous_close
        FROM days
        WINDOW newest_first AS (PARTITION BY symbol ORDER BY day_ms DESC)
    ),
    points AS (
        SELECT symbol, stack(3,
            'hourly_close', start_ms, double(closing.price),
            'hourly_vwap', start_ms, least(greatest(turnover / double(volume), double(low)), double(high)),
            'hourly_volume', start_ms, double(volume)
        ) AS (chart, time_ms, value)
        FROM hours
        UNION ALL
        SELECT symbol, stack(6,
            'daily_high', day_ms, double(high),
            'daily_low', day_ms, double(low),
            'daily_trades', day_ms, double(trades),
            'latest_price', closing.time_ms, if(age = 1, double(closing.price), NULL),
            'day_volume', closing.time_ms, if(age = 1, double(volume), NULL),
            'day_change_pct', closing.time_ms,
                if(age = 1, 100 * double(closing.price - previous_close) / double(previous_close), NULL)
        ) AS (chart, time_ms, value)
        FROM aged_days
    )
    SELECT chart, symbol, timestamp_millis(time_ms) AS point_time, value FROM points WHERE value IS NOT NULL
"""

PRICE_AND_VOLUME_SQL = """
    SELECT symbol, timestamp_millis(start_ms) AS period_start, closing.price AS price, volume FROM {rows}
"""


def _bar_table(spark: SparkSession, path: str) -> Table:
    return Table(
        spark,
        path,
        f"symbol string, start_ms bigint, {bar_schema()}",
        ("trade_date", utc_date("start_ms")),
    )


def _merge_time_bars(bars: DataFrame) -> DataFrame:
    return merge_bars(bars, "symbol", "start_ms")


class Dashboard(LiveJob):
    """Incrementally aggregates the trade table into the hourly bars that back every saved chart."""

    query = SAVED_CHARTS_SQL

    def __init__(self, spark: SparkSession, path: str):
        self.table = _bar_table(spark, f"{path}/hourly_bars")

    def process(self, records: DataFrame, label: str) -> None:
        self.table.upsert(
            time_bars(valid_trades(spread(records)), HOUR), label, _merge_time_bars
        )


class ChartTables(BatchJob):
    """Aggregates the topic into each symbol's closing price and volume per hour and per UTC day, for BI tools.

    Each batch rewrites only the date partitions that its trades belong to, however late they arrive.
    """

    NAMES = ("chart_hourly", "chart_daily")

    def __init__(self, namespace: Namespace, path: str):
        self.hourly, self.daily = tables = [
            _bar_table(namespace.spark, f"{path}/{name}") for name in self.NAMES
        ]
        for name, table in zip(self.NAMES, tables):
            namespace.serve(name, table, PRICE_AND_VOLUME_SQL)

    def process(self, messages: DataFrame, label: str) -> None:
        with cached(time_bars(message_trades(spread(messages)), HOUR)) as hourly_bars:
            self.daily.upsert(
                hourly_bars.withColumn("start_ms", floor_to("start_ms", DAY)),
                label,
                _merge_time_bars,
            )
            self.hourly.upsert(hourly_bars, label, _merge_time_bars)
