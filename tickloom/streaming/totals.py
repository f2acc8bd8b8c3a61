"""Streaming aggregates materialized in tables: bars, sliding averages, bursts and sector totals.

Each batch is reduced to partial aggregates, which are upserted into only the affected table partitions.
Unlike watermarking, this never drops a trade because its topic partition was read later than another, and it exposes
windows that are still open. The results therefore do not depend on batch boundaries.

``period`` is the time range covered by one table partition. Short periods make incremental batches cheap; long ones
produce fewer files when processing a backlog.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    make_interval,
    session_window,
    timestamp_millis,
    unix_millis,
)

from tickloom.functions.clock import HOUR, MINUTE, SECOND, floor_to
from tickloom.functions.values import turnover
from tickloom.operators.bars import bar_schema, merge_bars, aggregate_bars, time_bars
from tickloom.operators.rows import spread
from tickloom.operators.sectors import with_sector
from tickloom.operators.trades import MESSAGE_TRADE_SCHEMA, message_trades
from tickloom.schemas import AMOUNT_TYPE, TOTAL_TYPE
from tickloom.sources.datasets import SCHEMAS
from tickloom.sources.scratch import cached
from tickloom.sources.tables import Table
from tickloom.streaming.runner import LiveJob
from tickloom.upkeep import get_daily_bar_table, merge_into_daily_bars

MAX_DELAY = 2 * MINUTE
MINUTE_BAR_SCHEMA = (
    f"symbol string, start_ms bigint, {bar_schema('partition: int, offset: bigint')}"
)

CANDLESTICKS_SQL = """
    SELECT symbol, timestamp_millis(start_ms) AS bar_start, opening.price AS open, high, low, closing.price AS close,
           volume, trades, least(greatest(turnover / double(volume), double(low)), double(high)) AS vwap
    FROM {rows}
"""

# Stored bursts are split at period boundaries. Only those near a boundary (two per symbol and period) are re-merged.
MERGED_BURSTS_SQL = """
    WITH pieces AS (
        SELECT *, pmod(first_ms, {period}) < {silence} OR pmod(last_ms, {period}) >= {period} - {silence} AS near_end
        FROM {{rows}}
    ),
    cut AS (
        SELECT *, first_ms - lag(last_ms) OVER (PARTITION BY symbol ORDER BY first_ms) > {silence} AS starts_anew
        FROM pieces
        WHERE near_end
    )
    SELECT symbol, timestamp_millis(first_ms) AS first_trade, timestamp_millis(last_ms) AS last_trade,
           trades, volume, low, high
    FROM pieces
    WHERE NOT near_end
    UNION ALL
    SELECT symbol, timestamp_millis(min(first_ms)), timestamp_millis(max(last_ms)),
           sum(trades), sum(volume), min(low), max(high)
    FROM (SELECT *, count_if(starts_anew) OVER (PARTITION BY symbol ORDER BY first_ms) AS burst FROM cut)
    GROUP BY symbol, burst
"""


def is_late() -> Column:
    """Return whether a trade was sent more than ``MAX_DELAY`` after its event time."""
    return col("sent_at") > timestamp_millis(col("time_ms") + MAX_DELAY)


def _on_time_trades(messages: DataFrame) -> DataFrame:
    return message_trades(spread(messages)).filter(~is_late())


class MinuteBars(LiveJob):
    """Aggregates on-time trades into one-minute bars. Late trades are stored in ``late_trades``."""

    query = CANDLESTICKS_SQL

    def __init__(self, spark: SparkSession, path: str, period: int = HOUR):
        self.table = Table(
            spark,
            f"{path}/bars",
            MINUTE_BAR_SCHEMA,
            ("period", floor_to("start_ms", period)),
        )
        self.late_trades = Table(spark, f"{path}/late_trades", MESSAGE_TRADE_SCHEMA)

    def process(self, messages: DataFrame, label: str) -> None:
        with cached(message_trades(spread(messages))) as trades:
            self.late_trades.append(trades.filter(is_late()).hint("rebalance"), label)
            bars = time_bars(
                trades.filter(~is_late()), MINUTE, tie_breakers=("partition", "offset")
            )
            self.table.upsert(
                bars,
                label,
                lambda combined_bars: merge_bars(combined_bars, "symbol", "start_ms"),
            )


class DailyBars(LiveJob):
    """Aggregates all trades into daily bars. A late trade updates the bar for its trade date."""

    query = CANDLESTICKS_SQL

    def __init__(self, spark: SparkSession, path: str):
        self.table = get_daily_bar_table(spark, f"{path}/bars")

    def process(self, messages: DataFrame, label: str) -> None:
        merge_into_daily_bars(self.table, message_trades(spread(messages)), label)


class SlidingVwap(LiveJob):
    """Computes the volume-weighted average price of on-time trades in windows of ``minutes``, sliding every minute."""

    query = """
        SELECT symbol, timestamp_millis(start_ms) AS window_start, trades, volume, turnover / double(volume) AS vwap
        FROM {rows}
    """

    def __init__(
        self, spark: SparkSession, path: str, period: int = HOUR, minutes: int = 5
    ):
        schema = f"symbol string, start_ms bigint, trades bigint, volume {TOTAL_TYPE}, turnover double"
        self.table = Table(
            spark, f"{path}/windows", schema, ("period", floor_to("start_ms", period))
        )
        self.minutes = minutes

    @staticmethod
    def _add_up(partials: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("trades", "volume", "turnover"))
        return partials.groupBy("symbol", "start_ms").agg(*sums)

    def process(self, messages: DataFrame, label: str) -> None:
        # Pre-aggregate into minute bars to avoid replicating every trade across the overlapping windows.
        window = F.window(
            timestamp_millis("start_ms"), f"{self.minutes} minutes", "1 minute"
        )
        partials = time_bars(_on_time_trades(messages), MINUTE).withColumn(
            "start_ms", unix_millis(window["start"])
        )
        self.table.upsert(self._add_up(partials), label, self._add_up)


class TradeBursts(LiveJob):
    """Sessionizes each symbol's on-time trades into bursts, separated by gaps of more than ``silence`` milliseconds."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        period: int = HOUR,
        silence: int = 30 * SECOND,
    ):
        schema = (
            f"symbol string, first_ms bigint, last_ms bigint, trades bigint, volume {TOTAL_TYPE}, "
            f"low {AMOUNT_TYPE}, high {AMOUNT_TYPE}"
        )
        self.table = Table(
            spark, f"{path}/bursts", schema, ("period", floor_to("last_ms", period))
        )
        self.period = period
        self.silence = silence
        self.query = MERGED_BURSTS_SQL.format(period=period, silence=silence)

    def _join_up(self, partial_bursts: DataFrame) -> DataFrame:
        # Extend the session gap by half a millisecond so that partial bursts exactly ``silence`` apart still merge.
        gap_ms = (col("last_ms") - col("first_ms") + self.silence).cast("decimal(14,0)")
        gap_duration = make_interval(secs=(gap_ms * 2 + 1) / (2 * SECOND))
        return (
            partial_bursts.withColumn(*self.table.partition)
            .groupBy(
                "symbol",
                "period",
                session_window(timestamp_millis("first_ms"), gap_duration),
            )
            .agg(
                F.min("first_ms").alias("first_ms"),
                F.max("last_ms").alias("last_ms"),
                F.sum("trades").alias("trades"),
                F.sum("volume").alias("volume"),
                F.min("low").alias("low"),
                F.max("high").alias("high"),
            )
            .drop("period", "session_window")
        )

    def process(self, messages: DataFrame, label: str) -> None:
        # Trades in the same ``silence``-sized bucket always belong to one burst. Pre-aggregating them bounds each
        # symbol's input to the session window by elapsed time rather than by trade count.
        bucket_keys = floor_to("time_ms", self.period).alias("period"), floor_to(
            "time_ms", self.silence
        ).alias("cell")
        partial_bursts = aggregate_bars(
            _on_time_trades(messages), "symbol", *bucket_keys
        ).select(
            "symbol",
            col("opening.time_ms").alias("first_ms"),
            col("closing.time_ms").alias("last_ms"),
            "trades",
            "volume",
            "low",
            "high",
        )
        self.table.upsert(partial_bursts, label, self._join_up)


class SectorTurnover(LiveJob):
    """Aggregates hourly turnover per sector. A late trade updates the hour it occurred in, however old.

    The instruments table is reloaded for each batch, so new listings are picked up without a restart.
    """

    def __init__(
        self, spark: SparkSession, path: str, instruments_path: str, period: int = HOUR
    ):
        schema = "sector string, hour_start timestamp, trades bigint, turnover double, largest_trade double"
        partition_spec = ("period", floor_to(unix_millis("hour_start"), period))
        self.table = Table(spark, f"{path}/totals", schema, partition_spec)
        self.instruments_path = instruments_path

    @staticmethod
    def _add_up(partials: DataFrame) -> DataFrame:
        return partials.groupBy("sector", "hour_start").agg(
            F.sum("trades").alias("trades"),
            F.sum("turnover").alias("turnover"),
            F.max("largest_trade").alias("largest_trade"),
        )

    def process(self, messages: DataFrame, label: str) -> None:
        instruments = messages.sparkSession.read.schema(SCHEMAS["instruments"]).parquet(
            self.instruments_path
        )
        partials = with_sector(message_trades(spread(messages)), instruments).select(
            "sector",
            timestamp_millis(floor_to("time_ms", HOUR)).alias("hour_start"),
            lit(1).alias("trades"),
            turnover().alias("turnover"),
            turnover().alias("largest_trade"),
        )
        self.table.upsert(self._add_up(partials), label, self._add_up)
