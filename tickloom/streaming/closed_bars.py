"""An append-only feed of finalized minute bars, for consumers that cannot handle updates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_millis, when

from tickloom.functions.clock import MINUTE, floor_to
from tickloom.operators.bars import merge_bars, time_bars
from tickloom.operators.rows import spread
from tickloom.operators.trades import MESSAGE_TRADE_SCHEMA, message_trades
from tickloom.sources.scratch import cached
from tickloom.sources.tables import Table
from tickloom.streaming.runner import LiveJob
from tickloom.streaming.totals import (
    CANDLESTICKS_SQL,
    MAX_DELAY,
    MINUTE_BAR_SCHEMA,
    is_late,
)


def _is_closed(start_ms: Column, bars: DataFrame) -> Column:
    """Return whether the minute at ``start_ms`` ended at least ``MAX_DELAY`` before the latest trade in ``bars``."""
    latest_trade_ms = bars.agg(F.max("closing.time_ms")).first()[0]
    return (
        lit(False)
        if latest_trade_ms is None
        else start_ms + MINUTE <= latest_trade_ms - MAX_DELAY
    )


class ClosedBars(LiveJob):
    """Appends each minute bar once, when the watermark has passed its end.

    Every valid trade ends up in a closed bar, in ``open_bars``, or in ``omitted`` with a reason: ``late``,
    ``dated_ahead`` (too far ahead of its message timestamp, which would advance the watermark past all real trades), or
    ``bar_closed``. Spark's built-in watermark would silently drop the last kind, so the watermark is derived from the
    open bars instead. Use :class:`~tickloom.streaming.totals.MinuteBars` where completeness matters more than finality.
    """

    query = CANDLESTICKS_SQL

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, f"{path}/bars", MINUTE_BAR_SCHEMA)
        self.open_bars = Table(spark, f"{path}/open_bars", MINUTE_BAR_SCHEMA)
        self.omitted = Table(
            spark, f"{path}/omitted", f"{MESSAGE_TRADE_SCHEMA}, reason string"
        )

    def process(self, messages: DataFrame, label: str) -> None:
        # Open bars are committed last, because the other outputs cannot be recomputed once that state has advanced.
        if self.open_bars.has(label):
            return
        open_bars = self.open_bars.read()
        reason = (
            when(is_late(), "late")
            .when(
                timestamp_millis(col("time_ms") - MAX_DELAY) > col("sent_at"),
                "dated_ahead",
            )
            .when(_is_closed(floor_to("time_ms", MINUTE), open_bars), "bar_closed")
        )
        with cached(
            message_trades(spread(messages)).withColumn("reason", reason)
        ) as trades:
            self.omitted.append(
                trades.filter(col("reason").isNotNull()).hint("rebalance"), label
            )
            new_bars = time_bars(
                trades.filter(col("reason").isNull()),
                MINUTE,
                tie_breakers=("partition", "offset"),
            )
            with cached(
                merge_bars(open_bars.unionByName(new_bars), "symbol", "start_ms")
            ) as bars:
                is_closed = _is_closed(col("start_ms"), bars)
                self.table.append(bars.filter(is_closed).hint("rebalance"), label)
                self.open_bars.replace(bars.filter(~is_closed).hint("rebalance"), label)
