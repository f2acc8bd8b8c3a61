"""Candlestick bars.

A *bar* is a mergeable aggregate: its ``opening`` and ``closing`` structs store the trade time along with the
price. Trades are pre-aggregated into bars before the first shuffle, and bars can be rolled up to wider intervals
or merged with later or stored bars without rereading the trades.
"""

from collections.abc import Sequence
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    timestamp_millis,
)

from tickloom.functions.clock import MINUTE, floor_to
from tickloom.functions.values import turnover
from tickloom.schemas import AMOUNT_TYPE, TOTAL_TYPE

OHLC_COLUMNS = ("open", "high", "low", "close", "volume", "trades")


def bar_schema(tie_breakers: str = "") -> str:
    """Return the DDL schema of a stored bar. ``tie_breakers`` declares optional fields that break timestamp ties."""
    trade_fields = ", ".join(
        filter(None, ["time_ms: bigint", tie_breakers, f"price: {AMOUNT_TYPE}"])
    )
    return (
        f"opening struct<{trade_fields}>, closing struct<{trade_fields}>, high {AMOUNT_TYPE}, low {AMOUNT_TYPE}, "
        f"volume {TOTAL_TYPE}, trades bigint, turnover double"
    )


def aggregate_bars(
    trades: DataFrame, *keys: Column | str, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Aggregate trades into one bar per key, ordering them by time, then ``tie_breakers``, then price."""
    trade = struct("time_ms", *tie_breakers, "price")
    return trades.groupBy(*keys).agg(
        F.min(trade).alias("opening"),
        F.max(trade).alias("closing"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.sum("volume").alias("volume"),
        count("*").alias("trades"),
        F.sum(turnover()).alias("turnover"),
    )


def merge_bars(
    bars: DataFrame, *keys: Column | str, extra: Sequence[Column] = ()
) -> DataFrame:
    """Merge bars into one per key, equivalent to aggregating their underlying trades."""
    return bars.groupBy(*keys).agg(
        F.min("opening").alias("opening"),
        F.max("closing").alias("closing"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.sum("volume").alias("volume"),
        F.sum("trades").alias("trades"),
        F.sum("turnover").alias("turnover"),
        *extra,
    )


def time_bars(
    trades: DataFrame, width: int, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Build one bar per symbol and non-empty interval of ``width`` milliseconds, keyed by ``start_ms``."""
    return aggregate_bars(
        trades,
        "symbol",
        floor_to("time_ms", width).alias("start_ms"),
        tie_breakers=tie_breakers,
    )


def with_prices(bars: DataFrame) -> DataFrame:
    """Add ``open``, ``close`` and ``vwap``, clamping VWAP to the bar's range to guard against rounding error."""
    vwap = col("turnover") / col("volume").cast("double")
    low = col("low").cast("double")
    high = col("high").cast("double")
    return bars.withColumns(
        {
            "open": col("opening.price"),
            "close": col("closing.price"),
            "vwap": least(greatest(vwap, low), high),
        }
    )


def to_candlesticks(bars: DataFrame, *keys: str) -> DataFrame:
    """Convert time bars to OHLC candlestick rows for charting."""
    bar_start = timestamp_millis("start_ms").alias("bar_start")
    return with_prices(bars).select(*keys, "symbol", bar_start, *OHLC_COLUMNS, "vwap")


def closing_prices(trades: DataFrame, width: int) -> DataFrame:
    """Return each symbol's last price per non-empty interval: ``symbol``, ``start_ms`` and ``close``."""
    return with_prices(time_bars(trades, width)).select("symbol", "start_ms", "close")


def multi_resolution_bars(
    trades: DataFrame, widths_minutes: Sequence[int]
) -> DataFrame:
    """Build time bars at several resolutions, identified by ``width_minutes``, in a single pass over the trades."""
    base_bars = time_bars(trades, gcd(*widths_minutes) * MINUTE)
    target_intervals = [
        struct(
            lit(width).alias("width_minutes"),
            floor_to("start_ms", width * MINUTE).alias("start_ms"),
        )
        for width in widths_minutes
    ]
    exploded_bars = base_bars.select(
        *base_bars.drop("start_ms").columns, inline(array(*target_intervals))
    )
    return merge_bars(exploded_bars, "width_minutes", "symbol", "start_ms")
