"""Operators for trades within regular market sessions."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    inline,
    lag,
    lead,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    unix_millis,
    when,
)

from tickloom.functions.clock import DAY, MINUTE, floor_to, integer_divide
from tickloom.functions.values import condition_list
from tickloom.operators.bars import (
    OHLC_COLUMNS,
    merge_bars,
    aggregate_bars,
    with_prices,
)
from tickloom.operators.rows import lookup_join
from tickloom.operators.sequences import cumulative_frame
from tickloom.schemas import AMOUNT_TYPE, TOTAL_TYPE

_SESSION_COLUMNS = ("session_date", "opens_us", "closes_us")
# A 38-digit decimal fits a nine-digit time followed by any price, with one spare digit to keep addition exact.
_PRICE_LIMIT = Decimal(10**20)
_TIME_LIMIT = 10**9


def join_sessions(trades: DataFrame, sessions: DataFrame) -> DataFrame:
    """Keep trades in a session's [open, close) range, adding ``session_date``, ``opens_us`` and ``closes_us``.

    Each session is exploded to one row per UTC day it overlaps, which turns the range join into an equi-join.
    """
    days = sequence(
        floor_to(unix_millis("opens_at"), DAY),
        floor_to(unix_millis("closes_at"), DAY),
        lit(DAY),
    )
    calendar = sessions.filter(col("opens_at") < col("closes_at")).select(
        "session_date",
        unix_micros("opens_at").alias("opens_us"),
        unix_micros("closes_at").alias("closes_us"),
        explode(days).alias("_day"),
    )
    time_us = col("time_ms") * 1000
    joined = lookup_join(
        trades.withColumn("_day", floor_to("time_ms", DAY)), calendar, ["_day"], "inner"
    )
    return joined.filter(
        (col("opens_us") <= time_us) & (time_us < col("closes_us"))
    ).drop("_day")


def session_slot(slot_ms: int) -> Column:
    """Return a trade's zero-based slot index, counting intervals of ``slot_ms`` from the session open."""
    return integer_divide(col("time_ms") * 1000 - col("opens_us"), slot_ms * 1000).cast(
        "int"
    )


def session_bars(
    trades: DataFrame, sessions: DataFrame, condition_codes: DataFrame
) -> DataFrame:
    """Build daily OHLC bars, using condition codes to decide which trades count toward price and volume."""

    def is_eligible(flag: str) -> Column:
        excluded_codes = (
            condition_codes.filter(~col(flag)).agg(collect_set("code")).scalar()
        )
        return ~coalesce(
            arrays_overlap(condition_list(col("trade_conditions")), excluded_codes),
            lit(False),
        )

    # Condition strings have low cardinality, so pre-aggregate to parse them once per group instead of per trade.
    partial_bars = aggregate_bars(
        join_sessions(trades, sessions), "symbol", "session_date", "trade_conditions"
    )
    partial_bars = partial_bars.withColumns(
        {flag: is_eligible(flag) for flag in ("sets_price", "adds_volume")}
    )
    masked_bars = partial_bars.withColumns(
        {
            name: when(col("sets_price"), col(name))
            for name in ("opening", "closing", "high", "low")
        }
        | {
            "volume": when(col("adds_volume"), col("volume")).otherwise(
                lit(0).cast(TOTAL_TYPE)
            )
        }
    )
    bars = with_prices(merge_bars(masked_bars, "symbol", "session_date"))
    return bars.select("symbol", "session_date", *OHLC_COLUMNS)


def trading_gaps(
    trades: DataFrame, sessions: DataFrame, threshold_ms: int = 15 * MINUTE
) -> DataFrame:
    """Find gaps longer than ``threshold_ms`` in each session in which a symbol trades.

    Gaps after the open and before the close are included. No such gap fits inside a slot of ``threshold_ms``,
    so only the first and last trade of each slot are needed.
    """
    time_us = col("time_ms") * 1000
    slots = (
        join_sessions(trades, sessions)
        .groupBy("symbol", *_SESSION_COLUMNS, session_slot(threshold_ms))
        .agg(F.min(time_us).alias("first_us"), F.max(time_us).alias("last_us"))
    )
    session_window = Window.partitionBy("symbol", "session_date").orderBy("first_us")
    slots = slots.withColumns(
        {
            "quiet_since": coalesce(lag("last_us").over(session_window), "opens_us"),
            "quiet_until": when(
                lead("first_us").over(session_window).isNull(), col("closes_us")
            ),
        }
    )
    gap_before = struct(
        col("quiet_since").alias("start_us"), col("first_us").alias("end_us")
    )
    gap_after = struct(
        col("last_us").alias("start_us"), col("quiet_until").alias("end_us")
    )
    duration_us = col("end_us") - col("start_us")
    return (
        slots.select("symbol", "session_date", inline(array(gap_before, gap_after)))
        .filter(duration_us > threshold_ms * 1000)
        .select(
            "symbol",
            "session_date",
            timestamp_micros("start_us").alias("gap_start"),
            timestamp_micros("end_us").alias("gap_end"),
            integer_divide(duration_us, 1000).alias("gap_ms"),
        )
    )


def _totals_and_last(trades: DataFrame, *keys: str) -> DataFrame:
    """Aggregate valid trades per key into a ``trades`` count, ``volume`` and the ``last`` trade by time, then price.

    Taking the max of a struct would make each task sort all of its trades. To avoid that, time and price are
    packed into one decimal and pre-aggregated per key and time bucket, with buckets short enough for the time to fit.
    """
    time_offset = pmod("time_ms", lit(_TIME_LIMIT)).cast("decimal(9,0)")
    packed = (time_offset * lit(_PRICE_LIMIT)).cast("decimal(29,0)") + col(
        "price"
    ).cast(AMOUNT_TYPE)
    buckets = trades.groupBy(*keys, floor_to("time_ms", _TIME_LIMIT)).agg(
        count("*").alias("trades"),
        F.sum("volume").alias("volume"),
        F.max("time_ms").alias("time_ms"),
        F.max(packed).alias("packed"),
    )
    price = (col("packed") % lit(_PRICE_LIMIT)).cast(AMOUNT_TYPE)
    return buckets.groupBy(*keys).agg(
        F.sum("trades").alias("trades"),
        F.sum("volume").alias("volume"),
        F.max(struct("time_ms", price.alias("price"))).alias("last"),
    )


def gap_filled_prices(
    trades: DataFrame, sessions: DataFrame, slot_ms: int = 15 * MINUTE
) -> DataFrame:
    """Return one row per slot of each session in which a symbol trades, forward-filling its last price."""
    slotted_trades = join_sessions(trades, sessions).withColumn(
        "traded_slot", session_slot(slot_ms)
    )
    slot_totals = _totals_and_last(
        slotted_trades, "symbol", *_SESSION_COLUMNS, "traded_slot"
    )
    # Expand each non-empty slot to cover the empty slots after it. The first also covers those before it.
    session_window = Window.partitionBy("symbol", "session_date").orderBy("traded_slot")
    final_slot = integer_divide(col("closes_us") - col("opens_us") - 1, slot_ms * 1000)
    fill_start = when(lag("traded_slot").over(session_window).isNull(), 0).otherwise(
        col("traded_slot")
    )
    fill_end = coalesce(lead("traded_slot").over(session_window) - 1, final_slot)
    grid = slot_totals.withColumn("slots", sequence(fill_start, fill_end)).withColumn(
        "slot", explode("slots")
    )

    has_trades = col("slot") == col("traded_slot")
    has_price = col("slot") >= col("traded_slot")
    return grid.select(
        "symbol",
        "session_date",
        timestamp_micros(col("opens_us") + col("slot") * (slot_ms * 1000)).alias(
            "slot_start"
        ),
        when(has_trades, col("trades")).otherwise(0).alias("trades"),
        when(has_trades, col("volume"))
        .otherwise(lit(0).cast(TOTAL_TYPE))
        .alias("volume"),
        when(has_price, col("last.price")).alias("price"),
        when(has_price, timestamp_millis("last.time_ms")).alias("price_time"),
    )


def intraday_volume_curve(
    trades: DataFrame, sessions: DataFrame, slot_ms: int = 30 * MINUTE
) -> DataFrame:
    """Compute each symbol's volume distribution by session slot, aggregated across all sessions."""
    slots = (
        join_sessions(trades, sessions)
        .groupBy("symbol", session_slot(slot_ms).alias("slot"))
        .agg(
            count_distinct("session_date").alias("sessions"),
            F.sum("volume").alias("volume"),
        )
    )
    symbol_window = Window.partitionBy("symbol")
    total = F.sum("volume").over(symbol_window).cast("double")
    cumulative = (
        F.sum("volume")
        .over(cumulative_frame(symbol_window.orderBy("slot")))
        .cast("double")
    )
    return slots.withColumns(
        {
            "share": col("volume").cast("double") / total,
            "cumulative_share": cumulative / total,
        }
    )
