"""Turnover and market value by sector."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    grouping,
    lead,
    least,
    lit,
    sequence,
    struct,
    timestamp_millis,
    unix_millis,
    when,
)

from tickloom.functions.clock import DAY, floor_to, utc_date
from tickloom.operators.rows import lookup_join

UNKNOWN_SECTOR = "(unknown)"
ROLLUP_ALL = "(all)"


def _sector_or_unknown() -> Column:
    return coalesce("sector", lit(UNKNOWN_SECTOR))


def with_sector(rows: DataFrame, instruments: DataFrame) -> DataFrame:
    """Add each symbol's ``sector``, defaulting to ``(unknown)`` if the symbol is unlisted or has no sector."""
    return lookup_join(
        rows, instruments.select("symbol", "sector"), ["symbol"]
    ).withColumn("sector", _sector_or_unknown())


def turnover_rollup(daily_bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Roll up daily trade counts and turnover at the symbol, sector and market levels."""
    sector_bars = with_sector(daily_bars, instruments).withColumn(
        "trade_date", utc_date("start_ms")
    )
    keys = ["trade_date", "sector", "symbol"]
    level = (
        when(grouping("sector") == 1, "market")
        .when(grouping("symbol") == 1, "sector")
        .otherwise("symbol")
    )
    totals = sector_bars.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        level.alias("level"),
        F.sum("trades").alias("trades"),
        count("*").alias("symbols"),
        F.sum("turnover").alias("turnover"),
    )
    market_turnover = F.max(when(col("level") == "market", col("turnover"))).over(
        Window.partitionBy("trade_date")
    )
    return totals.select(
        "trade_date",
        "level",
        coalesce("sector", lit(ROLLUP_ALL)).alias("sector"),
        coalesce("symbol", lit(ROLLUP_ALL)).alias("symbol"),
        "trades",
        "symbols",
        "turnover",
        (col("turnover") / market_turnover).alias("market_share"),
    )


def _prices_at_closes(trades: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return each symbol's ``last`` trade at or before each session close, with no lookback limit."""
    closes = sessions.select(
        "session_date", "opens_at", unix_millis("closes_at").alias("close_ms")
    ).withColumn("day", floor_to("close_ms", DAY))

    # Session closes split a day into segments, and only a symbol's last trade per segment can be a closing price.
    # That leaves about two rows per symbol and day, regardless of trade volume.
    boundaries = closes.groupBy("day").agg(collect_list("close_ms").alias("cuts"))
    segment = array_size(F.filter("cuts", lambda close_ms: close_ms < col("time_ms")))
    candidates = (
        lookup_join(
            trades.withColumn("day", floor_to("time_ms", DAY)), boundaries, ["day"]
        )
        .groupBy("symbol", "day", segment)
        .agg(F.max(struct("time_ms", "price")).alias("last"))
    )
    # A candidate is valid until the next one. Exploding that interval by day allows an equi-join to the sessions.
    first_day, last_close = (
        closes.agg(bound).scalar() for bound in (F.min("day"), F.max("close_ms"))
    )
    next_ms = lead("last.time_ms").over(
        Window.partitionBy("symbol").orderBy("last.time_ms")
    )
    validity_intervals = candidates.select(
        "symbol",
        "last",
        greatest("day", first_day).alias("from_day"),
        least(next_ms - 1, last_close).alias("until_ms"),
    )
    return (
        validity_intervals.filter(col("from_day") <= col("until_ms"))
        .withColumn("day", explode(sequence("from_day", "until_ms", lit(DAY))))
        .join(closes, "day")
        .filter(col("close_ms").between(col("last.time_ms"), col("until_ms")))
    )


def market_values(
    trades: DataFrame, instruments: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Compute each sector's market capitalization at every session close from its constituents' last prices."""
    constituents = instruments.filter(col("shares_outstanding") > 0)
    market_cap = col("last.price").cast("double") * col("shares_outstanding")
    return (
        _prices_at_closes(trades, sessions)
        .join(constituents, "symbol")
        .groupBy("session_date", _sector_or_unknown().alias("sector"))
        .agg(
            count("*").alias("members"),
            count_if(timestamp_millis("last.time_ms") < col("opens_at")).alias(
                "stale_members"
            ),
            F.sum(market_cap).alias("market_value"),
            (F.max(market_cap) / F.sum(market_cap)).alias("top_weight"),
        )
    )
