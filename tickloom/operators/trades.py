"""Parse the five stored string columns into typed trades."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    timestamp_millis,
    when,
)

from tickloom.functions import values
from tickloom.functions.clock import to_millis, utc_date
from tickloom.operators.messages import decode_messages, valid_records
from tickloom.operators.rows import with_columns_once
from tickloom.schemas import AMOUNT_TYPE, NULL_TEXT

TYPED_TRADE_SCHEMA = (
    f"partition int, offset bigint, symbol string, trade_time timestamp, price {AMOUNT_TYPE}, volume {AMOUNT_TYPE}, "
    "conditions array<string>, trade_date date"
)
MESSAGE_TRADE_SCHEMA = (
    "partition int, offset bigint, sent_at timestamp, symbol string, trade_conditions string, "
    f"time_ms bigint, price {AMOUNT_TYPE}, volume {AMOUNT_TYPE}"
)


def _parsed_trade_columns() -> dict[str, Column]:
    return {
        "time_ms": values.epoch_millis(col("timestamp")),
        "price": values.amount(col("last_price")),
        "volume": values.amount(col("volume")),
    }


def _is_valid(time_ms: Column, price: Column, volume: Column) -> Column:
    has_symbol = col("symbol").isNotNull() & ~col("symbol").isin("", NULL_TEXT)
    return has_symbol & time_ms.isNotNull() & (price > 0) & (volume > 0)


def is_valid_record() -> Column:
    """Return a non-null boolean column indicating whether a raw record is a valid trade."""
    return coalesce(_is_valid(**_parsed_trade_columns()), lit(False))


def valid_trades(records: DataFrame) -> DataFrame:
    """Return valid trades, replacing the raw strings with typed ``time_ms``, ``price`` and ``volume`` columns.

    A trade is valid if it has a symbol, a 13-digit timestamp, and a positive price and volume. Rows are not
    deduplicated, because trades have no ID and two identical rows can be separate trades.
    """
    parsed = with_columns_once(records, **_parsed_trade_columns()).drop(
        "timestamp", "last_price"
    )
    return parsed.filter(_is_valid(col("time_ms"), col("price"), col("volume")))


def message_trades(messages: DataFrame) -> DataFrame:
    """Decode a topic's messages into valid trades, keeping ``partition``, ``offset`` and ``sent_at``."""
    return valid_trades(valid_records(decode_messages(messages)))


def typed_trades(records: DataFrame) -> DataFrame:
    """Convert decoded messages to typed columns. Unparseable fields become null and no rows are dropped."""
    return with_columns_once(records, **_parsed_trade_columns()).select(
        "partition",
        "offset",
        values.symbol_name(col("symbol")).alias("symbol"),
        timestamp_millis("time_ms").alias("trade_time"),
        "price",
        "volume",
        values.condition_list(col("trade_conditions")).alias("conditions"),
        utc_date("time_ms").alias("trade_date"),
    )


def trades_between(
    records: DataFrame, symbol: str, start: datetime, end: datetime
) -> DataFrame:
    """Return one symbol's valid trades from ``start`` (inclusive) to ``end`` (exclusive).

    13-digit timestamps sort the same as strings, so the range is pushed down as a string filter to skip row groups.
    """
    lower, upper = (
        f"{millis:013d}"
        for millis in (to_millis(start), min(to_millis(end), 10**13) - 1)
    )
    filtered = records.filter(
        (col("symbol") == symbol) & col("timestamp").between(lower, upper)
    )
    trades = valid_trades(filtered).filter(col("time_ms") >= to_millis(start))
    return trades.select(
        "symbol",
        timestamp_millis("time_ms").alias("trade_time"),
        "price",
        "volume",
        "trade_conditions",
    )


def symbol_summary(records: DataFrame) -> DataFrame:
    """Count stored and valid rows per symbol, with the price range, volume and latest trade of the valid rows."""
    is_valid = _is_valid(col("time_ms"), col("price"), col("volume"))
    latest = F.max(when(is_valid, struct("time_ms", "price")))
    return (
        with_columns_once(records, **_parsed_trade_columns())
        .groupBy("symbol")
        .agg(
            count("*").alias("stored_rows"),
            count_if(is_valid).alias("valid_rows"),
            F.min(when(is_valid, col("price"))).alias("low"),
            F.max(when(is_valid, col("price"))).alias("high"),
            F.sum(when(is_valid, col("volume"))).alias("volume"),
            timestamp_millis(latest["time_ms"]).alias("last_time"),
            latest["price"].alias("last_price"),
        )
    )


def aggregate_prints(trades: DataFrame) -> DataFrame:
    """Aggregate trades into one print per symbol and millisecond: max ``price``, total ``volume`` and ``turnover``.

    This bounds the number of rows in any time interval, regardless of how heavily the symbol trades.
    """
    return trades.groupBy("symbol", "time_ms").agg(
        F.max("price").alias("price"),
        F.sum("volume").alias("volume"),
        F.sum(values.turnover()).alias("turnover"),
    )
