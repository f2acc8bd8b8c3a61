"""Encode trades as keyed JSON messages, and decode them with one parse per message.

Encoding and decoding are row-wise, need no shuffle, and support both batch and streaming input.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, json_object_keys, when

from tickloom.functions import json_text
from tickloom.operators.rows import with_columns_once
from tickloom.schemas import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA, TRADE_COLUMNS

REJECTED_MESSAGE_SCHEMA = f"{ENVELOPE_SCHEMA}, reason string, missing_keys string"


def encode_messages(trades: DataFrame) -> DataFrame:
    """Serialize each trade with its symbol as JSON in ``key`` and its five string fields as an object in ``value``.

    Trades extracted from the feed include ``symbol_json``, which distinguishes a null symbol from ``"None"``.
    """
    key = (
        col("symbol_json")
        if "symbol_json" in trades.columns
        else json_text.to_json_string(col("symbol"))
    )
    value = json_text.to_json_object(*TRADE_COLUMNS)
    return trades.select(
        key.cast("binary").alias("key"), value.cast("binary").alias("value")
    )


def decode_messages(messages: DataFrame, extra_fields: Sequence[str] = ()) -> DataFrame:
    """Parse each value into the struct ``trade``, setting ``reason`` and ``missing_keys`` for invalid messages.

    A message is valid if its value is one UTF-8 JSON object with all five trade keys, regardless of their values.
    Otherwise ``reason`` is ``null_value``, ``invalid_json`` or ``missing_key``. ``extra_fields`` are optional.
    """
    text = json_text.try_decode_utf8(col("value"))
    trade = col("trade")
    decoded = with_columns_once(
        messages,
        trade=json_text.parse_text_record(
            col("value"), [*TRADE_COLUMNS, *extra_fields]
        ),
    )
    # A null field may be absent or JSON null. Only those few messages are parsed again, to list their keys.
    has_null_field = concat(*(trade[name] for name in TRADE_COLUMNS)).isNull()
    missing_keys = json_text.find_missing_keys(json_object_keys(text), TRADE_COLUMNS)
    decoded = with_columns_once(
        decoded, missing_keys=when(trade.isNotNull() & has_null_field, missing_keys)
    )
    reason = (
        when(col("value").isNull(), "null_value")
        .when(trade.isNull(), "invalid_json")
        .when(col("missing_keys").isNotNull(), "missing_key")
    )
    return decoded.withColumn("reason", reason)


def prune_valid_payloads(decoded: DataFrame) -> DataFrame:
    """Null out the key and value of valid messages before persisting; only rejected messages still need them."""
    return decoded.withColumns(
        {name: when(col("reason").isNotNull(), col(name)) for name in ("key", "value")}
    )


def valid_records(decoded: DataFrame) -> DataFrame:
    """Return each valid message's ``partition``, ``offset``, envelope timestamp ``sent_at`` and trade fields."""
    valid_messages = decoded.filter(col("reason").isNull())
    return valid_messages.select(
        "partition", "offset", col("timestamp").alias("sent_at"), "trade.*"
    )


def rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return invalid messages with their envelope and bytes unchanged, so that they can be replayed."""
    return decoded.filter(col("reason").isNotNull()).select(
        *ENVELOPE_COLUMNS, "reason", "missing_keys"
    )
