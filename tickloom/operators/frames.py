"""Parse feed frames once, then extract trades, rejects or a per-frame report.

All transformations are row-wise, need no shuffle, and support both batch and streaming input.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_size,
    coalesce,
    col,
    forall,
    get,
    lit,
    map_keys,
    posexplode,
    struct,
    to_json,
    transform,
    when,
)

from tickloom.functions import json_text
from tickloom.functions.wire_text import feed_text
from tickloom.operators.rows import with_columns_once, with_parsed_json
from tickloom.schemas import FEED_KEYS

WHOLE_FRAME = -1

_PARSED_COLUMNS = ("frame_type", "frame_error", "elements")


def parse_frames(frames: DataFrame) -> DataFrame:
    """Parse each ``payload``, adding ``elements``, ``frame_type`` and ``frame_error``.

    ``elements`` is the ``data`` array, with a map for each object and null for anything else. Without such an
    array, ``frame_error`` is ``invalid_json`` or ``no_data``. ``frame_type`` is the frame's ``type``.
    """
    frame = json_text.variant_to_map(col("_frame"))
    parsed = with_parsed_json(frames, "_frame", col("payload"), verbatim_keys=FEED_KEYS)
    parsed = with_columns_once(
        parsed, elements=frame["data"].try_cast("array<map<string,variant>>")
    )
    error = when(
        col("elements").isNull(),
        when(frame.isNull(), "invalid_json").otherwise("no_data"),
    )
    frame_type = json_text.get_string_value(frame["type"])
    return parsed.withColumns({"frame_type": frame_type, "frame_error": error}).drop(
        "_frame"
    )


def _is_trade(element: Column) -> Column:
    has_all_keys = element.isNotNull()
    for key in FEED_KEYS:
        has_all_keys &= element[key].isNotNull()
    return has_all_keys


def _is_subscribed(element: Column, symbols: Sequence[str]) -> Column:
    return element["s"].try_cast("string").isin(*symbols)


def prune_frames(parsed: DataFrame, symbols: Sequence[str] | None = None) -> DataFrame:
    """Reduce the size of parsed frames before persisting them, leaving frames with rejects intact.

    Valid frames get a null ``payload`` and, given ``symbols``, keep only matching trades, which shifts positions.
    """
    validated = with_columns_once(
        parsed, _good=col("frame_error").isNull() & forall("elements", _is_trade)
    )
    is_valid = col("_good")
    elements = col("elements")
    if symbols is not None:
        elements = when(
            is_valid, F.filter(elements, lambda trade: _is_subscribed(trade, symbols))
        ).otherwise(elements)
    return validated.withColumns(
        {"payload": when(~is_valid, col("payload")), "elements": elements}
    ).drop("_good")


def _trades_before_first_bad() -> Column:
    first_invalid = array_position(transform("elements", _is_trade), False)
    return when(first_invalid > 0, first_invalid - 1).otherwise(
        coalesce(array_size("elements"), lit(0))
    )


def explode_frame_trades(
    parsed: DataFrame,
    symbols: Sequence[str] | None = None,
    stop_at_first_bad: bool = False,
) -> DataFrame:
    """Return one row per trade: the frame's metadata, ``position``, the five string fields and ``symbol_json``.

    A trade is an element with all five feed keys; their values may be null. ``symbols`` filters trades by
    symbol, and ``stop_at_first_bad`` skips the rest of a frame from its first invalid element.
    """
    elements = col("elements")
    if stop_at_first_bad:
        elements = F.slice(elements, 1, _trades_before_first_bad().cast("int"))
    frame_cols = parsed.drop("payload", *_PARSED_COLUMNS).columns
    element = col("element")
    trades = parsed.select(
        *frame_cols, posexplode(elements).alias("position", "element")
    ).filter(_is_trade(element))
    if symbols is not None:
        trades = trades.filter(_is_subscribed(element, symbols))
    json_values = array(*(to_json(element[key]) for key in FEED_KEYS))
    formatted = with_columns_once(trades, texts=transform(json_values, feed_text))
    trade_cols = (
        col("texts")[index].alias(name) for index, name in enumerate(FEED_KEYS.values())
    )
    return formatted.select(
        *frame_cols, "position", *trade_cols, to_json(element["s"]).alias("symbol_json")
    )


def _reject_struct(position: Column, reason: Column, missing_keys: Column) -> Column:
    return struct(
        position.alias("position"),
        reason.alias("reason"),
        missing_keys.alias("missing_keys"),
    )


def _validate_element(element: Column, position: Column) -> Column:
    reason = when(element.isNull(), "not_object").otherwise("missing_key")
    missing_keys = json_text.find_missing_keys(map_keys(element), FEED_KEYS)
    return when(~_is_trade(element), _reject_struct(position, reason, missing_keys))


def rejected_frames(parsed: DataFrame) -> DataFrame:
    """Return the frames with validation errors, each with its ``payload`` and ``rejects``.

    A reject has a ``position`` (-1 for the whole frame), a ``reason`` and ``missing_keys``. Rejects stay in one
    array so that a large payload is stored once, however many of its elements are invalid.
    """
    frame_rejects = array(
        _reject_struct(lit(WHOLE_FRAME), col("frame_error"), lit(None).cast("string"))
    )
    element_rejects = array_compact(transform("elements", _validate_element))
    validated = with_columns_once(
        parsed,
        rejects=when(col("frame_error").isNull(), element_rejects).otherwise(
            frame_rejects
        ),
    )
    return validated.filter(array_size("rejects") > 0).drop(*_PARSED_COLUMNS)


def fail_fast_report(parsed: DataFrame) -> DataFrame:
    """Report each frame's fail-fast outcome: ``failed``, ``cause``, and ``published`` and ``lost`` trade counts."""
    with_counts = with_columns_once(
        parsed,
        published=_trades_before_first_bad(),
        _trades=coalesce(array_size(F.filter("elements", _is_trade)), lit(0)),
    )
    stop_index = col("published").cast("int")
    first_reject = when(
        stop_index < array_size("elements"),
        _validate_element(get("elements", stop_index), stop_index),
    )
    cause = coalesce("frame_error", first_reject["reason"])
    return with_counts.select(
        *parsed.drop("payload", *_PARSED_COLUMNS).columns,
        cause.isNotNull().alias("failed"),
        cause.alias("cause"),
        "published",
        (col("_trades") - col("published")).alias("lost"),
    )
