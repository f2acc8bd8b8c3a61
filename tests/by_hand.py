"""Row-by-row Python reference implementations for parsing frames, messages and trades."""

import json
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from typing import NamedTuple

import pyarrow.parquet as pq

from tickloom.schemas import FEED_KEYS
from tickloom.sources.datasets import dataset_path


class JsonNumber(str):
    """A JSON number that preserves its original string representation."""

    def __repr__(self) -> str:
        return str(self)


class Trade(NamedTuple):
    time: int
    price: Decimal
    volume: Decimal


def rows(data_dir: str, dataset_name: str) -> list[dict]:
    return pq.read_table(dataset_path(data_dir, dataset_name)).to_pylist()


def parse_json_object(text: str | bytes | None) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        text = text.decode() if isinstance(text, bytes) else text or ""
        value = json.loads(
            text,
            parse_float=JsonNumber,
            parse_int=JsonNumber,
            parse_constant=reject_constant,
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def parse_frame_records(payload: str | None) -> list[tuple]:
    """Return the array index and five string fields of each trade in a payload."""
    data = (parse_json_object(payload) or {}).get("data")
    return [
        (position, *(str(element[key]) for key in FEED_KEYS))
        for position, element in enumerate(data if isinstance(data, list) else [])
        if isinstance(element, dict) and element.keys() >= FEED_KEYS.keys()
    ]


def parse_amount(text: str | None) -> Decimal | None:
    try:
        amount = Decimal(text).quantize(Decimal("1e-8"), ROUND_HALF_UP)
    except (ArithmeticError, TypeError):
        return None
    return amount if amount.is_finite() else None


def load_trades_by_symbol(data_dir: str) -> dict[str, list[Trade]]:
    """Load valid stored trades, grouped by symbol and sorted by time, then price."""
    trades_by_symbol = defaultdict(list)
    for row in rows(data_dir, "stored_trades"):
        price = parse_amount(row["last_price"]) or 0
        volume = parse_amount(row["volume"]) or 0
        timestamp_match = re.fullmatch("[0-9]{13}", row["timestamp"] or "")
        if (
            row["symbol"] not in (None, "", "None")
            and timestamp_match
            and price > 0
            and volume > 0
        ):
            trades_by_symbol[row["symbol"]].append(
                Trade(int(row["timestamp"]), price, volume)
            )
    return {symbol: sorted(trades) for symbol, trades in trades_by_symbol.items()}


def get_closing_prices(trades: list[Trade], interval_ms: int) -> dict[int, Decimal]:
    """Return the closing price of each interval. Trades must be sorted by time."""
    return {trade.time // interval_ms * interval_ms: trade.price for trade in trades}
