"""Schemas and constants for feed frames, topic messages and the trade table."""

PRICE_TOPIC = "price"

# The symbols that the publisher subscribes to by default.
DEFAULT_SYMBOLS = ("AAPL", "AMZN", "GOOGL", "META", "NFLX")

# Maps the trade keys in a feed frame to the field names used in messages and the trade table.
FEED_KEYS = {
    "s": "symbol",
    "p": "last_price",
    "t": "timestamp",
    "v": "volume",
    "c": "trade_conditions",
}
TRADE_COLUMNS = tuple(FEED_KEYS.values())

# Sentinel string that represents a null feed value in messages and the trade table.
NULL_TEXT = "None"

# Decimal types for individual prices or volumes, and for their sums.
AMOUNT_TYPE = "decimal(28,8)"
TOTAL_TYPE = "decimal(38,8)"

TRADE_SCHEMA = ", ".join(f"{name} string" for name in TRADE_COLUMNS)
ENVELOPE_COLUMNS = (
    "key",
    "value",
    "topic",
    "partition",
    "offset",
    "timestamp",
    "timestamptype",
)
ENVELOPE_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestamptype int"
)
FRAME_SCHEMA = (
    "frame_id bigint, connection_id bigint, received_at timestamp, payload string"
)
