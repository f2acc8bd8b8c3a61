"""Test data builders. All data, including the malformed values, is synthetic."""

import json
import random
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.clock import DAY, HOUR, MINUTE, SECOND, to_millis
from tickloom.operators.trades import valid_trades
from tickloom.schemas import TRADE_COLUMNS
from tickloom.sources.datasets import SCHEMAS

MONDAY = to_millis(datetime(2025, 3, 10, tzinfo=UTC))

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

_SYMBOLS = ["AAPL"] * 4 + ["AMZN", "NFLX", "ZED", "ZQX:COINUSD", "UNLISTED"]
_EDGE_CASE_SYMBOLS = [
    None,
    "",
    "None",
    "aapl",
    " ZED ",
    "ＺＥＤ",
    'Z"Q\\Ä',
    "ſILENT",
    "(all)",
]
# Boundary values: prices exactly 0.5, 1, 2 and 5 percent from 100, plus values just above or below.
_PRICES = [
    "100",
    "100.0",
    "100",
    "100.5",
    "101",
    "100.99999999",
    "102",
    "101.99999999",
    "105",
    "105.00000001",
    "95",
]
_VOLUMES = [
    "1",
    "100",
    "100.0",
    "999.99999999",
    "1000",
    "2.5e3",
    "1e-05",
    "0.000000005",
]
_EDGE_CASE_NUMBERS = [
    None,
    "",
    "None",
    "nan",
    "inf",
    "-3",
    "0",
    "1e+30",
    "1e-12",
    "190,5",
    "n/a",
    "123456789012.12345678",
]
_EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "None",
    "0",
    "1741564800",
    "1741564800000000",
    "1741564800000.0",
    "+741564800000",
]
_CONDITIONS = [
    "['1']",
    "['1', '12']",
    "['12', '1']",
    "['1', '1']",
    "['7']",
    "['Z9']",
    "[]",
    "None",
    "['1', '1",
    None,
]
_EDGE_CASE_MESSAGE_VALUES = [
    None,
    b"",
    b"null",
    b"{}",
    b"[]",
    b"7",
    b"plain text",
    b'{"symbol": "AAPL", "last',
    b'\xff"symbol"}',
]
_EDGE_CASE_PAYLOADS = [
    None,
    "",
    "<html></html>",
    '{"type":"ping"}',
    '{"type":"error"}',
    '{"type":"ping","data":[]}',
    '{"data":null}',
    '{"data":{"s":"AAPL"}}',
    '{"data":"[]"}',
    '[{"data":[]}]',
    '{"data":[{"s":"AAPL"',
    '{"data":[]} {"data":[]}',
]
_DAY_OFFSETS = [0, 1, 6, 7, 14, 15, 16]


def millis_to_datetime(millis: int, micros: int = 0) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(
        milliseconds=millis, microseconds=micros
    )


def make_arrow_table(dataset: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the schema of the given market dataset."""
    fields = [column.split() for column in SCHEMAS[dataset].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_dataframe(
    spark: SparkSession, dataset: str, rows: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(dataset, rows))


def make_trade_record(
    symbol="AAPL", price=100, time=MONDAY, volume=1, conditions="[]"
) -> tuple:
    """Build a ``stored_trades`` row, converting non-null fields to strings."""
    return tuple(
        None if field is None else str(field)
        for field in (symbol, price, time, volume, conditions)
    )


def trades(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    return valid_trades(make_dataframe(spark, "stored_trades", records))


def value_of(fields: tuple, **extra) -> bytes:
    return json.dumps(dict(zip(TRADE_COLUMNS, fields)) | extra).encode()


def message(
    value: bytes | None, offset: int, partition=0, sent=MONDAY, key=None, topic="price"
) -> tuple:
    return key, value, topic, partition, offset, millis_to_datetime(sent), 0


def make_frame(payload: str | None, frame_id=0, connection=0, received=MONDAY) -> tuple:
    return frame_id, connection, millis_to_datetime(received), payload


def make_trade_payload(*elements) -> str:
    return json.dumps({"data": elements, "type": "trade"})


def element(symbol="AAPL", price=100, time=MONDAY, volume=1, conditions=None) -> dict:
    return {"s": symbol, "p": price, "t": time, "v": volume, "c": conditions}


def _generate_timestamp(rng: random.Random, day_offsets: list[int]) -> int:
    """Generate a timestamp within 1 ms of an interval boundary near midnight or a session open or close."""
    base_time = (
        MONDAY
        + rng.choice(day_offsets) * DAY
        + rng.choice([0, 13 * HOUR + 30 * MINUTE, 17 * HOUR, 20 * HOUR])
    )
    interval = rng.choice([0, 30 * SECOND, MINUTE, 5 * MINUTE, 15 * MINUTE])
    return base_time + rng.randint(-2, 2) * interval + rng.choice([-1, 0, 0, 0, 1])


def _generate_trade_record(rng: random.Random, time: int) -> tuple:
    def sample_value(typical_values: list, edge_cases: list):
        return rng.choice(edge_cases if rng.random() < 0.05 else typical_values)

    field_choices = [
        (_SYMBOLS, _EDGE_CASE_SYMBOLS),
        (_PRICES, _EDGE_CASE_NUMBERS),
        ([time], _EDGE_CASE_TIMESTAMPS),
        (_VOLUMES, _EDGE_CASE_NUMBERS),
    ]
    return make_trade_record(
        *(sample_value(*choices) for choices in field_choices), rng.choice(_CONDITIONS)
    )


def generate_hourly_random_walks(
    rng: random.Random, n_symbols: int, n_hours: int
) -> list[tuple]:
    """Generate hourly trades with gaps, where each symbol tracks one of three shared return series."""
    group_returns = [
        [rng.gauss(0, 0.01 / (group + 1)) for _ in range(n_hours)] for group in range(3)
    ]
    records = []
    for symbol_index in range(n_symbols):
        price = 50.0
        for hour in range(n_hours):
            price *= 1 + group_returns[symbol_index % 3][hour] + rng.gauss(0, 0.003)
            if rng.random() < 0.9:
                records.append(
                    make_trade_record(
                        f"W{symbol_index}", round(price, 4), MONDAY + hour * HOUR
                    )
                )
    return records


def _generate_stored_trades(rng: random.Random) -> list[tuple]:
    flat_price_trades = [
        make_trade_record("FLAT", 10, MONDAY + hour * HOUR) for hour in range(50)
    ]
    timestamp_outliers = [
        make_trade_record("ZED", 90, "0000000060000"),
        make_trade_record("ZED", 110, 4 * 10**12),
    ]
    duplicates = [
        make_trade_record(price=101, time=MONDAY + 14 * HOUR, volume=1000)
    ] * 300
    return (
        [
            _generate_trade_record(rng, _generate_timestamp(rng, _DAY_OFFSETS))
            for _ in range(1500)
        ]
        + generate_hourly_random_walks(rng, 9, 60)
        + flat_price_trades
        + timestamp_outliers
        + duplicates
    )


def _generate_messages(rng: random.Random) -> list[tuple]:
    offsets = {0: 99_900, 1: 0, 2: 5_000_000_000}
    messages = []
    for time in sorted(_generate_timestamp(rng, _DAY_OFFSETS[-3:]) for _ in range(900)):
        fields = _generate_trade_record(
            rng,
            time + rng.choice([0, 0, 0, -10 * SECOND, -2 * MINUTE, -HOUR, -HOUR - 1]),
        )
        extra = rng.choice(
            [{}] * 6
            + [
                {"venue": "ZQA"},
                {"venue": None},
                {"volume": 7},
                {"route": {"hops": [1]}},
            ]
        )
        value = rng.choice(
            [value_of(fields, **extra)] * 30
            + [rng.choice(_EDGE_CASE_MESSAGE_VALUES), value_of(fields[:3])]
        )
        key = rng.choice(
            [json.dumps(fields[0]).encode()] * 12
            + [None, b"AAPL", b"null", b'"\\u0041APL"']
        )
        sent = time + rng.choice(
            [0, 5, 10 * SECOND, MINUTE, 2 * MINUTE, 2 * MINUTE + 1, -7]
        )
        partition = rng.choice([0, 0, 1, 2])
        topic = rng.choice(["price"] * 30 + ["price_test"])
        for _ in range(rng.choice([1] * 9 + [3])):
            offsets[partition] += rng.choice([1] * 40 + [2, 250_000])
            messages.append(
                message(value, offsets[partition], partition, sent, key, topic)
            )
    return [
        *messages,
        message(value_of(make_trade_record()), 7, partition=3),
        message(None, 0, partition=4),
    ]


def _generate_frames(rng: random.Random) -> list[tuple]:
    def generate_element(time: int):
        symbol = rng.choice(_SYMBOLS * 3 + _EDGE_CASE_SYMBOLS)
        price = rng.choice([100, 100.0, "101", -1, None])
        volume = rng.choice([1, 100, 1e-05, 0])
        trade = element(
            symbol,
            price,
            rng.choice([time] * 8 + [str(time), time // 1000]),
            volume,
            ["1", "12"],
        )
        return rng.choice(
            [trade] * 20
            + [None, 7, [], {}, {"s": "AAPL", "P": 1, "c": []}, json.dumps(trade)]
        )

    frames = []
    for frame_id in range(400):
        time = _generate_timestamp(rng, _DAY_OFFSETS[-3:])
        trade_payload = make_trade_payload(
            *(generate_element(time) for _ in range(rng.randint(0, 4)))
        )
        payload = (
            rng.choice(_EDGE_CASE_PAYLOADS) if rng.random() < 0.15 else trade_payload
        )
        frames.append(
            make_frame(
                payload,
                frame_id,
                rng.choice([0, 0, 1, 2]),
                time + rng.choice([0, 0, 5, MINUTE + 1]),
            )
        )
    return [
        *frames,
        make_frame(None, 400, connection=3),
        make_frame(None, 401, connection=4),
        make_frame(None, 402, connection=4),
    ]


def _generate_requests(rng: random.Random) -> list[tuple]:
    def generate_payload() -> str | None:
        request = {"type": rng.choice(["subscribe"] * 3 + ["unsubscribe", "status"])}
        return rng.choice(
            [
                json.dumps(
                    request | {"symbol": rng.choice(_SYMBOLS + _EDGE_CASE_SYMBOLS)}
                )
            ]
            * 9
            + [None, "{"]
        )

    return [
        (
            request_id,
            rng.choice([0, 1, 9]),
            millis_to_datetime(_generate_timestamp(rng, _DAY_OFFSETS[-4:])),
            generate_payload(),
        )
        for request_id in range(300)
    ]


def _generate_offset_commits(rng: random.Random, messages: list[tuple]) -> list[tuple]:
    committed_messages = rng.sample([row for row in messages if row[3] != 1], 60)
    commits = [
        (
            rng.choice(["ingest", "console"]),
            *row[2:5],
            millis_to_datetime(MONDAY + rng.randint(0, 3)),
        )
        for row in committed_messages
    ]
    return [
        *commits,
        *commits[:5],
        ("archiver", "price", 99, 0, millis_to_datetime(MONDAY)),
        ("ingest", "gone", 0, 0, millis_to_datetime(MONDAY)),
    ]


def _make_sessions() -> list[tuple]:
    """Build regular sessions plus edge cases: a close not aligned to a slot, an overnight overlap and an empty session."""
    hours_by_day = {
        0: (13.5, 20),
        1: (13.5, 17.1),
        6: (19.75, 38),
        7: (13.5, 20),
        14: (17, 17),
        15: (13.5, 20),
        30: (1, 2),
    }
    return [
        (
            millis_to_datetime(MONDAY + day * DAY).date(),
            *(
                millis_to_datetime(MONDAY + day * DAY + round(hour * HOUR))
                for hour in session_hours
            ),
        )
        for day, session_hours in hours_by_day.items()
    ]


def write_market(output_dir: Path, seed: int = 0) -> None:
    rng = random.Random(seed)
    messages = _generate_messages(rng)
    tables = {
        "stored_trades": _generate_stored_trades(rng),
        "price_messages": messages,
        "feed_frames": _generate_frames(rng),
        "feed_requests": _generate_requests(rng),
        "reader_offsets": _generate_offset_commits(rng, messages),
        "market_sessions": _make_sessions(),
        "instruments": [
            ("AAPL", "Äpfel, Ltd", "stock", "Fruit", 1000),
            ("AMZN", None, "stock", "Fruit", 500),
            ("ZED", "Zed", "stock", None, 10),
            ("NFLX", "Nets", "stock", "Film", 0),
            ("ZQX:COINUSD", None, "coin", None, None),
            ("SILENT", "Silent", "stock", "Film", 7),
        ],
        "condition_codes": [
            ("1", "regular", True, True),
            ("12", None, False, True),
            ("7", "off book", True, False),
        ],
        "stock_splits": [
            ("AAPL", date(2025, 3, 11), 3, 2),
            ("AAPL", date(2026, 1, 1), 1, 10),
            ("AMZN", date(2025, 3, 17), 0, 1),
            ("ZED", date(2025, 3, 17), 2, None),
            ("SILENT", date(2025, 3, 17), 2, 1),
        ],
    }
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(name, rng.sample(rows, len(rows))),
            output_dir / f"{name}.parquet",
        )
