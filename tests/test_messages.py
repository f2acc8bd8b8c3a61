import json

from hypothesis import given, settings
from hypothesis import strategies as st

from tests import by_hand
from tests.compare import assert_rows, rows_of
from tests.made_up import make_dataframe, message, make_trade_record, value_of
from tickloom.operators import topic_health
from tickloom.operators.messages import decode_messages
from tickloom.plans import ingestion, publishing
from tickloom.schemas import TRADE_COLUMNS

VALID_VALUE = value_of(make_trade_record(conditions="['1', '12']"))


def make_messages(spark, values):
    return make_dataframe(
        spark,
        "price_messages",
        [message(value, offset) for offset, value in enumerate(values)],
    )


def reference_decode(value):
    fields = by_hand.parse_json_object(value)
    if fields is None:
        return (
            "null_value" if value is None else "invalid_json",
            None,
            *[None] * len(TRADE_COLUMNS),
        )
    missing_keys = ",".join(name for name in TRADE_COLUMNS if name not in fields)
    return (
        "missing_key" if missing_keys else None,
        missing_keys or None,
        *map(fields.get, TRADE_COLUMNS),
    )


def assert_decoding_matches_reference(spark, values):
    actual_df = decode_messages(make_messages(spark, values)).select(
        "offset", "reason", "missing_keys", "trade.*"
    )
    assert_rows(
        actual_df,
        [(offset, *reference_decode(value)) for offset, value in enumerate(values)],
    )


def test_decodes_edge_case_values(spark):
    # Synthetic malformed and edge-case values.
    suffixes = [
        b"} ",
        b"}x",
        b"}{}",
        b"},{}",
        b"}]",
        b",}",
        b'}],"x":[1',
        b'}],"values":[' + VALID_VALUE,
    ]
    suffixes += [b', "symbol": "LAST"}', b', "volume": null}', b', "x": NaN}']
    suffixes += [
        b', "volume": 190.50}',
        b', "x": "\xff"}',
        b', "x": {"symbol": 1, "symbol": 2}}',
        b', "x": "\\q"}',
    ]
    other_values = [
        None,
        b"",
        b" ",
        b"null",
        b"{}",
        b"[" + VALID_VALUE + b"]",
        VALID_VALUE.replace(b'"', b"'"),
        b"\xef\xbb\xbf" + VALID_VALUE,
    ]
    other_values += [
        VALID_VALUE.replace(b"symbol", b"Symbol"),
        VALID_VALUE.replace(b"symbol", b"\\u0073ymbol"),
        value_of(make_trade_record('"\\Ä\n')),
    ]
    assert_decoding_matches_reference(
        spark,
        [
            VALID_VALUE,
            *(VALID_VALUE[:-1] + suffix for suffix in suffixes),
            *other_values,
        ],
    )


@st.composite
def damaged_values(draw):
    """Apply one random mutation to a valid message value."""
    start = draw(st.integers(0, len(VALID_VALUE)))
    inserted = draw(
        st.one_of(
            st.binary(max_size=1),
            st.sampled_from([b'"', b"\\", b"}", b" ", b'", "x": "']),
        )
    )
    return (
        VALID_VALUE[:start] + inserted + VALID_VALUE[start + draw(st.integers(0, 2)) :]
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(damaged_values(), min_size=250, max_size=250))
def test_decoding_mutated_values_matches_strict_parser(spark, values):
    assert_decoding_matches_reference(spark, values)


def test_non_string_values_decode_to_json_text(spark):
    value = b'{"symbol":true, "last_price":1e-05, "timestamp":5, "volume":{"z": 1.0, "a": 2}, "trade_conditions":["1"]}'
    actual_df = decode_messages(make_messages(spark, [value]), ["venue"]).select(
        "trade.*"
    )
    assert_rows(actual_df, [("true", "1e-05", "5", '{"z":1.0,"a":2}', '["1"]', None)])


def test_nested_values_preserve_numeric_literals_under_any_key(spark):
    value = (
        VALID_VALUE[:-1]
        + b',"volume":{"volume":1.5},"symbol":[{"last_price":190.50,"volume":"2.5"}]}'
    )
    actual_df = decode_messages(make_messages(spark, [value])).select(
        "trade.volume", "trade.symbol"
    )
    assert_rows(
        actual_df, [('{"volume":1.5}', '[{"last_price":190.50,"volume":"2.5"}]')]
    )


def test_schema_drift_uses_last_value_of_duplicate_key(spark):
    actual_df = topic_health.schema_drift(
        make_messages(spark, [b'{"a": 1, "a": "1", "A": false, "b": [], "c": -1.5e3}'])
    )
    expected = [
        ("a", "string", 1),
        ("A", "boolean", 1),
        ("b", "array", 1),
        ("c", "number", 1),
    ]
    assert_rows(actual_df.select("field", "json_type", "messages"), expected)


def test_replay_is_an_exact_round_trip(spark, market):
    replayed = publishing.replay_table_to_topic(spark, market).toArrow()
    assert_rows(
        replayed.select(TRADE_COLUMNS),
        [tuple(row.values()) for row in by_hand.rows(market, "stored_trades")],
    )
    for key, value, *fields in rows_of(replayed):
        assert json.loads(key) == fields[0]
        assert list(json.loads(value).items()) == list(zip(TRADE_COLUMNS, fields))


def test_dump_messages(spark, market):
    def format_bytes(data):
        return "None" if data is None else data.decode(errors="replace")

    expected = [
        (row["partition"], row["offset"], line)
        for row in by_hand.rows(market, "price_messages")
        if row["topic"] == "price"
        for line in [
            f"price:{row['partition']}:{row['offset']}: key={format_bytes(row['key'])} value={format_bytes(row['value'])}"
        ]
    ]
    assert_rows(ingestion.dump_messages(spark, market), expected)
