import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import inline

from tests import by_hand
from tests.compare import assert_rows, rows_of
from tests.made_up import make_dataframe, element, make_frame, make_trade_payload
from tickloom.operators.frames import (
    fail_fast_report,
    explode_frame_trades,
    parse_frames,
    rejected_frames,
)
from tickloom.plans import publishing
from tickloom.schemas import DEFAULT_SYMBOLS, TRADE_COLUMNS
from tickloom.sources.datasets import read_dataset, stream_dataset
from tickloom.sources.landed_frames import land_frames, read_landed_frames
from tickloom.streaming.publish import BadFrameError
from tickloom.streaming.runner import Schedule, await_queries


def parse_payloads(spark, payloads):
    return parse_frames(
        make_dataframe(
            spark,
            "feed_frames",
            [
                make_frame(payload, frame_id)
                for frame_id, payload in enumerate(payloads)
            ],
        )
    )


def assert_flattening_matches_reference(spark, payloads):
    expected = [
        (frame_id, *record)
        for frame_id, payload in enumerate(payloads)
        for record in by_hand.parse_frame_records(payload)
    ]
    assert_rows(
        explode_frame_trades(parse_payloads(spark, payloads)).select(
            "frame_id", "position", *TRADE_COLUMNS
        ),
        expected,
    )


def test_flatten_frames(spark, market):
    expected = [
        (
            row["frame_id"],
            *record,
            by_hand.parse_amount(record[2]),
            by_hand.parse_amount(record[4]),
        )
        for row in by_hand.rows(market, "feed_frames")
        for record in by_hand.parse_frame_records(row["payload"])
    ]
    assert_rows(publishing.flatten_frames(spark, market), expected)


def test_publish_trades(spark, market):
    expected = [
        ("price", json.dumps(fields[0]), *fields)
        for row in by_hand.rows(market, "feed_frames")
        for _, *fields in by_hand.parse_frame_records(row["payload"])
        if fields[0] in DEFAULT_SYMBOLS
    ]
    assert_rows(publishing.publish_trades(spark, market), expected)


def test_values_preserve_original_text(spark):
    literals = [
        "100",
        "100.0",
        "190.50",
        "-0.0",
        "0.00001",
        "1e-05",
        "1E+30",
        "12345678901234567890.123456789",
        "null",
    ]
    literals += [
        "true",
        '"true"',
        '"1.50"',
        '"[1]"',
        r'"Z\"Q\\\u00c4 \"p\":1.50"',
        '["1", "12"]',
        "[]",
        "[1, null]",
    ]
    payloads = [
        '{"data": [{"s": X, "p" : X, "t":X, "v":X , "c":X}]}'.replace("X", literal)
        for literal in literals
    ]
    assert_flattening_matches_reference(spark, payloads)


def test_large_frame_is_fully_parsed(spark):
    payload = make_trade_payload(
        *(
            element(price=position + 0.5, conditions=["1"])
            for position in range(100_000)
        )
    )
    matching_df = explode_frame_trades(parse_payloads(spark, [payload])).filter(
        "last_price = concat(position, '.5')"
    )
    assert matching_df.count() == 100_000


def test_duplicate_json_key_uses_last_value(spark):
    assert_flattening_matches_reference(
        spark, ['{"data":1,"data":[{"s":"A","p":1,"t":2,"v":3,"c":null,"s":"B"}]}']
    )


@st.composite
def damaged_payloads(draw):
    """Apply one random mutation to a valid payload."""
    payload = make_trade_payload(element(price=190.5, conditions=["1"]), element("Ä"))
    start = draw(st.integers(0, len(payload)))
    inserted = draw(
        st.sampled_from(["", *'{}[]",: \t0.e-', "null", "NaN", "],", "}]}"])
    )
    return payload[:start] + inserted + payload[start + draw(st.integers(0, 2)) :]


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(st.lists(damaged_payloads(), min_size=250, max_size=250))
def test_parsing_mutated_payloads_matches_strict_parser(spark, payloads):
    assert_flattening_matches_reference(spark, payloads)


def test_rejected_frames_include_position_and_reason(spark):
    # Synthetic malformed payloads.
    partially_invalid = make_trade_payload(
        element(), {"s": "A", "P": 1, "c": None}, json.dumps(element())
    )
    payloads = [
        partially_invalid,
        "{'data': []}",
        "{}x",
        "{}",
        make_trade_payload(element()) + '],"x":[1',
    ]
    assert_rows(
        rejected_frames(parse_payloads(spark, payloads)).select(
            "payload", inline("rejects")
        ),
        [
            (payloads[0], 1, "missing_key", "p,t,v"),
            (payloads[0], 2, "not_object", None),
            (payloads[1], -1, "invalid_json", None),
            (payloads[2], -1, "invalid_json", None),
            (payloads[3], -1, "no_data", None),
            (payloads[4], -1, "invalid_json", None),
        ],
    )


def test_fail_fast_report_matches_published_trades(spark):
    frames_df = parse_payloads(
        spark,
        [
            make_trade_payload(element("A"), element(None), {}, element("B"), 7),
            make_trade_payload(),
            None,
        ],
    )
    published_df = explode_frame_trades(frames_df, stop_at_first_bad=True)
    assert_rows(
        published_df.select("symbol", "symbol_json"), [("A", '"A"'), ("None", "null")]
    )
    report_df = fail_fast_report(frames_df).select(
        "frame_id", "cause", "published", "lost"
    )
    assert_rows(
        report_df,
        [(0, "missing_key", 2, 1), (1, None, 0, 0), (2, "invalid_json", 0, 0)],
    )


def test_strict_rejection_fails_the_job(spark, odd_market):
    with pytest.raises(BadFrameError, match="frame_id"):
        publishing.reject_bad_frames(spark, odd_market, strict=True)


def test_streaming_flattening_matches_batch(spark, odd_market, tmp_path):
    stream_df = explode_frame_trades(
        parse_frames(stream_dataset(spark, odd_market, "feed_frames"))
    )
    await_queries(
        Schedule(str(tmp_path / "checkpoint"))
        .writer(stream_df)
        .start(str(tmp_path / "trades"), "parquet")
    )
    batch_df = explode_frame_trades(
        parse_frames(read_dataset(spark, odd_market, "feed_frames"))
    )
    assert_rows(spark.read.parquet(str(tmp_path / "trades")), rows_of(batch_df))


def test_landing_preserves_multiline_frame_as_one_record(spark, tmp_path):
    multiline_payload = json.dumps({"data": [element()]}, indent=2)
    land_frames(
        make_dataframe(
            spark, "feed_frames", [make_frame(multiline_payload), make_frame(None)]
        ),
        str(tmp_path),
    )
    landed_df = read_landed_frames(spark, str(tmp_path))
    assert landed_df.count() == 2
    actual_df = explode_frame_trades(parse_frames(landed_df)).select(
        "position", *TRADE_COLUMNS
    )
    assert_rows(actual_df, by_hand.parse_frame_records(multiline_payload))
