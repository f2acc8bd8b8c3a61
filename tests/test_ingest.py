"""Test the publisher and ingest jobs across restarts, replays and failures."""

import json
import random
import time
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, explode, unix_millis

from tests import by_hand
from tests.compare import assert_rows
from tests.made_up import (
    MONDAY,
    make_dataframe,
    element,
    make_frame,
    message,
    make_trade_payload,
    make_trade_record,
    value_of,
)
from tests.streams import deliver, delete_last_commit
from tickloom.operators.messages import decode_messages
from tickloom.operators.topic_health import offset_gaps
from tickloom.plans.publishing import follow_published_feed
from tickloom.schemas import DEFAULT_SYMBOLS
from tickloom.settings import Settings
from tickloom.sources.landed_frames import stream_landed_frames
from tickloom.streaming.publish import OnBadInput
from tickloom.streaming.runner import await_queries
from tickloom.warehouse import Warehouse

# A synthetic truncated message.
MALFORMED_VALUE = b'{"symbol": "AA'
JOIN_TIME = datetime(2025, 3, 26, 17, tzinfo=UTC)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(
        spark,
        Settings(str(tmp_path), symbols=("AAPL", "ZED"), interval="200 milliseconds"),
    )


def send(warehouse, *values, first_offset=0):
    messages = [
        message(value, offset) for offset, value in enumerate(values, first_offset)
    ]
    deliver(warehouse.topic.path, "price_messages", messages)


def ingest(warehouse, job_name="ingest", strict=False):
    await_queries(
        warehouse.ingest(strict).start(
            warehouse.topic.stream(), warehouse.schedule(job_name)
        )
    )


def publish(warehouse, *payloads, on_bad_input=OnBadInput.SKIP_ELEMENT):
    landing_dir = Path(warehouse.frames_path)
    landing_dir.mkdir(exist_ok=True)
    if payloads:
        (landing_dir / f"{time.time_ns()}.txt").write_text("\n".join(payloads))
    frames_df = stream_landed_frames(warehouse.spark, warehouse.frames_path)
    await_queries(
        warehouse.publisher(on_bad_input).start(
            frames_df, warehouse.schedule("publish")
        )
    )


def test_replaying_uncommitted_batch_is_idempotent(warehouse):
    send(
        warehouse,
        value_of(make_trade_record()),
        value_of(make_trade_record()),
        MALFORMED_VALUE,
    )
    ingest(warehouse)
    delete_last_commit(warehouse.schedule("ingest"))
    send(warehouse, value_of(make_trade_record("ZED")), first_offset=3)
    ingest(warehouse)
    ingest(warehouse)
    assert_rows(
        warehouse.trades.read(),
        [make_trade_record(), make_trade_record(), make_trade_record("ZED")],
    )
    quarantined_df = warehouse.message_quarantine().read()
    assert_rows(
        quarantined_df.select("offset", "value", "reason"),
        [(2, MALFORMED_VALUE, "invalid_json")],
    )


def test_small_batch_writes_one_file(warehouse):
    send(warehouse, *[value_of(make_trade_record())] * 100)
    ingest(warehouse)
    assert len(warehouse.trades.read().inputFiles()) == 1


def test_file_with_old_modification_time_is_ingested(warehouse):
    query = warehouse.ingest().start(
        warehouse.topic.stream(), warehouse.schedule("ingest", live=True)
    )
    try:
        send(warehouse, value_of(make_trade_record()))
        query.processAllAvailable()
        deliver(
            warehouse.topic.path,
            "price_messages",
            [message(value_of(make_trade_record()), 1)],
            age=timedelta(days=30),
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert warehouse.trades.read().count() == 2


def test_new_checkpoint_is_not_treated_as_replay(warehouse):
    send(warehouse, value_of(make_trade_record()))
    ingest(warehouse, "lost")
    ingest(warehouse, "fresh")
    assert warehouse.trades.read().count() == 2


def test_strict_ingest_rejects_entire_invalid_batch_and_fails_on_retry(warehouse):
    send(warehouse, value_of(make_trade_record(volume=None), extra="fine"))
    ingest(warehouse, strict=True)
    send(warehouse, value_of(make_trade_record("ZED")), MALFORMED_VALUE, first_offset=1)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="price:0:2: invalid_json"):
            ingest(warehouse, strict=True)
    assert_rows(warehouse.trades.read(), [make_trade_record(volume=None)])
    assert not warehouse.spark.streams.active


def test_live_ingest_processes_messages_on_arrival(warehouse):
    query = warehouse.ingest().start(
        warehouse.topic.stream(), warehouse.schedule("ingest", live=True)
    )
    try:
        for offset in range(2):
            send(warehouse, value_of(make_trade_record()), first_offset=offset)
            query.processAllAvailable()
            assert warehouse.trades.read().count() == offset + 1
    finally:
        query.stop()


def test_typed_ingest_keeps_null_dates_and_is_idempotent(warehouse):
    send(
        warehouse,
        value_of(make_trade_record()),
        value_of(make_trade_record(time="soon")),
        MALFORMED_VALUE,
    )
    for _ in range(2):
        await_queries(
            warehouse.typed_ingest().start(
                warehouse.topic.stream(), warehouse.schedule("typed")
            )
        )
    trade_dates_df = warehouse.typed_trades.read().select(
        "offset", col("trade_date").cast("string")
    )
    assert_rows(trade_dates_df, [(0, "2025-03-10"), (1, None)])
    assert list(Path(warehouse.typed_trades.path).rglob("trade_date=2025-03-10"))
    assert warehouse.message_quarantine("typed").read().count() == 1


def test_repair_appends_only_recoverable_trades_exactly_once(warehouse):
    # Synthetic malformed messages: four recoverable and four unrecoverable.
    valid_value = value_of(make_trade_record(conditions="['1']"))
    recoverable_values = [
        b"[" + valid_value + b"]",
        json.dumps(valid_value.decode()).encode(),
        valid_value.upper(),
        value_of(make_trade_record()[:4]),
    ]
    send(
        warehouse,
        *recoverable_values,
        MALFORMED_VALUE,
        None,
        value_of(make_trade_record()[:3]),
        b"[" + valid_value + b"," + valid_value + b"]",
    )
    ingest(warehouse)
    for _ in range(2):
        warehouse.repair()
        delete_last_commit(warehouse.schedule("repair"))
    assert_rows(
        warehouse.trades.read(),
        [make_trade_record(conditions="['1']")] * 3
        + [make_trade_record(conditions="None")],
    )
    assert warehouse.message_quarantine().read().count() == 8


def test_repair_prefers_exact_key_match_and_leaves_conflicts_quarantined(warehouse):
    # Synthetic messages with no trade conditions and case variants of the volume key.
    prefix = value_of(make_trade_record()[:3])[:-1]
    suffixes = [
        b'"volume":"5","Volume":"999999"',
        b'"VOLUME":"6","Volume":"7"',
        b'"VOLUME":1.50,"Volume":1.50',
    ]
    send(
        warehouse,
        *(
            prefix + b"," + suffix + b"}"
            for suffix in [*suffixes, b'"route":{"Volume":"8"}']
        ),
    )
    ingest(warehouse)
    warehouse.repair()
    assert_rows(warehouse.trades.read().select("volume"), [("5",), ("1.50",)])


def test_audit_backfill_and_rebuild_reconcile_repaired_trades_with_topic(warehouse):
    send(
        warehouse,
        value_of(make_trade_record()),
        b"[" + value_of(make_trade_record("MENDED")) + b"]",
    )
    ingest(warehouse)
    warehouse.repair()
    assert_rows(warehouse.audit(), [("2025-03-10", 2, 0, 0)])
    warehouse.rebuild([date(2025, 3, 10)])
    assert warehouse.backfill() == 0
    assert_rows(
        warehouse.trades.read(), [make_trade_record(), make_trade_record("MENDED")]
    )


def test_publisher_resumes_and_preserves_per_symbol_order(warehouse):
    publish(
        warehouse,
        make_trade_payload(element(price=1), element("OTHER"), {}, element(price=2)),
        '{"type":"ping"}',
    )
    delete_last_commit(warehouse.schedule("publish"))
    publish(warehouse, make_trade_payload(element(price=3)))
    publish(warehouse)
    messages = decode_messages(warehouse.topic.read()).orderBy("offset").collect()
    assert [row.trade.last_price for row in messages] == ["1", "2", "3"]
    assert {(bytes(row.key), row.partition) for row in messages} == {
        (b'"AAPL"', messages[0].partition)
    }
    assert_rows(
        warehouse.frame_quarantine.read().select(explode("rejects.reason")),
        [("missing_key",), ("no_data",)],
    )


def test_frames_within_file_are_published_in_order(warehouse):
    publish(
        warehouse, *(make_trade_payload(element(price=price)) for price in range(50))
    )
    published = decode_messages(warehouse.topic.read()).orderBy("offset").collect()
    assert [int(row.trade.last_price) for row in published] == list(range(50))


@pytest.mark.parametrize("splits", [1, 12])
def test_batches_are_published_in_arrival_order_without_offset_gaps(warehouse, splits):
    frames = [
        make_frame(
            make_trade_payload(element(price=index), element("ZED", index)),
            index % 3,
            received=MONDAY + index // 3,
        )
        for index in range(40)
    ]
    for batch_label, batch in (("first", frames[:9]), ("second", frames[9:])):
        shuffled_df = make_dataframe(
            warehouse.spark, "feed_frames", random.Random(0).sample(batch, len(batch))
        )
        warehouse.publisher().process(shuffled_df.repartition(splits), batch_label)
    published = (
        decode_messages(warehouse.topic.read()).orderBy("key", "offset").collect()
    )
    assert [int(row.trade.last_price) for row in published] == [*range(40)] * 2
    assert (
        offset_gaps(warehouse.topic.read()).isEmpty()
        and sum(warehouse.topic.end_offsets().values()) == 80
    )


def test_publisher_does_not_read_existing_messages(warehouse):
    publish(warehouse, make_trade_payload(element(), element()))
    for path in Path(warehouse.topic.path).rglob("*.parquet"):
        path.write_bytes(b"made unreadable for the test")
    publish(
        Warehouse(warehouse.spark, warehouse.settings), make_trade_payload(element())
    )
    assert list(warehouse.topic.end_offsets().values()) == [3]


def test_consumer_joining_midstream_receives_only_subsequent_trades_in_order(
    spark, market
):
    sequence_by_symbol = dict.fromkeys(DEFAULT_SYMBOLS, 0)
    expected = []
    for row in sorted(
        by_hand.rows(market, "feed_frames"),
        key=lambda row: (row["received_at"], row["frame_id"]),
    ):
        for _, symbol, price, raw_timestamp, *_ in by_hand.parse_frame_records(
            row["payload"]
        ):
            if symbol in sequence_by_symbol:
                if row["received_at"].replace(tzinfo=UTC) >= JOIN_TIME:
                    millis = (
                        int(raw_timestamp)
                        if len(raw_timestamp) == 13 and raw_timestamp.isdigit()
                        else None
                    )
                    expected.append(
                        (
                            symbol,
                            sequence_by_symbol[symbol],
                            millis,
                            by_hand.parse_amount(price),
                        )
                    )
                sequence_by_symbol[symbol] += 1
    received_df = follow_published_feed(spark, market, JOIN_TIME)
    assert_rows(
        received_df.select("symbol", "place", unix_millis("trade_time"), "price"),
        expected,
    )
    assert received_df.select("symbol", "partition").distinct().count() == len(
        {row[0] for row in expected}
    )


def test_strict_publisher_rejects_entire_invalid_batch(warehouse):
    with pytest.raises(StreamingQueryException, match="not_object"):
        publish(
            warehouse, make_trade_payload(element(), 7), on_bad_input=OnBadInput.FAIL
        )
    assert warehouse.topic.read().isEmpty()
