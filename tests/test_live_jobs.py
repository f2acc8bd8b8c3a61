"""Test that streaming jobs produce the same results regardless of batching, restarts and replays."""

import random

import pytest
from pyspark.sql.functions import col, lit

from tests import by_hand
from tests.compare import assert_matches_sql, assert_rows, rows_of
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
from tests.streams import deliver, delete_last_commit, rows_scanned
from tickloom.functions.clock import DAY, HOUR, MINUTE, SECOND
from tickloom.operators.trades import message_trades
from tickloom.plans import inputs
from tickloom.plans.sql import expected_sql
from tickloom.sources import playback
from tickloom.sources.datasets import SCHEMAS, read_dataset, stream_parquet
from tickloom.sources.topics import FolderTopic
from tickloom.streaming.closed_bars import ClosedBars
from tickloom.streaming.dashboard import Dashboard
from tickloom.streaming.prices import LatestPrices, PriceJumps
from tickloom.streaming.retries import DeduplicatingIngest
from tickloom.streaming.runner import Schedule, await_queries
from tickloom.streaming.totals import (
    MinuteBars,
    SectorTurnover,
    SlidingVwap,
    TradeBursts,
)
from tickloom.streaming.unpublished import UnpublishedTrades

JOBS = {
    "stream_minute_bars": MinuteBars,
    "stream_sliding_vwap": SlidingVwap,
    "stream_trade_bursts": TradeBursts,
    "stream_latest_prices": LatestPrices,
    "stream_drop_retries": DeduplicatingIngest,
    "stream_sector_turnover": SectorTurnover,
    "stream_price_jumps": PriceJumps,
}


def split_table_in_half(data_dir, table_name, order_by=None):
    rows = by_hand.rows(data_dir, table_name)
    random.Random(1).shuffle(rows)
    if order_by:
        rows.sort(key=lambda row: row[order_by])
    rows = [tuple(row.values()) for row in rows]
    return rows[: len(rows) // 2], rows[len(rows) // 2 :]


def make_trade_message(offset, event_time, delay=0, **fields):
    return message(
        value_of(make_trade_record(time=event_time, **fields)),
        offset,
        sent=event_time + delay,
    )


def test_dashboard_updates_incrementally(spark, odd_market, tmp_path):
    for batch in split_table_in_half(odd_market, "stored_trades"):
        deliver(tmp_path / "trades", "stored_trades", batch)
        dashboard = Dashboard(spark, str(tmp_path))
        trades_df = stream_parquet(
            spark, str(tmp_path / "trades"), SCHEMAS["stored_trades"]
        )
        await_queries(
            dashboard.start(trades_df, Schedule(str(tmp_path / "checkpoint")))
        )
    assert_matches_sql(
        dashboard.result(), odd_market, expected_sql("saved_dashboard_charts")
    )


def test_publisher_monitor_handles_restarts_and_replays(spark, odd_market, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    schedule = Schedule(str(tmp_path / "checkpoint"))

    def run_new_monitor():
        monitor = UnpublishedTrades(spark, str(tmp_path), [0, 1, 2], period=DAY)
        frames_df = stream_parquet(
            spark, str(tmp_path / "frames"), SCHEMAS["feed_frames"]
        )
        await_queries(
            monitor.start(monitor.events(frames_df, topic.stream()), schedule)
        )
        return monitor

    batches = zip(
        split_table_in_half(odd_market, "feed_frames", "received_at"),
        split_table_in_half(odd_market, "price_messages", "timestamp"),
    )
    for frames, messages in batches:
        deliver(tmp_path / "frames", "feed_frames", frames)
        deliver(topic.path, "price_messages", messages)
        run_new_monitor()
    delete_last_commit(schedule)
    monitor = run_new_monitor()
    monitor.finish()
    monitor.finish()
    assert_matches_sql(
        monitor.result(), odd_market, expected_sql("stream_unpublished_trades")
    )


@pytest.mark.parametrize("first", ["frames", "messages", "all but one partition"])
def test_publisher_monitor_is_independent_of_input_arrival_order(
    spark, sample_market, tmp_path, first
):
    topic = inputs.price_topic(spark, sample_market)
    frames_df = read_dataset(spark, sample_market, "feed_frames")
    is_early_frame = lit(first != "messages")
    is_early_message = (
        col("partition") != 1
        if first == "all but one partition"
        else lit(first == "messages")
    )
    monitor = UnpublishedTrades(
        spark, str(tmp_path), topic.used_partitions(), period=DAY
    )
    monitor.process(
        monitor.events(
            frames_df.filter(is_early_frame), topic.read().filter(is_early_message)
        ),
        "first",
    )
    assert monitor.result().isEmpty() and (1 in monitor.stalled_partitions()) == (
        first != "messages"
    )
    monitor.process(
        monitor.events(
            frames_df.filter(~is_early_frame), topic.read().filter(~is_early_message)
        ),
        "second",
    )
    assert not monitor.result().isEmpty()
    monitor.finish()
    assert_matches_sql(
        monitor.result(), sample_market, expected_sql("stream_unpublished_trades")
    )


@pytest.mark.parametrize("kind", [DeduplicatingIngest, TradeBursts, PriceJumps])
def test_micro_batches_match_single_batch_with_bounded_scans(spark, tmp_path, kind):
    """Each batch contains one much older event, which must not trigger a scan of the intervening time range."""
    batch_interval = HOUR if kind is TradeBursts else MINUTE
    times_by_batch = [
        [
            MONDAY + batch_id,
            *(MONDAY + DAY + batch_id * batch_interval + step for step in range(20)),
        ]
        for batch_id in range(10)
    ]
    batches = [
        [
            make_trade_message(
                21 * batch_id + index, event_time, price=100 + 3 * (index % 2)
            )
            for index, event_time in enumerate(batch)
        ]
        for batch_id, batch in enumerate(times_by_batch)
    ]
    single_batch_job = kind(spark, str(tmp_path / "whole"))
    incremental_job = kind(spark, str(tmp_path / "batched"))
    scan_counts = []
    single_batch_job.process(
        make_dataframe(spark, "price_messages", sum(batches, [])), "all"
    )
    for batch_id, batch in enumerate(batches):
        with rows_scanned(spark, scan_counts):
            incremental_job.process(
                make_dataframe(spark, "price_messages", batch), str(batch_id)
            )
    assert_rows(incremental_job.result(), rows_of(single_batch_job.result()))
    assert scan_counts[-1] <= scan_counts[1] and (
        scan_counts[1] > 0 or kind is DeduplicatingIngest
    )


def test_playback_preserves_order_and_limits_batch_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(playback, "ROWS_PER_BATCH", 100)
    source = playback.Playback(spark, "id bigint")
    batches = []
    for _ in source.arrivals(spark.range(1100).repartition(2), "id"):
        await_queries(
            Schedule(str(tmp_path)).start(
                source.stream(), lambda batch_df, _: batches.append(rows_of(batch_df))
            )
        )
    assert (
        sum(batches, []) == [(row_id,) for row_id in range(1100)]
        and max(map(len, batches)) <= 103
    )


def test_trade_is_matched_to_message_in_earlier_or_later_batch(spark, tmp_path):
    monitor = UnpublishedTrades(spark, str(tmp_path), partitions=[0])

    def process_batch(batch_label, frames, messages):
        events_df = monitor.events(
            make_dataframe(spark, "feed_frames", frames),
            make_dataframe(spark, "price_messages", messages),
        )
        monitor.process(events_df, batch_label)

    process_batch("first", [], [make_trade_message(0, MONDAY, symbol="AMZN")])
    process_batch(
        "second",
        [
            make_frame(
                make_trade_payload(element("AMZN"), element("META"), element("NFLX"))
            )
        ],
        [],
    )
    assert monitor.result().isEmpty()
    on_time_message = make_trade_message(1, MONDAY, MINUTE, symbol="META")
    late_message = make_trade_message(2, MONDAY, HOUR, symbol="NFLX")
    process_batch("third", [], [on_time_message, late_message])
    assert_rows(monitor.result().select("position", "symbol"), [(2, "NFLX")])


def test_out_of_order_trade_merges_bursts_across_periods(spark, tmp_path):
    job = TradeBursts(spark, str(tmp_path))
    for batch_label, time_deltas in {
        "ends": [-30 * SECOND, 30 * SECOND, 60 * SECOND + 1],
        "middle": [0],
    }.items():
        job.process(
            make_dataframe(
                spark,
                "price_messages",
                [make_trade_message(0, MONDAY + delta) for delta in time_deltas],
            ),
            batch_label,
        )
    assert_rows(job.result().select("trades"), [(3,), (1,)])


def test_late_trades_are_routed_to_side_table(spark, tmp_path):
    job = MinuteBars(spark, str(tmp_path))
    messages = [
        make_trade_message(0, MONDAY, 2 * MINUTE),
        make_trade_message(1, MONDAY, 2 * MINUTE + 1),
    ]
    job.process(make_dataframe(spark, "price_messages", messages), "only")
    assert_rows(job.result().select("trades"), [(1,)])
    assert_rows(job.late_trades.read().select("offset"), [(1,)])


def test_closed_bar_is_emitted_after_watermark_passes(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    job = ClosedBars(spark, str(tmp_path))

    def process_and_read_bars(*messages):
        deliver(topic.path, "price_messages", messages)
        await_queries(job.start(topic.stream(), Schedule(str(tmp_path / "checkpoint"))))
        return job.result().select("open", "close", "trades")

    future_dated_message = make_trade_message(1, MONDAY + DAY, delay=-DAY)
    assert process_and_read_bars(
        make_trade_message(0, MONDAY, price=1), future_dated_message
    ).isEmpty()
    closed_bars_df = process_and_read_bars(
        make_trade_message(2, MONDAY + 1, price=2),
        make_trade_message(3, MONDAY + 3 * MINUTE),
    )
    assert_rows(closed_bars_df, [(1, 2, 2)])
    assert_rows(job.omitted.read().select("offset", "reason"), [(1, "dated_ahead")])


def test_every_valid_trade_is_in_closed_bar_open_bar_or_side_table(
    spark, odd_market, tmp_path
):
    job = ClosedBars(spark, str(tmp_path))
    messages_df = inputs.price_topic(spark, odd_market).read()
    for parity in (0, 1, 1):
        job.process(messages_df.filter(col("partition") % 2 == parity), str(parity))
    bars = job.table.read().unionByName(job.open_bars.read()).collect()
    omitted_trades = job.omitted.read().collect()
    assert (
        sum(bar.trades for bar in bars) + len(omitted_trades)
        == message_trades(messages_df).count()
    )
    assert len({(bar.symbol, bar.start_ms) for bar in bars}) == len(bars)
    assert {trade.reason for trade in omitted_trades} == {"late", "bar_closed"}
