"""Check that per-task data size stays bounded, however many rows an input split expands to."""

import random
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    inline,
    input_file_name,
    octet_length,
    spark_partition_id,
    unix_millis,
)

from tests.compare import assert_rows
from tests.made_up import (
    MONDAY,
    make_arrow_table,
    make_dataframe,
    element,
    make_frame,
    millis_to_datetime,
    make_trade_payload,
    make_trade_record,
    trades,
)
from tickloom.functions.clock import HOUR, MINUTE
from tickloom.operators.messages import decode_messages
from tickloom.operators.sequences import asof_lookup
from tickloom.operators.sessions import gap_filled_prices
from tickloom.plans import all_plans
from tickloom.sources.datasets import stream_dataset
from tickloom.sources.landed_frames import read_landed_frames, stream_landed_frames
from tickloom.sources.scratch import cached, session_settings
from tickloom.sources.topics import FolderTopic
from tickloom.streaming.publish import OnBadInput, sort_by_arrival
from tickloom.streaming.runner import await_queries
from tickloom.warehouse import Warehouse


def get_max_partition_size(df, size_col) -> int:
    return max(
        row[1]
        for row in df.groupBy(spark_partition_id()).agg(F.sum(size_col)).collect()
    )


def test_frames_are_partitioned_by_payload_size(spark, monkeypatch):
    monkeypatch.setattr(
        "tickloom.streaming.publish.FRAME_BYTES_PER_TASK", 50_000, raising=False
    )
    frames_df = spark.range(2000, numPartitions=1).selectExpr(
        "id AS frame_id", "repeat(' ', 1000) AS payload"
    )
    assert (
        get_max_partition_size(sort_by_arrival(frames_df), octet_length("payload"))
        < 100_000
    )


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(
        "tickloom.streaming.publish.FRAME_BYTES_PER_TASK", 2000, raising=False
    )


def assert_published_in_order_by_small_tasks(warehouse, expected_count):
    messages_df = warehouse.topic.read()
    published = decode_messages(messages_df).orderBy("offset").collect()
    assert [(row.offset, int(row.trade.last_price)) for row in published] == list(
        enumerate(range(expected_count))
    )
    assert (
        max(
            row["count"]
            for row in messages_df.groupBy(input_file_name()).count().collect()
        )
        < 30
    )


def test_single_file_backlog_is_published_in_order_by_small_tasks(
    spark, tmp_path, small_tasks
):
    warehouse = Warehouse.scratch(spark)
    frames = [
        make_frame(
            make_trade_payload(element(price=index)),
            index,
            received=MONDAY + index // 7,
        )
        for index in range(400)
    ]
    pq.write_table(
        make_arrow_table("feed_frames", reversed(frames)),
        tmp_path / "feed_frames.parquet",
    )
    await_queries(
        warehouse.publisher().start(
            stream_dataset(spark, tmp_path, "feed_frames"),
            warehouse.schedule("publish"),
        )
    )
    assert_published_in_order_by_small_tasks(warehouse, 400)


def test_landed_file_lines_are_published_in_order_by_small_tasks(
    spark, tmp_path, small_tasks
):
    warehouse = Warehouse.scratch(spark)
    (tmp_path / "frames.txt").write_text(
        "\n".join(make_trade_payload(element(price=index)) for index in range(400))
    )
    await_queries(
        warehouse.publisher().start(
            stream_landed_frames(spark, str(tmp_path)), warehouse.schedule("publish")
        )
    )
    assert_published_in_order_by_small_tasks(warehouse, 400)


def test_burst_of_large_frames_is_split_across_partitions_in_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tickloom.streaming.publish.FRAME_BYTES_PER_TASK", 50_000)
    pings = ['{"type":"ping"}'] * 1000
    payloads = [
        *pings,
        *(make_trade_payload(*[element(price=index)] * 100) for index in range(80)),
        *pings,
    ]
    (tmp_path / "frames.txt").write_text("\n".join(payloads))
    sorted_df = sort_by_arrival(read_landed_frames(spark, str(tmp_path)))
    assert get_max_partition_size(sorted_df, octet_length("payload")) < 100_000
    assert [row.payload for row in sorted_df.collect()] == payloads


def test_sort_by_arrival_preserves_rows_regardless_of_payload_size(spark):
    payloads = [None, *(" " * size for size in (0, 255, 256, 257, 5000)), None]
    rows = [make_frame(payload, index) for index, payload in enumerate(payloads)]
    frames_df = make_dataframe(spark, "feed_frames", reversed(rows * 2))
    assert (
        sort_by_arrival(frames_df).collect() == frames_df.orderBy("frame_id").collect()
    )
    assert sort_by_arrival(frames_df.limit(0)).collect() == []


def test_publisher_caches_only_published_or_quarantined_data(spark, monkeypatch):
    cached_dfs = []

    def spy_on_cached(df):
        cached_dfs.append(df)
        return cached(df)

    monkeypatch.setattr("tickloom.streaming.publish.cached", spy_on_cached)
    unsubscribed = [element(symbol="ZED")] * 50
    # The invalid element and the malformed frame are synthetic test data.
    invalid_payloads = [
        make_trade_payload(*unsubscribed, "7", element(price=2)),
        '{"data":[',
    ]
    payloads = [
        make_trade_payload(element(price=0), *unsubscribed, element(price=1)),
        make_trade_payload(*unsubscribed),
        make_trade_payload(),
        *invalid_payloads,
    ]
    frames_df = make_dataframe(
        spark,
        "feed_frames",
        [make_frame(payload, index) for index, payload in enumerate(payloads)],
    )
    warehouse = Warehouse.scratch(spark)
    warehouse.publisher().process(frames_df, "all")

    valid_df = (
        cached_dfs[0]
        .filter("frame_id < 3")
        .select("frame_id", "payload", array_size("elements"))
    )
    assert_rows(valid_df, [(0, None, 2), (1, None, 0), (2, None, 0)])
    assert_published_in_order_by_small_tasks(warehouse, 3)
    assert_rows(
        warehouse.frame_quarantine.read()
        .select("payload", inline("rejects"))
        .drop("missing_keys"),
        [
            (invalid_payloads[0], 50, "not_object"),
            (invalid_payloads[1], -1, "invalid_json"),
        ],
    )


def test_frame_accounting_includes_trades_for_unsubscribed_symbols(spark):
    publisher = Warehouse.scratch(spark).publisher(OnBadInput.ABANDON_FRAME)
    frames_df = make_dataframe(
        spark,
        "feed_frames",
        [make_frame(make_trade_payload(element(symbol="ZED"), element()), 1)],
    )
    publisher.process(frames_df, "all")
    assert publisher.accounts.read().select(
        "failed", "published", "lost"
    ).collect() == [(False, 2, 0)]
    assert publisher.topic.read().count() == 1


def test_offsets_are_assigned_in_order_without_a_sort_or_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    def explain_and_get_writer(df):
        df.explain()
        return DataFrameWriter(df)

    topic = FolderTopic(spark, str(tmp_path / "topic"))
    columns = "binary(string(nullif(id % 11, 0))) AS key", "binary(string(id)) AS value"
    monkeypatch.setattr(type(spark.range(0)), "write", property(explain_and_get_writer))
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        for start_id in (0, 300):
            # The second of the three partitions is empty.
            batch_df = spark.range(start_id, start_id + 300, numPartitions=3).filter(
                "id % 300 NOT BETWEEN 100 AND 199"
            )
            topic.publish(batch_df.selectExpr(*columns), f"from-{start_id}")
    plans = capsys.readouterr().out
    assert "Range" in plans and "Sort" not in plans and "Exchange" not in plans

    offsets = defaultdict(list)
    for row in sorted(topic.read().collect(), key=lambda row: int(row.value)):
        offsets[row.partition].append(row.offset)
    assert offsets == {
        partition: list(range(end)) for partition, end in topic.end_offsets().items()
    }
    assert sum(topic.end_offsets().values()) == 400


def get_first_stage(plan: str) -> str:
    """Return the plan text between the first scan and the shuffle that follows it."""
    return plan[: plan.index("Scan")].rpartition("Exchange hashpartitioning")[2]


def test_asof_lookup_over_many_events_does_not_sort_input_splits(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(
        "tickloom.operators.sequences.SORTED_ROWS_PER_TASK", 50, raising=False
    )
    rng = random.Random(0)
    # Mix sparse events, a skewed time bucket, and many events at a single timestamp.
    times = [
        *(rng.randrange(-900, 900) for _ in range(60)),
        *(rng.randrange(100) for _ in range(300)),
        *[250] * 300,
    ]
    events = [
        (rng.choice("ab"), time, rng.choice([None, rng.randrange(999)]))
        for time in rng.sample(times, len(times))
    ]
    probes = {
        (key, time)
        for key in "abc"
        for time in (*range(-999, 999, 37), 0, 99, 100, 249, 250, 251)
    }
    result_df = asof_lookup(
        spark.createDataFrame([*probes, *probes], "key string, at long"),
        spark.createDataFrame(events, "key string, at long, v long"),
        ["key"],
        "at",
        100,
    )

    def get_latest_event(key, time):
        candidates = [
            event[1:] for event in events if event[0] == key and event[1] <= time
        ]
        return max(
            candidates,
            key=lambda event: (event[0], -1 if event[1] is None else event[1]),
            default=(None, None),
        )

    flattened_df = result_df.select(
        "key", "at", col("latest.at").alias("event_at"), "latest.v"
    )
    assert_rows(flattened_df, [(*probe, *get_latest_event(*probe)) for probe in probes])
    result_df.explain()
    assert "Sort" not in get_first_stage(capsys.readouterr().out)


def test_gap_filling_finds_exact_last_prices_without_sorting_trades(
    spark, odd_market, capsys
):
    all_plans()["gap_filled_prices"](spark, odd_market).explain()
    assert "Sort" not in get_first_stage(capsys.readouterr().out)

    # The last nine digits of the timestamp roll over within the first slot.
    open_ms = 1_742_000_000_000 - MINUTE
    min_price = Decimal("1e-8")
    max_price = Decimal("99999999999999999999.99999999")
    rollover_ms = open_ms + MINUTE
    slot_end_ms = open_ms + 30 * MINUTE - 1
    ticks = [
        (rollover_ms - 1, max_price),
        (rollover_ms, min_price),
        (slot_end_ms, max_price - min_price),
        (slot_end_ms, max_price),
        (slot_end_ms - 1, 5),
    ]
    ticks += [(slot_end_ms + 1, max_price), (slot_end_ms + 2, min_price)]
    sessions_df = make_dataframe(
        spark,
        "market_sessions",
        [
            (
                millis_to_datetime(open_ms).date(),
                millis_to_datetime(open_ms),
                millis_to_datetime(open_ms + HOUR),
            )
        ],
    )
    filled_df = gap_filled_prices(
        trades(
            spark, [make_trade_record(price=price, time=time) for time, price in ticks]
        ),
        sessions_df,
    )
    assert_rows(
        filled_df.select(
            unix_millis("slot_start") - open_ms,
            "trades",
            "volume",
            "price",
            unix_millis("price_time"),
        ),
        [
            (0, 2, 2, min_price, rollover_ms),
            (15 * MINUTE, 3, 3, max_price, slot_end_ms),
            (30 * MINUTE, 2, 2, min_price, slot_end_ms + 2),
            (45 * MINUTE, 0, 0, min_price, slot_end_ms + 2),
        ],
    )
