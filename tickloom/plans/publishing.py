"""Plans that publish topic messages from feed frames or the trade table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit, timestamp_millis

from tickloom.functions.values import amount, epoch_millis
from tickloom.operators import feed_health
from tickloom.operators.frames import explode_frame_trades
from tickloom.operators.messages import decode_messages, encode_messages
from tickloom.operators.rows import spread
from tickloom.operators.sequences import with_preceding_aggregates
from tickloom.operators.topic_health import OFFSETS_PER_BUCKET
from tickloom.plans import inputs
from tickloom.schemas import ENVELOPE_SCHEMA, FRAME_SCHEMA, TRADE_COLUMNS
from tickloom.sources.datasets import read_dataset, stream_dataset
from tickloom.sources.playback import Playback
from tickloom.streaming.publish import OnBadInput, quarantine_frames
from tickloom.streaming.runner import await_queries
from tickloom.warehouse import Warehouse


def publish_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the frames, publish one keyed message per subscribed trade, and return the decoded messages."""
    warehouse = Warehouse.scratch(spark)
    await_queries(
        warehouse.publisher().start(
            stream_dataset(spark, data_dir, "feed_frames"),
            warehouse.schedule("publish"),
        )
    )
    return decode_messages(warehouse.topic.read()).select(
        "topic", col("key").cast("string"), "trade.*"
    )


def publish_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all symbols, abandoning a frame at its first invalid element, and report each frame's outcome."""
    warehouse = Warehouse.scratch(spark, symbols=None)
    publisher = warehouse.publisher(OnBadInput.ABANDON_FRAME)
    await_queries(
        publisher.start(
            stream_dataset(spark, data_dir, "feed_frames"),
            warehouse.schedule("publish"),
        )
    )
    return publisher.accounts.read().select("frame_id", "failed", "published", "lost")


def flatten_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode frames into one raw record per trade for all symbols, including its position in the frame."""
    return explode_frame_trades(inputs.parsed_frames(spark, data_dir)).select(
        "frame_id",
        "position",
        *TRADE_COLUMNS,
        amount(col("last_price")).alias("price_value"),
        amount(col("volume")).alias("volume_value"),
    )


def reject_bad_frames(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Quarantine frames and elements that cannot be published and return them with their rejection reasons."""
    quarantine = Warehouse.scratch(spark).frame_quarantine
    quarantine_frames(
        inputs.parsed_frames(spark, data_dir), quarantine, "all-frames", strict
    )
    return quarantine.read().select("frame_id", inline("rejects"))


def subscribed_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades whose symbol had an active subscription on their connection, with the matching request."""
    trades = explode_frame_trades(inputs.parsed_frames(spark, data_dir))
    return feed_health.subscribed_trades(
        trades, read_dataset(spark, data_dir, "feed_requests")
    )


def replay_table_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every stored row to the topic and return the decoded messages."""
    topic = Warehouse.scratch(spark).topic
    topic.publish(
        encode_messages(inputs.stored_records(spark, data_dir)), "replay", ordered=False
    )
    decoded_messages = decode_messages(spread(topic.read()))
    return decoded_messages.select(
        col("key").cast("string"), col("value").cast("string"), "trade.*"
    )


def follow_published_feed(
    spark: SparkSession,
    data_dir: str,
    joins_at: datetime = datetime(2025, 3, 27, tzinfo=UTC),
) -> DataFrame:
    """Publish the feed in order and return the messages read by a consumer starting at the latest offsets at ``joins_at``.

    ``place`` counts the symbol's preceding messages on the topic, so it can verify that none were skipped or reordered.
    """
    warehouse = Warehouse.scratch(spark)
    playback = Playback(spark, FRAME_SCHEMA)
    frames = read_dataset(spark, data_dir, "feed_frames")
    before_consumer_start = col("received_at") < joins_at
    consumer_schedule = warehouse.schedule("follower")
    received_path = warehouse.path("received")

    def publish_frames(new_frames: DataFrame) -> None:
        for _ in playback.arrivals(new_frames, "received_at"):
            await_queries(
                warehouse.publisher().start(
                    playback.stream(), warehouse.schedule("publish")
                )
            )

    publish_frames(frames.filter(before_consumer_start))
    new_messages = warehouse.topic.stream_new(consumer_schedule.checkpoint)
    publish_frames(frames.filter(~before_consumer_start))
    await_queries(
        consumer_schedule.writer(new_messages).start(received_path, "parquet")
    )

    offsets = warehouse.topic.read().select("key", "partition", "offset")
    ranked_offsets = with_preceding_aggregates(
        offsets,
        ["key", "partition"],
        "offset",
        OFFSETS_PER_BUCKET,
        totals={"place": lit(1)},
    )
    received_messages = decode_messages(
        spark.read.schema(ENVELOPE_SCHEMA).parquet(received_path)
    )
    return received_messages.join(ranked_offsets.hint("merge"), offsets.columns).select(
        "partition",
        "offset",
        "trade.symbol",
        "place",
        timestamp_millis(epoch_millis(col("trade.timestamp"))).alias("trade_time"),
        amount(col("trade.last_price")).alias("price"),
    )
