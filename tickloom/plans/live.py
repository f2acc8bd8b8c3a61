"""Plans that run streaming jobs over an archived message log until it is fully consumed.

Archive files are unordered, so messages are replayed in order for order-sensitive jobs. The replay is split into
``batches`` batches, or more if the batches would be too large.
"""

from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.clock import DAY
from tickloom.plans import inputs
from tickloom.schemas import ENVELOPE_SCHEMA, FRAME_SCHEMA
from tickloom.sources.datasets import dataset_path, read_dataset
from tickloom.sources.playback import Playback
from tickloom.sources.scratch import scratch_folder
from tickloom.streaming.closed_bars import ClosedBars
from tickloom.streaming.prices import LatestPrices, PriceJumps
from tickloom.streaming.retries import DeduplicatingIngest
from tickloom.streaming.runner import LiveJob, Schedule, await_queries
from tickloom.streaming.totals import (
    MinuteBars,
    SectorTurnover,
    SlidingVwap,
    TradeBursts,
)
from tickloom.streaming.unpublished import UnpublishedTrades


def _run_available_now(
    spark: SparkSession, data_dir: str, kind: type[LiveJob], **options
) -> DataFrame:
    job_dir = scratch_folder(spark, "live")
    job = kind(spark, job_dir, **options)
    await_queries(
        job.start(
            inputs.price_topic(spark, data_dir).stream(),
            Schedule(f"{job_dir}/checkpoint"),
        )
    )
    return job.result()


def _run_with_playback(
    spark: SparkSession, data_dir: str, kind: type[LiveJob], order: str, batches: int
) -> DataFrame:
    job_dir = scratch_folder(spark, "live")
    playback = Playback(spark, ENVELOPE_SCHEMA)
    job = kind(spark, job_dir)
    for _ in playback.arrivals(
        inputs.price_topic(spark, data_dir).read(), order, batches
    ):
        await_queries(job.start(playback.stream(), Schedule(f"{job_dir}/checkpoint")))
    return job.result()


def stream_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the topic into one-minute bars, excluding trades that arrive more than two minutes late."""
    return _run_available_now(spark, data_dir, MinuteBars, period=DAY)


def stream_closed_bars(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Return one-minute bars finalized by a two-minute watermark, each emitted once and never updated."""
    return _run_with_playback(spark, data_dir, ClosedBars, "timestamp", batches)


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of the latest trade per symbol from the topic."""
    return _run_available_now(spark, data_dir, LatestPrices)


def stream_sliding_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute VWAP per symbol over a five-minute window that slides every minute."""
    return _run_available_now(spark, data_dir, SlidingVwap, period=DAY)


def stream_trade_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's trades into bursts separated by more than 30 seconds of inactivity."""
    return _run_available_now(spark, data_dir, TradeBursts, period=DAY)


def stream_drop_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's valid messages, deduplicated to remove publisher retries."""
    return _run_available_now(spark, data_dir, DeduplicatingIngest, period=DAY)


def stream_price_jumps(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Emit an alert when a price moves 2% or more from the symbol's previous message."""
    return _run_with_playback(spark, data_dir, PriceJumps, "offset", batches)


def stream_sector_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate hourly turnover per sector from the topic."""
    return _run_available_now(
        spark,
        data_dir,
        SectorTurnover,
        instruments_path=dataset_path(data_dir, "instruments"),
        period=DAY,
    )


def stream_unpublished_trades(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Find subscribed trades from the feed that did not reach the topic within one minute."""
    job_dir = scratch_folder(spark, "live")
    topic = inputs.price_topic(spark, data_dir)
    job = UnpublishedTrades(spark, job_dir, topic.used_partitions(), period=DAY)
    feed_playback = Playback(spark, FRAME_SCHEMA)
    topic_playback = Playback(spark, ENVELOPE_SCHEMA)
    frame_batches = feed_playback.arrivals(
        read_dataset(spark, data_dir, "feed_frames"), "received_at", batches
    )
    for _ in zip_longest(
        frame_batches, topic_playback.arrivals(topic.read(), "timestamp", batches)
    ):
        await_queries(
            job.start(
                job.events(feed_playback.stream(), topic_playback.stream()),
                Schedule(f"{job_dir}/checkpoint"),
            )
        )
    job.finish()
    return job.result()
