"""Health and data quality reports for the feed, the topic and the trade table."""

from pyspark.sql import DataFrame, SparkSession

from tickloom import upkeep
from tickloom.operators import feed_health, quality, sessions, topic_health
from tickloom.operators.frames import explode_frame_trades
from tickloom.operators.rows import spread
from tickloom.operators.trades import valid_trades
from tickloom.plans import inputs
from tickloom.sources.datasets import read_dataset


def column_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each trade table column for missing, unparseable and out-of-range values."""
    return quality.profile_columns(spread(inputs.stored_records(spark, data_dir)))


def repeated_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minutes in which the trade table contains duplicate rows."""
    return quality.find_duplicate_rows(inputs.stored_records(spark, data_dir))


def bad_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier trades priced more than 5% from the hourly median, which would cause spikes in charts."""
    return quality.bad_ticks(inputs.stored_trades(spark, data_dir))


def symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare traded symbols with the instrument list and classify each as active, silent, unlisted or misspelled."""
    return quality.symbol_coverage(
        inputs.stored_records(spark, data_dir), inputs.instruments(spark, data_dir)
    )


def trading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than 15 minutes in a symbol's trades within a session."""
    return sessions.trading_gaps(
        inputs.stored_trades(spark, data_dir), inputs.sessions(spark, data_dir)
    )


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON keys and types observed in each topic's messages and when they first appeared."""
    return topic_health.schema_drift(
        spread(read_dataset(spark, data_dir, "price_messages"))
    )


def miskeyed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages whose key does not match their symbol, which breaks per-symbol ordering."""
    return topic_health.miskeyed_messages(inputs.price_messages(spark, data_dir))


def reconcile_feed_with_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile received and published trades, counting matched, missing and extra records per symbol and day."""
    received_trades = valid_trades(
        explode_frame_trades(inputs.parsed_frames(spark, data_dir))
    )
    return feed_health.reconcile_trades(
        received_trades, inputs.topic_trades(spark, data_dir)
    )


def audit_trade_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the trade table with the topic by day to find days that need a backfill or rebuild."""
    return upkeep.audit(
        inputs.stored_records(spark, data_dir), inputs.price_messages(spark, data_dir)
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in each partition."""
    return topic_health.offset_gaps(read_dataset(spark, data_dir, "price_messages"))


def partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partition's load, hottest key and peak ten-second window to help size the ingest job."""
    return topic_health.partition_load(read_dataset(spark, data_dir, "price_messages"))


def reader_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer's lag per partition."""
    saved_offsets = read_dataset(spark, data_dir, "reader_offsets")
    return topic_health.reader_lag(
        read_dataset(spark, data_dir, "price_messages"), saved_offsets
    )


def publish_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly percentiles of the latency between trade execution and publication to the topic."""
    return topic_health.publish_delays(inputs.topic_trades(spark, data_dir))


def out_of_order_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far out of order each symbol's trades arrive to help choose the allowed lateness."""
    return topic_health.out_of_order_stats(inputs.topic_trades(spark, data_dir))


def connection_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed connection's duration, frame types and longest idle period."""
    return feed_health.connection_health(inputs.parsed_frames(spark, data_dir))
