"""Input loaders shared across plans."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.frames import parse_frames
from tickloom.operators.rows import spread
from tickloom.operators.trades import message_trades, valid_trades
from tickloom.sources.datasets import FILES_PER_BATCH, dataset_path, read_dataset
from tickloom.sources.topics import FolderTopic


def price_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    return FolderTopic(
        spark, dataset_path(data_dir, "price_messages"), files_per_batch=FILES_PER_BATCH
    )


def price_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(price_topic(spark, data_dir).read())


def topic_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid trades from the topic."""
    return message_trades(price_messages(spark, data_dir))


def stored_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw records (five string columns) from the trade table."""
    return read_dataset(spark, data_dir, "stored_trades")


def stored_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid trades from the trade table."""
    return valid_trades(stored_records(spark, data_dir))


def parsed_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_frames(spread(read_dataset(spark, data_dir, "feed_frames")))


def sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "market_sessions")


def instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "instruments")
