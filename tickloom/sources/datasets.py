"""Readers for the Parquet datasets in a market data folder, each stored as ``<folder>/<name>.parquet``."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tickloom.schemas import ENVELOPE_SCHEMA, FRAME_SCHEMA, TRADE_SCHEMA

# Cap the files per micro-batch to limit reprocessing after a failure in a large backlog.
FILES_PER_BATCH = 10_000

SCHEMAS = {
    "stored_trades": TRADE_SCHEMA,
    "price_messages": ENVELOPE_SCHEMA,
    "feed_frames": FRAME_SCHEMA,
    "feed_requests": "request_id bigint, connection_id bigint, sent_at timestamp, payload string",
    "reader_offsets": "reader string, topic string, partition int, next_offset bigint, saved_at timestamp",
    "instruments": (
        "symbol string, issuer string, asset_class string, sector string, shares_outstanding bigint"
    ),
    "condition_codes": "code string, meaning string, sets_price boolean, adds_volume boolean",
    "market_sessions": "session_date date, opens_at timestamp, closes_at timestamp",
    "stock_splits": "symbol string, ex_date date, new_shares int, old_shares int",
}


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty, so no tasks are scheduled for it."""
    return spark.createDataFrame([], schema).limit(0)


def dataset_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(dataset_path(data_dir, name))


def stream_dataset(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    return stream_parquet(
        spark, dataset_path(data_dir, name), SCHEMAS[name], files_per_batch
    )


def file_stream(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a streaming file reader.

    Overrides ``maxFileAge`` because the default skips files more than a week older than the newest file.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int | None = None,
    nested: bool = False,
) -> DataFrame:
    """Read a Parquet folder or a single file as a stream. Set ``nested`` to include subfolders recursively."""
    reader = (
        file_stream(spark, files_per_batch)
        .schema(schema)
        .option("recursiveFileLookup", nested)
    )
    # The file source rejects a single-file path, but accepts a glob that matches only that path.
    return reader.parquet(re.sub(r"(\w)/*$", r"[\1]", path))
