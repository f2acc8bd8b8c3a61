"""Plans that ingest topic messages into the trade table."""

from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length

from tickloom.operators import topic_health
from tickloom.operators.messages import (
    decode_messages,
    valid_records,
    rejected_messages,
)
from tickloom.plans import inputs
from tickloom.schemas import ENVELOPE_SCHEMA, TRADE_COLUMNS, TRADE_SCHEMA
from tickloom.sources.datasets import read_dataset
from tickloom.sources.playback import Playback
from tickloom.sources.tables import Table
from tickloom.streaming import dump
from tickloom.streaming.ingest import BadMessageError, Ingest
from tickloom.streaming.runner import await_queries
from tickloom.warehouse import Warehouse

# The envelope timestamp at which the simulations below stop and restart the ingest job.
HANDOVER = datetime(2025, 3, 26, tzinfo=UTC)


def ingest_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into the raw trade table (five string columns) and return its contents."""
    warehouse = Warehouse.scratch(spark)
    await_queries(
        warehouse.ingest().start(
            inputs.price_topic(spark, data_dir).stream(), warehouse.schedule("ingest")
        )
    )
    return warehouse.trades.read()


def ingest_restart(
    spark: SparkSession, data_dir: str, handover: datetime = HANDOVER
) -> DataFrame:
    """Simulate restarts with three ingest runs that share a checkpoint, tagging each row with its run number.

    The first run receives the messages before ``handover``, the second receives the rest, and the third receives none.
    """
    warehouse = Warehouse.scratch(spark)
    messages = inputs.price_topic(spark, data_dir).read()
    before_handover = col("timestamp") < handover
    playback = Playback(spark, ENVELOPE_SCHEMA)
    table = replace(
        warehouse.trades,
        schema=f"partition int, offset bigint, run int, {TRADE_SCHEMA}",
    )

    def with_run_number(run_number: int, records: DataFrame) -> DataFrame:
        return records.select(
            "partition", "offset", lit(run_number).alias("run"), *TRADE_COLUMNS
        )

    def run_ingest(run_number: int) -> None:
        ingest = Ingest(
            table,
            warehouse.message_quarantine(),
            shape=partial(with_run_number, run_number),
        )
        await_queries(ingest.start(playback.stream(), warehouse.schedule("ingest")))

    for run_number, predicate in ((1, before_handover), (2, ~before_handover)):
        for _ in playback.arrivals(messages.filter(predicate), "offset"):
            run_ingest(run_number)
    run_ingest(3)
    return table.read()


def ingest_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest in strict mode, which fails on an invalid message, and report where each partition is blocked."""
    warehouse = Warehouse.scratch(spark)
    messages = inputs.price_topic(spark, data_dir).stream()
    try:
        await_queries(
            warehouse.ingest(strict=True).start(messages, warehouse.schedule("ingest"))
        )
    except StreamingQueryException as error:
        if BadMessageError.__name__ not in str(error):
            raise
    return topic_health.blocked_partitions(
        decode_messages(inputs.price_messages(spark, data_dir))
    )


def ingest_new_columns(
    spark: SparkSession, data_dir: str, handover: datetime = HANDOVER
) -> DataFrame:
    """Simulate schema evolution: from ``handover`` onward, a new release also writes ``venue`` to the registered table."""
    old_warehouse = Warehouse.scratch(spark)
    new_warehouse = Warehouse(
        spark, replace(old_warehouse.settings, extra_fields=("venue",))
    )
    messages = inputs.price_topic(spark, data_dir).read()
    playback = Playback(spark, ENVELOPE_SCHEMA)
    before_handover = col("timestamp") < handover
    for warehouse, predicate in (
        (old_warehouse, before_handover),
        (new_warehouse, ~before_handover),
    ):
        namespace = warehouse.register()
        for _ in playback.arrivals(messages.filter(predicate), "offset"):
            await_queries(
                warehouse.ingest().start(
                    playback.stream(), warehouse.schedule("ingest")
                )
            )
    return namespace.table(new_warehouse.settings.table_name)


def build_typed_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a typed table partitioned by trade date and return its contents."""
    warehouse = Warehouse.scratch(spark)
    await_queries(
        warehouse.typed_ingest().start(
            inputs.price_topic(spark, data_dir).stream(), warehouse.schedule("typed")
        )
    )
    return warehouse.typed_trades.read().select(
        "partition",
        "offset",
        "symbol",
        "trade_time",
        "trade_date",
        "price",
        "volume",
        "conditions",
    )


def _populate_quarantine(warehouse: Warehouse, data_dir: str) -> Table:
    quarantine = warehouse.message_quarantine()
    quarantine.append(
        rejected_messages(
            decode_messages(inputs.price_messages(warehouse.spark, data_dir))
        ),
        "topic",
    )
    return quarantine


def reject_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that cannot be decoded and return them with their rejection reasons."""
    quarantine = _populate_quarantine(Warehouse.scratch(spark), data_dir)
    return quarantine.read().select(
        "partition",
        "offset",
        "reason",
        "missing_keys",
        octet_length("value").alias("value_bytes"),
    )


def repair_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages, repair those with intact trade data, and return the recovered rows."""
    warehouse = Warehouse.scratch(spark)
    _populate_quarantine(warehouse, data_dir)
    warehouse.repair()
    return warehouse.trades.read()


def decode_from_saved_offsets(
    spark: SparkSession, data_dir: str, reader: str = "ingest"
) -> DataFrame:
    """Decode the valid messages that a stopped consumer has not yet read, based on its saved offsets."""
    saved_offsets = read_dataset(spark, data_dir, "reader_offsets")
    topic = inputs.price_topic(spark, data_dir)
    return valid_records(
        decode_messages(
            topic_health.unread_messages(
                topic.read(), saved_offsets, reader, topic.name
            )
        )
    )


def dump_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and write each message as a line to text files and, with its topic position, to a table."""
    warehouse = Warehouse.scratch(spark)
    messages = inputs.price_topic(spark, data_dir).stream()
    await_queries(
        dump.dump_to_text(
            messages, warehouse.schedule("dump-text"), warehouse.path("dump")
        ),
        dump.dump_to_table(
            messages, warehouse.schedule("dump-table"), warehouse.path("lines")
        ),
    )
    return spark.read.schema(dump.LINE_SCHEMA).parquet(warehouse.path("lines"))
