"""Ingestion job that deduplicates publisher retries. It may occasionally drop a genuine trade identical to another."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, unhex, unix_micros

from tickloom.functions.clock import HOUR, floor_to
from tickloom.functions.conditions import any_of
from tickloom.operators.messages import decode_messages
from tickloom.operators.rows import spread
from tickloom.schemas import TRADE_COLUMNS, TRADE_SCHEMA
from tickloom.sources.scratch import cached
from tickloom.sources.tables import Table
from tickloom.streaming.runner import LiveJob


class DeduplicatingIngest(LiveJob):
    """Appends valid messages, deduplicated by partition, envelope timestamp and value bytes.

    The target table serves as the deduplication state: each batch is anti-joined against the stored rows within the
    batch's envelope timestamp range in each period. Duplicates are therefore detected however late they arrive, no
    original is dropped by a watermark, no streaming state accumulates, and scans do not grow as a period fills up.
    """

    query = f"SELECT `partition`, timestamp_micros(sent_us) AS sent_at, {', '.join(TRADE_COLUMNS)} FROM {{rows}}"

    def __init__(self, spark: SparkSession, path: str, period: int = HOUR):
        # Store envelope timestamps as integers, since Spark's default timestamp encoding prevents data skipping.
        schema = f"partition int, sent_us bigint, {TRADE_SCHEMA}, value_digest binary"
        partition_spec = ("period", floor_to("sent_us", period * 1000))
        self.table = Table(
            spark, f"{path}/trades", schema, partition_spec, sort_by=["sent_us"]
        )

    def process(self, messages: DataFrame, label: str) -> None:
        valid_messages = decode_messages(spread(messages)).filter(
            col("reason").isNull()
        )
        digest = unhex(sha2("value", 256)).alias("value_digest")
        records = valid_messages.select(
            "partition", unix_micros("timestamp").alias("sent_us"), "trade.*", digest
        )
        with cached(records.distinct()) as incoming:
            time_ranges = (
                incoming.groupBy(self.table.partition[1])
                .agg(F.min("sent_us"), F.max("sent_us"))
                .collect()
            )
            existing = self.table.read(period for period, _, _ in time_ranges)
            existing = existing.filter(
                any_of(
                    [
                        col("sent_us").between(start, end)
                        for _, start, end in time_ranges
                    ]
                )
            )
            new_records = incoming.join(
                existing.hint("merge"),
                ["partition", "sent_us", "value_digest"],
                "left_anti",
            )
            self.table.append(new_records, label)
