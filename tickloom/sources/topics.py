"""Message topics backed by Kafka or by a Parquet directory with the same envelope schema."""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
)

from tickloom.functions.conditions import starting_offsets_filter
from tickloom.schemas import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA, PRICE_TOPIC
from tickloom.sources.datasets import empty_dataframe, stream_parquet
from tickloom.sources.files import Location

MESSAGES_PER_TASK = 250_000

StartingOffsets = Literal["earliest", "latest"]


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath."""

    spark: SparkSession
    brokers: Sequence[str]
    name: str = PRICE_TOPIC
    messages_per_batch: int | None = None

    def reader_options(
        self, starting_offsets: StartingOffsets = "earliest"
    ) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": ",".join(self.brokers),
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            # Messages are keyed by symbol, so partitions are skewed. Split large partitions across tasks.
            "maxRecordsPerPartition": str(MESSAGES_PER_TASK),
        }
        if self.messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.messages_per_batch)
        return options

    def writer_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": ",".join(self.brokers), "topic": self.name}

    def read(self) -> DataFrame:
        return self.spark.read.load(format="kafka", **self.reader_options()).toDF(
            *ENVELOPE_COLUMNS
        )

    def stream(self, starting_offsets: StartingOffsets = "earliest") -> DataFrame:
        """Read the topic as a stream. ``starting_offsets`` only applies if the job has no checkpoint yet."""
        messages = self.spark.readStream.load(
            format="kafka", **self.reader_options(starting_offsets)
        )
        return messages.toDF(*ENVELOPE_COLUMNS)

    def stream_new(self, checkpoint: str) -> DataFrame:
        """Stream the messages published after the job first started with this checkpoint."""
        return self.stream("latest")

    def used_partitions(self) -> set[int]:
        """Return an empty set, since every Kafka micro-batch already covers all partitions with unread messages."""
        return set()

    def publish(self, messages: DataFrame, label: str, ordered: bool = True) -> None:
        """Publish ``key`` and ``value`` at least once, with the batch label in a header to identify retries.

        Kafka only guarantees ordering per producer, so ``ordered`` sends all messages for a key from a single task.
        """
        header = struct(lit("batch").alias("key"), lit(label.encode()).alias("value"))
        if ordered:
            indexed_messages = messages.withColumn("row", monotonically_increasing_id())
            messages = indexed_messages.repartition("key").sortWithinPartitions("row")
        records = messages.select("key", "value", array(header).alias("headers"))
        records.write.save(format="kafka", mode="append", **self.writer_options())


def _with_offsets(assigned_messages: DataFrame, start_offsets: np.ndarray) -> DataFrame:
    """Assign consecutive offsets from ``start_offsets[task, partition]``, using one counter per task and partition."""

    def assign_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_counts = np.zeros(start_offsets.shape[1], np.int64)
        for batch in batches:
            partitions = batch["partition"].to_numpy()
            offsets = start_offsets[batch["task"].to_numpy(), partitions]
            for partition in np.unique(partitions):
                row_indices = np.flatnonzero(partitions == partition)
                offsets[row_indices] += partition_counts[partition] + np.arange(
                    len(row_indices)
                )
                partition_counts[partition] += len(row_indices)
            yield batch.drop_columns("task").append_column("offset", pa.array(offsets))

    messages = assigned_messages.select("key", "value", "partition", "task")
    return messages.mapInArrow(
        assign_offsets, f"{messages.drop('task').schema.toDDL()}, offset bigint"
    )


@dataclass
class FolderTopic:
    """A topic stored as Parquet files, for archived message logs and for running without a broker.

    Supports a single publisher. Each batch is a numbered subdirectory with a metadata file that records its label and
    end offsets.
    """

    spark: SparkSession
    path: str
    name: str = PRICE_TOPIC
    partitions: int = 8
    files_per_batch: int | None = None

    def __post_init__(self) -> None:
        self._root = Location(self.spark, self.path)
        self._batches: int | None = None

    def read(self) -> DataFrame:
        if not self._root.exists():
            return empty_dataframe(self.spark, ENVELOPE_SCHEMA)
        messages = self.spark.read.schema(ENVELOPE_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )
        return messages.where(col("topic") == self.name)

    def stream(self) -> DataFrame:
        messages = stream_parquet(
            self.spark, self.path, ENVELOPE_SCHEMA, self.files_per_batch, nested=True
        )
        return messages.where(col("topic") == self.name)

    def stream_new(self, checkpoint: str) -> DataFrame:
        """Stream the messages published after the job first started with this checkpoint.

        The starting offsets are pushed down to the scan, so only the footers of older files are read.
        """
        offsets_file = Location(self.spark, checkpoint) / "starting-offsets"
        if not offsets_file.exists():
            offsets_file.write_text(json.dumps(list(self.end_offsets().items())))
        return self.stream().where(
            starting_offsets_filter(dict(json.loads(offsets_file.read_text())))
        )

    def _batch(self, batch_number: int) -> Location:
        return self._root / f"batch={batch_number:010d}"

    def _last_note(self) -> dict | None:
        if self._batches is None:
            self._batches = max(
                (int(name.partition("=")[2]) for name in self._root.find("batch=*")),
                default=0,
            )
        while self._batch(self._batches + 1).exists():
            self._batches += 1
        return (
            json.loads((self._batch(self._batches) / "_note").read_text())
            if self._batches
            else None
        )

    def end_offsets(self) -> dict[int, int]:
        """Return the next offset of each non-empty partition. Only externally written logs require a scan."""
        if metadata := self._last_note():
            return dict(metadata["ends"])
        if not self._root.exists() or not (
            self._root.is_file() or self._root.find("[!_]*")
        ):
            return {}
        return dict(self.read().groupBy("partition").agg(F.max("offset") + 1).collect())

    def used_partitions(self) -> set[int]:
        return set(self.end_offsets())

    def publish(self, messages: DataFrame, label: str, ordered: bool = True) -> None:
        """Append ``key`` and ``value``, always in row order. Does nothing if the last batch had the same label.

        Messages with the same key go to the same partition, and offsets are contiguous within each partition. The input
        is read twice and must be partitioned identically both times, as file scans and cached DataFrames are. The first
        pass counts messages per task and partition; the second assigns each task's offsets from where the preceding
        tasks end. This avoids shuffling or sorting the messages, regardless of key skew.
        """
        if (self._last_note() or {}).get("label") == label:
            return
        partition = pmod(F.hash("key"), lit(self.partitions))
        assigned = messages.withColumns(
            {"partition": partition, "task": spark_partition_id()}
        )
        counts = (
            assigned.groupBy("task", "partition")
            .count()
            .toArrow()
            .to_pandas()
            .sort_values(["task", "partition"])
        )
        if counts.empty:
            return
        end_offsets = self.end_offsets()
        task_ends = counts.groupby("partition")["count"].cumsum() + [
            end_offsets.get(p, 0) for p in counts.partition
        ]
        start_offsets = np.zeros((counts.task.max() + 1, self.partitions), np.int64)
        start_offsets[counts.task, counts.partition] = task_ends - counts["count"]
        records = _with_offsets(assigned, start_offsets).select(
            "key",
            "value",
            lit(self.name).alias("topic"),
            "partition",
            "offset",
            current_timestamp().alias("timestamp"),
            lit(0).alias("timestamptype"),
        )
        end_offsets |= dict(zip(counts.partition.tolist(), task_ends.tolist()))
        # Streaming readers list files, so write to a hidden staging directory and commit the batch with one rename.
        staging_dir = self._root.new_folder("_draft")
        records.write.parquet(staging_dir.path, "append")
        (staging_dir / "_note").write_text(
            json.dumps({"label": label, "ends": list(end_offsets.items())})
        )
        staging_dir.move_to(self._batch(self._batches + 1))


Topic = KafkaTopic | FolderTopic
