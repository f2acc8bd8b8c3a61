"""Shuffle numeric rows to shards, for tables with about one row per corpus token.

A task sends each shard one block containing many packed rows. Spark partitions, shuffles and stores blocks like any
other values, at a few bytes per row and with no per-row work in the JVM.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tickloom.llm.packed import (
    pack_parts,
    find_run_starts,
    radix_argsort,
    sum_by_key,
    unpack,
)

PIECE_SCHEMA = "shard int, kind int, rows binary"
_ROWS_PER_CHUNK = 1 << 18
_ROWS_PER_MERGE = 1 << 20

# A shard's blocks as (kind, array) pairs sorted by kind. Each array has shape (columns, rows).
ShardBlocks = Iterator[tuple[int, np.ndarray]]
ShardFunction = Callable[[int, ShardBlocks], Iterable[pa.RecordBatch]]


def concat_blocks(blocks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate blocks of the same kind into chunks with a bounded number of rows."""
    buffer, num_rows = [], 0
    for block in blocks:
        buffer.append(block)
        num_rows += block.shape[1]
        if num_rows >= _ROWS_PER_CHUNK:
            chunk, buffer, num_rows = np.hstack(buffer), [], 0
            yield chunk
    if buffer:
        yield np.hstack(buffer)


def group_by_kind(blocks: ShardBlocks) -> Iterator[tuple[int, Iterator[np.ndarray]]]:
    for kind, group in groupby(blocks, itemgetter(0)):
        yield kind, concat_blocks(columns for _, columns in group)


def coalesce_blocks(blocks: Iterable[tuple[int, Sequence[np.ndarray]]]) -> ShardBlocks:
    """Coalesce small blocks into fewer, larger blocks of each kind."""
    buffers = defaultdict(list)
    for kind, columns in blocks:
        buffers[kind].append(columns)
        if sum(len(part[0]) for part in buffers[kind]) >= _ROWS_PER_CHUNK:
            yield kind, np.hstack(buffers.pop(kind))
    yield from ((kind, np.hstack(parts)) for kind, parts in buffers.items())


def sum_chunks(parts: Iterable[np.ndarray], keys: int) -> list[np.ndarray]:
    """Apply :func:`sum_by_key` across all parts, grouping by the first ``keys`` columns.

    Parts are merged incrementally, so memory use scales with the number of distinct keys.
    """
    buffer, num_distinct = [], 0

    def merge_buffer() -> list[np.ndarray]:
        columns = np.hstack(buffer)
        buffer.clear()
        return sum_by_key(columns[:keys], columns[keys:])

    for part in parts:
        if sum(len(columns[0]) for columns in buffer) >= 2 * max(
            num_distinct, _ROWS_PER_MERGE
        ):
            buffer.append(merge_buffer())
            num_distinct = len(buffer[0][0])
        buffer.append(part)
    return merge_buffer()


def to_record_batch(
    shards: Sequence[int], kind: int, values: Sequence[bytes]
) -> pa.RecordBatch:
    columns = (
        pa.array(shards, pa.int32()),
        pa.array([kind] * len(values), pa.int32()),
        pa.array(values, pa.binary()),
    )
    return pa.record_batch(list(columns), ["shard", "kind", "rows"])


@dataclass(frozen=True)
class ShardPartitioner:
    """Partitions rows into ``count`` shards, each processed by one task.

    With very many shards, blocks would shrink to single rows if every task wrote to every shard. Each task therefore
    writes to at most ``fan_out`` shards. Beyond that, rows first go to a relay shard in the target range, which
    repacks them with the other rows it received and forwards them.
    """

    count: int
    fan_out: int = 256

    @property
    def _ranges(self) -> list[int]:
        """The width of the target shard range at each hop, ending with 1."""
        widths = [1]
        while widths[0] * self.fan_out < self.count:
            widths.insert(0, widths[0] * self.fan_out)
        return widths

    def _hop(
        self, width: int, shards: np.ndarray, kind: int, columns: Sequence[np.ndarray]
    ) -> pa.RecordBatch:
        # The choice of relay depends only on the partition id, so a retried task routes every row the same way.
        starts = find_run_starts(shards // width)
        partition_id = TaskContext.get().partitionId()
        targets = [
            first + partition_id % min(width, self.count - first)
            for first in shards[starts] // width * width
        ]
        return to_record_batch(
            targets,
            kind,
            pack_parts([shards, *columns] if width > 1 else columns, starts),
        )

    def send(
        self,
        shards: np.ndarray,
        kind: int,
        keys: Sequence[np.ndarray],
        values: Sequence[np.ndarray],
    ) -> pa.RecordBatch:
        """Sum values by key and pack them into blocks for :meth:`deliver`. Must be called within a task."""
        shards, *columns = sum_by_key([shards, *keys], values)
        return self._hop(self._ranges[0], shards, kind, columns)

    def deliver(self, sent: DataFrame) -> DataFrame:
        for width in self._ranges[1:]:

            def relay(
                _: int, blocks: ShardBlocks, width: int = width
            ) -> Iterator[pa.RecordBatch]:
                for kind, chunks in group_by_kind(blocks):
                    for chunk in chunks:
                        shards, *columns = chunk.take(radix_argsort(chunk[0]), axis=1)
                        yield self._hop(width, shards, kind, columns)

            sent = self.map(sent, relay)
        return sent

    def map(
        self, table: DataFrame, function: ShardFunction, schema: str = PIECE_SCHEMA
    ) -> DataFrame:
        """Stream each shard's blocks through ``function``."""

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                row
                for batch in batches
                for row in zip(batch["shard"], batch["kind"], batch["rows"])
            )
            for shard, group in groupby(rows, lambda row: row[0].as_py()):
                yield from function(
                    shard,
                    (
                        (kind.as_py(), unpack(value.as_buffer()))
                        for _, kind, value in group
                    ),
                )

        partitioned = table.select("shard", "kind", "rows").repartitionById(
            self.count, "shard"
        )
        return partitioned.sortWithinPartitions("shard", "kind").mapInArrow(
            process_partition, schema
        )
