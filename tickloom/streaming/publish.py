"""Publisher job that converts feed frames into one keyed message per trade."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    concat,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    zeroifnull,
)

from tickloom.operators.frames import (
    fail_fast_report,
    explode_frame_trades,
    parse_frames,
    rejected_frames,
    prune_frames,
)
from tickloom.operators.messages import encode_messages
from tickloom.operators.rows import shared, task_count
from tickloom.schemas import DEFAULT_SYMBOLS
from tickloom.sources.scratch import cached
from tickloom.sources.tables import Table
from tickloom.sources.topics import Topic
from tickloom.streaming.runner import BatchJob

FRAME_BYTES_PER_TASK = 8 << 20
_BYTES_PER_ROW = 256


class BadFrameError(ValueError):
    """Raised in strict mode when a frame or one of its elements cannot be published."""


class OnBadInput(StrEnum):
    """How to handle an invalid element: skip it, drop the rest of its frame, or fail the job."""

    SKIP_ELEMENT = "skip-element"
    ABANDON_FRAME = "abandon-frame"
    FAIL = "fail"


def sort_by_arrival(frames: DataFrame) -> DataFrame:
    """Sort frames globally by receive time, then by frame ID or position in the source file.

    A file split expands considerably when decompressed and parsed, so tasks are sized by payload bytes.
    Range partitioning balances row counts, which would send a burst of large frames to a single task. To avoid this
    skew, each frame is padded with empty rows for the shuffle, so that no row represents more than ``_BYTES_PER_ROW``.
    """
    padding_count = floor(zeroifnull(octet_length("payload")) / _BYTES_PER_ROW).cast(
        "int"
    )
    total_rows = frames.agg(F.sum(padding_count + 1)).first()[0] or 0
    num_tasks = max(
        task_count(frames),
        math.ceil(total_rows * _BYTES_PER_ROW / FRAME_BYTES_PER_TASK),
        1,
    )
    sort_keys = [
        name
        for name in ("received_at", "frame_id", "source_file", "split_start")
        if name in frames.columns
    ]
    indexed = frames.withColumn("line", monotonically_increasing_id())
    payloads = concat(array("payload"), array_repeat(lit(""), padding_count))
    padded = indexed.select(
        *indexed.drop("payload").columns,
        posexplode(payloads).alias("filler", "payload"),
    )
    # Without ``shared``, the optimizer would push the filter down and drop the padding before the shuffle.
    partitioned = shared(
        padded.repartitionByRange(num_tasks, *sort_keys, "line")
    ).filter(col("filler") == 0)
    return partitioned.sortWithinPartitions(*sort_keys, "line").select(frames.columns)


def quarantine_frames(
    parsed: DataFrame, quarantine: Table, label: str, strict: bool = False
) -> None:
    """Quarantine invalid frames with their payload and rejection reasons. If ``strict``, then raise if any exist."""
    rejected = rejected_frames(parsed)
    quarantine.append(rejected.hint("rebalance"), label)
    if strict:
        first_error = (
            rejected.select("*", inline("rejects")).drop("payload", "rejects").first()
        )
        if first_error:
            raise BadFrameError(f"Cannot publish {first_error.asDict()}")


@dataclass(frozen=True)
class Publisher(BatchJob):
    """Publishes trades for ``symbols``, or for all symbols if it is None.

    Trades in a batch are sent in arrival order. When frames are abandoned at their first invalid
    element, ``accounts`` records what was published and dropped from each frame.
    """

    topic: Topic
    quarantine: Table
    accounts: Table
    symbols: Sequence[str] | None = DEFAULT_SYMBOLS
    on_bad_input: OnBadInput = OnBadInput.SKIP_ELEMENT

    def process(self, frames: DataFrame, label: str) -> None:
        abandon_on_error = self.on_bad_input == OnBadInput.ABANDON_FRAME
        # The fail-fast report counts all trades in a frame, regardless of symbol.
        symbol_filter = None if abandon_on_error else self.symbols
        with cached(
            prune_frames(parse_frames(sort_by_arrival(frames)), symbol_filter)
        ) as parsed:
            quarantine_frames(
                parsed,
                self.quarantine,
                label,
                strict=self.on_bad_input == OnBadInput.FAIL,
            )
            with cached(
                encode_messages(
                    explode_frame_trades(parsed, self.symbols, abandon_on_error)
                )
            ) as messages:
                self.topic.publish(messages, label)
            if abandon_on_error:
                self.accounts.append(fail_fast_report(parsed), label)
