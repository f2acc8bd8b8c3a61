"""Publisher monitoring: detect subscribed trades that do not reach the topic before their deadline."""

import logging
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    inline,
    lit,
    struct,
    unix_micros,
    when,
)

from tickloom.functions.clock import HOUR, MINUTE, floor_to
from tickloom.functions.conditions import any_of
from tickloom.functions.values import epoch_millis
from tickloom.operators.frames import explode_frame_trades, parse_frames
from tickloom.operators.messages import decode_messages
from tickloom.operators.rows import lookup_join
from tickloom.schemas import DEFAULT_SYMBOLS
from tickloom.sources.scratch import cached
from tickloom.sources.tables import Table
from tickloom.streaming.runner import LiveJob

log = logging.getLogger(__name__)

_DEADLINE_MICROS = MINUTE * 1000
_TRADE_COLUMNS = ("frame_id", "position", "symbol", "time_ms", "at_us")
_TRADE_SCHEMA = (
    "frame_id bigint, position int, symbol string, time_ms bigint, at_us bigint"
)
_JOIN_KEYS = ("symbol", "time_ms")
_MIN_TIME_MICROS = -(1 << 62)


class Progress(NamedTuple):
    """Job progress, in epoch microseconds.

    Attributes:
        reached: Latest message timestamp for each topic partition.
        feed: Arrival time of the latest frame.
        settled: Watermark. Trades arriving at or after this time have not been checked yet.
    """

    reached: dict[int, int]
    feed: int = _MIN_TIME_MICROS
    settled: int = _MIN_TIME_MICROS


def _find_unmatched_trades(trades: DataFrame, messages: DataFrame) -> DataFrame:
    """Return trades with no message matching their symbol and trade time between their arrival and deadline.

    Time is split into buckets as wide as the deadline, so that range covers the end of one bucket and the start of
    the next. One aggregated row per bucket covers both, avoiding a many-to-many join on duplicate trades and messages.
    """
    event_time = col("at_us")
    bucket = floor_to("at_us", _DEADLINE_MICROS)
    bucket_assignments = array(
        struct(bucket.alias("cell"), lit(True).alias("same")),
        struct((bucket - _DEADLINE_MICROS).alias("cell"), lit(False).alias("same")),
    )
    message_buckets = (
        messages.select(*_JOIN_KEYS, "at_us", inline(bucket_assignments))
        .groupBy(*_JOIN_KEYS, "cell")
        .agg(
            F.max(when(col("same"), event_time)).alias("last_us"),
            F.min(when(~col("same"), event_time)).alias("next_us"),
        )
    )
    is_matched = (col("last_us") >= event_time) | (
        col("next_us") <= event_time + _DEADLINE_MICROS
    )
    joined = lookup_join(
        trades.withColumn("cell", bucket),
        message_buckets.hint("merge"),
        [*_JOIN_KEYS, "cell"],
    )
    return joined.filter(~coalesce(is_matched, lit(False))).select(*trades.columns)


class UnpublishedTrades(LiveJob):
    """Flag feed trades for ``symbols`` that have no matching message within a minute of their arrival.

    Each trade is checked once, after every topic partition has been read to ``allowed_lateness`` past its deadline.
    This tolerates out-of-order envelope timestamps and makes the result independent of batch boundaries and of
    which input is ahead.

    ``partitions`` lists the topic partitions to wait for even before they deliver a message. If it is ``None``, no
    trades are checked until :meth:`finish`. If the topic stalls, no trades are flagged; use
    :meth:`stalled_partitions` to detect this. Start the job on the output of :meth:`events`.
    """

    query = """
        SELECT frame_id, position, symbol, timestamp_millis(time_ms) AS trade_time,
               timestamp_micros(at_us) AS received_at
        FROM {rows}
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitions: Collection[int] | None = None,
        period: int = HOUR,
        symbols: Sequence[str] | None = DEFAULT_SYMBOLS,
        allowed_lateness: int = 5 * MINUTE,
    ):
        self.period_us = period * 1000
        self.patience_us = allowed_lateness * 1000
        self.partitions = partitions
        self.symbols = symbols
        self.table = Table(spark, f"{path}/flagged", _TRADE_SCHEMA)
        partition_spec = ("period", floor_to("at_us", self.period_us))
        self.seen = Table(
            spark, f"{path}/seen", _TRADE_SCHEMA, partition_spec, sort_by=["at_us"]
        )
        self._progress = Table(
            spark,
            f"{path}/progress",
            "reached map<int,bigint>, feed bigint, settled bigint",
        )

    def events(self, frames: DataFrame, messages: DataFrame) -> DataFrame:
        """Union feed trades with topic messages. Message rows have a ``partition`` and a null ``frame_id``.

        A message that cannot match any trade has a null ``time_ms``, but still advances its partition's progress.
        """
        trade_events = explode_frame_trades(parse_frames(frames), self.symbols).select(
            "frame_id",
            "position",
            "symbol",
            epoch_millis(col("timestamp")).alias("time_ms"),
            unix_micros("received_at").alias("at_us"),
        )
        is_subscribed = (
            lit(True)
            if self.symbols is None
            else col("trade.symbol").isin(*self.symbols)
        )
        message_events = decode_messages(messages).select(
            "partition",
            "trade.symbol",
            when(is_subscribed, epoch_millis(col("trade.timestamp"))).alias("time_ms"),
            unix_micros("timestamp").alias("at_us"),
        )
        return trade_events.unionByName(message_events, allowMissingColumns=True)

    def progress(self) -> Progress:
        stored = Progress(*(self._progress.read().first() or [{}]))
        return stored._replace(
            reached=dict.fromkeys(self.partitions or (), _MIN_TIME_MICROS)
            | stored.reached
        )

    def stalled_partitions(self, progress: Progress | None = None) -> list[int]:
        """Return the partitions that lag far enough behind the feed to block checks on overdue trades."""
        progress = progress or self.progress()
        cutoff_us = progress.feed - _DEADLINE_MICROS - self.patience_us
        return sorted(
            partition
            for partition, latest_us in progress.reached.items()
            if latest_us < cutoff_us
        )

    def process(self, events: DataFrame, label: str) -> None:
        # Progress is committed last: once it advances, this batch's results cannot be recomputed.
        if self._progress.has(label):
            return
        partition_times, feed_time, watermark = self.progress()
        with cached(events):
            batch_max_times = dict(
                events.groupBy("partition").agg(F.max("at_us")).collect()
            )
            feed_time = max(feed_time, batch_max_times.pop(None, _MIN_TIME_MICROS))
            partition_times |= {
                partition: max(ts, partition_times.get(partition, ts))
                for partition, ts in batch_max_times.items()
            }
            min_partition_time = (
                _MIN_TIME_MICROS
                if self.partitions is None
                else min(partition_times.values(), default=_MIN_TIME_MICROS)
            )
            progress = Progress(
                partition_times,
                feed_time,
                max(
                    watermark, min_partition_time - _DEADLINE_MICROS - self.patience_us
                ),
            )
            new_events = events.filter(col("time_ms").isNotNull()).select(
                *_TRADE_COLUMNS
            )
            self.seen.append(new_events, label)
            self._settle(
                watermark, progress, label, new_events.filter(col("at_us") < watermark)
            )
        if stalled := self.stalled_partitions(progress):
            log.warning("Partitions %s of the topic lag behind the feed", stalled)

    def finish(self) -> None:
        """Check all pending trades. Call this once no more input is expected."""
        progress = self.progress()
        if progress.settled <= progress.feed:
            self._settle(
                progress.settled,
                progress._replace(settled=progress.feed + 1),
                f"finish.{progress.feed}",
            )

    def _seen_within(
        self, time_ranges: Sequence[tuple[int, int]], predicate: Column
    ) -> DataFrame:
        """Read stored events in ``time_ranges`` that match ``predicate``, pruning other partitions and row groups."""
        periods = {int(folder.partition) for folder in self.seen.folders()}
        overlapping_periods = (
            period
            for period in periods
            if any(
                period <= end and start < period + self.period_us
                for start, end in time_ranges
            )
        )
        return self.seen.read(overlapping_periods).filter(
            predicate
            & any_of([col("at_us").between(*bounds) for bounds in time_ranges])
        )

    def _settle(
        self,
        previous_watermark: int,
        progress: Progress,
        label: str,
        late_events: DataFrame | None = None,
    ) -> None:
        """Flag unmatched trades that are due for checking, then commit ``progress``.

        Checks stored trades that have become due since ``previous_watermark``, plus any trades in ``late_events``.
        """
        is_feed_trade = col("frame_id").isNotNull()
        due_trades = self._seen_within(
            [(previous_watermark, progress.settled - 1)], is_feed_trade
        )
        if late_events is not None:
            due_trades = due_trades.unionByName(late_events.filter(is_feed_trade))
        time_ranges = (
            due_trades.groupBy(self.seen.partition[1])
            .agg(F.min("at_us"), F.max("at_us") + _DEADLINE_MICROS)
            .collect()
        )
        if time_ranges:
            messages = self._seen_within(
                [bounds[1:] for bounds in time_ranges], ~is_feed_trade
            )
            self.table.append(
                _find_unmatched_trades(due_trades, messages).hint("rebalance"), label
            )
        partition_times = create_map(
            *(lit(value) for entry in progress.reached.items() for value in entry)
        )
        time_columns = (
            lit(ts).cast("bigint") for ts in (progress.feed, progress.settled)
        )
        progress_df = self.table.spark.range(1, numPartitions=1).select(
            partition_times.cast("map<int,bigint>"), *time_columns
        )
        self._progress.replace(progress_df.toDF(*Progress._fields), label)
