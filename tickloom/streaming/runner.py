"""Start and stop streaming queries with exactly-once batch writes."""

import time
from abc import ABC, abstractmethod
from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.sources.catalog import SELECT_ALL_SQL
from tickloom.sources.delta import DeltaTable
from tickloom.sources.tables import Table

_POLL_SECONDS = 0.05


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger settings for a streaming job.

    With an ``interval``, the job runs until stopped. Without one, it processes all available data and terminates.
    """

    checkpoint: str
    interval: str | None = None

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return stream.writeStream.option("checkpointLocation", self.checkpoint).trigger(
            **trigger
        )

    def start(
        self,
        stream: DataFrame,
        batch_handler: Callable[[DataFrame, str], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``batch_handler(batch, label)`` for each micro-batch.

        The label is an idempotency key: a replayed batch keeps its original label. Labels include the query ID stored
        in the checkpoint, so batches from a job restarted with a new checkpoint are not mistaken for replays.
        """
        query_id: Future[str] = Future()

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            batch_handler(batch, f"{query_id.result()}.{batch_id}")

        query = (
            self.writer(stream)
            .outputMode(output_mode)
            .foreachBatch(process_batch)
            .start()
        )
        query_id.set_result(query.id)
        return query


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. On a failure or interrupt, stop them all and propagate the exception."""
    try:
        active_queries = list(queries)
        while active_queries:
            # Poll in Python instead of blocking in the JVM, so that interrupts are handled cleanly.
            time.sleep(_POLL_SECONDS)
            for query in [query for query in active_queries if not query.isActive]:
                query.awaitTermination()
                active_queries.remove(query)
    finally:
        for query in queries:
            query.stop()


class BatchJob(ABC):
    """Base class for jobs that process a stream in micro-batches. ``process`` also accepts a static DataFrame."""

    @abstractmethod
    def process(self, batch: DataFrame, label: str) -> None:
        """Write the output for one batch. Must be idempotent for a given label."""

    def start(self, stream: DataFrame, schedule: Schedule) -> StreamingQuery:
        return schedule.start(stream, self.process)

    def follow(
        self,
        source: Table | DeltaTable,
        schedule: Schedule,
        max_appends: int | None = None,
    ) -> StreamingQuery:
        """Process the rows appended to a table, in batches of at most ``max_appends`` appends."""

        def process_changes(changes: DataFrame, label: str) -> None:
            self.process(source.rows_of(changes, first=label.endswith(".0")), label)

        return schedule.start(source.changes(max_appends), process_changes)


class LiveJob(BatchJob):
    """A job that incrementally maintains a result, defined by ``query`` with ``{rows}`` bound to its ``table``.

    The query is plain SQL so that the catalog can expose the result to readers that do not have this package.
    """

    table: Table
    query = SELECT_ALL_SQL

    def result(self) -> DataFrame:
        return self.table.spark.sql(self.query, rows=self.table.read())
