"""Test helpers for writing file stream input, simulating failures and counting scanned rows."""

import os
import time
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from tests.made_up import make_arrow_table
from tickloom.streaming.runner import Schedule


def deliver(
    directory: str | Path,
    dataset: str,
    rows: Iterable[tuple],
    age: timedelta = timedelta(),
) -> None:
    """Atomically add a Parquet file of ``dataset`` rows to ``directory``, backdating its mtime by ``age``."""
    directory = Path(directory)
    directory.mkdir(exist_ok=True)
    staging_path = directory / f"_{uuid4().hex}.parquet"
    pq.write_table(make_arrow_table(dataset, rows), staging_path)
    mtime = time.time() - age.total_seconds()
    os.utime(staging_path, (mtime, mtime))
    staging_path.rename(directory / staging_path.name[1:])


def delete_last_commit(schedule: Schedule) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(schedule.checkpoint) / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for filename in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / filename).unlink(missing_ok=True)


@contextmanager
def rows_scanned(spark: SparkSession, totals: list[int]) -> Iterator[None]:
    """Count the Parquet rows scanned by queries in the ``with`` block and append the count to ``totals``."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_last_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList(status_store.executionsCount() - 1, 1)
            .head()
            .executionId()
        )

    baseline_id = get_last_execution_id()
    scan_row_counts = {}
    yield
    for execution_id in range(baseline_id + 1, get_last_execution_id() + 1):
        metric_values = {
            int(entry.getKey()): entry.getValue()
            for entry in as_java(status_store.executionMetrics(execution_id)).entrySet()
        }
        for node in as_java(status_store.planGraph(execution_id).allNodes()):
            for metric in (
                as_java(node.metrics())
                if node.name().startswith("Scan parquet")
                else ()
            ):
                if (
                    metric.name() == "number of output rows"
                    and metric.accumulatorId() in metric_values
                ):
                    scan_row_counts[execution_id, metric.accumulatorId()] = int(
                        metric_values[metric.accumulatorId()].replace(",", "")
                    )
    totals.append(sum(scan_row_counts.values()))
