"""Shared scratch storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.files import Location, OwnedFolder

# Upstream shuffle files are no longer needed once a DataFrame is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_working_folders: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "working_folders", default=None
)


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new folder under ``spark.checkpoint.dir``, for as long as its :func:`working_space` or the application."""
    folder = Location(spark, _checkpoint_root(spark)).new_folder(prefix)
    folder.remove_on_exit()
    if (folders := _working_folders.get()) is not None:
        folders.append(folder)
    return folder.path


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back.

    This truncates its lineage and gives the planner accurate size statistics: a join broadcasts it if its file size
    is below ``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise.
    """
    spark = rows.sparkSession
    path = f"{scratch_folder(spark, prefix)}/rows"
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def working_space() -> Iterator[list[OwnedFolder]]:
    """Delete scratch folders created in this context on exit. Remove a folder from the yielded list to retain it."""
    folders: list[OwnedFolder] = []
    token = _working_folders.set(folders)
    try:
        yield folders
    finally:
        _working_folders.reset(token)
        for folder in folders:
            folder.remove()


class IterationCheckpointer:
    """Checkpoints each step of an iterative computation to scratch storage, retaining only the latest result."""

    def __init__(self) -> None:
        self._latest: list[OwnedFolder] = []

    def advance(self, step_fn: Callable[[], DataFrame], prefix: str) -> DataFrame:
        """Materialize the result of ``step_fn``, then delete its intermediate data and the previous checkpoint."""
        with working_space() as folders:
            result_df = materialize(step_fn(), prefix)
            self._latest, folders[-1:] = folders[-1:], self._latest
        if (outer_folders := _working_folders.get()) is not None:
            outer_folders += self._latest
        return result_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a batch for reuse across outputs and unpersist it on exit. Lost blocks are recomputed from the source."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
