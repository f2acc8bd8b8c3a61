"""Tables stored as folders of immutable Parquet files, written directly to their final location.

Each write has a label, such as a streaming batch ID, and its own folder. A write is committed once its commit marker
exists, and committed labels are skipped. Writes are therefore idempotent, so a failed job can safely be rerun.

    <table>/batch=<label>/attempt=<revision>-<id>/[<partition>=<value>/]part-*.parquet
    <table>/_finished/batch=<label>/attempt=<revision>-<id>

Appends use revision 0. Any other revision overwrites the partitions it has folders for.
"""

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom.sources.datasets import file_stream, empty_dataframe
from tickloom.sources.files import Location, OwnedFolder
from tickloom.sources.scratch import cached

MAX_ROWS_PER_FILE = 10_000_000
_WRITES = "batch=*/attempt=*"
_APPENDS = "batch=*/attempt=0-*"


class Folder(NamedTuple):
    """A write attempt's folder or one of its partition folders, identified by its path relative to the table root."""

    revision: int
    partition: str | None
    name: str

    @classmethod
    def named(cls, name: str) -> "Folder":
        revision, partition = re.fullmatch(
            r"[^/]+/attempt=(\d+)-\w+(?:/\w+=(.*))?", name
        ).groups()
        return cls(int(revision), partition and unquote(partition), name)


def _batch(label: str) -> str:
    return "batch=" + re.sub(
        r"[^A-Za-z0-9.-]", lambda match: f"_{ord(match[0]):x}_", label
    )


@dataclass
class Table:
    """A Parquet table with idempotent appends and partition overwrites.

    ``partition`` is a (column name, expression) pair. If ``schema`` is omitted, it is inferred from the files.
    Later writes may add columns, which read as null in older rows.

    By default, a table has a single writer, which caches the folder listing. A ``shared`` table is listed on every
    read and accepts appends from any job, alongside a single job that overwrites partitions.

    Folders written by this instance are deleted ``keep_revisions`` revisions after being superseded. Folders from
    other runs are never deleted; :meth:`unused_folders` lists them. ``listeners`` are notified after each commit.
    """

    spark: SparkSession
    path: str
    schema: str | None = None
    partition: tuple[str, Column] | None = None
    sort_by: Sequence[str] = ()
    partition_appends: bool = True
    shared: bool = False
    keep_revisions: int = 60
    listeners: dict[str, Callable[[Sequence[Folder]], None]] = field(
        default_factory=dict
    )

    def __post_init__(self) -> None:
        self._root = Location(self.spark, self.path)
        self._finished = self._root / "_finished"
        self._known: set[Folder] | None = None
        self._own: dict[Folder, tuple[OwnedFolder, int]] = {}

    def exists(self) -> bool:
        return self._root.exists()

    def has(self, label: str) -> bool:
        return bool(self._finished.find(f"{_batch(label)}/attempt=*"))

    def labels(self, prefix: str) -> list[str]:
        commit_markers = self._finished.find(f"{_batch(prefix)}*/attempt=*")
        return [name.split("/")[0].removeprefix("batch=") for name in commit_markers]

    def _listing(self) -> set[Folder]:
        """Return the existing folders of committed writes, including their partition folders."""
        if self._known is not None:
            return self._known
        committed = set(self._finished.find(_WRITES))
        names = (
            [*self._root.find(_WRITES), *self._root.find(f"{_WRITES}/*=*")]
            if committed
            else []
        )
        return {
            Folder.named(name)
            for name in names
            if name in committed or name.rpartition("/")[0] in committed
        }

    def _with_rows(self, folders: Iterable[Folder]) -> list[Folder]:
        def is_data_folder(folder: Folder) -> bool:
            return (
                "/_emptied=" not in folder.name
                if folder.partition
                else not self._partitions_write(folder.revision)
            )

        return sorted(filter(is_data_folder, folders), key=lambda folder: folder.name)

    def _partitions_write(self, revision: int) -> bool:
        return bool(self.partition and (revision or self.partition_appends))

    def folders(self, revisions_ago: int = 0) -> list[Folder]:
        """Return a snapshot's data folders: the latest revision of each partition, plus uncompacted appends."""
        listing = sorted(self._listing(), key=lambda folder: folder.revision)
        appends = [folder for folder in listing if not folder.revision]
        overwrites = [
            folder
            for folder in listing
            if 0 < folder.revision <= listing[-1].revision - revisions_ago
        ]
        latest = {folder.partition: folder for folder in overwrites}
        manifest = (
            self._root / latest[None].name / "_absorbed" if appends and latest else None
        )
        compacted = (
            set(manifest.read_text().split())
            if manifest and manifest.exists()
            else set()
        )
        return self._with_rows(
            [
                *latest.values(),
                *(folder for folder in appends if folder.name not in compacted),
            ]
        )

    def partitions(self) -> dict[str, str]:
        """Map each overwritten partition's value, as a string, to the path of its current data folder."""
        return {
            folder.partition: self.path_of(folder)
            for folder in self.folders()
            if folder.revision
        }

    def unused_folders(self) -> list[str]:
        """List the paths of superseded folders, which their owner can delete once no reader needs them."""
        data_folders = self._with_rows(self._listing())
        active_folders = set(self.folders())
        return [
            self.path_of(folder)
            for folder in data_folders
            if folder not in active_folders
        ]

    def path_of(self, folder: Folder) -> str:
        return (self._root / folder.name).path

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to the folders of the given partitions."""
        values = None if partitions is None else set(map(str, partitions))
        return self.read_folders(
            [
                folder
                for folder in self.folders()
                if values is None or folder.partition in values
            ]
        )

    def read_folders(
        self, folders: Sequence[Folder], schema: str | None = None
    ) -> DataFrame:
        """Read the given folders. If the schema includes the partition column, its values come from folder names."""
        schema = schema or self.schema
        paths = map(self.path_of, folders)
        if schema is None:
            return self.spark.read.parquet(*paths, mergeSchema=True)
        if not folders:
            return empty_dataframe(self.spark, schema)
        if self.partition and self.partition[0] in (
            columns := StructType.fromDDL(schema).names
        ):
            return (
                self.spark.read.schema(schema)
                .option("basePath", self.path)
                .parquet(*paths)
                .select(columns)
            )
        return self.spark.read.schema(schema).parquet(*paths)

    def changes(self, commits_per_batch: int | None = None) -> DataFrame:
        """Stream one row per committed append. Pass each micro-batch to :meth:`rows_of` to read its data."""
        self._finished.make_folder()
        return file_stream(self.spark, commits_per_batch).text(
            (self._finished / _APPENDS).path
        )

    def rows_of(self, changes_df: DataFrame, first: bool = False) -> DataFrame:
        """Read the appended rows for a micro-batch from :meth:`changes`.

        A consumer's ``first`` batch reads the compacted files instead, provided it covers every compacted append.
        """
        batch_folders = {Folder.named(row.value) for row in changes_df.collect()}
        if first:
            all_appends = map(Folder.named, self._finished.find(_APPENDS))
            active_folders = set(self.folders())
            if batch_folders | active_folders >= set(all_appends):
                batch_folders = {
                    folder
                    for folder in active_folders
                    if folder.revision or folder in batch_folders
                }
        return self.read_folders(list(batch_folders))

    def count_by_partition(self, df: DataFrame) -> dict[str | None, int]:
        """Count the rows of ``df`` per target partition."""
        if self.partition is None:
            return {None: df.count()}
        return dict(df.groupBy(self.partition[1].cast("string")).count().collect())

    def stage(self, df: DataFrame, label: str, revision: int = 0) -> list[Folder]:
        """Stage ``df`` to be committed by :meth:`finish`. Rebalancing splits large partitions across tasks."""
        self._known = None if self.shared else self._listing()
        attempt = (self._root / _batch(label)).new_folder(f"attempt={revision}")
        writer = df.write
        if self._partitions_write(revision):
            partition_col = self.partition[0]
            rebalanced_df = df.withColumn(*self.partition).hint(
                "rebalance", partition_col
            )
            writer = rebalanced_df.sortWithinPartitions(
                partition_col, *self.sort_by
            ).write.partitionBy(partition_col)
        max_records = (
            int(self.spark.conf.get("spark.sql.files.maxRecordsPerFile"))
            or MAX_ROWS_PER_FILE
        )
        writer.option("maxRecordsPerFile", max_records).parquet(attempt.path, "append")
        locations = [attempt, *attempt.partition_folders()]
        staged = {
            Folder.named(location.path.removeprefix((self._root / "").path)): location
            for location in locations
        }
        self._own |= {folder: (staged[folder], 0) for folder in self._with_rows(staged)}
        return list(staged)

    def finish(self, label: str, folders: Sequence[Folder] = ()) -> None:
        """Commit a staged write. If ``folders`` is omitted, the label must have exactly one attempt."""
        patterns = f"{_batch(label)}/attempt=*", f"{_batch(label)}/attempt=*/*=*"
        folders = folders or [
            Folder.named(name)
            for pattern in patterns
            for name in self._root.find(pattern)
        ]
        (self._finished / folders[0].name).write_text(folders[0].name)
        if self._known is not None:
            self._known.update(folders)
        for listener in self.listeners.values():
            listener([folders[0]] if folders[0].revision else self._with_rows(folders))

    def append(self, df: DataFrame, label: str) -> None:
        """Append ``df`` unless a write with this label has already been committed."""
        if not self.has(label):
            self.finish(label, self.stage(df, label))

    def replace(
        self,
        df: DataFrame,
        label: str,
        partitions: Iterable[str] = (),
        *,
        absorbed: Sequence[Folder] = (),
        expected_rows: int | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others listed in ``partitions``.

        ``absorbed`` lists the appends compacted into this write, which are dropped from the snapshot.
        If ``expected_rows`` is set, the write is committed only if the staged row count matches.
        """
        if self.has(label):
            return
        listing = set(self._listing())
        active_folders = set(self.folders())
        folders = self.stage(
            df, label, 1 + max((folder.revision for folder in listing), default=0)
        )
        actual_rows = (
            None
            if expected_rows is None
            else self.read_folders(self._with_rows(folders)).count()
        )
        if actual_rows != expected_rows:
            raise RuntimeError(
                f"{self.path_of(folders[0])} holds {actual_rows} rows instead of {expected_rows}"
            )
        for value in set(partitions) - {folder.partition for folder in folders}:
            folders.append(Folder.named(f"{folders[0].name}/_emptied={value}"))
            (self._root / folders[-1].name).make_folder()
        if compacted := [
            folder.name
            for folder in (*(listing - active_folders), *absorbed)
            if not folder.revision
        ]:
            (self._root / folders[0].name / "_absorbed").write_text(
                "\n".join(compacted)
            )
        self.finish(label, folders)
        self._free_own_folders()

    def upsert(
        self,
        changes_df: DataFrame,
        label: str,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite only the affected partitions, applying ``merge_fn`` to the union of existing and changed rows."""
        with cached(changes_df):
            if any(
                (affected_partitions := self.count_by_partition(changes_df)).values()
            ):
                existing_df = self.read(affected_partitions if self.partition else None)
                self.replace(
                    merge_fn(existing_df.unionByName(changes_df)),
                    label,
                    affected_partitions,
                )

    def _free_own_folders(self) -> None:
        for folder in (self._own.keys() & self._listing()) - set(self.folders()):
            location, age = self._own.pop(folder)
            if age < self.keep_revisions:
                self._own[folder] = location, age + 1
            else:
                location.remove()
                (self._known or set()).discard(folder)
