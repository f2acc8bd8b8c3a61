"""Path operations for any Hadoop-compatible file system."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession

SMALL_FILE_BYTES = 16 << 20


@dataclass(frozen=True)
class Location:
    """A file or folder accessed through the Hadoop FileSystem API with the session's credentials."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _hadoop_path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.getFileStatus(self._hadoop_path).isFile()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob, fetching them all from the JVM in a single call."""
        matches = self._file_system.globStatus((self / pattern)._hadoop_path)
        if not matches:
            return []
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
        lines = (
            self._java("scala.Predef")
            .genericWrapArray(paths)
            .mkString("\n")
            .split("\n")
        )
        return sorted(
            "/".join(line.split("/")[-1 - pattern.count("/") :]) for line in lines
        )

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def new_folder(self, prefix: str) -> OwnedFolder:
        """Create a uniquely named subfolder."""
        folder = OwnedFolder(self.spark, (self / f"{prefix}-{uuid4().hex}").path)
        folder.make_folder()
        return folder

    def move_to(self, target: Location) -> None:
        """Rename this file or folder, failing if the target already exists."""
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"Cannot move {self.path} to {target.path}")

    def read_bytes(self, max_bytes: int = SMALL_FILE_BYTES) -> bytes:
        """Read a small file into memory. Raise ``ValueError`` if it exceeds ``max_bytes``."""
        if self._file_system.getFileStatus(self._hadoop_path).getLen() > max_bytes:
            raise ValueError(f"{self.path} is larger than {max_bytes} bytes")
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def write_text(self, text: str) -> None:
        """Create this file atomically by writing a temporary file and renaming it."""
        temp_file = Location(
            self.spark, f"{self.path.removesuffix(self.name)}_draft-{uuid4().hex}"
        )
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)


class OwnedFolder(Location):
    """A folder created by this process with :meth:`Location.new_folder`. Only these locations can be deleted."""

    def partition_folders(self) -> list[OwnedFolder]:
        """List the ``column=value`` partition subfolders."""
        return [
            OwnedFolder(self.spark, (self / name).path) for name in self.find("*=*")
        ]

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)

    def remove_on_exit(self) -> None:
        self._file_system.deleteOnExit(self._hadoop_path)
