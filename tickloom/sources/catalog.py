"""Register tables in the session catalog so they can be queried by name with SQL."""

from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256
from threading import Lock
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.catalog import Table as CatalogEntry
from pyspark.sql.types import StringType, StructField, StructType

from tickloom.sources.datasets import empty_dataframe
from tickloom.sources.delta import DeltaTable
from tickloom.sources.tables import Folder, Table

SELECT_ALL_SQL = "SELECT * FROM {rows}"
PREVIEW_ROWS = 10
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# The current database is session-wide state, so changes to it must be serialized across threads.
_CURRENT_DATABASE_LOCK = Lock()


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Namespace:
    """A catalog database. Database creation and table registration are idempotent."""

    spark: SparkSession
    name: str

    def _qualified(self, table: str) -> str:
        return f"{_quote_identifier(self.name)}.{_quote_identifier(table)}"

    def create(self, location: str) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.name)} LOCATION {_quote_string(location)}"
        )

    def register(
        self, table: str, path: str, schema: str, partition_by: Sequence[str] = ()
    ) -> None:
        """Register Parquet files as an external table, or add any missing columns if the table already exists."""
        name = self._qualified(table)
        partitioning = (
            f"PARTITIONED BY ({', '.join(map(_quote_identifier, partition_by))})"
            if partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING parquet {partitioning} LOCATION {_quote_string(path)}"
        )
        self._add_columns(name, schema)

    def serve(
        self, name: str, table: Table | DeltaTable, query: str = SELECT_ALL_SQL
    ) -> None:
        """Publish ``query`` as a catalog view that is updated on each write through this ``table`` instance.

        ``{rows}`` in the query is a placeholder for the table. Delta tables are registered directly, without ``query``.
        """
        if isinstance(table, DeltaTable):
            table.create()
            location = f"LOCATION {_quote_string(table.path)}"
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self._qualified(name)} USING delta {location}"
            )
        else:
            table.listeners[self._qualified(name)] = _ServedTable(
                self, name, table, query
            ).update

    def _add_columns(self, name: str, schema: str) -> None:
        existing_columns = {column.lower() for column in self.spark.table(name).columns}
        new_fields = [
            field
            for field in StructType.fromDDL(schema)
            if field.name.lower() not in existing_columns
        ]
        if new_fields:
            self.spark.sql(
                f"ALTER TABLE {name} ADD COLUMNS ({StructType(new_fields).toDDL()})"
            )

    def tables(self) -> list[CatalogEntry]:
        """List the tables in this namespace, excluding temporary views."""
        entries = self.spark.catalog.listTables(_quote_identifier(self.name))
        return [table for table in entries if not table.isTemporary]

    def table(self, table: str) -> DataFrame:
        """Read a table by name, refreshing it first to pick up newly appended files."""
        self.spark.catalog.refreshTable(self._qualified(table))
        return self.spark.table(self._qualified(table))

    def query(self, sql: str) -> DataFrame:
        """Refresh this namespace's tables and run ``sql``, resolving unqualified table names against them."""
        catalog = self.spark.catalog
        for table in self.tables():
            catalog.refreshTable(self._qualified(table.name))
        with _CURRENT_DATABASE_LOCK:
            previous_database = catalog.currentDatabase()
            catalog.setCurrentDatabase(_quote_identifier(self.name))
            try:
                return self.spark.sql(sql)
            finally:
                catalog.setCurrentDatabase(previous_database)

    def preview(self, table: str) -> DataFrame:
        """Return up to ``PREVIEW_ROWS`` arbitrary rows from a table."""
        return self.query(
            f"SELECT * FROM {self._qualified(table)} LIMIT {PREVIEW_ROWS}"
        )

    def describe(self) -> DataFrame:
        """Return one row per table with its name, external flag, column names and row count."""
        schema = "table_name string, is_external boolean, column_names string, row_count bigint"
        summary_df = empty_dataframe(self.spark, schema)
        for table in self.tables():
            table_df = self.table(table.name)
            summary_df = summary_df.unionByName(
                table_df.agg(
                    lit(table.name).alias("table_name"),
                    lit(table.tableType == "EXTERNAL").alias("is_external"),
                    lit(",".join(table_df.columns).lower()).alias("column_names"),
                    count("*").alias("row_count"),
                )
            )
        return summary_df


class _ServedTable:
    """A permanent view backed by an external table in ``<namespace>_files``, with one partition per folder.

    Each change is published by a single statement, so readers see it atomically. An append adds its partitions. A new
    revision's partitions are registered first and stay hidden until the view switches to that revision. Superseded
    partitions remain registered until the next revision so that already planned queries can still run.
    """

    def __init__(self, namespace: Namespace, name: str, table: Table, query: str):
        self._table = table
        self._query = query
        catalog = namespace.spark.catalog
        files_namespace = Namespace(namespace.spark, f"{namespace.name}_files")
        self._view = namespace._qualified(name)
        self._files = files_namespace._qualified(name)
        schema = StructType.fromDDL(table.schema)
        self._columns = ", ".join(map(_quote_identifier, schema.names))
        partition_schema = StructType.fromDDL("table_revision int, table_folder string")
        if table.partition:
            column = table.partition[0]
            partition_schema.add(
                schema[column]
                if column in schema.names
                else StructField(column, StringType())
            )
        self._keys = partition_schema.names

        files_namespace.create(
            f"{catalog.getDatabase(_quote_identifier(namespace.name)).locationUri}_files"
        )
        if (
            catalog.tableExists(self._files)
            and catalog.getTable(self._files).tableType != "EXTERNAL"
        ):
            raise ValueError(
                f"{self._files} is not external; dropping its partitions would delete its files"
            )
        full_schema = StructType(
            [
                *(field for field in schema if field.name not in self._keys),
                *partition_schema,
            ]
        )
        files_namespace.register(
            name, f"{table.path}/_catalog", full_schema.toDDL(), self._keys
        )
        self._switch()

    def _sql(self, statement: str) -> DataFrame:
        return self._table.spark.sql(statement)

    def _key(self, folder: Folder) -> tuple[str, ...]:
        key = (
            str(folder.revision),
            sha256(folder.name.encode()).hexdigest()[:16],
            folder.partition or _NULL_PARTITION,
        )
        return key[: len(self._keys)]

    def _partition(self, key: tuple[str, ...]) -> str:
        values = (
            "NULL" if value == _NULL_PARTITION else _quote_string(value)
            for value in key
        )
        return f"PARTITION ({', '.join(f'{_quote_identifier(name)} = {value}' for name, value in zip(self._keys, values))})"

    def _add(self, folders: Sequence[Folder]) -> None:
        paths = {
            self._key(folder): _quote_string(self._table.path_of(folder))
            for folder in folders
        }
        if paths:
            partition_specs = " ".join(
                f"{self._partition(key)} LOCATION {path}" for key, path in paths.items()
            )
            self._sql(f"ALTER TABLE {self._files} ADD IF NOT EXISTS {partition_specs}")

    def _switch(self) -> None:
        rows = self._sql(f"SHOW PARTITIONS {self._files}").collect()
        registered_keys = {
            tuple(unquote(part.partition("=")[2]) for part in row[0].split("/"))
            for row in rows
        }
        previous_keys = set(map(self._key, self._table.folders(revisions_ago=1)))
        current_folders = {
            self._key(folder): folder for folder in self._table.folders()
        }
        self._add(
            [
                folder
                for key, folder in current_folders.items()
                if key not in registered_keys
            ]
        )

        predicate = f"table_revision <= {max((folder.revision for folder in current_folders.values()), default=0)}"
        if superseded_keys := sorted(
            (registered_keys | previous_keys) - current_folders.keys()
        ):
            predicate += f" AND table_folder NOT IN ({', '.join(_quote_string(key[1]) for key in superseded_keys)})"
        rows = f"(SELECT {self._columns} FROM {self._files} WHERE {predicate})"
        # Use ALTER because replacing a view drops it first, so a concurrent reader could find it missing.
        command = (
            "ALTER" if self._table.spark.catalog.tableExists(self._view) else "CREATE"
        )
        self._sql(f"{command} VIEW {self._view} AS {self._query.format(rows=rows)}")
        if stale_keys := registered_keys - previous_keys - current_folders.keys():
            self._sql(
                f"ALTER TABLE {self._files} DROP IF EXISTS {', '.join(map(self._partition, stale_keys))}"
            )

    def update(self, committed_folders: Sequence[Folder]) -> None:
        if any(folder.revision for folder in committed_folders):
            self._switch()
        else:
            self._add(committed_folders)
