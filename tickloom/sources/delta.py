"""Append-only Delta table support. Requires the Delta Lake package."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.datasets import empty_dataframe
from tickloom.sources.files import Location


def idempotent_write_options(label: str) -> dict[str, str]:
    """Build Delta options for an idempotent write. A ``.<number>`` label suffix sets the transaction version."""
    app_id, version = re.fullmatch(r"(.*?)(?:\.(\d+))?", label).groups("0")
    return {"mergeSchema": "true", "txnAppId": app_id, "txnVersion": version}


@dataclass(frozen=True)
class DeltaTable:
    """A Delta table with the same append and streaming read interface as :class:`~tickloom.sources.tables.Table`.

    Table maintenance is left to Delta.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: str | None = None

    def exists(self) -> bool:
        return Location(self.spark, self.path).exists()

    def create(self) -> None:
        if not self.exists():
            self.append(empty_dataframe(self.spark, self.schema), "create")

    def append(self, df: DataFrame, label: str) -> None:
        df = df.hint("rebalance", self.partition_by) if self.partition_by else df
        df.write.save(
            self.path,
            "delta",
            "append",
            self.partition_by,
            **idempotent_write_options(label)
        )

    def read(self) -> DataFrame:
        return (
            self.spark.read.load(self.path, "delta")
            if self.exists()
            else empty_dataframe(self.spark, self.schema)
        )

    def changes(self, files_per_batch: int | None = None) -> DataFrame:
        self.create()
        options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        return self.spark.readStream.load(self.path, "delta", **options)

    def rows_of(self, changes_df: DataFrame, first: bool = False) -> DataFrame:
        return changes_df
