"""Replay an unordered archive as an ordered stream of bounded micro-batches."""

import math
from collections.abc import Iterator

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickloom.sources.datasets import stream_parquet
from tickloom.sources.files import Location
from tickloom.sources.scratch import scratch_folder

ROWS_PER_BATCH = 50_000_000


class Playback:
    """A replay source backed by a scratch folder. :meth:`arrivals` publishes batches and :meth:`stream` reads them."""

    def __init__(self, spark: SparkSession, schema: str):
        self._spark, self._schema = spark, schema
        self._root = Location(spark, scratch_folder(spark, "playback"))

    def stream(self) -> DataFrame:
        return stream_parquet(self._spark, self._root.path, self._schema, nested=True)

    def arrivals(
        self, rows: DataFrame, order: str, num_batches: int = 1
    ) -> Iterator[None]:
        """Range-partition ``rows`` by the ``order`` column and publish one batch per iteration, in ascending order.

        Produces about ``num_batches`` equally sized batches, or more if they would exceed ``ROWS_PER_BATCH``.
        """
        num_batches = max(num_batches, math.ceil(rows.count() / ROWS_PER_BATCH))
        keyed_df = rows.withColumn("place", col(order).cast("double"))
        quantiles = [i / num_batches for i in range(1, num_batches)]
        boundaries = (
            sorted(set(keyed_df.approxQuantile("place", quantiles, 0.01 / num_batches)))
            if quantiles
            else []
        )
        if boundaries:
            bucketizer = Bucketizer(
                splits=[-math.inf, *boundaries, math.inf],
                inputCol="place",
                outputCol="batch",
            )
            keyed_df = bucketizer.transform(keyed_df)
        staging_folder = self._root.new_folder("_staged")
        batch_id = col("batch").cast("int") if boundaries else lit(0)
        keyed_df.select(*rows.columns, batch_id.alias("batch")).write.parquet(
            staging_folder.path, "append", "batch"
        )
        for folder in sorted(
            staging_folder.partition_folders(),
            key=lambda folder: int(folder.name.partition("=")[2]),
        ):
            folder.move_to(self._root / f"{folder.name}{staging_folder.name}")
            yield
