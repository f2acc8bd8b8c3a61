"""Save and load Katz models, so that later runs can use them to score other corpora."""

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from tickloom.llm.katz import KatzModel, SmoothingStats
from tickloom.llm.ngrams import Vocabulary
from tickloom.llm.shards import ShardPartitioner


def save_katz(model: KatzModel, path: str) -> None:
    """Write the count and weight tables, plus a summary row of vocabulary and statistics, to a new directory."""
    model.counts.write.parquet(f"{path}/counts")
    model.weights.write.parquet(f"{path}/weights")
    summary = Vocabulary(*model.vocabulary.value)._asdict() | model.smoothing._asdict()
    summary |= {
        "order": model.smoothing.order,
        "fan_out": model.shards.fan_out,
        "shard_tokens": model.shard_tokens,
    }
    row = pa.table(
        {
            name: pa.array([np.ravel(value)], pa.list_(pa.int64()))
            for name, value in summary.items()
        }
    )
    model.counts.sparkSession.createDataFrame(row).write.parquet(f"{path}/summary")


def load_katz(spark: SparkSession, path: str) -> KatzModel:
    summary = spark.read.parquet(f"{path}/summary").toArrow()
    arrays = {name: summary[name][0].values.to_numpy() for name in summary.column_names}
    num_tokens, order, num_shards, fan_out, shard_tokens = (
        int(arrays[name][0])
        for name in ("tokens", "order", "shards", "fan_out", "shard_tokens")
    )
    vocabulary = Vocabulary(
        arrays["hashes"], arrays["codes"], arrays["counts"], arrays["parts"], num_shards
    )
    return KatzModel(
        SmoothingStats(num_tokens, arrays["frequencies"].reshape(order, -1)),
        spark.sparkContext.broadcast(tuple(vocabulary)),
        ShardPartitioner(num_shards, fan_out),
        shard_tokens,
        spark.read.parquet(f"{path}/counts"),
        spark.read.parquet(f"{path}/weights"),
    )
