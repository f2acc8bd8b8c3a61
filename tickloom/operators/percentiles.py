"""Exact percentiles of groups of any size."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log1p, signum, when

from tickloom.functions.clock import integer_divide
from tickloom.operators.rows import join_summaries, shared
from tickloom.operators.sequences import cumulative_frame

# Buckets are about 0.1 percent wide, so the full decimal range needs fewer than 100,000 of them.
_BUCKETS_PER_LOG_UNIT = 1000


def exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return each key's ``group_size`` n and the value at rank ``ceil(n * percent / 100)`` for each percentile.

    ``histogram`` holds each key's distinct values with their ``count``. Values are first counted in log-scale
    buckets, so only the buckets containing a target rank need to be sorted.
    """
    value = col(value_col).cast("double")
    bucket = signum(value) * floor(log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    histogram = shared(histogram).withColumn("_band", bucket.cast("int"))
    ranks = {
        name: integer_divide(col("group_size") * percent + 99, 100)
        for name, percent in percentiles.items()
    }

    group_window = Window.partitionBy(*keys)
    buckets = (
        histogram.groupBy(*keys, "_band")
        .agg(F.sum("count").alias("_size"))
        .withColumn("group_size", F.sum("_size").over(group_window))
        .withColumn(
            "_below",
            F.sum("_size").over(cumulative_frame(group_window.orderBy("_band")))
            - col("_size"),
        )
    )
    has_target_rank = reduce(
        or_,
        ((rank - col("_below")).between(1, col("_size")) for rank in ranks.values()),
    )
    bucket_window = cumulative_frame(
        Window.partitionBy(*keys, "_band").orderBy(value_col)
    )
    return (
        join_summaries(histogram, buckets.filter(has_target_rank), [*keys, "_band"])
        .withColumn("_reached", col("_below") + F.sum("count").over(bucket_window))
        .groupBy(*keys, "group_size")
        .agg(
            *(
                F.min(when(col("_reached") >= rank, col(value_col))).alias(name)
                for name, rank in ranks.items()
            )
        )
    )
