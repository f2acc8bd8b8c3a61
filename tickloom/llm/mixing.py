"""Mix sources to target weights by systematic sampling, using only DataFrame operations.

A source's target divided by its size is the expected number of copies of each of its documents. Expected copies are
accumulated over the source's documents from a single random offset, and a document is sampled once for each integer
that it makes the running total cross. Documents are ordered by size, so a source's sampled size differs from its
target by no more than the size of its largest document.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tickloom.llm.columns import make_unique_column_name, with_struct_fields
from tickloom.operators.rows import join_summaries
from tickloom.sources.scratch import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

# Expected copies are summed as fixed-point integers at this scale, so rounding does not depend on summation order.
_COPY_SCALE = 1 << 24
# Documents of the same size are hashed into buckets, which form the leaves of a per-source tree. The prefix sum is
# computed top-down over that tree, so no task sorts more than one bucket or the children of one node.
_BRANCHING_FACTOR = 64
_BUCKETS_PER_SIZE = _BRANCHING_FACTOR**2


def fixed_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Return a weighting that looks up each source's weight by name."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(float(default))))

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns ``weights`` round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        order = col("source").asc_nulls_last()
        sorted_df = materialize(
            sources.orderBy(order).withColumn("range", spark_partition_id()),
            "source-order",
        )
        offsets = (
            sorted_df.groupBy("range")
            .count()
            .select(
                "range", _exclusive_prefix_sum("count", [], ["range"]).alias("before")
            )
        )
        index = (
            col("before")
            + row_number().over(Window.partitionBy("range").orderBy(order))
            - 1
        )
        weight = lit([float(weight) for weight in weights])[
            (index % len(weights)).cast("int")
        ]
        return sorted_df.join(offsets, "range").select(
            *sources.columns, weight.alias("weight")
        )

    return add_weights


def _exclusive_prefix_sum(
    value: Column | str,
    partition_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(window), lit(0))


def compute_source_targets(
    sources: DataFrame, share: float, max_repeats: float
) -> DataFrame:
    """Add a ``target`` column that allocates ``share`` times the total ``source_size`` in proportion to ``weight``.

    Each target is capped at ``max_repeats`` times its source's size, and the excess is redistributed by weight until
    no target exceeds its cap. Each iteration aggregates to a single row.
    """
    weight = col("weight")
    cap = col("source_size") * float(max_repeats)
    scale = 0.0
    while True:
        is_capped = (weight > 0) & (weight * scale >= cap)
        remaining = F.sum("source_size") * float(share) - F.sum(
            when(is_capped, cap).otherwise(0.0)
        )
        next_scale = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", least(weight * scale, cap))
        scale = next_scale


def _compute_bucket_offsets(
    buckets: DataFrame, targets: DataFrame, seed: int
) -> DataFrame:
    """Compute each bucket's start: its source's random offset plus the expected copies in all preceding buckets."""
    size, part = col("lot.size"), col("lot.part")
    levels = {
        "sizes": floor(size / _BRANCHING_FACTOR),
        "size": size,
        "parts": floor(part / _BRANCHING_FACTOR),
        "lot": col("lot"),
    }
    buckets = buckets.withColumns({"line": struct("lot.source"), **levels})
    sampling_rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    offsets = targets.select(
        struct("source").alias("line"),
        "source_size",
        "target",
        F.round(sampling_rate * _COPY_SCALE).cast("bigint").alias("expected"),
        pmod(xxhash64("source", lit(seed)), lit(_COPY_SCALE)).alias("start"),
    )
    parent_keys = ["line"]
    for level in levels:
        nodes = buckets.groupBy(*parent_keys, level).agg(
            F.sum("documents").alias("documents")
        )
        start = col("start") + _exclusive_prefix_sum(
            col("documents") * col("expected"), parent_keys, [level]
        )
        offsets = (
            join_summaries(nodes, offsets, parent_keys)
            .withColumn("start", start)
            .drop("documents")
        )
        parent_keys = [*parent_keys, level]
    return offsets.select("lot", struct("source_size", "target", "expected", "start"))


def plan_mix(
    documents: DataFrame,
    size: Column,
    weighting: Weighting,
    *,
    share: float = 1.0,
    max_repeats: float = 3,
    seed: int = 0,
    source: str = "source",
    identity: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add ``size``, ``source_size``, the source's ``target``, and the number of ``copies`` to sample of each row.

    The mix is ``share`` times the input size. Sampling depends only on ``seed`` and the ``identity`` columns, not on
    partitioning. A null source is treated as a separate source, and a null size as 0. Sources with zero size or weight
    are not sampled. Duplicate rows count as separate documents, and empty input produces empty output. The new columns
    overwrite existing columns of the same name; all others are preserved.
    """
    if share < 0 or max_repeats <= 0:
        raise ValueError("share must not be negative, and max_repeats must be positive")
    hash_col, bucket_col, stats_col = (
        make_unique_column_name(documents, name) for name in ("draw", "lot", "line")
    )
    # Match the materialized bucket key's type, so the join needs no cast and the window reuses its shuffle.
    bucket_key = struct(
        col(source), coalesce(size, lit(0)), pmod(col(hash_col), lit(_BUCKETS_PER_SIZE))
    )
    bucket_key = bucket_key.cast("struct<source: string, size: bigint, part: bigint>")
    keyed_df = documents.withColumn(
        hash_col, xxhash64(*identity, lit(seed))
    ).withColumn(bucket_col, bucket_key)
    buckets = materialize(
        keyed_df.groupBy(col(bucket_col).alias("lot")).agg(
            count("*").alias("documents")
        ),
        "mix-lots",
    )
    sources = buckets.groupBy("lot.source").agg(
        F.sum(col("lot.size") * col("documents")).alias("source_size")
    )
    offsets = _compute_bucket_offsets(
        buckets, compute_source_targets(weighting(sources), share, max_repeats), seed
    )

    expected = col(stats_col)["expected"]
    row_offset = col(stats_col)["start"] + _exclusive_prefix_sum(
        expected, [bucket_col], [hash_col]
    )
    fields = struct(
        col(bucket_col)["size"].alias("size"),
        col(stats_col)["source_size"].alias("source_size"),
        col(stats_col)["target"].alias("target"),
        floor((row_offset % _COPY_SCALE + expected) / _COPY_SCALE).alias("copies"),
    )
    return with_struct_fields(
        join_summaries(keyed_df, offsets.toDF(bucket_col, stats_col), [bucket_col]),
        fields,
    ).drop(hash_col, bucket_col, stats_col)


def explode_copies(plan: DataFrame) -> DataFrame:
    """Repeat each row of a :func:`plan_mix` result ``copies`` times, numbered from 1 in the ``copy`` column."""
    sampled_df = plan.filter(col("copies") > 0)
    return sampled_df.withColumn(
        "copy", explode(sequence(lit(1), col("copies").cast("int")))
    )
