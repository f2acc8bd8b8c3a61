"""Skew-resistant window computations over ordered sequences.

A plain window by symbol or by partition would send all of a hot key's rows to a single task. Here a sequence is
split into buckets that are processed in parallel, and only one summary row per bucket is passed between them.
"""

import math
import sys
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    create_map,
    desc,
    explode,
    flatten,
    inline,
    lead,
    lit,
    pmod,
    reverse,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tickloom.functions.clock import floor_to
from tickloom.operators.rows import join_summaries, shared

SMOOTHING_BLOCK_ROWS = 256
SORTED_ROWS_PER_TASK = 1_000_000


def preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    bucket_width: int,
    *,
    greatest: Mapping[str, Column] | None = None,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running maximums (``greatest``) and sums (``totals``) over all preceding rows with the same key.

    The max of a struct starting with ``order_col`` is the previous row, and the sum of 1 is a zero-based row number.
    ``order_col`` must hold integers that are unique per key, so no bucket has more than ``bucket_width`` rows.
    """
    greatest, totals = greatest or {}, totals or {}
    aggs = {name: (F.max, value) for name, value in greatest.items()}
    aggs |= {name: (F.sum, value) for name, value in totals.items()}
    rows = shared(rows).withColumn("_stretch", floor_to(order_col, bucket_width))
    preceding_buckets = preceding_frame(Window.partitionBy(*keys).orderBy("_stretch"))
    preceding_rows = preceding_frame(
        Window.partitionBy(*keys, "_stretch").orderBy(order_col)
    )

    summaries = rows.groupBy(*keys, "_stretch").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggs.items())
    )
    prefix_aggs = struct(
        *(
            agg_fn(name).over(preceding_buckets).alias(name)
            for name, (agg_fn, _) in aggs.items()
        )
    )

    def merge_partials(name: str) -> Column:
        agg_fn, value = aggs[name]
        partials = col("_carried")[name], agg_fn(value).over(preceding_rows)
        return (
            F.greatest(*partials)
            if name in greatest
            else zeroifnull(partials[0]) + zeroifnull(partials[1])
        )

    joined = join_summaries(
        rows,
        summaries.select(*keys, "_stretch", prefix_aggs.alias("_carried")),
        [*keys, "_stretch"],
    )
    return joined.withColumns({name: merge_partials(name) for name in aggs}).drop(
        "_stretch", "_carried"
    )


def _asof_candidates(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    bucket_width: int,
) -> DataFrame:
    """Prune a large event set to possible matches: the last at or before each probe, and the last in each bucket.

    The partition count scales with the row count. A bucket with too many events for one task is salted, and its
    probes are replicated for every salt value.
    """
    bucket = floor_to(time_col, bucket_width)
    bucket_hash = xxhash64(*keys, bucket)
    bucket_counts = events.groupBy(bucket_hash.alias("name")).count()
    salts_needed = ceil(col("count") / SORTED_ROWS_PER_TASK)
    num_events, skewed_buckets = bucket_counts.agg(
        F.sum("count"),
        collect_list(when(salts_needed > 1, array("name", salts_needed))),
    ).first()
    if (num_events or 0) <= SORTED_ROWS_PER_TASK:
        return events

    probes = probes.select(*keys, time_col).distinct()
    num_cores = events.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        num_cores, math.ceil((num_events + probes.count()) / SORTED_ROWS_PER_TASK)
    )
    num_salts = lit(1)
    if skewed_buckets:
        num_salts = coalesce(
            create_map(
                *(lit(n).cast("bigint") for pair in skewed_buckets for n in pair)
            )[bucket_hash],
            num_salts,
        )
    # The partition ID spreads duplicate events across salts and is stable on retry, even if row order changes.
    event_salt = pmod(F.hash(time_col).cast("bigint") + spark_partition_id(), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    timeline = (
        events.withColumns({"_probed": lit(False), "_part": event_salt})
        .unionByName(
            probes.withColumns({"_probed": lit(True), "_part": all_salts}),
            allowMissingColumns=True,
        )
        .withColumn("_stretch", bucket)
        .repartition(num_partitions, "_stretch", *keys, "_part")
    )
    value_cols = events.drop(*keys, time_col).columns
    salted_window = Window.partitionBy("_stretch", *keys, "_part").orderBy(
        time_col, "_probed", *value_cols
    )
    flagged = timeline.withColumn(
        "_found", lead("_probed", default=True).over(salted_window)
    )
    return flagged.filter(col("_found") & ~col("_probed")).select(events.columns)


def asof_lookup(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    bucket_width: int,
) -> DataFrame:
    """For each distinct key and time in ``probes``, return the ``latest`` event at or before that time.

    ``latest`` is a struct of the event's time and other columns, or null if there is no match. Ties on time are
    broken by taking the greatest values of those other columns.
    """
    events = _asof_candidates(probes, events, keys, time_col, bucket_width)
    event = struct(time_col, *events.drop(*keys, time_col).columns)
    timeline = (
        events.select(*keys, time_col, event.alias("_event"))
        .unionByName(
            probes.select(*keys, time_col, lit(True).alias("_probed")),
            allowMissingColumns=True,
        )
        .groupBy(*keys, time_col)
        .agg(F.max("_event").alias("_event"), F.max("_probed").alias("_probed"))
    )
    return (
        with_preceding_aggregates(
            timeline, keys, time_col, bucket_width, greatest={"_earlier": col("_event")}
        )
        .filter("_probed")
        .select(*keys, time_col, F.greatest("_event", "_earlier").alias("latest"))
    )


def with_trailing_window(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    bucket_width: int,
    lookback: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add window columns that use at most ``lookback`` preceding rows, bucketed as in ``with_preceding_aggregates``.

    Each bucket is padded with overlap rows from as many earlier buckets as needed, so rows are shuffled only once.
    """
    row = struct(order_col, *rows.drop(*keys, order_col).columns)
    bucket_keys = [*keys, "_stretch"]
    rows = shared(rows).withColumn("_stretch", floor_to(order_col, bucket_width))
    recency_rank = row_number().over(
        Window.partitionBy(*bucket_keys).orderBy(desc(order_col))
    )
    tails = rows.withColumn("_age", recency_rank).filter(col("_age") <= lookback)
    tails = tails.groupBy(*bucket_keys).agg(
        sort_array(collect_list(row)).alias("_tail"), F.max(order_col).alias("_last")
    )
    preceding_tails = collect_list("_tail").over(
        Window.partitionBy(*keys).orderBy("_stretch").rowsBetween(-lookback, -1)
    )
    overlaps = tails.select(
        *bucket_keys,
        "_last",
        F.slice(reverse(flatten(preceding_tails)), 1, lookback).alias("_lent"),
    )

    row_with_overlap = when(
        col(order_col) == col("_last"), array_append("_lent", row)
    ).otherwise(array(row))
    padded = join_summaries(rows, overlaps, bucket_keys).select(
        *bucket_keys, inline(row_with_overlap)
    )
    windowed = padded.withColumns(
        build_columns(Window.partitionBy(*bucket_keys).orderBy(order_col))
    )
    return windowed.filter(col(order_col) >= col("_stretch")).drop("_stretch")


def with_exponential_smoothing(
    rows: DataFrame,
    keys: Sequence[str],
    index_col: str,
    series: Mapping[str, tuple[Column, float]],
) -> DataFrame:
    """Compute ``x[i] = decay * x[i - 1] + input[i]``, starting from 0, for each ``name: (input, decay)`` in ``series``.

    ``index_col`` is a zero-based row number per key. The recurrence is linear, so within a block it is a running
    sum of rescaled inputs, plus the decayed state carried over from preceding blocks.
    """
    block_size = SMOOTHING_BLOCK_ROWS
    if not all(0.1 <= decay < 1 for _, decay in series.values()):
        raise ValueError("A decay must be at least 0.1 and below 1")
    offset = pmod(col(index_col), lit(block_size))
    rows = rows.withColumns(
        {"_block": floor_to(index_col, block_size)}
        | {
            name: value / F.pow(lit(decay), offset)
            for name, (value, decay) in series.items()
        }
    )
    across_blocks = Window.partitionBy(*keys).orderBy("_block")
    within_block = cumulative_frame(
        Window.partitionBy(*keys, "_block").orderBy(index_col)
    )

    def compute_initial_state(name: str, decay: float) -> Column:
        # Blocks beyond this lookback have a weight that underflows to zero in double precision.
        lookback = math.ceil(
            math.log(sys.float_info.min * sys.float_info.epsilon)
            / math.log(decay**block_size)
        )
        preceding_totals = collect_list(name).over(
            across_blocks.rowsBetween(-lookback, -1)
        )
        return aggregate(
            preceding_totals,
            lit(0.0),
            lambda acc, total: (acc + total) * decay**block_size,
        )

    block_totals = rows.groupBy(*keys, "_block").agg(
        *(F.sum(name).alias(name) for name in series)
    )
    initial_states = struct(
        *(
            compute_initial_state(name, decay).alias(name)
            for name, (_, decay) in series.items()
        )
    )
    block_states = block_totals.select(
        *keys, "_block", initial_states.alias("_carried")
    )
    smoothed_cols = {
        name: (col("_carried")[name] + F.sum(name).over(within_block))
        * F.pow(lit(decay), offset)
        for name, (_, decay) in series.items()
    }
    return (
        join_summaries(rows, block_states, [*keys, "_block"])
        .withColumns(smoothed_cols)
        .drop("_block", "_carried")
    )
