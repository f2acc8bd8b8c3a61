"""Detect step marks: trades whose price has moved a given percentage (one step) from the previous mark.

Each mark depends on the previous one, so trades must be scanned in order. Two optimizations keep the scan short
for heavily traded symbols. In low-volatility periods, most trades cannot be marks and are filtered out in
parallel. In high-volatility periods, some trades are marks regardless of history, so the scan is split into
independent segments at those trades. The remaining rows are scanned in batches with vectorized operations.
"""

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    lag,
    least,
    lit,
    signum,
    timestamp_millis,
    when,
)

from tickloom.functions.clock import MINUTE, floor_to, utc_date
from tickloom.operators.rows import join_summaries
from tickloom.operators.sequences import preceding_frame, cumulative_frame
from tickloom.schemas import AMOUNT_TYPE
from tickloom.sources.scratch import materialize

_BUCKET_MS = 10 * MINUTE
_DAY_KEYS = ["symbol", "trade_date"]
_SEGMENT_KEYS = [*_DAY_KEYS, "leg"]


def find_candidate_marks(trades: DataFrame, percent: int) -> DataFrame:
    """Return the trades that could be marks, evaluating each time bucket (``cell``) independently.

    Consider a run of trades whose price range is less than one step. If it contains a mark, every price in the
    range is within a step of that mark. Otherwise, both ends of the range are within a step of the current mark.
    Either way, the next trade cannot be a mark if it falls inside the range. Each price jump starts a new run,
    which limits the effect of an outlier on pruning.

    The current mark is always within a step of the previous trade, so a move of two steps from that trade is a
    guaranteed mark. ``sure`` holds its direction, and ``after_sure`` flags it and the rest of its bucket.
    """
    price, previous, low, high = map(col, ("price", "previous", "low", "high"))
    bucket_window = Window.partitionBy("symbol", "cell").orderBy("time_ms", "price")
    run_window = preceding_frame(
        Window.partitionBy("symbol", "cell", "run").orderBy("time_ms", "price")
    )
    is_jump = F.abs(price - previous) * 100 >= previous * percent
    is_guaranteed_mark = greatest(price, previous) * (100 - percent) >= least(
        price, previous
    ) * (100 + percent)
    in_narrow_range = ((high - low) * 100 < low * percent) & price.between(low, high)
    return (
        trades.select("symbol", "time_ms", "price")
        .distinct()
        .withColumn("cell", floor_to("time_ms", _BUCKET_MS))
        .withColumn("previous", lag(price).over(bucket_window))
        .withColumn("run", count_if(is_jump).over(cumulative_frame(bucket_window)))
        .withColumn(
            "after_sure",
            bool_or(is_guaranteed_mark).over(cumulative_frame(bucket_window)),
        )
        .withColumns(
            {
                "low": F.min(price).over(run_window),
                "high": F.max(price).over(run_window),
            }
        )
        .filter(low.isNull() | ~in_narrow_range)
        .withColumn(
            "sure",
            when(is_guaranteed_mark, signum(price - previous).cast("int")).otherwise(0),
        )
        .select(
            "symbol",
            utc_date("time_ms").alias("trade_date"),
            "cell",
            "time_ms",
            "price",
            "sure",
            "after_sure",
        )
    )


def _assign_segments(candidates: DataFrame) -> DataFrame:
    """Split each day into segments (``leg``) starting at its first trade or a bucket's first guaranteed mark."""
    preceding_buckets = preceding_frame(Window.partitionBy(*_DAY_KEYS).orderBy("cell"))
    segment_id = when(col("after_sure"), col("cell"))
    buckets = candidates.groupBy(*_DAY_KEYS, "cell").agg(F.max(segment_id).alias("leg"))
    previous_segments = buckets.withColumn("leg", F.max("leg").over(preceding_buckets))
    return join_summaries(candidates, previous_segments, [*_DAY_KEYS, "cell"]).select(
        *_DAY_KEYS,
        coalesce(segment_id, "leg", lit(-1)).alias("leg"),
        "time_ms",
        "price",
        "sure",
    )


def find_mark_indices(
    prices: np.ndarray, lows: np.ndarray, highs: np.ndarray, forced: np.ndarray
) -> np.ndarray:
    """Return the mark indices: row 0, then each row that reaches the previous mark's low or high, or is ``forced``.

    The next mark for every row is found by a vectorized search over sparse tables of range minima and maxima,
    skipping successively shorter ranges that stay within the row's bounds. The resulting chain is traversed by
    pointer doubling, so n rows take O(log n) array operations regardless of volatility.
    """
    sentinel = np.iinfo(np.int64).max
    minima = [np.append(prices, 0)]
    maxima = [np.append(np.where(forced, sentinel, prices), sentinel)]
    for level in range(len(prices).bit_length()):
        shifted_idx = np.minimum(np.arange(len(prices) + 1) + (1 << level), len(prices))
        minima.append(np.minimum(minima[-1], minima[-1][shifted_idx]))
        maxima.append(np.maximum(maxima[-1], maxima[-1][shifted_idx]))
    next_idx = np.arange(1, len(prices) + 1)
    for level in reversed(range(len(minima))):
        next_idx += (
            (minima[level][next_idx] > lows) & (maxima[level][next_idx] < highs)
        ) << level

    marks = np.zeros(1, np.int64)
    next_idx = np.append(next_idx, len(prices))
    while marks[-1] < len(prices):
        marks = np.append(marks, next_idx[marks])
        next_idx = next_idx[next_idx]
    return marks[marks < len(prices)]


def _scan_segments(segments: DataFrame, percent: int) -> DataFrame:
    """Return each segment's marks, numbered from 0. Only the last mark is carried over between batches."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_mark, last_number = [], 0
        for batch in batches:
            rows = pa.concat_batches([*last_mark, batch])
            is_new_segment = np.append(
                not last_mark,
                np.any(
                    [
                        pc.not_equal(rows[key][1:], rows[key][:-1])
                        for key in _SEGMENT_KEYS
                    ],
                    0,
                ),
            )
            # Dense ranks preserve the ordering of the decimals and fit in an int64.
            ranks = pc.rank(
                pa.concat_arrays([rows["price"], rows["low"], rows["high"]]),
                tiebreaker="dense",
            )
            prices, lows, highs = ranks.to_numpy().astype(np.int64).reshape(3, -1)
            mark_idx = find_mark_indices(prices, lows, highs, is_new_segment)

            positions = np.arange(len(mark_idx))
            is_start = is_new_segment[mark_idx]
            numbers = positions - np.maximum.accumulate(
                np.where(is_start, positions, -last_number)
            )
            directions = np.where(
                is_start,
                rows["sure"].to_numpy()[mark_idx],
                np.sign(np.diff(prices[mark_idx], prepend=0)),
            )
            marks = rows.take(mark_idx).drop_columns(["sure", "low", "high"])
            yield marks.append_column("number", numbers).append_column(
                "direction", directions
            )[len(last_mark) :]
            last_mark = [rows.take(mark_idx[-1:])]
            last_number = numbers[-1]

    def price_threshold(round_fn, percent_change: int) -> Column:
        """Return the nearest price at least one step away. Overflow yields null, which ranks last."""
        return round_fn(
            col("price") * lit(Decimal(100 + percent_change).scaleb(-2)), 8
        ).try_cast(AMOUNT_TYPE)

    ordered = segments.repartition(*_SEGMENT_KEYS).sortWithinPartitions(
        "symbol", "time_ms", "price"
    )
    bounded = ordered.withColumns(
        {
            "low": price_threshold(floor, -percent),
            "high": price_threshold(ceil, percent),
        }
    )
    mark_schema = (
        f"time_ms bigint, price {AMOUNT_TYPE}, number bigint, direction bigint"
    )
    return bounded.mapInArrow(
        scan_batches, f"symbol string, trade_date date, leg bigint, {mark_schema}"
    )


def step_marks(trades: DataFrame, percent: int = 1) -> DataFrame:
    """Return the step marks per symbol and UTC day, starting with the day's first trade as mark 0."""
    candidates = materialize(find_candidate_marks(trades, percent), "possible-marks")
    marks = materialize(_scan_segments(_assign_segments(candidates), percent), "marks")
    preceding_segments = preceding_frame(Window.partitionBy(*_DAY_KEYS).orderBy("leg"))
    offsets = (
        marks.groupBy(*_SEGMENT_KEYS)
        .count()
        .withColumn("start", coalesce(F.sum("count").over(preceding_segments), lit(0)))
    )
    return join_summaries(marks, offsets, _SEGMENT_KEYS).select(
        *_DAY_KEYS,
        (col("start") + col("number")).cast("int").alias("mark"),
        timestamp_millis("time_ms").alias("trade_time"),
        "price",
        col("direction").cast("int"),
    )
