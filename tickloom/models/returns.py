"""Hourly returns, pairwise correlations, comovement groups and market betas."""

import math
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    log,
    pmod,
    posexplode,
    regr_intercept,
    regr_r2,
    regr_slope,
    sequence,
    struct,
    when,
    xxhash64,
)

from tickloom.functions.clock import HOUR, integer_divide
from tickloom.operators.bars import closing_prices
from tickloom.operators.components import component_roots
from tickloom.operators.rows import lookup_join
from tickloom.sources.scratch import materialize

MIN_HOURS = 20
# Larger absolute hourly log returns are assumed to be stock splits or bad ticks and are dropped.
MAX_RETURN = 0.1

SYMBOLS_PER_BLOCK = 256
HOURS_PER_CHUNK = 4096

# Variation below these thresholds is treated as floating-point error in a constant series.
_CONSTANT_RANGE = 1e-15
_CONSTANT_VARIANCE_SHARE = 1e-13


def hourly_returns(trades: DataFrame) -> DataFrame:
    """Compute log returns between the closes of consecutive clock hours: ``symbol``, ``hour`` and ``log_return``."""
    hour = integer_divide(col("start_ms"), HOUR)
    # Emit each close twice: as the end price of its own hour and as the start price of the next.
    exploded_closes = closing_prices(trades, HOUR).select(
        "symbol",
        col("close").cast("double"),
        posexplode(array(hour, hour + 1)).alias("age", "hour"),
    )
    close, prev_close = (F.max(when(col("age") == lag, col("close"))) for lag in (0, 1))
    returns = exploded_closes.groupBy("symbol", "hour").agg(
        log(close / prev_close).alias("log_return")
    )
    return materialize(
        returns.where(F.abs("log_return") <= MAX_RETURN), "hourly-returns"
    )


def symbols_with_history(returns: DataFrame) -> DataFrame:
    """Compute the count, sum and sum of squares of returns for symbols with at least ``MIN_HOURS`` observations."""
    log_return = col("log_return")
    symbol_stats = returns.groupBy("symbol").agg(
        count("*").alias("hours"),
        F.sum(log_return).alias("total"),
        F.sum(log_return * log_return).alias("squares"),
    )
    return symbol_stats.where(col("hours") >= MIN_HOURS)


def _tile_correlations(
    chunks: Iterable[list[tuple]], is_diagonal: bool, at_least: float | None
) -> pd.DataFrame:
    """Accumulate moments for two symbol blocks across time chunks and compute their pairwise correlations."""
    symbol_index: dict[tuple[str, int], int] = {}
    moments = np.zeros((4, 0, 0))
    for chunk in chunks:
        indices = [
            symbol_index.setdefault((row.symbol, row.block), len(symbol_index))
            for row in chunk
        ]
        slots, columns = np.unique(
            np.concatenate([row.slots for row in chunk]), return_inverse=True
        )
        rows = np.repeat(indices, [len(row.slots) for row in chunk])
        values, mask = np.zeros((2, len(symbol_index), len(slots)))
        values[rows, columns], mask[rows, columns] = (
            np.concatenate([row.returns for row in chunk]),
            1,
        )
        moments = np.pad(
            moments, [(0, 0), *[(0, len(symbol_index) - moments.shape[1])] * 2]
        )
        moments += [
            mask @ mask.T,
            values @ mask.T,
            values**2 @ mask.T,
            values @ values.T,
        ]

    (counts, sums, sum_squares, cross_products), (symbols, blocks) = (
        moments,
        np.array(list(symbol_index), object).T,
    )
    a, b = np.nonzero(
        (symbols[:, None] < symbols)
        & ((blocks[:, None] != blocks) | is_diagonal)
        & (counts >= MIN_HOURS)
    )
    centered_sum_squares = sum_squares - sums**2 / np.maximum(counts, 1)
    variation = np.where(
        centered_sum_squares > sum_squares * _CONSTANT_VARIANCE_SHARE,
        centered_sum_squares,
        np.nan,
    )
    correlations = (
        cross_products[a, b] - sums[a, b] * sums[b, a] / counts[a, b]
    ) / np.sqrt(variation[a, b] * variation[b, a])
    pairs = {
        "symbol_a": symbols[a],
        "symbol_b": symbols[b],
        "hours": counts[a, b].astype(np.int64),
    }
    result = pd.DataFrame(pairs | {"correlation": correlations.clip(-1, 1)})
    return result if at_least is None else result[correlations >= at_least]


def pairwise_correlations(
    returns: DataFrame, at_least: float | None = None
) -> DataFrame:
    """Compute the Pearson correlation of each symbol pair over their common hours; null if either is constant.

    Symbols are hashed into blocks and time is split into chunks. Each block pair streams through one task chunk by
    chunk, which bounds memory use. If ``at_least`` is set, the task emits only pairs that meet that threshold.
    """

    def correlate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        for (first_block, second_block), tile in groupby(
            rows, lambda row: (row.first, row.second)
        ):
            chunks = (list(chunk) for _, chunk in groupby(tile, lambda row: row.chunk))
            yield _tile_correlations(chunks, first_block == second_block, at_least)

    eligible = symbols_with_history(returns)
    num_blocks = max(1, math.ceil(eligible.count() / SYMBOLS_PER_BLOCK))
    point = struct((col("hour") % HOURS_PER_CHUNK).alias("slot"), "log_return")
    return (
        returns.join(eligible, "symbol", "left_semi")
        .groupBy("symbol", integer_divide(col("hour"), HOURS_PER_CHUNK).alias("chunk"))
        .agg(collect_list(point).alias("points"))
        .select(
            "symbol",
            "chunk",
            col("points.slot").alias("slots"),
            col("points.log_return").alias("returns"),
            pmod(xxhash64("symbol"), lit(num_blocks)).alias("block"),
            explode(sequence(lit(0), lit(num_blocks - 1))).alias("partner"),
        )
        .withColumns(
            {"first": least("block", "partner"), "second": greatest("block", "partner")}
        )
        .repartition("first", "second")
        .sortWithinPartitions("first", "second", "chunk")
        .mapInPandas(
            correlate_partition,
            "symbol_a string, symbol_b string, hours bigint, correlation double",
        )
    )


def comovement_groups(returns: DataFrame, min_correlation: float = 0.6) -> DataFrame:
    """Group symbols into connected components, with an edge for each pair that meets ``min_correlation``."""
    correlated_pairs = pairwise_correlations(returns, at_least=min_correlation)
    edges = materialize(correlated_pairs.select("symbol_a", "symbol_b"), "symbol-links")
    endpoints = edges.select(explode(array("symbol_a", "symbol_b")).alias("symbol"))
    members = (
        returns.select("symbol")
        .distinct()
        .join(
            component_roots(edges).withColumnRenamed("node", "symbol"), "symbol", "left"
        )
        .select("symbol", coalesce("root", "symbol").alias("group_symbol"))
    )
    group_sizes = members.groupBy("group_symbol").agg(count("*").alias("group_size"))
    return (
        lookup_join(members, group_sizes, ["group_symbol"])
        .join(endpoints.groupBy("symbol").count(), "symbol", "left")
        .select(
            "symbol",
            "group_symbol",
            "group_size",
            coalesce("count", lit(0)).alias("links"),
        )
    )


def market_betas(returns: DataFrame) -> DataFrame:
    """Fit a least-squares regression of each symbol's return on the mean return of all other symbols."""
    symbol_return = col("log_return")
    market_return = col("market")
    hourly_totals = returns.groupBy("hour").agg(
        F.sum(symbol_return).alias("total"), count("*").alias("symbols")
    )
    joined = lookup_join(
        returns, hourly_totals.where(col("symbols") > 1), ["hour"], "inner"
    )

    def has_variance(series: Column) -> Column:
        return F.max(series) - F.min(series) > _CONSTANT_RANGE

    return (
        joined.withColumn(
            "market", (col("total") - symbol_return) / (col("symbols") - 1)
        )
        .groupBy("symbol")
        .agg(
            count("*").alias("hours"),
            when(
                has_variance(market_return),
                regr_intercept(symbol_return, market_return),
            ).alias("alpha"),
            when(
                has_variance(market_return), regr_slope(symbol_return, market_return)
            ).alias("beta"),
            when(
                has_variance(market_return) & has_variance(symbol_return),
                regr_r2(symbol_return, market_return),
            ).alias("r_squared"),
        )
        .where(col("hours") >= MIN_HOURS)
    )
