"""Sketches, frequency counts and sampling for large trade datasets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_size,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    sequence,
    struct,
    timestamp_millis,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tickloom.functions.clock import DAY, MINUTE, floor_to, utc_date
from tickloom.operators.rows import join_summaries, lookup_join
from tickloom.operators.sequences import preceding_frame, cumulative_frame
from tickloom.schemas import AMOUNT_TYPE
from tickloom.sources.scratch import materialize

PRICE_SKETCH_SCHEMA = "symbol string, trades bigint, sketch binary, trade_date date"

# At one byte per bucket, each sketch takes 16 KiB and has a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14
# Volumes below this limit have at most 15 digits and round-trip through a double without precision loss.
_EXACT_DOUBLE_LIMIT = 10**7


def volume_quantiles(trades: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate p50, p90 and p99 volume per symbol, returning observed values with rank error up to ``1 / accuracy``."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    as_double = col("volume").cast("double")
    aggregated = trades.groupBy("symbol").agg(
        count("*").alias("trades"),
        percentile_approx(as_double, list(quantiles.values()), accuracy).alias("all"),
    )
    estimates = aggregated.select(
        "symbol", "trades", posexplode("all").alias("place", "estimate")
    )
    estimates = materialize(estimates, "volume-quantiles")

    # The sketch stores doubles. Rescan the trades for the exact decimal only if an estimate may have lost precision.
    imprecise = estimates.filter(col("estimate") >= _EXACT_DOUBLE_LIMIT)
    volume = col("estimate").try_cast(AMOUNT_TYPE)
    if not imprecise.isEmpty():
        keys = ["symbol", "estimate"]
        matches = lookup_join(
            trades.withColumn("estimate", as_double), imprecise, keys, "left_semi"
        )
        estimates = estimates.join(
            matches.groupBy(*keys).agg(F.min("volume").alias("exact")), keys, "left"
        )
        volume = coalesce("exact", volume)
    return estimates.groupBy("symbol", "trades").agg(
        *(
            F.max(when(col("place") == index, volume)).alias(name)
            for index, name in enumerate(quantiles)
        )
    )


def daily_price_sketches(trades: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of distinct prices for each symbol and UTC day."""
    return trades.groupBy("symbol", utc_date("time_ms").alias("trade_date")).agg(
        count("*").alias("trades"),
        hll_sketch_agg(col("price").cast("string"), _HLL_LG_CONFIG_K).alias("sketch"),
    )


def estimate_distinct_prices(sketches: DataFrame) -> DataFrame:
    """Merge the given daily sketches to estimate the number of distinct ``prices`` per symbol."""
    return sketches.groupBy("symbol").agg(
        F.sum("trades").alias("trades"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("prices"),
    )


def estimate_cumulative_distinct_prices(sketches: DataFrame) -> DataFrame:
    """Estimate the daily and cumulative distinct price counts per symbol and day.

    Each window partition holds one sketch per day, regardless of the number of trades.
    """
    cumulative_window = cumulative_frame(
        Window.partitionBy("symbol").orderBy("trade_date")
    )
    return sketches.select(
        "symbol",
        "trade_date",
        "trades",
        hll_sketch_estimate("sketch").alias("day_prices"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "prices_so_far"
        ),
    )


def frequent_price_levels(trades: DataFrame, one_in_n: int = 500) -> DataFrame:
    """Return the (symbol, integer price level) pairs that account for at least ``1 / one_in_n`` of all trades.

    Counts are exact: price levels have such low cardinality that each task's partial counts are smaller than
    a sketch would be.
    """
    level = floor("price").cast("decimal(20,0)").alias("price_level")
    level_counts = materialize(
        trades.groupBy("symbol", level).agg(count("*").alias("trades")), "price-levels"
    )
    with_total = level_counts.withColumn(
        "all_trades", level_counts.agg(F.sum("trades")).scalar()
    )
    return with_total.filter(col("trades") * one_in_n >= col("all_trades"))


def _sample_ranks(population: Column, sample_size: int, seed: int) -> Column:
    """Sample up to ``sample_size`` ranks below ``population`` uniformly without replacement (Floyd's algorithm)."""

    def draw_rank(acc: Column, max_rank: Column) -> Column:
        rank = pmod(xxhash64(lit(seed), "symbol", max_rank), max_rank + 1)
        return array_append(
            acc, when(array_contains(acc, rank), max_rank).otherwise(rank)
        )

    max_ranks = sequence(greatest(population - sample_size, lit(0)), population - 1)
    return aggregate(max_ranks, array().cast("array<bigint>"), draw_rank)


def _assign_sampled_ranks(
    groups: DataFrame, buckets: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Assign each group's ``draws`` to the buckets containing their ranks, dropping buckets with no draws.

    ``count`` is a bucket's trade count, and ``before`` is the rank of the first trade in a group or bucket.
    """
    preceding_count = F.sum("count").over(
        preceding_frame(Window.partitionBy(*keys).orderBy(*order_by))
    )
    bucket_draws = F.filter(
        "draws",
        lambda draw: (draw["rank"] - col("before")).between(0, col("count") - 1),
    )
    return (
        join_summaries(buckets, groups, keys)
        .withColumn("before", col("before") + zeroifnull(preceding_count))
        .select(*keys, *order_by, "before", "weight", bucket_draws.alias("draws"))
        .filter(array_size("draws") > 0)
    )


def stratified_sample(
    trades: DataFrame, sample_size: int = 100, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` trades per symbol uniformly, with ``weight`` as the number each represents.

    Ranks within each symbol's sorted trades are drawn first, so the result is independent of row order. Daily
    and per-minute counts locate those ranks, and only the trades in the sampled minutes are shuffled.
    """
    day_keys = ["symbol", "day"]
    minute_keys = ["symbol", "day", "minute"]
    trade_keys = ["time_ms", "price", "volume"]
    trades = trades.withColumns(
        {"day": floor_to("time_ms", DAY), "minute": floor_to("time_ms", MINUTE)}
    )
    minute_counts = materialize(trades.groupBy(*minute_keys).count(), "minute-counts")
    day_counts = minute_counts.groupBy(*day_keys).agg(F.sum("count").alias("count"))

    population = col("population")
    ranks = _sample_ranks(population, sample_size, seed)
    symbol_counts = minute_counts.groupBy("symbol").agg(
        F.sum("count").alias("population")
    )
    symbol_draws = symbol_counts.select(
        "symbol",
        lit(0).alias("before"),
        (population / least(population, lit(sample_size))).alias("weight"),
        transform(
            ranks, lambda rank, i: struct((i + 1).alias("draw"), rank.alias("rank"))
        ).alias("draws"),
    )
    sampled_days = _assign_sampled_ranks(symbol_draws, day_counts, ["symbol"], ["day"])
    sampled_minutes = materialize(
        _assign_sampled_ranks(sampled_days, minute_counts, day_keys, ["minute"]),
        "sampled-minutes",
    )
    candidates = (
        lookup_join(
            trades, sampled_minutes.select(*minute_keys), minute_keys, "left_semi"
        )
        .groupBy(*minute_keys, *trade_keys)
        .count()
    )
    return (
        _assign_sampled_ranks(sampled_minutes, candidates, minute_keys, trade_keys)
        .withColumn("draw", explode("draws.draw"))
        .select(
            "symbol",
            "draw",
            timestamp_millis("time_ms").alias("trade_time"),
            "price",
            "volume",
            "weight",
        )
    )
