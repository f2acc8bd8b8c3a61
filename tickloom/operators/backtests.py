"""Backtests of simple trading strategies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    inline,
    lag,
    last,
    lead,
    lit,
    log,
    row_number,
    struct,
    when,
    zeroifnull,
)

from tickloom.functions.clock import DAY, MINUTE, floor_to
from tickloom.operators.bars import time_bars, with_prices
from tickloom.operators.sequences import cumulative_frame

CROSSOVERS = ((3, 12), (6, 24), (12, 48))


def crossover_trips(
    trades: DataFrame,
    period_pairs: Sequence[tuple[int, int]] = CROSSOVERS,
    width: int = 5 * MINUTE,
) -> DataFrame:
    """Backtest a moving average crossover strategy for each symbol and ``(fast, slow)`` period pair.

    Returns the number of round ``trips``, the number of ``wins``, and the compounded ``growth``.

    The strategy is long while the mean of the previous ``fast`` closes exceeds that of the previous ``slow`` closes
    within a UTC day. It enters at the open of the first bar with a signal and exits at the open of the next bar
    without one, or at the day's last close. A day has few bars, so all pairs share one window per symbol and day.
    """
    day_window = Window.partitionBy("symbol", floor_to("start_ms", DAY)).orderBy(
        "start_ms"
    )

    def scaled_trailing_sum(num_bars: int, multiplier: int) -> Column:
        # Reduce the decimal precision so that the multiplication does not lose scale.
        return (
            F.sum("close")
            .over(day_window.rowsBetween(-num_bars, -1))
            .cast("decimal(32,8)")
            * multiplier
        )

    def build_outcome(fast: int, slow: int, is_long: Column) -> Column:
        entry_price = when(
            is_long & ~lag(is_long, 1, False).over(day_window), col("open")
        )
        exit_price = when(
            is_long & ~lead(is_long, 1, False).over(day_window),
            coalesce(lead("open").over(day_window), "close"),
        )
        cost_basis = last(entry_price, ignorenulls=True).over(
            cumulative_frame(day_window)
        )
        return struct(
            lit(fast).alias("fast"),
            lit(slow).alias("slow"),
            cost_basis.alias("cost"),
            exit_price.alias("sale"),
        )

    signals = {
        f"held_{fast}_{slow}": (row_number().over(day_window) > slow)
        & (scaled_trailing_sum(fast, slow) > scaled_trailing_sum(slow, fast))
        for fast, slow in period_pairs
    }
    outcomes = array(
        *(
            build_outcome(fast, slow, col(f"held_{fast}_{slow}"))
            for fast, slow in period_pairs
        )
    )
    bars = (
        with_prices(time_bars(trades, width))
        .withColumns(signals)
        .withColumn("outcomes", outcomes)
    )
    log_return = log(col("sale").cast("double") / col("cost").cast("double"))
    return (
        bars.select("symbol", inline("outcomes"))
        .groupBy("symbol", "fast", "slow")
        .agg(
            count("sale").alias("trips"),
            count_if(col("sale") > col("cost")).alias("wins"),
            exp(zeroifnull(F.sum(log_return))).alias("growth"),
        )
    )
