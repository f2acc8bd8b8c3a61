"""Technical indicators computed from each symbol's closing prices."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lag,
    least,
    lit,
    log,
    row_number,
    sqrt,
    stddev_pop,
    struct,
    timestamp_millis,
    try_divide,
    when,
)

from tickloom.functions.clock import DAY, utc_date
from tickloom.operators.sequences import (
    cumulative_frame,
    with_preceding_aggregates,
    with_exponential_smoothing,
    with_trailing_window,
)
from tickloom.schemas import AMOUNT_TYPE
from tickloom.sources.scratch import materialize


def with_bar_number(bars: DataFrame) -> DataFrame:
    """Add each bar's zero-based ``number`` per symbol, and its ``change`` since the bar at ``previous_ms``."""
    previous = {"_previous": struct("start_ms", "close")}
    bars = with_preceding_aggregates(
        bars,
        ["symbol"],
        "start_ms",
        10 * DAY,
        greatest=previous,
        totals={"number": lit(1)},
    )
    change = (col("close") - col("_previous.close")).cast(AMOUNT_TYPE)
    return bars.withColumns(
        {"change": change, "previous_ms": col("_previous.start_ms")}
    ).drop("_previous")


def moving_average(
    closes: DataFrame, period: int = 20, num_stddev: float = 2.0
) -> DataFrame:
    """Return each close with its change, simple moving average over ``period`` bars, and Bollinger Bands."""
    close = col("close").cast("double")

    def build_rolling_stats(window: WindowSpec) -> dict[str, Column]:
        rolling_window = window.rowsBetween(1 - period, 0)
        return {
            "change": (col("close") - lag("close").over(window)).cast(AMOUNT_TYPE),
            "mean": when(
                row_number().over(window) >= period, avg(close).over(rolling_window)
            ),
            "spread": num_stddev * stddev_pop(close).over(rolling_window),
        }

    return with_trailing_window(
        closes,
        ["symbol"],
        "start_ms",
        10 * DAY,
        max(period - 1, 1),
        build_rolling_stats,
    ).select(
        "symbol",
        timestamp_millis("start_ms").alias("bar_start"),
        "close",
        "change",
        col("mean").alias(f"average_{period}"),
        (col("mean") + col("spread")).alias("upper_band"),
        (col("mean") - col("spread")).alias("lower_band"),
    )


def macd(
    closes: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow exponential moving averages (EMAs), the MACD line and the signal line.

    An EMA of an EMA is a weighted sum of the two single EMAs, so the signal line does not need a second
    pass over the data.
    """
    if len({fast, slow, signal}) < 3:
        raise ValueError("The three spans must differ")
    alphas = {span: 2 / (span + 1) for span in (fast, slow, signal)}
    close = col("close").cast("double")
    series = {
        f"ema_{span}": (
            when(col("number") == 0, close).otherwise(close * alpha),
            1 - alpha,
        )
        for span, alpha in alphas.items()
    }
    bars = materialize(
        with_bar_number(closes).drop("change", "previous_ms"), "numbered-bars"
    )

    def apply_signal_ema(span: int) -> Column:
        weight = alphas[signal] * (1 - alphas[span]) / (alphas[signal] - alphas[span])
        return weight * col(f"ema_{span}") + (1 - weight) * col(f"ema_{signal}")

    return with_exponential_smoothing(bars, ["symbol"], "number", series).select(
        "symbol",
        timestamp_millis("start_ms").alias("bar_start"),
        "close",
        f"ema_{fast}",
        f"ema_{slow}",
        (col(f"ema_{fast}") - col(f"ema_{slow}")).alias("macd"),
        (apply_signal_ema(fast) - apply_signal_ema(slow)).alias("signal"),
    )


def relative_strength(closes: DataFrame, period: int = 14) -> DataFrame:
    """Compute the relative strength index (RSI) with Wilder's smoothing, once ``period`` changes are available."""
    decay = (period - 1) / period
    # The seed is a simple average of the first changes. Scale them up to cancel their decay during warm-up.
    weight = F.pow(lit(decay), least(col("number") - period, lit(0))) / period
    change = col("change").cast("double")
    series = {
        "gain": (greatest(change, lit(0.0)) * weight, decay),
        "loss": (greatest(-change, lit(0.0)) * weight, decay),
    }
    smoothed = with_exponential_smoothing(
        materialize(with_bar_number(closes), "numbered-bars"),
        ["symbol"],
        "number",
        series,
    )
    rsi = coalesce(100 * try_divide("gain", col("gain") + col("loss")), lit(50.0))
    return smoothed.filter(col("number") >= period).select(
        "symbol",
        timestamp_millis("start_ms").alias("bar_start"),
        "close",
        rsi.alias("rsi"),
    )


def daily_risk(closes: DataFrame) -> DataFrame:
    """Compute realized volatility and maximum drawdown per symbol and UTC day."""
    close = col("close").cast("double")
    daily_window = Window.partitionBy("symbol", "trade_date").orderBy("start_ms")
    return (
        closes.withColumn("trade_date", utc_date("start_ms"))
        .withColumn("log_return", log(close / lag(close).over(daily_window)))
        .withColumn(
            "drawdown", 1 - close / F.max(close).over(cumulative_frame(daily_window))
        )
        .groupBy("symbol", "trade_date")
        .agg(
            count("*").alias("bars"),
            sqrt(F.sum(col("log_return") ** 2)).alias("realized_volatility"),
            F.max("drawdown").alias("max_drawdown"),
        )
    )
