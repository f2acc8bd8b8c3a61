"""Price charts and boards built from valid trades."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    inline,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    timestamp_millis,
    when,
)

from tickloom.functions.clock import DAY, HOUR, integer_divide, utc_date
from tickloom.operators.bars import time_bars, with_prices
from tickloom.operators.rows import lookup_join
from tickloom.operators.sequences import with_preceding_aggregates
from tickloom.schemas import AMOUNT_TYPE, DEFAULT_SYMBOLS
from tickloom.sources.scratch import materialize


def price_board(daily_bars: DataFrame) -> DataFrame:
    """Return each symbol's latest price, the change from its previous trading day's close, and the day's volume.

    Each task keeps only a symbol's last two days before the shuffle.
    """
    latest_first_window = Window.partitionBy("symbol").orderBy(desc("start_ms"))
    latest_bars = daily_bars.withColumn(
        "age", row_number().over(latest_first_window)
    ).filter(col("age") <= 2)
    board = latest_bars.withColumn(
        "previous_close", lead("closing.price").over(latest_first_window)
    )
    change = col("closing.price") - col("previous_close")
    return board.filter(col("age") == 1).select(
        "symbol",
        timestamp_millis("closing.time_ms").alias("last_time"),
        col("closing.price").alias("last_price"),
        "previous_close",
        change.cast(AMOUNT_TYPE).alias("change"),
        (100 * change.cast("double") / col("previous_close").cast("double")).alias(
            "change_pct"
        ),
        col("volume").alias("day_volume"),
    )


def rebase_prices(
    trades: DataFrame, symbols: Sequence[str] = DEFAULT_SYMBOLS
) -> DataFrame:
    """Rebase hourly prices to 100 at each symbol's first trade, forward-fill, and pivot to one column per symbol."""
    bars = time_bars(trades.filter(col("symbol").isin(*symbols)), HOUR)
    bars = materialize(
        bars.select("symbol", "start_ms", "opening", "closing"), "hourly-bars"
    )
    base_prices = bars.groupBy("symbol").agg(
        F.min("opening")["price"].cast("double").alias("base")
    )
    grid = (
        bars.select("start_ms")
        .distinct()
        .withColumn("symbol", explode(lit(list(symbols))))
    )
    forward_filled = with_preceding_aggregates(
        grid.join(bars, ["symbol", "start_ms"], "left"),
        ["symbol"],
        "start_ms",
        100 * DAY,
        greatest={"carried": col("closing")},
    )
    rebased_price = (
        100 * coalesce("closing", "carried")["price"].cast("double") / col("base")
    )
    return (
        forward_filled.join(base_prices, "symbol")
        .groupBy(timestamp_millis("start_ms").alias("hour_start"))
        .agg(
            *(
                F.max(when(col("symbol") == symbol, rebased_price)).alias(
                    symbol.lower()
                )
                for symbol in symbols
            )
        )
    )


def downsample(trades: DataFrame, num_buckets: int = 500) -> DataFrame:
    """Keep the first, last, lowest and highest point in each of ``num_buckets`` equal time buckets per symbol.

    A line chart of these points matches that of the full series at a width of ``num_buckets`` pixels (M4 aggregation).
    """
    time_ranges = trades.groupBy("symbol").agg(
        F.min("time_ms").alias("first_ms"), F.max("time_ms").alias("last_ms")
    )
    bucket = integer_divide(
        num_buckets * (col("time_ms") - col("first_ms")),
        col("last_ms") - col("first_ms") + 1,
    )
    point = struct("time_ms", "price")
    m4_points = array(
        F.min(point),
        F.max(point),
        min_by(point, struct("price", "time_ms")),
        max_by(point, struct("price", -col("time_ms"))),
    )
    return (
        lookup_join(trades, materialize(time_ranges, "symbol-spans"), ["symbol"])
        .groupBy("symbol", bucket.cast("int").alias("bucket"))
        .agg(array_distinct(m4_points).alias("points"))
        .select("symbol", "bucket", inline("points"))
        .select(
            "symbol", timestamp_millis("time_ms").alias("trade_time"), "price", "bucket"
        )
    )


def adjust_for_splits(daily_bars: DataFrame, splits: DataFrame) -> DataFrame:
    """Compute split-adjusted daily closes and volumes using the cumulative ``factor`` of all later splits."""
    split = struct("ex_date", (col("new_shares") / col("old_shares")).alias("ratio"))
    splits_by_symbol = (
        splits.filter((col("new_shares") > 0) & (col("old_shares") > 0))
        .groupBy("symbol")
        .agg(sort_array(collect_list(split)).alias("splits"))
    )
    later_splits = F.filter(
        "splits", lambda split: split["ex_date"] > col("trade_date")
    )
    factor = aggregate(later_splits, lit(1.0), lambda acc, split: acc * split["ratio"])
    return (
        with_prices(daily_bars)
        .select("symbol", utc_date("start_ms").alias("trade_date"), "close", "volume")
        .join(splits_by_symbol, "symbol", "left")
        .withColumn("factor", coalesce(factor, lit(1.0)))
        .withColumn("adjusted_close", col("close").cast("double") / col("factor"))
        .withColumn("adjusted_volume", col("volume").cast("double") * col("factor"))
        .drop("splits")
    )


def _percent_change(before: Column, after: Column) -> Column:
    """Return the percent change, rounded half away from zero to four decimal places.

    Uses exact integer division to avoid double rounding, since decimal division would first round to six places.
    """
    before, after = ((price * 10**8).cast("decimal(28,0)") for price in (before, after))
    numerator = F.abs(after - before) * (2 * 10**6) + before
    magnitude = (numerator - numerator % (before * 2)) / (before * (2 * 10**4))
    return when(after < before, -magnitude).otherwise(magnitude).cast("decimal(38,4)")


def top_movers(
    daily_bars: DataFrame, instruments: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each day's ``top_n`` gainers and losers by open-to-close percent change."""
    daily_changes = (
        with_prices(daily_bars)
        .select("symbol", utc_date("start_ms").alias("trade_date"), "open", "close")
        .withColumn("change_pct", _percent_change(col("open"), col("close")))
        .filter(col("change_pct") != 0)
        .withColumn("side", when(col("change_pct") > 0, "gainer").otherwise("loser"))
    )
    rank_window = Window.partitionBy("trade_date", "side").orderBy(
        F.abs("change_pct").desc(), "symbol"
    )
    return (
        daily_changes.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .join(instruments, "symbol", "left")
        .select(
            "trade_date",
            "side",
            "place",
            "symbol",
            "issuer",
            "open",
            "close",
            "change_pct",
        )
    )
