"""Volume analytics: condition breakdowns, largest trades, VWAP, order flow and price impact."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    desc,
    explode,
    inline,
    lag,
    last,
    lead,
    lit,
    posexplode,
    row_number,
    struct,
    timestamp_millis,
    when,
)

from tickloom.functions.clock import DAY, HOUR, MINUTE, floor_to, utc_date
from tickloom.functions.values import add_totals, condition_list
from tickloom.operators.rows import join_summaries, lookup_join
from tickloom.operators.sequences import asof_lookup, preceding_frame, cumulative_frame
from tickloom.operators.trades import aggregate_prints
from tickloom.schemas import TOTAL_TYPE
from tickloom.sources.scratch import materialize

NO_CONDITION = "(none)"


def _trade_columns() -> list[Column | str]:
    return [
        "symbol",
        timestamp_millis("time_ms").alias("trade_time"),
        "price",
        "volume",
    ]


def volume_by_condition(trades: DataFrame, condition_codes: DataFrame) -> DataFrame:
    """Aggregate trade count and volume per symbol and condition code. A trade counts in full under each code."""
    by_conditions = trades.groupBy("symbol", "trade_conditions").agg(
        count("*").alias("trades"), F.sum("volume").alias("volume")
    )
    codes = array_distinct(condition_list(col("trade_conditions")))
    codes = when(array_size(codes) > 0, codes).otherwise(lit([NO_CONDITION]))
    # The symbol total sums only the volume under each list's first code, to avoid double counting.
    by_code = (
        by_conditions.select("*", posexplode(codes).alias("place", "code"))
        .groupBy("symbol", "code")
        .agg(
            F.sum("trades").alias("trades"),
            F.sum("volume").alias("volume"),
            F.sum(when(col("place") == 0, col("volume"))).alias("volume_as_first"),
        )
    )
    total = F.sum("volume_as_first").over(Window.partitionBy("symbol"))
    share = col("volume").cast("double") / total.cast("double")
    return by_code.join(condition_codes, "code", "left").select(
        "symbol", "code", "meaning", "trades", "volume", share.alias("volume_share")
    )


def largest_trades(trades: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top trades by volume per symbol and day. Each task keeps only its ``top_n`` before the shuffle."""
    day_keys = ["symbol", "trade_date"]
    trades = trades.withColumn("trade_date", utc_date("time_ms"))
    rank_window = Window.partitionBy(*day_keys).orderBy(
        desc("volume"), "time_ms", desc("price")
    )
    largest = trades.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )
    totals = trades.groupBy(*day_keys).agg(
        F.sum("volume").cast("double").alias("day_volume")
    )
    share = col("volume").cast("double") / col("day_volume")
    return largest.join(totals, day_keys).select(
        *day_keys, "place", *_trade_columns()[1:], share.alias("day_share")
    )


def running_vwap(trades: DataFrame, lookback_ms: int = 5 * MINUTE) -> DataFrame:
    """Return each trade with the day's cumulative volume and VWAP, and the rolling VWAP over ``lookback_ms``.

    Time is split into buckets (``block``) of ``lookback_ms``. A trade's rolling window covers the start of its
    own bucket and the end of the previous one, so each print is copied (``echo``) into the next bucket at its
    expiry time. Both parts are summed directly: subtracting running totals would lose small volumes to rounding.
    """
    if DAY % lookback_ms:
        raise ValueError("The recent period must divide a day")
    prints = aggregate_prints(trades).drop("price")
    event_times = array(
        struct(col("time_ms").alias("at_ms"), lit(False).alias("echo")),
        struct((col("time_ms") + lookback_ms).alias("at_ms"), lit(True).alias("echo")),
    )
    events = prints.select("*", inline(event_times)).withColumn(
        "block", floor_to("at_ms", lookback_ms)
    )
    bucket_window = Window.partitionBy("symbol", "block")
    cumulative_window = cumulative_frame(bucket_window.orderBy("at_ms"))
    unexpired_window = cumulative_frame(bucket_window.orderBy(desc("at_ms"), "echo"))
    preceding_buckets = preceding_frame(
        Window.partitionBy("symbol", floor_to("block", DAY)).orderBy("block")
    )

    sum_cols = ("volume", "turnover")
    bucket_sums = events.withColumns(
        {
            f"own_{name}": F.sum(when(~col("echo"), col(name))).over(cumulative_window)
            for name in sum_cols
        }
        | {
            f"echo_{name}": F.sum(when(col("echo"), col(name))).over(unexpired_window)
            for name in sum_cols
        }
    ).filter(~col("echo"))
    preceding_sums = (
        prints.groupBy("symbol", floor_to("time_ms", lookback_ms).alias("block"))
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .select(
            "symbol",
            "block",
            *(
                F.sum(name).over(preceding_buckets).alias(f"earlier_{name}")
                for name in sum_cols
            ),
        )
    )

    def volume(prefix: str) -> Column:
        return add_totals(col("own_volume"), col(f"{prefix}_volume"))

    def vwap(prefix: str) -> Column:
        return (
            col("own_turnover") + coalesce(f"{prefix}_turnover", lit(0.0))
        ) / volume(prefix).cast("double")

    metrics = join_summaries(bucket_sums, preceding_sums, ["symbol", "block"]).select(
        "symbol",
        "time_ms",
        volume("earlier").alias("day_volume"),
        vwap("earlier").alias("day_vwap"),
        vwap("echo").alias("recent_vwap"),
    )
    joined = lookup_join(trades, metrics.hint("merge"), ["symbol", "time_ms"])
    return joined.select(*_trade_columns(), "day_volume", "day_vwap", "recent_vwap")


def order_flow(trades: DataFrame, interval_ms: int = HOUR) -> DataFrame:
    """Split each interval's volume by the tick rule: buy after an uptick, sell after a downtick, else unsigned.

    Prints are signed within their interval. Only those before its first price change depend on earlier
    intervals, and their side is resolved from the day's interval summaries.
    """
    if DAY % interval_ms:
        raise ValueError("The width must divide a day")
    interval_keys = ["symbol", "start_ms"]
    interval_window = Window.partitionBy(*interval_keys).orderBy("time_ms")
    day_window = Window.partitionBy("symbol", floor_to("start_ms", DAY)).orderBy(
        "start_ms"
    )

    def tick_sign(price: Column, previous: Column) -> Column:
        return when(price > previous, 1).when(price < previous, -1)

    def volume_if(condition: Column, volume_col: str = "volume") -> Column:
        return when(condition, col(volume_col)).otherwise(lit(0).cast(TOTAL_TYPE))

    signed_prints = (
        aggregate_prints(trades)
        .withColumn("start_ms", floor_to("time_ms", interval_ms))
        .withColumn("previous", lag("price").over(interval_window))
        .withColumn("is_last", lead("price").over(interval_window).isNull())
        .withColumn(
            "side",
            last(tick_sign(col("price"), col("previous")), True).over(
                cumulative_frame(interval_window)
            ),
        )
    )
    summaries = signed_prints.groupBy(*interval_keys).agg(
        F.max(when(col("previous").isNull(), col("price"))).alias("first_price"),
        F.max(when(col("is_last"), col("price"))).alias("close"),
        F.max(when(col("is_last"), col("side"))).alias("last_side"),
        F.sum(volume_if(col("side") == 1)).alias("bought"),
        F.sum(volume_if(col("side") == -1)).alias("sold"),
        F.sum(volume_if(col("side").isNull())).alias("leading"),
    )
    previous_side = last(coalesce("last_side", "first_tick"), True).over(
        preceding_frame(day_window)
    )
    side = col("leading_side")
    return (
        summaries.withColumn(
            "first_tick", tick_sign(col("first_price"), lag("close").over(day_window))
        )
        .withColumn("leading_side", coalesce("first_tick", previous_side))
        .select(
            *interval_keys,
            "close",
            add_totals(col("bought"), volume_if(side == 1, "leading")).alias(
                "buy_volume"
            ),
            add_totals(col("sold"), volume_if(side == -1, "leading")).alias(
                "sell_volume"
            ),
            volume_if(side.isNull(), "leading").alias("unsigned_volume"),
        )
    )


def block_trade_impact(
    trades: DataFrame, min_volume: Decimal | int = 1000
) -> DataFrame:
    """Return each block trade with the last price before it and the last prices within 1 and 30 minutes after it."""
    # Each lookup finds the latest print in a range, given as millisecond offsets from the block trade.
    ranges = {
        "price_before": (-30 * MINUTE, -1),
        "price_1m": (1, MINUTE),
        "price_30m": (1, 30 * MINUTE),
    }
    trades = trades.select("symbol", "time_ms", "price", "volume")
    block_trades = materialize(
        trades.filter(col("volume") >= min_volume), "block-trades"
    )
    end_times = array(*(col("time_ms") + end for _, end in ranges.values()))
    probes = block_trades.select("symbol", explode(end_times).alias("time_ms"))
    matches = asof_lookup(probes, trades.drop("volume"), ["symbol"], "time_ms", HOUR)

    # Map each as-of match back to every possible source trade time; the join keeps only actual block trades.
    candidates = matches.withColumn(
        "end", explode(lit([end for _, end in ranges.values()]))
    )
    candidates = candidates.withColumn("time_ms", col("time_ms") - col("end"))
    offset_ms = col("latest.time_ms") - col("time_ms")
    prices = candidates.groupBy("symbol", "time_ms").agg(
        *(
            F.max(
                when((col("end") == end) & (offset_ms >= start), col("latest.price"))
            ).alias(name)
            for name, (start, end) in ranges.items()
        )
    )
    return lookup_join(
        block_trades, prices.hint("merge"), ["symbol", "time_ms"]
    ).select(*_trade_columns(), *ranges)
