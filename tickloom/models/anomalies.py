"""Per-minute anomaly detection on each symbol's trading activity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    ceil,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lag,
    least,
    lit,
    log,
    log1p,
    row_number,
    sqrt,
    struct,
    timestamp_millis,
    when,
    zeroifnull,
)

from tickloom.functions.clock import DAY, MINUTE, floor_to, integer_divide, utc_date
from tickloom.operators.bars import merge_bars, aggregate_bars
from tickloom.operators.rows import join_summaries, lookup_join
from tickloom.operators.sequences import preceding_frame
from tickloom.operators.sessions import join_sessions, session_slot
from tickloom.sources.scratch import materialize

MEASURES = ("price_move", "volume", "trade_count", "conditions")

# Prior weight, in minutes, for shrinking a symbol's variance toward the market variance.
# This avoids false positives for symbols with a short history.
_MARKET_WEIGHT = 20
_BASIS_POINTS = 10_000
_HALF_HOUR = 30 * MINUTE
_BUCKETS_PER_UNIT = 1000


def _with_half_hour(minutes: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add a ``half_hour`` index: 0, 1, ... from the session open, or -1, -2, ... from UTC midnight outside sessions."""
    minute_starts = minutes.select(col("start_ms").alias("time_ms")).distinct()
    slots = join_sessions(minute_starts, sessions).groupBy(
        col("time_ms").alias("start_ms")
    )
    slots = materialize(
        slots.agg(F.min(session_slot(_HALF_HOUR)).alias("half_hour")), "session-minutes"
    )
    off_session_slot = -1 - integer_divide(col("start_ms") % DAY, _HALF_HOUR)
    return lookup_join(minutes, slots, ["start_ms"]).withColumn(
        "half_hour", coalesce("half_hour", off_session_slot)
    )


def compute_minute_measures(trades: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute the log-scaled ``MEASURES`` for each symbol and traded minute, including minutes outside sessions.

    ``price_move`` is the minute's price range including the previous close, normalized by the elapsed time.
    ``conditions`` is the rarity of the minute's trade condition lists relative to the symbol's average;
    it is scaled so that many rare trades score higher than a single one.
    """
    bucketed_trades = trades.fillna("", "trade_conditions").withColumn(
        "start_ms", floor_to("time_ms", MINUTE)
    )
    partial_bars = materialize(
        aggregate_bars(bucketed_trades, "symbol", "start_ms", "trade_conditions"),
        "minutes-by-conditions",
    )
    symbol_window = Window.partitionBy("symbol")
    share = col("share")
    rarity = (
        partial_bars.groupBy("symbol", "trade_conditions")
        .agg(F.sum("trades").alias("uses"))
        .withColumn("share", col("uses") / F.sum("uses").over(symbol_window))
        .withColumn(
            "rarity", F.sum(share * log(share)).over(symbol_window) - log(share)
        )
    )
    condition_score = asinh(
        F.sum(col("rarity") * col("trades")) / sqrt(F.sum("trades"))
    ).alias("conditions")
    bars_with_rarity = lookup_join(
        _with_half_hour(partial_bars, sessions), rarity, ["symbol", "trade_conditions"]
    )
    bars = merge_bars(
        bars_with_rarity, "symbol", "start_ms", "half_hour", extra=[condition_score]
    )

    day_window = Window.partitionBy("symbol", floor_to("start_ms", DAY)).orderBy(
        "start_ms"
    )
    prev_close = lag("closing.price").over(day_window)
    elapsed_minutes = coalesce(
        (col("start_ms") - lag("start_ms").over(day_window)) / MINUTE, lit(1.0)
    )
    log_range = log(
        greatest("high", prev_close).cast("double")
        / least("low", prev_close).cast("double")
    )
    return bars.select(
        "symbol",
        "start_ms",
        "half_hour",
        log1p(log_range * _BASIS_POINTS / sqrt(elapsed_minutes)).alias("price_move"),
        log("volume").alias("volume"),
        log("trades").alias("trade_count"),
        "conditions",
    )


def score_minutes(minutes: DataFrame) -> DataFrame:
    """Compute each measure's z-score as ``<measure>_z``, the combined anomaly ``score``, and its main ``cause``.

    The baseline is the symbol's mean plus the market-wide effect for that half hour of the session (or of the day,
    outside sessions), since activity always peaks at the open and close. Only positive z-scores contribute to the
    score, so quiet minutes are not anomalies.
    """
    minutes = materialize(minutes, "minute-measures")

    def demean(df: DataFrame, key: str) -> DataFrame:
        means = df.groupBy(key).agg(
            struct(*(avg(name).alias(name) for name in MEASURES)).alias("mean")
        )
        joined = lookup_join(df, materialize(means, "usual-measures"), [key])
        return joined.withColumns(
            {name: col(name) - col("mean")[name] for name in MEASURES}
        ).drop("mean")

    def estimate_stddev(name: str) -> Column:
        return sqrt(
            (col(name) + lit(market_variances[name]) * _MARKET_WEIGHT)
            / (col("count") + _MARKET_WEIGHT)
        )

    residuals = demean(demean(minutes, "symbol"), "half_hour")
    sum_squares = residuals.groupBy("symbol").agg(
        count("*").alias("count"),
        *(F.sum(col(name) ** 2).alias(name) for name in MEASURES),
    )
    sum_squares = materialize(sum_squares, "symbol-variation")
    market_variances = sum_squares.agg(
        *((F.sum(name) / F.sum("count")).alias(name) for name in MEASURES)
    ).first()
    stddevs = sum_squares.select(
        "symbol",
        struct(*(estimate_stddev(name).alias(name) for name in MEASURES)).alias("sd"),
    )

    z_scores = {
        name: col(name) / greatest(col("sd")[name], lit(1e-6)) for name in MEASURES
    }
    top_measure = greatest(
        *(struct(z.alias("z"), lit(name).alias("name")) for name, z in z_scores.items())
    )
    return lookup_join(residuals, stddevs, ["symbol"]).select(
        utc_date("start_ms").alias("trade_date"),
        "symbol",
        timestamp_millis("start_ms").alias("minute_start"),
        (col("half_hour") >= 0).alias("in_session"),
        sqrt(sum(greatest(z, lit(0.0)) ** 2 for z in z_scores.values())).alias("score"),
        top_measure["name"].alias("cause"),
        *(z.alias(f"{name}_z") for name, z in z_scores.items()),
    )


def rank_minutes(scored: DataFrame) -> DataFrame:
    """Add ``place``, each minute's rank by descending score across all symbols within its UTC day.

    Each day is split into narrow score buckets, and the many zero-score rows are further bucketed by time. Buckets
    are ranked independently, then offset by the cumulative row count of the preceding buckets.
    """
    bucket = struct(
        ceil(-_BUCKETS_PER_UNIT * col("score")),
        when(col("score") == 0, col("minute_start")),
    )
    bucketed = materialize(scored, "scored-minutes").withColumn("band", bucket)
    keys = ["trade_date", "band"]
    preceding_count = zeroifnull(
        F.sum("count").over(
            preceding_frame(Window.partitionBy("trade_date").orderBy("band"))
        )
    )
    offsets = (
        bucketed.groupBy(*keys).count().select(*keys, preceding_count.alias("higher"))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy(*keys).orderBy(desc("score"), "minute_start", "symbol")
    )
    rank = (col("higher") + rank_in_bucket).alias("place")
    return join_summaries(bucketed, offsets, keys).select(
        "trade_date", rank, *scored.drop("trade_date").columns
    )
