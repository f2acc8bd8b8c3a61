"""Data quality checks for the trade table."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    length,
    lit,
    timestamp_millis,
    translate,
    trim,
    when,
)

from tickloom.functions import values
from tickloom.functions.clock import HOUR, MINUTE, floor_to
from tickloom.operators.percentiles import exact_percentiles
from tickloom.operators.rows import lookup_join
from tickloom.schemas import NULL_TEXT, TRADE_COLUMNS
from tickloom.sources.scratch import materialize

_SYMBOL_PATTERN = r"\A[A-Z0-9.:]+\z"


def _is_well_formed(column_name: Column, text: Column) -> Column:
    return (
        when(column_name == "symbol", text.rlike(_SYMBOL_PATTERN))
        .when(column_name == "timestamp", values.epoch_millis(text).isNotNull())
        .when(
            column_name == "trade_conditions", values.condition_list(text).isNotNull()
        )
        .otherwise(coalesce(values.amount(text) > 0, lit(False)))
    )


def profile_columns(records: DataFrame) -> DataFrame:
    """Count missing and malformed values per column, validating each distinct value once."""
    value_counts = (
        records.unpivot([], list(TRADE_COLUMNS), "column_name", "text")
        .groupBy("column_name", "text")
        .count()
    )
    # A placeholder row with a null count keeps each column in the profile even when the table is empty.
    placeholders = records.sparkSession.range(1).select(
        explode(lit(list(TRADE_COLUMNS))).alias("column_name")
    )
    text = col("text")

    def count_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            count_where(lit(True)).alias("row_count"),
            count_where(text.isNull()).alias("nulls"),
            count_where(text == NULL_TEXT).alias("none_texts"),
            count_where(text == "").alias("empties"),
            count_where(
                ~text.isin(NULL_TEXT, "") & ~_is_well_formed(col("column_name"), text)
            ).alias("malformed"),
            count(text).alias("distinct_values"),
            F.max(length(text)).alias("max_length"),
        )
    )


def find_duplicate_rows(records: DataFrame) -> DataFrame:
    """Report minutes with duplicate rows. Many duplicates suggest a replay; just one, a legitimate identical trade."""
    minute = timestamp_millis(floor_to(values.epoch_millis(col("timestamp")), MINUTE))
    occurrences = col("count")
    return (
        records.groupBy(*TRADE_COLUMNS)
        .count()
        .groupBy(minute.alias("minute_start"))
        .agg(
            F.sum(occurrences).alias("row_count"),
            count_if(occurrences > 1).alias("repeated_records"),
            F.sum(occurrences - 1).alias("extra_copies"),
            F.max(occurrences).alias("most_copies"),
        )
        .filter(col("minute_start").isNotNull() & (col("repeated_records") > 0))
    )


def bad_ticks(
    trades: DataFrame, threshold_pct: int = 5, min_trades: int = 5
) -> DataFrame:
    """Return trades priced more than ``threshold_pct`` percent from the median for their symbol and clock hour."""
    hour_keys = ["symbol", "hour_ms"]
    trades = trades.withColumn("hour_ms", floor_to("time_ms", HOUR))
    medians = exact_percentiles(
        trades.groupBy(*hour_keys, "price").count(),
        hour_keys,
        "price",
        {"median_price": 50},
    )
    medians = materialize(
        medians.filter(col("group_size") >= min_trades), "hourly-medians"
    )
    price = col("price")
    median = col("median_price")
    return (
        lookup_join(trades, medians, hour_keys, "inner")
        .filter(F.abs(price - median) * 100 > median * threshold_pct)
        .select(
            "symbol",
            timestamp_millis("time_ms").alias("trade_time"),
            "price",
            "volume",
            "median_price",
            (price.cast("double") / median.cast("double")).alias("ratio"),
        )
    )


def symbol_coverage(records: DataFrame, instruments: DataFrame) -> DataFrame:
    """Classify each symbol as active, silent or unlisted, suggesting a listed match for case or padding errors."""
    listed = instruments.select("symbol")
    symbol_stats = (
        records.filter(col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(
            count("*").alias("row_count"),
            F.max(values.epoch_millis(col("timestamp"))).alias("last_ms"),
        )
    )
    status = when(col("listed").isNull(), "unlisted").when(
        col("row_count").isNull(), "silent"
    )
    # Avoid ``upper``: it also converts non-ASCII letters, which could produce false matches with listed symbols.
    normalized_symbol = translate(trim("symbol"), ascii_lowercase, ascii_uppercase)
    is_likely_match = when(col("listed").isNull(), normalized_symbol) == col(
        "likely_symbol"
    )
    return (
        symbol_stats.join(listed.withColumn("listed", lit(True)), "symbol", "full")
        .join(listed.toDF("likely_symbol"), is_likely_match, "left")
        .select(
            "symbol",
            status.otherwise("active").alias("status"),
            coalesce("row_count", lit(0)).alias("row_count"),
            timestamp_millis("last_ms").alias("last_seen"),
            "likely_symbol",
        )
    )
