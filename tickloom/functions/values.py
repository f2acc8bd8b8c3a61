"""Parse a trade's five string fields into typed values. Malformed input yields null and never fails a job."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    when,
)

from tickloom.functions.clock import utc_date
from tickloom.schemas import AMOUNT_TYPE, NULL_TEXT

UNKNOWN_DAY = "unknown"

_CODE_LIST_PATTERN = r"\A\[(?:'[A-Za-z0-9]++'(?:, '[A-Za-z0-9]++')*+)?\]\z"
_LARGE_EXPONENT_PATTERN = r"[eE][+-]?0*+[0-9]{4}"


def symbol_name(text: Column) -> Column:
    """Return the symbol unchanged, or null if it is empty or the null placeholder."""
    return when(~text.isin("", NULL_TEXT), text)


def amount(text: Column) -> Column:
    """Parse a price or volume in ASCII digits with an optional exponent, rounding half up to eight decimal places."""
    is_ascii = octet_length(text) == length(text)
    # Even try_cast throws on an exponent such as e-999999999, which a double parses as 0. Plain numbers skip the regex.
    has_large_exponent = (text.contains("e") | text.contains("E")) & text.rlike(
        _LARGE_EXPONENT_PATTERN
    )
    return when(
        is_ascii,
        when(
            has_large_exponent, text.try_cast("double").try_cast(AMOUNT_TYPE)
        ).otherwise(text.try_cast(AMOUNT_TYPE)),
    )


def epoch_millis(text: Column) -> Column:
    """Parse a trade timestamp as epoch milliseconds, requiring exactly 13 digits to reject seconds and microseconds."""
    # With a 1 prepended, only a 13-digit input casts to a 14-digit number. This check is cheaper than a regex.
    millis = concat(lit("1"), text).try_cast("bigint") - 10**13
    return when((millis >= 0) & (octet_length(text) == 13), millis)


def trade_day(text: Column) -> Column:
    """Return the UTC date of a trade timestamp as ``yyyy-MM-dd``, or ``unknown`` if it cannot be parsed."""
    return coalesce(utc_date(epoch_millis(text)).cast("string"), lit(UNKNOWN_DAY))


def condition_list(text: Column) -> Column:
    """Parse a string like ``['1', '12']`` into an array of condition codes, preserving order and duplicates."""
    return when(
        text.rlike(_CODE_LIST_PATTERN), regexp_extract_all(text, lit("[A-Za-z0-9]+"), 0)
    )


def turnover() -> Column:
    """Return price times volume as a double, because a decimal product would be limited to six decimal places."""
    return col("price").cast("double") * col("volume").cast("double")


def add_totals(left: Column, right: Column) -> Column:
    """Add two volume totals, treating null as 0.

    Spark reduces the scale by one when adding two decimals of precision 38, so both are first cast to precision 37.
    """
    left, right = (
        coalesce(total, lit(0)).cast("decimal(37,8)") for total in (left, right)
    )
    return left + right
