"""Format feed values and raw bytes as text for messages and message dumps."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    decode,
    encode,
    format_string,
    initcap,
    is_valid_utf8,
    lit,
    parse_json,
    regexp_replace,
    replace,
    to_json,
    transform,
    when,
)

from tickloom.schemas import NULL_TEXT

_PLAIN_CODES_PATTERN = r'\A\[(?:"\w++",?)*+\]\z'

# The well-formed UTF-8 byte sequences (RFC 3629, section 4), with each byte read as one character.
_UTF8_SEQUENCE = (
    r"[\x00-\x7f]|[\xc2-\xdf][\x80-\xbf]"
    r"|\xe0[\xa0-\xbf][\x80-\xbf]|[\xe1-\xec\xee\xef][\x80-\xbf]{2}|\xed[\x80-\x9f][\x80-\xbf]"
    r"|\xf0[\x90-\xbf][\x80-\xbf]{2}|[\xf1-\xf3][\x80-\xbf]{3}|\xf4[\x80-\x8f][\x80-\xbf]{2}"
)
_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode().decode("ISO-8859-1")


def _format_scalar(json: Column) -> Column:
    unescaped = when(json.contains("\\"), parse_json(json).cast("string")).otherwise(
        replace(json, lit('"'))
    )
    return (
        when(json.startswith('"'), unescaped)
        .when(json == "null", NULL_TEXT)
        .when(json.isin("true", "false"), initcap(json))
        .otherwise(json)
    )


def _format_list_item(item: Column) -> Column:
    json = to_json(item)
    text = _format_scalar(json)
    quoted = concat(lit("'"), regexp_replace(text, r"['\\]", r"\\$0"), lit("'"))
    return when(json.startswith('"'), quoted).otherwise(text)


def _format_list(json: Column) -> Column:
    # Fast path: a list of plain codes differs from its JSON only in punctuation.
    codes = replace(replace(json, lit('"'), lit("'")), lit(","), lit(", "))
    items = array_join(
        transform(parse_json(json).cast("array<variant>"), _format_list_item), ", "
    )
    return when(json.rlike(_PLAIN_CODES_PATTERN), codes).otherwise(
        format_string("[%s]", items)
    )


def feed_text(json: Column) -> Column:
    """Convert compact JSON to the message format: ``None`` for null, ``['1', '12']`` for a list, and unquoted strings."""
    return when(json.startswith("["), _format_list(json)).otherwise(
        _format_scalar(json)
    )


def printable(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid byte with U+FFFD and null with the string ``None``.

    ``make_valid_utf8`` would collapse a truncated sequence into one replacement character, hiding the byte count.
    """
    sanitized = regexp_replace(
        decode(data, "ISO-8859-1"),
        rf"\G((?:{_UTF8_SEQUENCE})*+)[\x80-\xff]",
        f"$1{_REPLACEMENT_BYTES}",
    )
    text = data.cast("string")
    return (
        when(data.isNull(), NULL_TEXT)
        .when(is_valid_utf8(text), text)
        .otherwise(encode(sanitized, "ISO-8859-1").cast("string"))
    )
