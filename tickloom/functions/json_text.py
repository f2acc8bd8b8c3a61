"""Strict JSON parsing and serialization with Spark's built-in functions.

Spark's parsers need two workarounds. They ignore content after the first value, so each input is wrapped in an array
with an end marker, which is the second element only if the input is a single value. They also reformat numbers
(``100.0``, ``190.50``), so floats are quoted before parsing wherever their original text must be preserved.
"""

import re
from collections.abc import Callable, Iterable, Sequence
from itertools import count
from secrets import token_hex

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    concat,
    create_map,
    from_json,
    get,
    length,
    lit,
    map_entries,
    nullif,
    regexp_replace,
    schema_of_variant,
    struct,
    substring,
    substring_index,
    to_json,
    transform,
    try_parse_json,
    try_validate_utf8,
    try_variant_get,
    when,
)

# Randomly generated per process to avoid collisions with input data.
_MARKER = f"m{token_hex(8)}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# Printable ASCII that needs no escaping. Java matches an enumerated character class five times faster than ranges.
_PLAIN_CHARACTERS = "".join(
    chr(code) for code in range(32, 127) if chr(code) not in '"\\'
)
_PLAIN_STRING_PATTERN = f'"[{re.escape(_PLAIN_CHARACTERS)}]*+"'
_FLOAT_PATTERN = r"-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?"
# Maps Spark type names to JSON types. The remaining Spark types are all numeric.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}


def try_decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(data.cast("string"))


def _wrap_with_markers(text: Column) -> Column:
    return concat(lit(f'{{"{_MARKER}":['), text, lit(f',{{"{_MARKER}":"end"}}]}}'))


def _quote_floats(text: Column, key_pattern: str, prefix: str = "") -> Column:
    quoted = regexp_replace(
        text, rf'("(?:{key_pattern})"\s*+:\s*+)({_FLOAT_PATTERN})', f'$1"{prefix}$2"'
    )
    return (
        when(text.rlike(r":\s*+-?\d++[.eE]"), quoted).otherwise(text)
        if key_pattern
        else text
    )


def _build_key_pattern(keys: Iterable[str]) -> str:
    return "|".join(map(re.escape, keys))


def _unquote_floats(value: Column) -> Column:
    """Strip the markers and quotes added around floats, at any nesting depth."""
    return regexp_replace(value, rf'\A{_MARKER}|"{_MARKER}([^"]++)"', "$1")


def _parse_object(
    text: Column, key_pattern: str, schema: str, extractor: Callable[[Column], Column]
) -> Column:
    def extract_single_value(parsed: Column) -> Column:
        values = parsed[_MARKER]
        is_valid = (
            parsed["corrupt"].isNull()
            & (array_size(values) == 2)
            & (get(values, 1)[_MARKER] == "end")
        )
        return when(is_valid & get(values, 0).isNotNull(), extractor(get(values, 0)))

    wrapped = _wrap_with_markers(_quote_floats(text, key_pattern, _MARKER))
    parse_expr = from_json(
        wrapped, f"{_MARKER} array<{schema}>, corrupt string", _STRICT_JSON_OPTIONS
    )
    # Bind the result to a lambda variable so that the JSON is parsed once, however often it is referenced.
    return transform(array(parse_expr), extract_single_value)[0]


def _parse_record(text: Column, keys: Sequence[str]) -> Column:
    def build_record(fields: Column) -> Column:
        return struct(*(_unquote_floats(fields[key]).alias(key) for key in keys))

    fields_ddl = ", ".join(f"`{key}`: string" for key in (*keys, _MARKER))
    return _parse_object(
        text, _build_key_pattern(keys), f"struct<{fields_ddl}>", build_record
    )


def parse_text_entries(text: Column) -> Column:
    """Parse exactly one JSON object into ordered ``key``/``value`` entries, with values as in :func:`parse_text_record`."""

    def build_entry(raw_entry: Column) -> Column:
        return struct(
            raw_entry.key.alias("key"), _unquote_floats(raw_entry.value).alias("value")
        )

    return _parse_object(
        text,
        r"\w++",
        "map<string,string>",
        lambda fields: transform(map_entries(fields), build_entry),
    )


def _build_plain_record_pattern(keys: Sequence[str]) -> str:
    """Build a regex for a JSON object of plain strings that starts with ``keys`` and does not repeat them."""
    escaped_keys = [re.escape(key) for key in keys]
    required_fields = ", ?".join(
        f'"{key}": ?{_PLAIN_STRING_PATTERN}' for key in escaped_keys
    )
    extra_field = f', ?(?!"(?:{"|".join(escaped_keys)})"){_PLAIN_STRING_PATTERN}: ?{_PLAIN_STRING_PATTERN}'
    return rf"\A\{{{required_fields}(?:{extra_field})*+\}}\z"


def parse_text_record(data: Column, keys: Sequence[str]) -> Column:
    """Return the given top-level keys as a struct of strings, or null unless ``data`` is exactly one UTF-8 JSON object.

    Strings are preserved, other values become their JSON text, and JSON nulls and missing keys become null. Duplicate
    keys use the last value. As a fast path, records in the standard layout are split on quotes instead of being parsed.
    """
    text = data.cast("string")
    field_values = (
        substring_index(substring_index(text, '"', 4 * position), '"', -1)
        for position in count(1)
    )
    plain_record = struct(*(value.alias(key) for key, value in zip(keys, field_values)))
    return when(text.rlike(_build_plain_record_pattern(keys)), plain_record).otherwise(
        _parse_record(try_decode_utf8(data), keys)
    )


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Make :func:`parse_document` keep the last value of a duplicate key instead of rejecting the input."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_document(text: Column, verbatim_keys: Iterable[str] = ()) -> Column:
    """Parse JSON without a schema. Compute this once and pass the result to :func:`extract_document`.

    Floats under ``verbatim_keys`` become strings that preserve their original text.
    """
    return try_parse_json(
        _wrap_with_markers(_quote_floats(text, _build_key_pattern(verbatim_keys)))
    )


def extract_document(parsed: Column) -> Column:
    """Return the document as a variant, or null unless exactly one JSON value was parsed."""
    is_single_value = (
        try_variant_get(parsed, f"$.{_MARKER}[1].{_MARKER}", "string") == "end"
    )
    return when(is_single_value, try_variant_get(parsed, f"$.{_MARKER}[0]", "variant"))


def variant_to_map(value: Column) -> Column:
    """Cast a variant to a map, returning null if it is not an object."""
    return value.try_cast("map<string,variant>")


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: string, number, boolean, null, array or object."""
    type_map = create_map(
        *(lit(type_name) for pair in _JSON_TYPES.items() for type_name in pair)
    )
    return coalesce(
        type_map[substring_index(schema_of_variant(value), "<", 1)], lit("number")
    )


def get_string_value(value: Column) -> Column:
    """Return a variant's string value, or null if it has another type."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def find_missing_keys(present_keys: Column, required_keys: Iterable[str]) -> Column:
    """Return the required keys missing from the ``present_keys`` array, comma-separated, or null if none are missing."""
    return nullif(
        array_join(array_except(lit(list(required_keys)), present_keys), ","), lit("")
    )


def to_json_string(text: Column) -> Column:
    """Serialize a string as quoted, escaped JSON. Null becomes the JSON literal ``null``."""
    json_array = to_json(array(text))
    return substring(json_array, 2, length(json_array) - 2)


def to_json_object(*columns: str) -> Column:
    """Serialize the columns as a JSON object, including null fields."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})
