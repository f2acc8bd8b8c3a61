"""Repair and reprocess quarantined messages that hold an intact trade in a malformed payload."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat_ws,
    exists,
    format_string,
    lit,
    lower,
    nullif,
    regexp_extract,
    transform,
    when,
)

from tickloom.functions import json_text
from tickloom.operators.messages import decode_messages, valid_records
from tickloom.operators.rows import with_columns_once
from tickloom.schemas import ENVELOPE_COLUMNS, NULL_TEXT, TRADE_COLUMNS
from tickloom.sources.scratch import cached
from tickloom.sources.tables import Table
from tickloom.streaming.ingest import Ingest
from tickloom.streaming.runner import BatchJob


def repair_messages(rejected: DataFrame) -> DataFrame:
    """Normalize the values of rejected messages so that decoding can be retried.

    Values wrapped in an array or a JSON string are unwrapped, and missing trade conditions default to ``None``. Keys
    are matched case-insensitively only when the exact key is missing; if several match with conflicting values, the
    message is excluded. Symbol, price, time and volume are never imputed.
    """
    text = json_text.try_decode_utf8(col("value"))
    entries = col("entries")
    array_content = nullif(regexp_extract(text, r"(?s)\A\s*\[(.*)\]\s*\z", 1), lit(""))
    string_content = json_text.get_string_value(
        json_text.extract_document(json_text.parse_document(text))
    )

    def is_fallback_key(entry: Column) -> Column:
        return lower(entry.key).isin(*TRADE_COLUMNS) & ~array_contains(
            entries.key, lower(entry.key)
        )

    def is_ambiguous(entry: Column) -> Column:
        def conflicts_with(other: Column) -> Column:
            return (lower(other.key) == lower(entry.key)) & ~other.value.eqNullSafe(
                entry.value
            )

        return is_fallback_key(entry) & exists(entries, conflicts_with)

    def to_json_member(entry: Column) -> Column:
        key = when(is_fallback_key(entry), lower(entry.key)).otherwise(entry.key)
        return concat_ws(
            ":", json_text.to_json_string(key), json_text.to_json_string(entry.value)
        )

    # The last value of a duplicate key takes precedence, so the message's own conditions override this default.
    members = concat_ws(
        ",",
        lit(f'"trade_conditions":"{NULL_TEXT}"'),
        transform(entries, to_json_member),
    )
    parsed = with_columns_once(
        rejected, unpacked=coalesce(string_content, array_content, text)
    )
    parsed = with_columns_once(
        parsed, entries=json_text.parse_text_entries(col("unpacked"))
    ).filter(~exists(entries, is_ambiguous))
    return parsed.withColumn(
        "value", format_string("{%s}", members).cast("binary")
    ).select(*ENVELOPE_COLUMNS)


@dataclass(frozen=True)
class Repair(BatchJob):
    """Streams an ingest job's quarantine and appends repairable messages to its table. The quarantine is not modified.

    ``mended`` stores the repaired messages so that audits and rebuilds treat them as part of the topic.
    """

    ingest: Ingest
    mended: Table

    def process(self, rejected: DataFrame, label: str) -> None:
        decoded = decode_messages(repair_messages(rejected), self.ingest.extra_fields)
        with cached(decoded.filter(col("reason").isNull())) as repaired:
            self.ingest.table.append(self.ingest.shape(valid_records(repaired)), label)
            self.mended.append(repaired.select(*ENVELOPE_COLUMNS), label)
