"""Dump every message in a topic, valid or not, as a human-readable line for debugging."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.wire_text import printable
from tickloom.streaming.runner import Schedule

# Topic, partition, offset, key and value.
LINE_FORMAT = "%s:%d:%d: key=%s value=%s"
LINE_SCHEMA = "partition int, offset bigint, line string"


def format_message_lines(messages: DataFrame) -> DataFrame:
    """Return each message's partition, offset and formatted ``line``. Nothing is parsed, trimmed or escaped."""
    key = printable(col("key"))
    value = printable(col("value"))
    line = format_string(LINE_FORMAT, "topic", "partition", "offset", key, value)
    return messages.select("partition", "offset", line.alias("line"))


def dump_to_console(messages: DataFrame, schedule: Schedule) -> StreamingQuery:
    """Print lines as they arrive, for interactive use. Use :func:`dump_to_text` for high-volume topics."""

    def print_batch(lines: DataFrame, label: str) -> None:
        for row in lines.toLocalIterator():
            print(row.line)

    return schedule.start(format_message_lines(messages), print_batch)


def dump_to_text(messages: DataFrame, schedule: Schedule, path: str) -> StreamingQuery:
    """Write all lines to a directory of text files."""
    return schedule.writer(format_message_lines(messages).select("line")).start(
        path, "text"
    )


def dump_to_table(messages: DataFrame, schedule: Schedule, path: str) -> StreamingQuery:
    """Write all lines to Parquet with their partition and offset. Multiline values stay in a single row."""
    return schedule.writer(format_message_lines(messages)).start(path, "parquet")
