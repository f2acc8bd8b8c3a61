"""Topic health checks: offset gaps, partition load, consumer lag, message keys, schema drift and latency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    lit,
    octet_length,
    struct,
    timestamp_millis,
    unix_millis,
    when,
)

from tickloom.functions import json_text
from tickloom.functions.clock import HOUR, MINUTE, SECOND, floor_to
from tickloom.functions.conditions import starting_offsets_filter
from tickloom.functions.wire_text import printable
from tickloom.operators.percentiles import exact_percentiles
from tickloom.operators.rows import with_columns_once, lookup_join, with_parsed_json
from tickloom.operators.sequences import with_preceding_aggregates
from tickloom.schemas import NULL_TEXT, TRADE_COLUMNS
from tickloom.sources.scratch import materialize

OFFSETS_PER_BUCKET = 100_000

_PARTITION_KEYS = ["topic", "partition"]


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Find the missing offset ranges between consecutive messages in each partition."""
    offsets = messages.select(*_PARTITION_KEYS, "offset", "timestamp")
    previous = {"previous": struct("offset", "timestamp")}
    missing_count = col("offset") - col("previous.offset") - 1
    return (
        with_preceding_aggregates(
            offsets, _PARTITION_KEYS, "offset", OFFSETS_PER_BUCKET, greatest=previous
        )
        .filter(missing_count > 0)
        .select(
            *_PARTITION_KEYS,
            (col("previous.offset") + 1).alias("first_missing"),
            (col("offset") - 1).alias("last_missing"),
            missing_count.alias("missing"),
            col("previous.timestamp").alias("sent_before"),
            col("timestamp").alias("sent_after"),
        )
    )


def partition_load(
    messages: DataFrame, batch_interval_ms: int = 10 * SECOND
) -> DataFrame:
    """Report each partition's size, share of its topic, most frequent key and peak batch interval."""
    # Negate the count so that min() over the struct picks the highest count, breaking ties by lowest key or time.
    negated_count = (-col("count")).alias("rank")
    sizes = (
        messages.groupBy(*_PARTITION_KEYS, "key")
        .agg(count("*").alias("count"), F.sum(octet_length("value")).alias("bytes"))
        .groupBy(*_PARTITION_KEYS)
        .agg(
            F.sum("count").alias("messages"),
            coalesce(F.sum("bytes"), lit(0)).alias("value_bytes"),
            F.min(
                when(col("key").isNotNull(), struct(negated_count, "key", "count"))
            ).alias("top"),
        )
    )
    peaks = (
        messages.groupBy(
            *_PARTITION_KEYS,
            floor_to(unix_millis("timestamp"), batch_interval_ms).alias("start_ms"),
        )
        .count()
        .groupBy(*_PARTITION_KEYS)
        .agg(F.min(struct(negated_count, "start_ms", "count")).alias("peak"))
    )
    return sizes.join(peaks, _PARTITION_KEYS).select(
        *_PARTITION_KEYS,
        "messages",
        "value_bytes",
        (col("messages") / F.sum("messages").over(Window.partitionBy("topic"))).alias(
            "topic_share"
        ),
        when(col("top").isNotNull(), printable(col("top.key"))).alias("top_key"),
        coalesce("top.count", lit(0)).alias("top_key_messages"),
        timestamp_millis("peak.start_ms").alias("peak_start"),
        col("peak.count").alias("peak_messages"),
    )


def latest_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return each consumer's latest ``next_offset`` per partition, even if an earlier commit had a higher offset."""
    latest_commit = F.max(struct("saved_at", "next_offset"))
    return commits.groupBy("reader", *_PARTITION_KEYS).agg(
        latest_commit["next_offset"].alias("next_offset")
    )


def unread_messages(
    messages: DataFrame, commits: DataFrame, consumer: str, topic: str
) -> DataFrame:
    """Return a topic's messages from a consumer's committed offsets onward.

    Partitions with no commit are read in full. The offsets, one per partition, are pushed down to the scan so
    that it skips consumed messages.
    """
    offsets = latest_committed_offsets(
        commits.filter((col("reader") == consumer) & (col("topic") == topic))
    )
    starting_offsets = dict(offsets.select("partition", "next_offset").collect())
    return messages.filter(
        (col("topic") == topic) & starting_offsets_filter(starting_offsets)
    )


def reader_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Report the unread message count and oldest unread timestamp per consumer and topic partition.

    Committed offsets split each partition into segments. Messages are counted once per segment, regardless of
    the number of consumers.
    """
    keys = ["reader", *_PARTITION_KEYS]
    offsets = materialize(latest_committed_offsets(commits), "reader-positions")
    boundaries = offsets.groupBy(*_PARTITION_KEYS).agg(
        collect_set("next_offset").alias("cuts")
    )
    segments = (
        lookup_join(messages, boundaries, _PARTITION_KEYS)
        .groupBy(
            *_PARTITION_KEYS,
            array_size(F.filter("cuts", lambda boundary: boundary <= col("offset"))),
        )
        .agg(
            count("*").alias("size"),
            F.min("offset").alias("start"),
            F.min("timestamp").alias("oldest"),
        )
    )
    is_unread = col("next_offset").isNull() | (col("start") >= col("next_offset"))
    return (
        segments.join(offsets.select("reader", "topic").distinct(), "topic")
        .join(offsets, keys, "left")
        .groupBy(*keys, "next_offset")
        .agg(
            F.sum(when(is_unread, col("size")).otherwise(0)).alias("unread"),
            F.min(when(is_unread, col("oldest"))).alias("oldest_unread"),
        )
    )


def blocked_partitions(decoded: DataFrame) -> DataFrame:
    """Find the offset where strict ingestion stops in each partition, and count valid messages before and after it."""
    statuses = materialize(
        decoded.select("partition", "offset", isnull("reason").alias("good")),
        "verdicts",
    )
    is_valid, offset = col("good"), col("offset")
    first_invalid = (
        statuses.filter(~is_valid)
        .groupBy("partition")
        .agg(F.min(offset).alias("first_bad_offset"))
    )
    is_blocked = coalesce(offset >= col("first_bad_offset"), lit(False))
    return (
        lookup_join(
            statuses, materialize(first_invalid, "first-bad-offsets"), ["partition"]
        )
        .groupBy("partition", "first_bad_offset")
        .agg(
            count_if(~is_blocked).alias("good_before"),
            count_if(is_valid & is_blocked).alias("good_blocked"),
            count_if(~is_valid).alias("bad"),
        )
    )


def schema_drift(messages: DataFrame) -> DataFrame:
    """List the top-level fields and JSON types in each topic's payloads, with first and last seen timestamps."""
    parsed = with_parsed_json(
        messages, "value", json_text.try_decode_utf8(col("value"))
    )
    return (
        parsed.select(
            "topic",
            "timestamp",
            explode(json_text.variant_to_map(col("value"))).alias("field", "member"),
        )
        .groupBy(
            "topic", "field", json_text.json_type(col("member")).alias("json_type")
        )
        .agg(
            count("*").alias("messages"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        .withColumn(
            "expected",
            col("field").isin(*TRADE_COLUMNS) & (col("json_type") == "string"),
        )
    )


def miskeyed_messages(messages: DataFrame) -> DataFrame:
    """Find messages whose key is not their JSON-encoded symbol, which may put them in the wrong partition."""
    parsed = with_parsed_json(
        messages, "value", json_text.try_decode_utf8(col("value"))
    )
    with_symbol = with_columns_once(
        parsed,
        symbol=json_text.get_string_value(
            json_text.variant_to_map(col("value"))["symbol"]
        ),
    )
    # Most keys match our JSON encoding byte for byte, so only the rest need to be parsed.
    candidates = with_symbol.filter(
        (col("symbol") != NULL_TEXT)
        & ~col("key").eqNullSafe(json_text.to_json_string(col("symbol")).cast("binary"))
    )
    key_symbol = json_text.get_string_value(col("key_json"))
    problem = when(col("key").isNull(), "no_key").when(
        key_symbol.isNull(), "not_json_string"
    )
    return (
        with_parsed_json(candidates, "key_json", json_text.try_decode_utf8(col("key")))
        .filter(~key_symbol.eqNullSafe(col("symbol")))
        .select(
            "partition",
            "offset",
            "symbol",
            problem.otherwise("other_symbol").alias("problem"),
            key_symbol.alias("key_symbol"),
        )
    )


def publish_delays(trades: DataFrame) -> DataFrame:
    """Compute exact percentiles of trade-to-publish latency, grouped by publish hour."""
    sent_ms = unix_millis("sent_at")
    delays = trades.groupBy(
        floor_to(sent_ms, HOUR).alias("hour_ms"),
        (sent_ms - col("time_ms")).alias("delay"),
    )
    histogram = materialize(delays.count(), "delay-histogram")
    slow_count = when(col("delay") > 10 * SECOND, col("count")).otherwise(0)
    tail_stats = histogram.groupBy("hour_ms").agg(
        F.max("delay").alias("max_ms"), F.sum(slow_count).alias("over_10s")
    )
    percentiles = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99}
    return (
        exact_percentiles(histogram, ["hour_ms"], "delay", percentiles)
        .join(tail_stats, "hour_ms")
        .select(
            timestamp_millis("hour_ms").alias("hour_start"),
            col("group_size").alias("trades"),
            *percentiles,
            "max_ms",
            "over_10s",
        )
    )


def out_of_order_stats(trades: DataFrame) -> DataFrame:
    """Summarize lateness per symbol, relative to the maximum trade time at lower offsets in the same partition."""
    times = materialize(
        trades.select("partition", "offset", "symbol", "time_ms"), "trade-times"
    )
    with_max_time = with_preceding_aggregates(
        times,
        ["partition"],
        "offset",
        OFFSETS_PER_BUCKET,
        greatest={"seen_ms": col("time_ms")},
    )
    lateness = greatest(col("seen_ms") - col("time_ms"), lit(0))
    thresholds = {
        "late": 0,
        "over_10s": 10 * SECOND,
        "over_2m": 2 * MINUTE,
        "over_1h": HOUR,
    }
    return with_max_time.groupBy("symbol").agg(
        count("*").alias("trades"),
        *(
            count_if(lateness > threshold).alias(name)
            for name, threshold in thresholds.items()
        ),
        F.max(lateness).alias("max_late_ms"),
    )
