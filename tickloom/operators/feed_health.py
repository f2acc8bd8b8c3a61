"""Feed health checks: connection statistics, subscription state and feed-to-topic reconciliation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lag,
    least,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from tickloom.functions import json_text
from tickloom.functions.clock import MINUTE, floor_to, integer_divide, utc_date
from tickloom.operators.rows import lookup_join, with_parsed_json
from tickloom.operators.sequences import asof_lookup
from tickloom.sources.scratch import materialize

_BUCKET_MICROS = 10 * MINUTE * 1000


def connection_health(parsed: DataFrame) -> DataFrame:
    """Return each connection's lifetime, frame counts by category and longest gap between frames.

    Frames are aggregated by timestamp, then by time bucket, then by connection, so a high-volume connection
    is distributed across tasks.
    """
    category = (
        when(col("frame_error").isNull(), "data_frames")
        .when(col("frame_type") == "ping", "pings")
        .when(col("frame_type") == "error", "errors")
        .otherwise("other_frames")
    )
    categories = ("data_frames", "pings", "errors", "other_frames")
    count_cols = (*categories, "elements")

    def merge_intervals(intervals: DataFrame, *keys: str) -> DataFrame:
        gap_us = col("first_us") - lag("last_us").over(
            Window.partitionBy(*keys).orderBy("first_us")
        )
        return (
            intervals.withColumn("silence_us", greatest("silence_us", gap_us))
            .groupBy(*keys)
            .agg(
                F.min("first_us").alias("first_us"),
                F.max("last_us").alias("last_us"),
                F.max("silence_us").alias("silence_us"),
                *(F.sum(name).alias(name) for name in count_cols),
            )
        )

    timestamp_stats = (
        parsed.groupBy("connection_id", unix_micros("received_at").alias("first_us"))
        .agg(
            *(count_if(category == name).alias(name) for name in categories),
            coalesce(F.sum(array_size("elements")), lit(0)).alias("elements"),
            when(count("*") > 1, 0).alias("silence_us"),
        )
        .withColumns(
            {
                "last_us": col("first_us"),
                "stretch": floor_to("first_us", _BUCKET_MICROS),
            }
        )
    )
    return merge_intervals(
        merge_intervals(timestamp_stats, "connection_id", "stretch"), "connection_id"
    ).select(
        "connection_id",
        timestamp_micros("first_us").alias("first_frame"),
        timestamp_micros("last_us").alias("last_frame"),
        *count_cols,
        integer_divide(col("silence_us"), 1000).alias("longest_silence_ms"),
    )


def subscription_changes(requests: DataFrame) -> DataFrame:
    """Parse valid requests into ``connection_id``, ``symbol``, ``at_us``, ``request_id`` and ``type``."""
    request = json_text.variant_to_map(col("payload"))
    changes = with_parsed_json(requests, "payload", col("payload")).select(
        "connection_id",
        json_text.get_string_value(request["symbol"]).alias("symbol"),
        unix_micros("sent_at").alias("at_us"),
        "request_id",
        json_text.get_string_value(request["type"]).alias("type"),
    )
    return changes.filter(
        col("symbol").isNotNull() & col("type").isin("subscribe", "unsubscribe")
    )


def subscribed_trades(frame_trades: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the trades whose symbol was subscribed on their connection when their frame arrived."""
    keys = ["connection_id", "symbol"]
    # A null symbol is also rendered as "None", but it is not a JSON string and must not match any request.
    trades = frame_trades.filter(col("symbol_json").startswith('"')).select(
        "frame_id", "position", *keys, unix_micros("received_at").alias("at_us")
    )
    trades = materialize(trades, "feed-trades")
    latest_requests = asof_lookup(
        trades, subscription_changes(requests), keys, "at_us", _BUCKET_MICROS
    )
    active_subscriptions = latest_requests.filter(col("latest.type") == "subscribe")
    subscribed_trades = lookup_join(
        trades, active_subscriptions.hint("merge"), [*keys, "at_us"], "inner"
    )
    return subscribed_trades.select(
        "frame_id", "position", "symbol", "latest.request_id"
    )


def reconcile_trades(feed_trades: DataFrame, topic_trades: DataFrame) -> DataFrame:
    """Count matched, feed-only and topic-only trades per symbol and day, including duplicates.

    Both sides are counted in one aggregation, which avoids a many-to-many join on duplicate trades.
    """
    trade_keys = ["symbol", "time_ms", "price", "volume"]
    feed_count = col("in_feed")
    topic_count = col("on_topic")
    matched = least(feed_count, topic_count)
    return (
        feed_trades.select(*trade_keys, lit(True).alias("from_feed"))
        .unionByName(topic_trades.select(*trade_keys, lit(False).alias("from_feed")))
        .groupBy(*trade_keys)
        .agg(
            count_if("from_feed").alias("in_feed"),
            count_if(~col("from_feed")).alias("on_topic"),
        )
        .groupBy("symbol", utc_date("time_ms").alias("trade_date"))
        .agg(
            F.sum(matched).alias("matched"),
            F.sum(feed_count - matched).alias("feed_only"),
            F.sum(topic_count - matched).alias("topic_only"),
        )
    )
