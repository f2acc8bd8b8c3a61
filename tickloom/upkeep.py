"""Trade table maintenance: compaction, repair, aggregation and retention. Every job is safe to rerun."""

from collections.abc import Sequence
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    isnull,
    least,
    lit,
    timestamp_millis,
    unix_millis,
    when,
)

from tickloom.functions.clock import DAY, HOUR, utc_date
from tickloom.functions.values import UNKNOWN_DAY, trade_day
from tickloom.operators.bars import bar_schema, merge_bars, time_bars
from tickloom.operators.messages import (
    decode_messages,
    valid_records,
    rejected_messages,
    prune_valid_payloads,
)
from tickloom.operators.rows import lookup_join, repeat_rows
from tickloom.operators.trades import is_valid_record, valid_trades
from tickloom.schemas import TOTAL_TYPE, TRADE_COLUMNS, TRADE_SCHEMA
from tickloom.sources.scratch import materialize
from tickloom.sources.tables import Table


def get_trade_table(
    spark: SparkSession, path: str, schema: str = TRADE_SCHEMA, keep_revisions: int = 1
) -> Table:
    """Return the raw trade table (five string columns), appended unpartitioned and compacted by ``trade_day``.

    Compacted files are sorted so that lookups by symbol and time can skip row groups.
    """
    partition_spec = ("trade_day", trade_day(col("timestamp")))
    sort_columns = ("symbol", "timestamp")
    return Table(
        spark,
        path,
        schema,
        partition_spec,
        sort_columns,
        partition_appends=False,
        shared=True,
        keep_revisions=keep_revisions,
    )


def get_daily_bar_table(spark: SparkSession, path: str) -> Table:
    """Return the daily bar table. Each bar records the labels of the batches that created and last updated it."""
    schema = f"symbol string, start_ms bigint, {bar_schema()}, created_by string, revised_by string"
    return Table(spark, path, schema, ("trade_date", utc_date("start_ms")))


def get_hourly_archive_table(spark: SparkSession, path: str) -> Table:
    """Return the table of hourly totals for expired trades. Late trades for an archived hour add another row."""
    return Table(
        spark,
        path,
        f"symbol string, hour_start timestamp, trades bigint, volume {TOTAL_TYPE}",
    )


def _is_before(day: str, cutoff: date | None) -> bool:
    return cutoff is not None and day != UNKNOWN_DAY and day < cutoff.isoformat()


def compact_table(table: Table, keep_from: date | None = None) -> None:
    """Compact appended batches into a few files per affected day, and drop partitions before ``keep_from``.

    The result is committed atomically, and only if it has the expected row count. Ingestion can run concurrently.
    """
    folders = table.folders()
    appended_folders = [folder for folder in folders if not folder.revision]
    expired_days = [
        folder.partition
        for folder in folders
        if folder.revision and _is_before(folder.partition, keep_from)
    ]
    if not appended_folders and not expired_days:
        return
    new_records = table.read_folders(appended_folders)
    counts_by_day = {
        day: count
        for day, count in table.count_by_partition(new_records).items()
        if not _is_before(day, keep_from)
    }
    stored_records = table.read(counts_by_day)
    combined_records = stored_records.unionByName(
        new_records.filter(table.partition[1].isin(list(counts_by_day)))
    )
    expected_rows = stored_records.count() + sum(counts_by_day.values())
    table.replace(
        combined_records,
        f"compact-{uuid4().hex}",
        expired_days,
        absorbed=appended_folders,
        expected_rows=expected_rows,
    )


def _count_record_occurrences(
    table_records: DataFrame, topic_records: DataFrame
) -> DataFrame:
    """Count each distinct record's occurrences as ``in_table`` and ``on_topic``, for the days the topic covers.

    The topic retains only recent days, so most of the table is filtered out before the shuffle.
    """
    day = trade_day(col("timestamp")).alias("trade_day")
    topic_days = materialize(topic_records.select(day).distinct(), "topic-days")
    table_records = lookup_join(
        table_records.select(*TRADE_COLUMNS, day, lit(False).alias("sent")),
        topic_days,
        ["trade_day"],
        "left_semi",
    )
    return (
        table_records.unionByName(
            topic_records.select(*TRADE_COLUMNS, day, lit(True).alias("sent"))
        )
        .groupBy("trade_day", *TRADE_COLUMNS)
        .agg(
            count_if(~col("sent")).alias("in_table"), count_if("sent").alias("on_topic")
        )
    )


def audit(table_records: DataFrame, messages: DataFrame) -> DataFrame:
    """Count matched, topic-only and table-only records for each day present in the topic."""
    topic_records = materialize(
        valid_records(decode_messages(messages)).select(*TRADE_COLUMNS), "topic-records"
    )
    matched_count = least("in_table", "on_topic")
    return (
        _count_record_occurrences(table_records, topic_records)
        .groupBy("trade_day")
        .agg(
            F.sum(matched_count).alias("matched"),
            F.sum(col("on_topic") - matched_count).alias("topic_only"),
            F.sum(col("in_table") - matched_count).alias("table_only"),
        )
    )


def backfill(table: Table, messages: DataFrame, quarantine: Table) -> DataFrame:
    """Append and return the records in ``messages`` that are missing from the table, preserving genuine duplicates.

    Only the five string trade columns are compared and written; extra columns stay null. Invalid messages are
    quarantined unless they are already in ``quarantine``.
    """
    label = f"backfill-{uuid4().hex}"
    decoded = materialize(
        prune_valid_payloads(decode_messages(messages)), "decoded-messages"
    )
    rejected = rejected_messages(decoded).join(
        quarantine.read(), ["topic", "partition", "offset"], "left_anti"
    )
    quarantine.append(rejected.hint("rebalance"), label)
    counts = _count_record_occurrences(table.read(), valid_records(decoded))
    missing_counts = counts.select(
        *TRADE_COLUMNS, (col("on_topic") - col("in_table")).alias("copies")
    )
    missing_records = materialize(
        repeat_rows(missing_counts, "copies"), "missing-records"
    )
    table.append(missing_records, label)
    return missing_records


def rebuild_days(table: Table, records: DataFrame, days: Sequence[date]) -> None:
    """Overwrite the partitions for ``days`` from ``records``. A day with no records ends up empty."""
    compact_table(table)
    partitions = [day.isoformat() for day in days]
    new_records = records.select(*table.read([]).columns).filter(
        trade_day(col("timestamp")).isin(partitions)
    )
    table.replace(new_records, f"rebuild-{uuid4().hex}", partitions)


def compare_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare daily row counts and distinct symbol counts between two snapshots of the trade table."""

    def count_by_day(records: DataFrame, suffix: str) -> DataFrame:
        return records.groupBy(trade_day(col("timestamp")).alias("trade_day")).agg(
            F.count("*").alias(f"rows_{suffix}"),
            count_distinct("symbol").alias(f"symbols_{suffix}"),
        )

    joined = (
        count_by_day(before, "before")
        .join(count_by_day(after, "after"), "trade_day", "full")
        .fillna(0)
    )
    return joined.select(
        "trade_day", "rows_before", "rows_after", "symbols_before", "symbols_after"
    )


def merge_into_daily_bars(table: Table, trades: DataFrame, label: str) -> None:
    """Upsert daily bars from a batch of valid trades, rewriting only the affected days. Idempotent per ``label``."""
    merge_keys = ("symbol", "start_ms")
    provenance = [
        coalesce(F.max("created_by"), lit(label)).alias("created_by"),
        when(bool_or(isnull("revised_by")), label)
        .otherwise(F.max("revised_by"))
        .alias("revised_by"),
    ]
    null_label = lit(None).cast("string")
    bars = time_bars(trades, DAY).withColumns(
        {"created_by": null_label, "revised_by": null_label}
    )
    table.upsert(
        bars,
        label,
        lambda combined_bars: merge_bars(combined_bars, *merge_keys, extra=provenance),
    )


def archive_expired_trades(table: Table, archive: Table, cutoff: date) -> None:
    """Archive valid trades dated before ``cutoff`` as hourly totals, then delete them. Invalid rows are kept.

    Totals are staged before any trade is deleted and committed afterwards. If a run fails at any point, the next
    run recovers so that each trade is counted exactly once.
    """
    for pending_label in set(table.labels("expire-")) - set(archive.labels("expire-")):
        archive.finish(pending_label)
    compact_table(table)
    expired_days = [day for day in table.partitions() if _is_before(day, cutoff)]
    old_records = table.read(expired_days)
    expired_trades = valid_trades(old_records)
    if expired_trades.isEmpty():
        return
    label = f"expire-{uuid4().hex}"
    hourly_totals = time_bars(expired_trades, HOUR).select(
        "symbol", timestamp_millis("start_ms").alias("hour_start"), "trades", "volume"
    )
    archive.stage(hourly_totals, label)
    table.replace(old_records.filter(~is_valid_record()), label, expired_days)
    archive.finish(label)


def build_retention_report(records: DataFrame, archived_totals: DataFrame) -> DataFrame:
    """Report retained row counts, and the trade count and volume they represent, per symbol, day and storage tier."""
    live_tier = valid_trades(records).select(
        "symbol", "time_ms", lit("live").alias("tier"), lit(1).alias("trades"), "volume"
    )
    archive_tier = archived_totals.select(
        "symbol",
        unix_millis("hour_start").alias("time_ms"),
        lit("archive").alias("tier"),
        "trades",
        "volume",
    )
    return (
        live_tier.unionByName(archive_tier)
        .groupBy("symbol", utc_date("time_ms").alias("trade_date"), "tier")
        .agg(
            F.count("*").alias("rows_kept"),
            F.sum("trades").alias("trades"),
            F.sum("volume").alias("volume"),
        )
    )
