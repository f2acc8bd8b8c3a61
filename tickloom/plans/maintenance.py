"""Table maintenance plans, run on a scratch copy to leave the source data unchanged."""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tickloom import upkeep
from tickloom.functions.clock import utc_date
from tickloom.operators.bars import OHLC_COLUMNS, with_prices
from tickloom.operators.messages import decode_messages, valid_records
from tickloom.operators.trades import message_trades
from tickloom.plans import inputs
from tickloom.schemas import ENVELOPE_SCHEMA, TRADE_SCHEMA
from tickloom.sources.playback import Playback
from tickloom.sources.scratch import scratch_folder, session_settings
from tickloom.sources.tables import Table
from tickloom.streaming.runner import await_queries
from tickloom.warehouse import Warehouse

# Minimum file count and maximum rows per file when writing the small files to compact.
_SMALL_FILES = 100
_SMALL_FILE_ROWS = 100_000


def _copy_partitioned_by_day(spark: SparkSession, data_dir: str) -> Table:
    table = upkeep.get_trade_table(
        spark, scratch_folder(spark, "trades-by-day"), keep_revisions=0
    )
    table.replace(inputs.stored_records(spark, data_dir), "copy")
    return table


def compact_trade_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trades as many small files, compact them into a few files per day, and return the result."""
    table = Warehouse.scratch(spark, keep_revisions=0).trades
    records = inputs.stored_records(spark, data_dir)
    rows_per_file = min(max(records.count() // _SMALL_FILES, 1), _SMALL_FILE_ROWS)
    with session_settings(
        spark, {"spark.sql.files.maxRecordsPerFile": str(rows_per_file)}
    ):
        table.append(records, "landed-files")
    upkeep.compact_table(table)
    return table.read_folders(table.folders(), f"trade_day string, {TRADE_SCHEMA}")


def maintain_live_table(
    spark: SparkSession,
    data_dir: str,
    upkeep_at: datetime = datetime(2025, 3, 26, tzinfo=UTC),
    keep_from: date = date(2025, 3, 25),
    batches: int = 3,
) -> DataFrame:
    """Ingest the topic into the user-facing table, pausing once to compact it and drop expired days."""
    warehouse = Warehouse.scratch(spark, keep_revisions=0)
    playback = Playback(spark, ENVELOPE_SCHEMA)
    namespace = warehouse.register()
    messages = inputs.price_topic(spark, data_dir).read()
    before_maintenance = col("timestamp") < upkeep_at

    def run_ingest(new_messages: DataFrame, num_batches: int) -> None:
        for _ in playback.arrivals(new_messages, "timestamp", num_batches):
            await_queries(
                warehouse.ingest().start(
                    playback.stream(), warehouse.schedule("ingest")
                )
            )

    run_ingest(messages.filter(before_maintenance), batches)
    upkeep.compact_table(warehouse.trades, keep_from)
    run_ingest(messages.filter(~before_maintenance), 1)
    return namespace.query("SELECT * FROM prices")


def backfill_missing_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing trades from the topic into the trade table and return the appended rows."""
    warehouse = Warehouse.scratch(spark)
    warehouse.trades.append(inputs.stored_records(spark, data_dir), "copy")
    messages = inputs.price_messages(spark, data_dir)
    return upkeep.backfill(warehouse.trades, messages, warehouse.message_quarantine())


def rebuild_trade_days(
    spark: SparkSession,
    data_dir: str,
    days: Sequence[date] = (date(2025, 3, 24), date(2025, 3, 25)),
) -> DataFrame:
    """Rebuild the trade table's partitions for ``days`` from the topic and compare every day before and after."""
    table = _copy_partitioned_by_day(spark, data_dir)
    upkeep.rebuild_days(
        table,
        valid_records(decode_messages(inputs.price_messages(spark, data_dir))),
        days,
    )
    return upkeep.compare_days(inputs.stored_records(spark, data_dir), table.read())


def merge_daily_bars(
    spark: SparkSession,
    data_dir: str,
    sent_from: datetime = datetime(2025, 3, 25, 17, tzinfo=UTC),
) -> DataFrame:
    """Store daily bars from the trade table, then upsert bars from messages sent at or after ``sent_from``."""
    table = upkeep.get_daily_bar_table(spark, scratch_folder(spark, "daily-bars"))
    upkeep.merge_into_daily_bars(table, inputs.stored_trades(spark, data_dir), "stored")
    new_messages = inputs.price_messages(spark, data_dir).filter(
        col("timestamp") >= sent_from
    )
    upkeep.merge_into_daily_bars(table, message_trades(new_messages), "increment")
    outcome = (
        when(col("created_by") == "increment", "inserted")
        .when(col("revised_by") == "increment", "updated")
        .otherwise("kept")
    )
    return with_prices(table.read()).select(
        "symbol",
        utc_date("start_ms").alias("trade_date"),
        *OHLC_COLUMNS,
        outcome.alias("outcome"),
    )


def expire_old_trades(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 3, 17)
) -> DataFrame:
    """Roll up trades before ``cutoff`` into an hourly archive and return a retention report for both tables."""
    table = _copy_partitioned_by_day(spark, data_dir)
    archive = upkeep.get_hourly_archive_table(spark, scratch_folder(spark, "archive"))
    upkeep.archive_expired_trades(table, archive, cutoff)
    return upkeep.build_retention_report(table.read(), archive.read())
