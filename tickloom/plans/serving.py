"""Plans that serve the trade table to SQL clients and the dashboard."""

import logging
from datetime import UTC, datetime
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tickloom.functions.clock import to_millis
from tickloom.functions.values import epoch_millis
from tickloom.operators.trades import symbol_summary, trades_between
from tickloom.plans import inputs
from tickloom.schemas import ENVELOPE_SCHEMA, TRADE_SCHEMA
from tickloom.sources.catalog import Namespace
from tickloom.sources.datasets import dataset_path, read_dataset, stream_dataset
from tickloom.sources.landed_frames import land_frames, stream_landed_frames
from tickloom.sources.playback import Playback
from tickloom.sources.scratch import materialize, scratch_folder
from tickloom.streaming.dashboard import Dashboard
from tickloom.streaming.runner import await_queries
from tickloom.warehouse import Warehouse

log = logging.getLogger(__name__)

FRESHNESS_CHART = r"""
    SELECT symbol,
           count(*) AS row_count,
           timestamp_millis(max(if(timestamp RLIKE r'\A[0-9]{13}\z', try_cast(timestamp AS bigint), NULL)))
               AS newest_trade
    FROM prices
    WHERE symbol IS NOT NULL
    GROUP BY symbol
"""


def _register_prices_table(spark: SparkSession, data_dir: str) -> Namespace:
    """Register the trade files as the external table ``prices`` and return its namespace, unique to ``data_dir``."""
    path = dataset_path(data_dir, "stored_trades")
    namespace = Namespace(spark, f"market_{sha256(path.encode()).hexdigest()[:16]}")
    if not spark.catalog.databaseExists(namespace.name):
        namespace.create(scratch_folder(spark, "namespace"))
    namespace.register("prices", path, TRADE_SCHEMA)
    return namespace


def register_and_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the trade files as an external table, log the namespace's tables, and preview ten rows."""
    namespace = _register_prices_table(spark, data_dir)
    log.info(
        "Tables in %s: %s",
        namespace.name,
        ", ".join(table.name for table in namespace.tables()),
    )
    return namespace.preview("prices")


def list_namespace_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register trades, messages and frames in a new namespace and return their catalog metadata."""
    warehouse = Warehouse.scratch(spark)
    namespace = warehouse.namespace()
    for table_name, dataset in {
        "prices": "stored_trades",
        "messages": "price_messages",
        "frames": "feed_frames",
    }.items():
        path = dataset_path(data_dir, dataset)
        namespace.register(table_name, path, spark.read.parquet(path).schema.toDDL())
    return namespace.describe()


def trade_lookup(
    spark: SparkSession,
    data_dir: str,
    symbol: str = "AAPL",
    start: datetime = datetime(2025, 3, 10, tzinfo=UTC),
    end: datetime = datetime(2025, 3, 12, tzinfo=UTC),
) -> DataFrame:
    """Query the registered table for one symbol's trades in a time range, as a chart drill-down would."""
    return trades_between(
        _register_prices_table(spark, data_dir).table("prices"), symbol, start, end
    )


def sql_over_growing_table(
    spark: SparkSession,
    data_dir: str,
    chart_sql: str = FRESHNESS_CHART,
    first_append_until: datetime = datetime(2025, 3, 17, tzinfo=UTC),
) -> DataFrame:
    """Run ``chart_sql`` after each of two appends, without re-registering the table."""
    warehouse = Warehouse.scratch(spark)
    namespace = warehouse.register()
    records = inputs.stored_records(spark, data_dir)
    in_first_append = coalesce(
        epoch_millis(col("timestamp")) < to_millis(first_append_until), lit(False)
    )

    def append_and_refresh(refresh_number: int, new_records: DataFrame) -> DataFrame:
        warehouse.trades.append(new_records, f"append-{refresh_number}")
        return materialize(namespace.query(chart_sql), "chart").select(
            lit(refresh_number).alias("refresh"), "*"
        )

    return append_and_refresh(1, records.filter(in_first_append)).unionByName(
        append_and_refresh(2, records.filter(~in_first_append))
    )


def feed_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end: land the frames, publish, ingest, register the table and summarize it per symbol."""
    warehouse = Warehouse.scratch(spark)
    land_frames(read_dataset(spark, data_dir, "feed_frames"), warehouse.frames_path)
    frames = stream_landed_frames(spark, warehouse.frames_path)
    await_queries(warehouse.publisher().start(frames, warehouse.schedule("publish")))
    await_queries(
        warehouse.ingest().start(warehouse.topic.stream(), warehouse.schedule("ingest"))
    )
    return symbol_summary(warehouse.register().table(warehouse.settings.table_name))


def saved_dashboard_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trade table into the dashboard's bars and return the data points for all its charts."""
    warehouse = Warehouse.scratch(spark)
    dashboard = Dashboard(spark, warehouse.beside_table("dashboard"))
    await_queries(
        dashboard.start(
            stream_dataset(spark, data_dir, "stored_trades"),
            warehouse.schedule("dashboard"),
        )
    )
    return dashboard.result()


def serve_chart_tables(
    spark: SparkSession,
    data_dir: str,
    first_refresh: datetime = datetime(2025, 3, 25, 17, 30, tzinfo=UTC),
) -> DataFrame:
    """Update the hourly and daily chart tables from the topic and query them by name from a separate Spark session.

    That session reads twice: after the messages sent before ``first_refresh`` are processed, and again after the rest.
    """
    warehouse = Warehouse.scratch(spark)
    playback = Playback(spark, ENVELOPE_SCHEMA)
    chart_tables = warehouse.chart_tables()
    reader_session = spark.newSession()
    messages = inputs.price_topic(spark, data_dir).read()
    before_first_refresh = col("timestamp") < first_refresh
    snapshots_path = warehouse.path("seen-by-reader")
    for refresh_number, predicate in (
        (1, before_first_refresh),
        (2, ~before_first_refresh),
    ):
        for _ in playback.arrivals(messages.filter(predicate), "offset"):
            await_queries(
                chart_tables.start(playback.stream(), warehouse.schedule("charts"))
            )
        select_statements = (
            f"SELECT {refresh_number} AS refresh, '{name}' AS table_name, * FROM {warehouse.settings.namespace}.{name}"
            for name in chart_tables.NAMES
        )
        reader_session.sql(" UNION ALL ".join(select_statements)).write.parquet(
            snapshots_path, "append"
        )
    return spark.read.parquet(snapshots_path)
