"""A deployment's topic, tables and checkpoints, all derived from its settings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickloom import upkeep
from tickloom.operators.messages import (
    REJECTED_MESSAGE_SCHEMA,
    decode_messages,
    valid_records,
)
from tickloom.operators.trades import TYPED_TRADE_SCHEMA, typed_trades
from tickloom.schemas import ENVELOPE_SCHEMA, TRADE_COLUMNS
from tickloom.settings import Settings
from tickloom.sources.catalog import Namespace
from tickloom.sources.delta import DeltaTable
from tickloom.sources.files import Location
from tickloom.sources.scratch import materialize, scratch_folder
from tickloom.sources.tables import Table
from tickloom.sources.topics import FolderTopic, KafkaTopic, Topic
from tickloom.streaming.closed_bars import ClosedBars
from tickloom.streaming.dashboard import ChartTables, Dashboard
from tickloom.streaming.ingest import Ingest
from tickloom.streaming.prices import LatestPrices, PriceJumps
from tickloom.streaming.publish import OnBadInput, Publisher
from tickloom.streaming.repair import Repair
from tickloom.streaming.retries import DeduplicatingIngest
from tickloom.streaming.runner import LiveJob, Schedule, await_queries
from tickloom.streaming.totals import (
    DailyBars,
    MinuteBars,
    SectorTurnover,
    SlidingVwap,
    TradeBursts,
)
from tickloom.streaming.unpublished import UnpublishedTrades

TOPIC_JOBS = {
    "minute_bars": MinuteBars,
    "closed_bars": ClosedBars,
    "daily_bars": DailyBars,
    "latest_prices": LatestPrices,
    "sliding_vwap": SlidingVwap,
    "trade_bursts": TradeBursts,
    "price_jumps": PriceJumps,
    "sector_turnover": SectorTurnover,
    "without_retries": DeduplicatingIngest,
}
LIVE_JOBS = TOPIC_JOBS | {"dashboard": Dashboard, "unpublished": UnpublishedTrades}


@dataclass(frozen=True)
class Warehouse:
    """Factory for the components of the feed-to-table pipeline, ensuring that all jobs use consistent paths."""

    spark: SparkSession
    settings: Settings

    @classmethod
    def scratch(cls, spark: SparkSession, **settings) -> Warehouse:
        """Create an empty temporary warehouse with a unique namespace. It lasts until the application exits."""
        return cls(
            spark,
            Settings(
                scratch_folder(spark, "warehouse"),
                namespace=f"market_{uuid4().hex}",
                **settings,
            ),
        )

    def path(self, *parts: str) -> str:
        return "/".join([self.settings.root, *parts])

    def beside_table(self, suffix: str) -> str:
        """Return the path of a dataset derived from the trade table or its topic."""
        return self.path(f"{self.settings.table_name}_{suffix}")

    def schedule(self, job_name: str, live: bool = False) -> Schedule:
        """Return a schedule with a per-job checkpoint. ``live`` jobs keep running; others drain the backlog and stop."""
        checkpoint = self.path("checkpoints", self.settings.table_name, job_name)
        return Schedule(checkpoint, self.settings.interval if live else None)

    @property
    def frames_path(self) -> str:
        return self.settings.frames_path or self.path("frames")

    @cached_property
    def topic(self) -> Topic:
        return self.topic_named(self.settings.topic)

    def topic_named(self, name: str) -> Topic:
        settings = self.settings
        if settings.brokers:
            return KafkaTopic(
                self.spark, settings.brokers, name, settings.messages_per_batch
            )
        folder = Location(self.spark, self.path("topics", name))
        # Create the folder up front, since a reader may start before the first message is published.
        folder.make_folder()
        return FolderTopic(
            self.spark, folder.path, name, files_per_batch=settings.files_per_batch
        )

    @cached_property
    def trades(self) -> Table | DeltaTable:
        settings = self.settings
        path = self.path(self.settings.table_name)
        schema = ", ".join(
            f"`{name}` string" for name in (*TRADE_COLUMNS, *settings.extra_fields)
        )
        if settings.table_format == "delta":
            return DeltaTable(self.spark, path, schema)
        return upkeep.get_trade_table(self.spark, path, schema, settings.keep_revisions)

    @property
    def maintained_trades(self) -> Table:
        """The trade table for maintenance jobs that rewrite it. Raises ``ValueError`` for Delta tables."""
        if isinstance(self.trades, DeltaTable):
            raise ValueError(
                "A Delta table is maintained with Delta's own OPTIMIZE, DELETE and VACUUM"
            )
        return self.trades

    @cached_property
    def typed_trades(self) -> Table | DeltaTable:
        if self.settings.table_format == "delta":
            return DeltaTable(
                self.spark, self.beside_table("typed"), TYPED_TRADE_SCHEMA, "trade_date"
            )
        return Table(
            self.spark,
            self.beside_table("typed"),
            TYPED_TRADE_SCHEMA,
            ("trade_date", col("trade_date")),
        )

    @cached_property
    def archive(self) -> Table:
        return upkeep.get_hourly_archive_table(self.spark, self.beside_table("archive"))

    @property
    def frame_quarantine(self) -> Table:
        return Table(self.spark, self.path("quarantine", "frames"), shared=True)

    def message_quarantine(self, job_name: str = "ingest") -> Table:
        path = self.path("quarantine", self.settings.table_name, job_name)
        return Table(self.spark, path, REJECTED_MESSAGE_SCHEMA, shared=True)

    @property
    def mended_messages(self) -> Table:
        return Table(self.spark, self.beside_table("mended"), ENVELOPE_SCHEMA)

    def with_repairs(self, messages: DataFrame) -> DataFrame:
        """Union topic messages with their repaired versions to get the complete input to the trade table."""
        if not self.mended_messages.exists():
            return messages
        min_offsets = materialize(
            messages.groupBy("partition").agg(F.min("offset").alias("first")),
            "first-offsets",
        )
        repaired = (
            self.mended_messages.read()
            .join(min_offsets, "partition")
            .filter(col("offset") >= col("first"))
        )
        return messages.unionByName(repaired.drop("first"))

    def publisher(
        self, on_bad_input: OnBadInput = OnBadInput.SKIP_ELEMENT
    ) -> Publisher:
        audit_table = Table(self.spark, self.path("frame_accounts"), shared=True)
        return Publisher(
            self.topic,
            self.frame_quarantine,
            audit_table,
            self.settings.symbols,
            on_bad_input,
        )

    def ingest(self, strict: bool = False) -> Ingest:
        return Ingest(
            self.trades,
            None if strict else self.message_quarantine(),
            self.settings.extra_fields,
        )

    def typed_ingest(self) -> Ingest:
        return Ingest(
            self.typed_trades, self.message_quarantine("typed"), shape=typed_trades
        )

    def live_job(self, name: str, **options) -> LiveJob:
        """Create a job from ``LIVE_JOBS`` with tables next to the trade table, and register its output in the catalog."""
        options_by_job = {
            "sector_turnover": {
                "instruments_path": self.settings.instruments_path
                or self.path("instruments")
            },
            "unpublished": {"symbols": self.settings.symbols},
        }
        job = LIVE_JOBS[name](
            self.spark,
            self.beside_table(name),
            **options_by_job.get(name, {}),
            **options,
        )
        self.namespace().serve(
            f"{self.settings.table_name}_{name}", job.table, job.query
        )
        return job

    def chart_tables(self) -> ChartTables:
        return ChartTables(self.namespace(), self.beside_table("charts"))

    def repair(self) -> None:
        """Repair newly quarantined messages whose trade data is intact, and append them to the trade table."""
        await_queries(
            Repair(self.ingest(), self.mended_messages).follow(
                self.message_quarantine(), self.schedule("repair")
            )
        )

    def audit(self) -> DataFrame:
        return upkeep.audit(self.trades.read(), self.with_repairs(self.topic.read()))

    def backfill(self) -> int:
        """Append topic records that are missing from the trade table, and return the number of rows appended.

        Stop the ingest job first. Its checkpoint is advanced past all merged messages so they are not ingested again.
        """
        appended_count = 0

        def backfill_batch(messages: DataFrame, label: str = "") -> None:
            nonlocal appended_count
            appended_count += upkeep.backfill(
                self.trades, self.with_repairs(messages), self.message_quarantine()
            ).count()

        schedule = self.schedule("ingest")
        if Location(self.spark, schedule.checkpoint).find("commits/[0-9]*"):
            topic_snapshot = materialize(self.topic.read(), "topic-so-far")
            await_queries(self.ingest().start(self.topic.stream(), schedule))
            backfill_batch(topic_snapshot)
        else:
            # Duplicates are counted across the whole topic, so the new checkpoint's first batch must contain all of it.
            unthrottled = Warehouse(
                self.spark,
                replace(self.settings, messages_per_batch=None, files_per_batch=None),
            )
            await_queries(schedule.start(unthrottled.topic.stream(), backfill_batch))
        return appended_count

    def rebuild(self, days: Sequence[date]) -> None:
        """Overwrite ``days`` in the trade table from the topic. The ingest job must have read all their messages."""
        messages = decode_messages(
            self.with_repairs(self.topic.read()), self.settings.extra_fields
        )
        upkeep.rebuild_days(self.maintained_trades, valid_records(messages), days)

    def namespace(self) -> Namespace:
        """Return the catalog namespace, creating it if it does not exist."""
        namespace = Namespace(self.spark, self.settings.namespace)
        namespace.create(self.path("namespaces", namespace.name))
        return namespace

    def register(self) -> Namespace:
        """Register the trade table and existing derived tables (mostly named ``<table>_<suffix>``) in the catalog.

        Subsequent writes to these tables through this warehouse are also reflected in the catalog.
        """
        namespace = self.namespace()
        table_name = self.settings.table_name
        namespace.serve(table_name, self.trades)
        existing_suffixes = {
            folder.removeprefix(f"{table_name}_")
            for folder in Location(self.spark, self.path()).find(f"{table_name}_*")
        }
        for suffix, table in {
            "typed": self.typed_trades,
            "archive": self.archive,
        }.items():
            if suffix in existing_suffixes:
                namespace.serve(f"{table_name}_{suffix}", table)
        for job_name in existing_suffixes & LIVE_JOBS.keys():
            self.live_job(job_name)
        if "charts" in existing_suffixes:
            self.chart_tables()
        return namespace
