"""Streaming jobs for the latest price per symbol and for price jump alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, timestamp_millis
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.rows import spread
from tickloom.operators.sequences import with_preceding_aggregates
from tickloom.operators.topic_health import OFFSETS_PER_BUCKET
from tickloom.operators.trades import message_trades
from tickloom.schemas import AMOUNT_TYPE
from tickloom.sources.scratch import cached
from tickloom.sources.tables import Table
from tickloom.streaming.runner import LiveJob, Schedule


class LatestPrices(LiveJob):
    """Maintains one row per symbol with its latest trade and trade count.

    Spark's state store holds the running aggregates, and each batch upserts the symbols that changed.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            f"symbol string, trade_time timestamp, price {AMOUNT_TYPE}, volume {AMOUNT_TYPE}, "
            "partition int, offset bigint, trades bigint"
        )
        self.table = Table(spark, f"{path}/prices", schema)

    @staticmethod
    def _most_advanced(prices: DataFrame) -> DataFrame:
        latest_state = max_by(struct(*prices.drop("symbol").columns), "trades")
        return (
            prices.groupBy("symbol")
            .agg(latest_state.alias("figures"))
            .select("symbol", "figures.*")
        )

    def start(self, messages: DataFrame, schedule: Schedule) -> StreamingQuery:
        trade = struct(
            timestamp_millis("time_ms").alias("trade_time"),
            "partition",
            "offset",
            "price",
            "volume",
        )
        updates = (
            message_trades(messages)
            .groupBy("symbol")
            .agg(F.max(trade).alias("latest"), count("*").alias("trades"))
            .select("symbol", "latest.*", "trades")
        )
        return schedule.start(updates, self.process, "update")

    def process(self, updates: DataFrame, label: str) -> None:
        self.table.upsert(updates, label, self._most_advanced)


class PriceJumps(LiveJob):
    """Emits an alert when a price moves at least ``percent`` from the symbol's previous trade in the same partition.

    Each partition must arrive in offset order. The last price per symbol and partition is stored in a table
    rather than in per-key state, so a backlog for a single hot symbol is still distributed across tasks.
    """

    _KEYS = ("partition", "symbol")

    def __init__(self, spark: SparkSession, path: str, percent: int = 2):
        trade_schema = f"partition int, offset bigint, symbol string, trade_time timestamp, price {AMOUNT_TYPE}"
        alert_schema = (
            f"{trade_schema}, previous_offset bigint, previous_price {AMOUNT_TYPE}"
        )
        self.last_prices = Table(spark, f"{path}/last_prices", trade_schema)
        self.table = Table(spark, f"{path}/alerts", alert_schema)
        self.percent = percent

    def process(self, messages: DataFrame, label: str) -> None:
        new_trades = message_trades(spread(messages)).select(
            "partition",
            "offset",
            "symbol",
            timestamp_millis("time_ms").alias("trade_time"),
            "price",
        )
        # Write the alerts first, because they cannot be recomputed once the last prices are overwritten.
        with cached(new_trades.unionByName(self.last_prices.read())) as trades:
            self.table.append(self._jumps(trades).hint("rebalance"), label)
            latest = trades.groupBy(*self._KEYS).agg(
                F.max(struct("offset", "trade_time", "price")).alias("last")
            )
            self.last_prices.replace(latest.select(*self._KEYS, "last.*"), label)

    def _jumps(self, trades: DataFrame) -> DataFrame:
        aggregates = {"previous": struct("offset", "price")}
        prev_price = col("previous.price")
        return (
            with_preceding_aggregates(
                trades, self._KEYS, "offset", OFFSETS_PER_BUCKET, greatest=aggregates
            )
            .filter(F.abs(col("price") - prev_price) * 100 >= prev_price * self.percent)
            .select(
                *trades.columns,
                col("previous.offset").alias("previous_offset"),
                prev_price.alias("previous_price"),
            )
        )
