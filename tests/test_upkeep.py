from datetime import date

import pytest

from tests.compare import assert_rows
from tests.made_up import (
    MONDAY,
    make_dataframe,
    message,
    make_trade_record,
    trades,
    value_of,
)
from tickloom import upkeep
from tickloom.functions.clock import DAY
from tickloom.operators.bars import with_prices
from tickloom.settings import Settings
from tickloom.warehouse import Warehouse

TUESDAY = MONDAY + DAY


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, Settings(str(tmp_path)))


def make_compacted_table(warehouse, records):
    warehouse.trades.append(
        make_dataframe(warehouse.spark, "stored_trades", records), "first"
    )
    upkeep.compact_table(warehouse.trades)
    return warehouse.trades


def test_compaction_rewrites_only_partitions_with_new_rows(spark, warehouse):
    records = [
        make_trade_record(),
        make_trade_record(),
        make_trade_record(time=TUESDAY),
        make_trade_record(None, None, None, None, None),
    ]
    table = make_compacted_table(warehouse, records)
    original_partitions = table.partitions()
    for _ in range(2):
        table.append(
            make_dataframe(spark, "stored_trades", [make_trade_record("LATE")] * 3),
            "second",
        )
        upkeep.compact_table(table)
    assert_rows(table.read(), records + [make_trade_record("LATE")] * 3)
    assert [
        day
        for day, folder in table.partitions().items()
        if folder != original_partitions[day]
    ] == ["2025-03-10"]
    assert len(table.read().inputFiles()) == 3


def test_compaction_applies_retention_to_registered_table_and_removes_stale_files(
    spark, tmp_path
):
    warehouse = Warehouse(
        spark, Settings(str(tmp_path), namespace=tmp_path.name, keep_revisions=0)
    )
    namespace = warehouse.register()
    retained = [make_trade_record(time=TUESDAY), make_trade_record(time="soon")]
    table = make_compacted_table(warehouse, [make_trade_record(price="nan"), *retained])
    for label in ("second", "third"):
        table.append(
            make_dataframe(spark, "stored_trades", [make_trade_record(), *retained]),
            label,
        )
    for _ in range(2):
        upkeep.compact_table(table, keep_from=date(2025, 3, 11))
        assert_rows(namespace.table("prices"), retained * 3)
        assert (
            len(list(tmp_path.rglob("*.parquet"))) == 2 and not table.unused_folders()
        )
    for label in ("third", "fourth"):
        table.append(
            make_dataframe(spark, "stored_trades", [make_trade_record("OLD")]), label
        )
    assert_rows(namespace.table("prices"), [*retained * 3, make_trade_record("OLD")])


def test_backfill_adds_only_missing_occurrences_and_is_idempotent(spark, warehouse):
    stored_records = [
        make_trade_record(),
        make_trade_record(volume=None),
        make_trade_record("ZED"),
        make_trade_record("ZED"),
    ]
    warehouse.trades.append(
        make_dataframe(spark, "stored_trades", stored_records), "stored"
    )
    topic_records = [
        make_trade_record(),
        make_trade_record(),
        make_trade_record(),
        make_trade_record(price="100.0"),
        make_trade_record(volume=None),
        make_trade_record("ZED"),
    ]
    values = [*map(value_of, topic_records), None]
    messages_df = make_dataframe(
        spark,
        "price_messages",
        [message(value, offset) for offset, value in enumerate(values)],
    )
    missing_records = [
        make_trade_record(),
        make_trade_record(),
        make_trade_record(price="100.0"),
    ]
    assert_rows(
        upkeep.backfill(warehouse.trades, messages_df, warehouse.message_quarantine()),
        missing_records,
    )
    assert upkeep.backfill(
        warehouse.trades, messages_df, warehouse.message_quarantine()
    ).isEmpty()
    assert_rows(warehouse.trades.read(), stored_records + missing_records)
    assert_rows(
        warehouse.message_quarantine().read().select("offset", "reason"),
        [(6, "null_value")],
    )


def test_rebuild_clears_days_missing_from_the_topic(spark, warehouse):
    table = make_compacted_table(
        warehouse,
        [
            make_trade_record(),
            make_trade_record(time=TUESDAY),
            make_trade_record(time=TUESDAY + DAY),
        ],
    )
    source_df = make_dataframe(
        spark,
        "stored_trades",
        [make_trade_record("NEW"), make_trade_record("IGNORED", time=TUESDAY + DAY)],
    )
    for _ in range(2):
        upkeep.rebuild_days(table, source_df, [date(2025, 3, 10), date(2025, 3, 11)])
    assert_rows(
        table.read(), [make_trade_record("NEW"), make_trade_record(time=TUESDAY + DAY)]
    )


def test_incremental_merge_into_daily_bars_is_idempotent(spark, tmp_path):
    table = upkeep.get_daily_bar_table(spark, str(tmp_path))
    upkeep.merge_into_daily_bars(
        table,
        trades(
            spark,
            [make_trade_record(price=5, time=MONDAY + 9), make_trade_record("ZED")],
        ),
        "base",
    )
    for _ in range(2):
        upkeep.merge_into_daily_bars(
            table, trades(spark, [make_trade_record(price=7, time=MONDAY + 1)]), "late"
        )
    bars_df = with_prices(table.read()).select(
        "symbol", "open", "close", "trades", "created_by", "revised_by"
    )
    assert_rows(
        bars_df,
        [("AAPL", 7, 5, 2, "base", "late"), ("ZED", 100, 100, 1, "base", "base")],
    )


@pytest.mark.parametrize("failing", ["trades", "archive"])
def test_expired_trades_are_archived_exactly_once_after_commit_failure(
    spark, warehouse, monkeypatch, failing
):
    retained = [
        make_trade_record(price="nan"),
        make_trade_record(time=TUESDAY),
        make_trade_record(time="soon"),
    ]
    table = make_compacted_table(
        warehouse, [make_trade_record(volume=2), make_trade_record(volume=3), *retained]
    )

    def fail_commit(*args):
        raise OSError("connection lost")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(getattr(warehouse, failing), "finish", fail_commit)
        upkeep.archive_expired_trades(table, warehouse.archive, date(2025, 3, 11))
    table.append(
        make_dataframe(spark, "stored_trades", [make_trade_record(volume=4)]), "late"
    )
    for _ in range(2):
        upkeep.archive_expired_trades(table, warehouse.archive, date(2025, 3, 11))
    assert_rows(table.read(), retained)
    assert_rows(
        warehouse.archive.read().groupBy("symbol").sum("trades", "volume"),
        [("AAPL", 3, 9)],
    )
