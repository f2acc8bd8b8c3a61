from collections import Counter
from datetime import date

import pytest

from tests import by_hand
from tests.compare import assert_rows, rows_of
from tests.made_up import MONDAY, make_dataframe, message, make_trade_record, value_of
from tickloom import upkeep
from tickloom.functions.clock import DAY
from tickloom.plans import serving
from tickloom.sources import catalog
from tickloom.sources.scratch import session_settings
from tickloom.warehouse import Warehouse


def test_preview_returns_ten_stored_rows_on_every_run(spark, market):
    stored_rows = Counter(
        tuple(row.values()) for row in by_hand.rows(market, "stored_trades")
    )
    for _ in range(2):
        preview_rows = Counter(rows_of(serving.register_and_preview(spark, market)))
        assert preview_rows.total() == 10 and preview_rows <= stored_rows


def test_query_reads_appended_files_and_ignores_staged_files(spark):
    warehouse = Warehouse.scratch(spark)
    namespace = warehouse.register()
    assert namespace.preview("prices").isEmpty()
    warehouse.trades.append(
        make_dataframe(spark, "stored_trades", [make_trade_record()]), "done"
    )
    warehouse.trades.stage(
        make_dataframe(spark, "stored_trades", [make_trade_record("HIDDEN")]),
        "unfinished",
    )
    assert_rows(namespace.query("SELECT symbol FROM prices"), [("AAPL",)])
    assert spark.catalog.currentDatabase() == "default"


def test_temp_views_are_not_listed_and_drop_table_preserves_files(spark):
    warehouse = Warehouse.scratch(spark)
    warehouse.trades.append(
        make_dataframe(spark, "stored_trades", [make_trade_record()]), "only"
    )
    namespace = warehouse.register()
    spark.range(1).createOrReplaceTempView("bystander")
    assert [table.name for table in namespace.tables()] == ["prices"]
    spark.sql(f"DROP VIEW {namespace.name}.prices")
    spark.sql(f"DROP TABLE {namespace.name}_files.prices")
    assert namespace.describe().isEmpty()
    assert_rows(warehouse.trades.read(), [make_trade_record()])


def test_registered_table_reflects_latest_revision(spark):
    warehouse = Warehouse.scratch(spark)
    warehouse.trades.append(
        make_dataframe(
            spark,
            "stored_trades",
            [make_trade_record(), make_trade_record(time=MONDAY + DAY)],
        ),
        "first",
    )
    namespace = warehouse.register()
    replacement_df = make_dataframe(
        spark,
        "stored_trades",
        [make_trade_record("NEW"), make_trade_record("NEW", time=MONDAY + 2 * DAY)],
    )
    upkeep.rebuild_days(
        warehouse.trades, replacement_df, [date(2025, 3, day) for day in (10, 11, 12)]
    )
    assert_rows(namespace.table("prices"), rows_of(replacement_df))
    assert len(warehouse.trades.unused_folders()) == 2


def test_reader_sees_consistent_snapshot_after_each_catalog_statement(
    spark, monkeypatch
):
    warehouse = Warehouse.scratch(spark)
    reader_session = spark.newSession()
    table_name = f"{warehouse.register().name}.prices"
    daily_trades = [make_trade_record(time=MONDAY + day * DAY) for day in range(3)]
    warehouse.trades.append(
        make_dataframe(spark, "stored_trades", daily_trades), "first"
    )
    upkeep.compact_table(warehouse.trades)
    warehouse.trades.append(
        make_dataframe(spark, "stored_trades", daily_trades), "second"
    )
    pre_compaction_df = reader_session.table(table_name)
    snapshots = []
    original_sql = catalog._ServedTable._sql

    def execute_and_snapshot(served_table, statement):
        result = original_sql(served_table, statement)
        snapshots.append(rows_of(reader_session.table(table_name)))
        return result

    monkeypatch.setattr(catalog._ServedTable, "_sql", execute_and_snapshot)
    upkeep.compact_table(warehouse.trades, keep_from=date(2025, 3, 11))
    assert (
        snapshots == [sorted(daily_trades * 2)] * 2 + [sorted(daily_trades[1:] * 2)] * 2
    )
    assert_rows(pre_compaction_df, daily_trades * 2)


def test_date_filter_prunes_typed_table_partitions(spark, capsys):
    warehouse = Warehouse.scratch(spark)
    values = [
        value_of(make_trade_record(time=time))
        for time in (MONDAY, MONDAY + DAY, "soon")
    ]
    warehouse.typed_ingest().process(
        make_dataframe(spark, "price_messages", map(message, values, range(3))), "only"
    )
    namespace = warehouse.register()
    assert_rows(
        namespace.query("SELECT offset FROM prices_typed WHERE trade_date IS NULL"),
        [(2,)],
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        namespace.query(
            "SELECT * FROM prices_typed WHERE trade_date = '2025-03-10'"
        ).explain()
    assert (
        "2025-03-10"
        in capsys.readouterr()
        .out.split("PartitionFilters")[1]
        .split("PushedFilters")[0]
    )


def test_does_not_overwrite_managed_table_with_same_name(spark):
    warehouse = Warehouse.scratch(spark)
    namespace = warehouse.register()
    managed_table_name = f"{namespace.name}_files.taken"
    spark.sql("SELECT 1 AS id, 'old' AS trade_day").write.partitionBy(
        "trade_day"
    ).saveAsTable(managed_table_name)
    with pytest.raises(ValueError, match="not external"):
        namespace.serve("taken", warehouse.trades)
    assert_rows(spark.table(managed_table_name), [(1, "old")])
