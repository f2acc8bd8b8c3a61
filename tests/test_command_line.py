import re
from pathlib import Path

import pytest

from tests.compare import assert_rows
from tests.made_up import MONDAY, element, make_frame, make_trade_payload
from tests.streams import deliver
from tickloom import cli
from tickloom.functions.clock import DAY
from tickloom.session import session_options
from tickloom.settings import Settings
from tickloom.sources.datasets import dataset_path
from tickloom.warehouse import Warehouse


@pytest.fixture
def root(spark, tmp_path, monkeypatch) -> Path:
    """Return the root directory of a deployment with two published trades for a subscribed symbol."""
    monkeypatch.setattr(cli, "build_session", lambda *args: spark)
    environment = {
        "SOURCE_BUCKET": str(tmp_path),
        "DELTA_TABLE_NAME": "ticks",
        "TABLE_NAMESPACE": tmp_path.name,
    }
    for name, value in environment.items():
        monkeypatch.setenv(name, value)
    (tmp_path / "frames").mkdir()
    (tmp_path / "frames" / "first.txt").write_text(
        make_trade_payload(element(), element("OTHER"), element(time=MONDAY + DAY))
    )
    cli.main(["publish", "--once"])
    return tmp_path


def run_and_read_output(spark, root, *command):
    output_path = str(root / f"answer-{len(list(root.glob('answer-*')))}")
    cli.main([*command, "--output", output_path])
    return spark.read.parquet(output_path)


def test_pipeline_end_to_end_from_frames_to_sql(spark, root, capsys):
    for command in (
        ["ingest", "--once"],
        ["ingest-typed", "--once"],
        ["backfill"],
        ["register"],
        ["replay", "copy"],
    ):
        cli.main(command)
    stdout = capsys.readouterr().out
    assert (
        "Appended 0 rows" in stdout
        and "|AAPL" in stdout
        and f"{root.name}.ticks_typed" in stdout
    )
    counts_sql = "SELECT (SELECT count(*) FROM ticks) AS stored, count(DISTINCT trade_date) AS days FROM ticks_typed"
    assert_rows(run_and_read_output(spark, root, "sql", counts_sql), [(2, 2)])
    cli.main(["dashboard", "--once"])
    assert_rows(
        run_and_read_output(
            spark,
            root,
            "sql",
            "SELECT value FROM ticks_dashboard WHERE chart = 'day_volume'",
        ),
        [(1.0,)],
    )
    assert spark.read.parquet(str(root / "topics" / "copy")).count() == 2


def test_maintenance_commands(spark, root):
    cli.main(["repair"])
    assert_rows(
        run_and_read_output(spark, root, "audit"),
        [("2025-03-10", 0, 1, 0), ("2025-03-11", 0, 1, 0)],
    )
    for command in (
        ["backfill"],
        ["compact"],
        ["rebuild", "2025-03-11"],
        ["expire", "2025-03-11"],
        ["compact"],
    ):
        cli.main(command)
    tiers_sql = "SELECT timestamp, (SELECT sum(trades) FROM ticks_archive) AS archived FROM ticks"
    assert_rows(
        run_and_read_output(spark, root, "sql", tiers_sql), [(str(MONDAY + DAY), 1)]
    )


def test_ingest_with_inline_maintenance_deletes_replaced_files(
    spark, root, monkeypatch
):
    monkeypatch.setenv("KEEP_REVISIONS", "0")
    cli.main(["ingest", "--once", "--compact-every", "1", "--keep-from", "2025-03-11"])
    assert_rows(
        run_and_read_output(spark, root, "sql", "SELECT timestamp FROM ticks"),
        [(str(MONDAY + DAY),)],
    )
    assert len(list((root / "ticks").rglob("*.parquet"))) == 1
    cli.main(["dashboard", "--once"])
    assert_rows(
        run_and_read_output(
            spark,
            root,
            "sql",
            "SELECT value FROM ticks_dashboard WHERE chart = 'daily_trades'",
        ),
        [(1.0,)],
    )


def test_ingest_does_not_duplicate_backfilled_rows(spark, root):
    # The first backfill runs with no checkpoint, as if it had been lost. The second runs with one that lags the topic.
    for expected_count in (2, 3):
        cli.main(["backfill"])
        cli.main(["ingest", "--once"])
        assert spark.table(f"{root.name}.ticks").count() == expected_count
        (root / "frames" / f"{expected_count}.txt").write_text(
            make_trade_payload(element())
        )
        cli.main(["publish", "--once"])


def test_compaction_does_not_duplicate_rebuilt_rows(spark, root):
    for command in (["ingest", "--once"], ["rebuild", "2025-03-10"], ["compact"]):
        cli.main(command)
    assert_rows(
        run_and_read_output(spark, root, "sql", "SELECT timestamp FROM ticks"),
        [(str(MONDAY),), (str(MONDAY + DAY),)],
    )


def test_dump_writes_to_console_and_files(spark, root, capsys):
    cli.main(["dump", "--once", "--from-start"])
    cli.main(["dump", "--once", "--from-start", "--text-folder", str(root / "lines")])
    stdout_lines = capsys.readouterr().out.splitlines()
    assert len(stdout_lines) == 2 and all(
        re.match(r'price:\d+:\d+: key="AAPL" value=\{', line) for line in stdout_lines
    )
    assert_rows(
        spark.read.text(str(root / "lines")), [(line,) for line in stdout_lines]
    )


def test_dump_starts_at_latest_offset_and_resumes(spark, root, capsys):
    file_dump_command = ["dump", "--once", "--text-folder", str(root / "lines")]
    (root / "frames" / "second.txt").write_text(make_trade_payload(element("META")))
    for command in (
        ["dump", "--once"],
        file_dump_command,
        ["publish", "--once"],
        file_dump_command,
    ):
        cli.main(command)
    assert not capsys.readouterr().out
    assert [
        row.value.split()[1] for row in spark.read.text(str(root / "lines")).collect()
    ] == ['key="META"']


def test_chart_tables_are_visible_in_catalog_across_sessions(spark, root):
    for command in ("ingest", "dashboard", "charts"):
        cli.main([command, "--once"])
    new_session = spark.newSession()
    table_names = {
        row.tableName
        for row in new_session.sql(f"SHOW TABLES IN {root.name}")
        .filter("NOT isTemporary")
        .collect()
    }
    assert table_names == {"ticks", "ticks_dashboard", "chart_hourly", "chart_daily"}
    assert_rows(
        new_session.sql(f"SELECT symbol, price, volume FROM {root.name}.chart_daily"),
        [("AAPL", 100, 1)] * 2,
    )


def test_streaming_results_can_be_queried(spark, root, odd_market, monkeypatch):
    monkeypatch.setenv("INSTRUMENTS_PATH", dataset_path(odd_market, "instruments"))
    deliver(
        root / "frame_table",
        "feed_frames",
        [make_frame(make_trade_payload(element("META")))],
    )
    cli.main(["follow", "daily_bars", "--once"])
    cli.main(["follow", "sector_turnover", "--once"])
    cli.main(["watch-publisher", str(root / "frame_table"), "--once", "--final"])
    query = """
        SELECT symbol FROM ticks_daily_bars
        UNION ALL SELECT sector FROM ticks_sector_turnover
        UNION ALL SELECT symbol FROM ticks_unpublished
    """
    assert_rows(
        run_and_read_output(spark, root, "sql", query),
        [("AAPL",), ("AAPL",), ("Fruit",), ("Fruit",), ("META",)],
    )


def test_plans_are_listed_and_run(spark, odd_market, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda *args: spark)
    cli.main(["plans"])
    cli.main(["report", "symbol_coverage", odd_market, "--rows", "100"])
    stdout = capsys.readouterr().out
    assert "minute_bars" in stdout and "SILENT" in stdout


def test_missing_source_bucket_exits_with_clear_error(monkeypatch):
    monkeypatch.delenv("SOURCE_BUCKET", raising=False)
    with pytest.raises(SystemExit, match="SOURCE_BUCKET"):
        cli.main(["register"])


def test_settings_for_kafka_and_object_storage(spark):
    # Hosts and credentials are dummy values.
    settings = Settings.from_environment(
        {
            "SOURCE_BUCKET": "lake",
            "KAFKA_SERVERS": "one:9092, two:9092",
            "MAX_MESSAGES_PER_BATCH": "1000",
            "TABLE_FORMAT": "delta",
            "SYMBOLS": "*",
            "SPARK_PACKAGES": "made.up:topic:1.0, made.up:table:2.0",
            "MINIO_ENDPOINT": "http://storage:9000",
            "MINIO_ACCESS_KEY": "made-up-user",
            "MINIO_SECRET_KEY": "made-up-secret",
        }
    )
    warehouse = Warehouse(spark, settings)
    assert warehouse.trades.path == "s3a://lake/prices" and settings.symbols is None
    assert warehouse.schedule("ingest", live=True).interval == "10 seconds"
    expected_options = {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "price",
        "maxOffsetsPerTrigger": "1000",
    }
    assert (
        warehouse.topic.reader_options().items()
        >= (expected_options | {"startingOffsets": "earliest"}).items()
    )
    options = session_options(settings)
    assert options["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "false"
    assert "delta" in options["spark.sql.extensions"]
    assert options["spark.jars.packages"] == "made.up:topic:1.0,made.up:table:2.0"
    assert "spark.jars.packages" not in session_options(Settings("/lake"))
    assert "made-up" not in repr(settings)
