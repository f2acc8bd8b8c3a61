from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col, floor, lit

from tests.compare import assert_rows
from tickloom.sources.delta import idempotent_write_options
from tickloom.sources.files import Location
from tickloom.sources.scratch import IterationCheckpointer, materialize, scratch_folder
from tickloom.sources.tables import Table
from tickloom.streaming.runner import Schedule, await_queries


def collect_sorted_ids(df):
    return sorted(row.id for row in df.collect())


def make_partitioned_table(spark, path, **options):
    return Table(
        spark, str(path), "id bigint", ("tens", floor(col("id") / 10)), **options
    )


def test_append_is_idempotent_per_label(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), "id bigint")
    assert collect_sorted_ids(table.read()) == []
    for label in ("first", "first", "second/part"):
        table.append(spark.range(2), label)
    assert collect_sorted_ids(table.read()) == [0, 0, 1, 1]


def test_failed_write_commits_nothing_and_can_be_retried(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id bigint")
    failing_df = spark.range(4, numPartitions=4).filter(
        assert_true(col("id") < 3, "task lost").isNull()
    )
    with pytest.raises(Exception, match="task lost"):
        table.append(failing_df, "batch")
    assert collect_sorted_ids(table.read()) == []
    table.append(spark.range(4), "batch")
    assert collect_sorted_ids(table.read()) == [0, 1, 2, 3]


def test_uncommitted_files_are_invisible_to_batch_and_streaming_readers(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path / "table"), "id bigint")
    streamed_ids = []
    table.stage(spark.range(4, numPartitions=4), "batch")
    assert collect_sorted_ids(table.read()) == []
    table.append(spark.range(4, numPartitions=2), "batch")
    schedule = Schedule(str(tmp_path / "checkpoint"))
    await_queries(
        schedule.start(
            table.changes(),
            lambda changes, _: streamed_ids.extend(
                collect_sorted_ids(table.rows_of(changes))
            ),
        )
    )
    assert (
        collect_sorted_ids(table.read())
        == collect_sorted_ids(Table(spark, table.path).read())
        == streamed_ids
        == [0, 1, 2, 3]
    )


def test_append_file_system_call_count_is_independent_of_file_count(
    spark, tmp_path, monkeypatch
):
    calls = []
    get_file_system = Location._file_system.func
    monkeypatch.setattr(
        Location,
        "_file_system",
        property(lambda location: calls.append(1) or get_file_system(location)),
    )

    def count_file_system_calls(num_files):
        calls.clear()
        Table(spark, str(tmp_path / str(num_files))).append(
            spark.range(num_files, numPartitions=num_files), "batch"
        )
        return len(calls)

    assert count_file_system_calls(1) == count_file_system_calls(40)


def test_schema_evolution_does_not_rewrite_existing_files(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(spark.range(1), "old")
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }
    table.append(spark.range(1, 2).withColumn("venue", lit("ZQA")), "new")
    assert_rows(table.read(), [(0, None), (1, "ZQA")])
    assert original_mtimes and original_mtimes == {
        path: path.stat().st_mtime_ns for path in original_mtimes
    }


def test_read_returns_only_requested_partitions(spark, tmp_path):
    table = Table(
        spark, str(tmp_path), "id bigint, parity bigint", ("parity", col("id") % 2)
    )
    table.append(spark.range(5), "all")
    assert_rows(table.read([1, 7]), [(1, 1), (3, 1)])


def test_delta_write_options_map_labels_to_txn_app_id_and_version():
    assert idempotent_write_options("stream.12") == {
        "mergeSchema": "true",
        "txnAppId": "stream",
        "txnVersion": "12",
    }
    assert idempotent_write_options("backfill") == {
        "mergeSchema": "true",
        "txnAppId": "backfill",
        "txnVersion": "0",
    }


def test_replace_preserves_other_partitions_and_existing_snapshots(spark, tmp_path):
    table = make_partitioned_table(spark, tmp_path)
    table.replace(spark.range(5, 30, 10), "first")
    original_partitions = table.partitions()
    snapshot_df = table.read()
    table.replace(spark.range(11, 13), "second", partitions=["2"])
    assert collect_sorted_ids(make_partitioned_table(spark, tmp_path).read()) == [
        5,
        11,
        12,
    ]
    assert table.partitions()["0"] == original_partitions["0"]
    assert collect_sorted_ids(snapshot_df) == [5, 15, 25]


def test_upsert_is_idempotent_after_intervening_writes(spark, tmp_path):
    for label, row_id in [("a", 1), ("b", 2), ("a", 1)]:
        make_partitioned_table(spark, tmp_path).upsert(
            spark.range(row_id, row_id + 1), label, lambda combined_df: combined_df
        )
    assert collect_sorted_ids(make_partitioned_table(spark, tmp_path).read()) == [1, 2]


def test_replace_does_not_commit_on_row_count_mismatch(spark, tmp_path):
    table = make_partitioned_table(spark, tmp_path)
    table.replace(spark.range(3), "first")
    with pytest.raises(RuntimeError, match="2 rows instead of 3"):
        table.replace(spark.range(2), "second", expected_rows=3)
    assert collect_sorted_ids(table.read()) == [0, 1, 2]
    table.replace(spark.range(2), "second", expected_rows=2)
    assert collect_sorted_ids(table.read()) == [0, 1]


def test_cleanup_removes_only_folders_created_by_the_current_writer(spark, tmp_path):
    make_partitioned_table(spark, tmp_path).replace(spark.range(1), "earlier run")
    table = make_partitioned_table(spark, tmp_path, keep_revisions=0)
    other_writer_folder = table.partitions()["0"]
    table.replace(spark.range(2), "second")
    current_writer_folder = table.partitions()["0"]
    table.replace(spark.range(3), "third")
    assert (
        Path(other_writer_folder).exists() and not Path(current_writer_folder).exists()
    )
    assert table.unused_folders() == [other_writer_folder]


def test_checkpointer_keeps_only_latest_checkpoint_and_preserves_session_config(spark):
    original_conf = spark.conf.getAll
    checkpointer = IterationCheckpointer()
    intermediate_dfs = []

    def run_iteration():
        intermediate_dfs.append(materialize(spark.range(3), "working"))
        return intermediate_dfs[-1]

    first_df = checkpointer.advance(run_iteration, "first")
    second_df = checkpointer.advance(run_iteration, "second")
    files_exist = [
        Location(spark, df.inputFiles()[0]).exists()
        for df in (*intermediate_dfs, first_df, second_df)
    ]
    assert (
        files_exist == [False, False, False, True]
        and collect_sorted_ids(second_df) == [0, 1, 2]
        and spark.conf.getAll == original_conf
    )


def test_scratch_folder_requires_checkpoint_dir_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "work")
