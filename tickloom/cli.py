"""The command line. Deployment settings come from the environment; see :mod:`tickloom.settings`."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from itertools import count
from uuid import uuid4

from pyspark.sql import DataFrame

from tickloom import upkeep
from tickloom.operators.messages import encode_messages
from tickloom.plans import all_plans
from tickloom.schemas import FRAME_SCHEMA
from tickloom.session import build_session
from tickloom.settings import Settings
from tickloom.sources.datasets import stream_parquet
from tickloom.sources.landed_frames import stream_landed_frames
from tickloom.sources.scratch import scratch_folder
from tickloom.streaming.dump import dump_to_console, dump_to_text
from tickloom.streaming.publish import OnBadInput
from tickloom.streaming.runner import Schedule, await_queries
from tickloom.warehouse import TOPIC_JOBS, Warehouse


def _build_warehouse(args: argparse.Namespace) -> Warehouse:
    try:
        settings = Settings.from_environment()
    except ValueError as error:
        raise SystemExit(f"tickloom: {error}") from error
    return Warehouse(build_session(args.command, settings), settings)


def _build_registered_warehouse(args: argparse.Namespace) -> Warehouse:
    warehouse = _build_warehouse(args)
    warehouse.namespace().serve(warehouse.settings.table_name, warehouse.trades)
    return warehouse


def _print_unused_folders(warehouse: Warehouse) -> None:
    for folder in warehouse.maintained_trades.unused_folders():
        print(folder)


def _get_retention_start_date(args: argparse.Namespace) -> date | None:
    return (
        args.keep_from
        if args.keep_days is None
        else datetime.now(UTC).date() - timedelta(args.keep_days)
    )


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def publish(args: argparse.Namespace) -> None:
    """Publish the subscribed trades of landed frames to the topic."""
    warehouse = _build_warehouse(args)
    limit = warehouse.settings.files_per_batch
    if args.frames_table:
        frames = stream_parquet(warehouse.spark, args.frames_table, FRAME_SCHEMA, limit)
    else:
        frames = stream_landed_frames(warehouse.spark, warehouse.frames_path, limit)
    await_queries(
        warehouse.publisher(args.on_bad_input).start(
            frames, warehouse.schedule("publish", args.live)
        )
    )


def ingest(args: argparse.Namespace) -> None:
    """Append the topic's messages to the trade table, and do its upkeep between batches if asked to."""
    warehouse = _build_registered_warehouse(args)
    job = warehouse.ingest(args.strict)
    batches = count(1)

    def process(messages: DataFrame, label: str) -> None:
        job.process(messages, label)
        if args.compact_every and next(batches) % args.compact_every == 0:
            upkeep.compact_table(
                warehouse.maintained_trades, _get_retention_start_date(args)
            )

    await_queries(
        warehouse.schedule("ingest", args.live).start(warehouse.topic.stream(), process)
    )


def ingest_typed(args: argparse.Namespace) -> None:
    """Append the topic's messages to the typed table, which is partitioned by trade date."""
    warehouse = _build_warehouse(args)
    warehouse.namespace().serve(
        f"{warehouse.settings.table_name}_typed", warehouse.typed_trades
    )
    await_queries(
        warehouse.typed_ingest().start(
            warehouse.topic.stream(), warehouse.schedule("typed", args.live)
        )
    )


def register(args: argparse.Namespace) -> None:
    """Register the tables, preview the trade table and list the namespace."""
    warehouse = _build_warehouse(args)
    namespace = warehouse.register()
    namespace.preview(warehouse.settings.table_name).show(truncate=False)
    for table in namespace.tables():
        print(f"{namespace.name}.{table.name}")


def sql(args: argparse.Namespace) -> None:
    """Answer SQL over the registered tables."""
    _write_or_show(_build_warehouse(args).register().query(args.statement), args)


def dump(args: argparse.Namespace) -> None:
    """Print the topic's new messages, one per line."""
    warehouse = _build_warehouse(args)
    checkpoint = (
        f"{args.text_folder}/_checkpoint"
        if args.text_folder
        else scratch_folder(warehouse.spark, "dump")
    )
    schedule = Schedule(checkpoint, warehouse.schedule("dump", args.live).interval)
    messages = (
        warehouse.topic.stream()
        if args.from_start
        else warehouse.topic.stream_new(checkpoint)
    )
    await_queries(
        dump_to_text(messages, schedule, args.text_folder)
        if args.text_folder
        else dump_to_console(messages, schedule)
    )


def dashboard(args: argparse.Namespace) -> None:
    """Keep the dashboard's charts current from what is appended to the trade table."""
    warehouse = _build_warehouse(args)
    schedule = warehouse.schedule("dashboard", args.live)
    await_queries(
        warehouse.live_job("dashboard").follow(
            warehouse.trades, schedule, warehouse.settings.files_per_batch
        )
    )


def charts(args: argparse.Namespace) -> None:
    """Keep the catalog tables chart_hourly and chart_daily current from the topic."""
    warehouse = _build_warehouse(args)
    await_queries(
        warehouse.chart_tables().start(
            warehouse.topic.stream(), warehouse.schedule("charts", args.live)
        )
    )


def follow(args: argparse.Namespace) -> None:
    """Keep a live table current from the topic."""
    warehouse = _build_warehouse(args)
    await_queries(
        warehouse.live_job(args.job).start(
            warehouse.topic.stream(), warehouse.schedule(args.job, args.live)
        )
    )


def watch_publisher(args: argparse.Namespace) -> None:
    """Flag the subscribed trades of a frame table that do not reach the topic within a minute."""
    warehouse = _build_warehouse(args)
    job = warehouse.live_job(
        "unpublished", partitions=warehouse.topic.used_partitions()
    )
    frames = stream_parquet(
        warehouse.spark,
        args.frames_table,
        FRAME_SCHEMA,
        warehouse.settings.files_per_batch,
    )
    await_queries(
        job.start(
            job.events(frames, warehouse.topic.stream()),
            warehouse.schedule("unpublished", args.live),
        )
    )
    if args.final:
        job.finish()


def replay(args: argparse.Namespace) -> None:
    """Publish every row of the trade table to another topic, from which a new reader can rebuild it."""
    warehouse = _build_warehouse(args)
    messages = encode_messages(warehouse.trades.read())
    warehouse.topic_named(args.topic).publish(
        messages, f"replay-{uuid4().hex}", ordered=False
    )


def repair(args: argparse.Namespace) -> None:
    """Mend the newly quarantined messages whose trade is intact, and append them to the trade table."""
    _build_registered_warehouse(args).repair()


def audit(args: argparse.Namespace) -> None:
    """Compare the trade table with the topic, day by day."""
    _write_or_show(_build_warehouse(args).audit(), args)


def backfill(args: argparse.Namespace) -> None:
    """Append what the topic has and the trade table lacks. Stop the ingest first."""
    print(f"Appended {_build_registered_warehouse(args).backfill()} rows")


def compact(args: argparse.Namespace) -> None:
    """Fold the trade table's new batches into few files per day, and list the folders that are no longer used."""
    warehouse = _build_registered_warehouse(args)
    upkeep.compact_table(warehouse.maintained_trades, _get_retention_start_date(args))
    _print_unused_folders(warehouse)


def rebuild(args: argparse.Namespace) -> None:
    """Replace past days of the trade table with a fresh read of the topic."""
    _build_registered_warehouse(args).rebuild(args.days)


def expire(args: argparse.Namespace) -> None:
    """Fold the trade table's old trades into hourly totals, and list the folders that are no longer used."""
    warehouse = _build_registered_warehouse(args)
    warehouse.namespace().serve(
        f"{warehouse.settings.table_name}_archive", warehouse.archive
    )
    upkeep.archive_expired_trades(
        warehouse.maintained_trades, warehouse.archive, args.cutoff
    )
    _print_unused_folders(warehouse)


def report(args: argparse.Namespace) -> None:
    """Run a plan over a market data folder."""
    _write_or_show(
        all_plans()[args.plan](build_session(args.plan), args.data_dir), args
    )


def plans(args: argparse.Namespace) -> None:
    """List the plans that ``report`` can run."""
    for name, plan in all_plans().items():
        print(f"{name:28} {inspect.getdoc(plan).splitlines()[0]}")


def build_parser() -> argparse.ArgumentParser:
    streams = argparse.ArgumentParser(add_help=False)
    streams.add_argument(
        "--once", dest="live", action="store_false", help="drain the backlog and stop"
    )
    answers = argparse.ArgumentParser(add_help=False)
    answers.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    answers.add_argument(
        "--rows", type=int, default=20, help="rows to show without --output"
    )
    retention = argparse.ArgumentParser(add_help=False)
    limits = retention.add_mutually_exclusive_group()
    limits.add_argument(
        "--keep-from",
        type=date.fromisoformat,
        metavar="DAY",
        help="drop earlier days when compacting",
    )
    limits.add_argument(
        "--keep-days",
        type=int,
        metavar="DAYS",
        help="the same, counting back from today",
    )

    parser = argparse.ArgumentParser(
        prog="tickloom", description="Market trade data on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add(
        action: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        purpose = action.__doc__
        command = commands.add_parser(
            name, help=purpose, description=purpose, parents=shared
        )
        command.set_defaults(action=action)
        return command

    command = add(publish, streams)
    command.add_argument(
        "--frames-table",
        help="read frames from this Parquet table instead of FRAMES_PATH",
    )
    command.add_argument(
        "--on-bad-input",
        type=OnBadInput,
        choices=OnBadInput,
        default=OnBadInput.SKIP_ELEMENT,
    )
    command = add(ingest, streams, retention)
    command.add_argument("--strict", action="store_true", help="fail on a bad message")
    command.add_argument(
        "--compact-every",
        type=int,
        metavar="BATCHES",
        help="compact, and free the replaced files",
    )
    add(ingest_typed, streams)
    add(register)
    add(sql, answers).add_argument("statement")
    command = add(dump, streams)
    command.add_argument(
        "--text-folder", help="write the lines here instead of to the console"
    )
    command.add_argument(
        "--from-start",
        action="store_true",
        help="begin with the earliest message, not the latest",
    )
    add(dashboard, streams)
    add(charts, streams)
    add(follow, streams).add_argument("job", choices=TOPIC_JOBS)
    command = add(watch_publisher, streams)
    command.add_argument("frames_table")
    command.add_argument(
        "--final",
        action="store_true",
        help="with --once: also flag trades that still wait",
    )
    add(replay).add_argument("topic")
    add(repair)
    add(audit, answers)
    add(backfill)
    add(compact, retention)
    add(rebuild).add_argument("days", nargs="+", type=date.fromisoformat)
    add(expire).add_argument(
        "cutoff", type=date.fromisoformat, help="the first day to keep"
    )
    command = add(report, answers)
    command.add_argument("plan", choices=all_plans(), metavar="PLAN")
    command.add_argument("data_dir")
    add(plans)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    args.action(args)
