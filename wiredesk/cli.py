"""Monitor a news-headline feed, maintain its archive, and query its data."""

import argparse
import inspect
import logging
import signal
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from wiredesk.jobs.backfill import backfill
from wiredesk.jobs.compaction import compact
from wiredesk.jobs.dashboard import Dashboard, build_dashboard, stream_and_report
from wiredesk.jobs.validation import InvalidFeed, validate
from wiredesk.plans import (
    archive,
    keywords,
    models,
    monitor,
    publishers,
    streams,
    timeline,
)
from wiredesk.session import build_session
from wiredesk.sources.feed import CompactedFeed, FeedFolder
from wiredesk.sources.snapshots import SnapshotArchive, SnapshotFolder
from wiredesk.streaming.monitor import MonitorSettings
from wiredesk.streaming.progress import ProgressLog
from wiredesk.streaming.records import start_ingest
from wiredesk.streaming.runtime import CATCH_UP

MAX_DISPLAY_ROWS = 40


def query_catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the built-in queries, keyed by name."""
    return {
        name: function
        for module in (
            monitor,
            archive,
            streams,
            keywords,
            timeline,
            publishers,
            models,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


@contextmanager
def _handle_stop_signals() -> Iterator[Event]:
    """Yield an event that is set on SIGINT or SIGTERM. Raising an exception would break an in-flight JVM call."""
    stop_request = Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_request.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop_request
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _print_dashboard_path(dashboard: Dashboard) -> None:
    print(
        f"Chart data is in {dashboard.path}"
        if dashboard.path
        else "There is no snapshot data to chart."
    )


def _monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Watch a folder and update the four live results; on shutdown, write the dashboard's chart data."""
    window_options = {"window": args.window, "delay": args.delay}
    if args.backlog:
        settings = MonitorSettings.for_backlog(**window_options)
    else:
        settings = MonitorSettings(
            args.files_per_batch, args.fast_trigger, args.slow_trigger, **window_options
        )
    progress = (
        ProgressLog(spark, f"{args.output}/progress")
        if args.log_progress
        else nullcontext()
    )
    with progress, _handle_stop_signals() as stop_request:
        _print_dashboard_path(
            stream_and_report(
                spark, FeedFolder(args.input), args.output, settings, stop_request
            )
        )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally ingest new feed files into a Parquet table of headlines."""
    feed = FeedFolder(args.input)
    ingest = start_ingest(
        spark,
        feed,
        args.output,
        files_per_batch=None,
        fallback="ingest_time",
        trigger=CATCH_UP,
    )
    print(f"The table holds {ingest.wait().count()} records.")


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the dashboard's chart data from a monitor's snapshots."""
    snapshots = (
        SnapshotArchive(spark, args.input)
        if args.archive
        else SnapshotFolder(spark, args.input)
    )
    dashboard = build_dashboard(snapshots, args.output, args.empty_runs)
    _print_dashboard_path(dashboard)
    print(f"Runs without data: {dashboard.empty_runs.count()}")


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the four results as tables from all feed files, and print daily control totals."""
    feed = CompactedFeed(args.input) if args.compacted else FeedFolder(args.input)
    backfill(spark, feed, args.output).orderBy("event_date").show(MAX_DISPLAY_ROWS)


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store valid feed lines as records and quarantine invalid ones."""
    try:
        tables = validate(
            FeedFolder(args.input).numbered_lines(spark), args.output, args.strict
        )
    except InvalidFeed as error:
        raise SystemExit(str(error)) from error
    tables["statuses"].read().groupBy("status").count().orderBy("status").show()


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the feed into large files partitioned by ingest date, and print the manifest."""
    lines = (
        FeedFolder(args.input).lines(spark).withColumnRenamed("file_path", "file_id")
    )
    compact(lines, args.output).orderBy("ingest_date").show(MAX_DISPLAY_ROWS)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query on a folder of Parquet tables."""
    result = query_catalog()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=80)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wiredesk", description=__doc__)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine with so many cores",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Callable, **options) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, **options
        )
        subparser.set_defaults(run=handler)
        return subparser

    def add_job(
        name: str, handler: Callable, input_help: str = "folder of JSON Lines files"
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument("input", help=input_help)
        subparser.add_argument("output", help="folder for the results")
        return subparser

    monitor_parser = add_job("monitor", _monitor)
    defaults = MonitorSettings()
    monitor_parser.add_argument(
        "--backlog",
        action="store_true",
        help="take all waiting files as one batch, then stop",
    )
    monitor_parser.add_argument(
        "--log-progress",
        action="store_true",
        help="log and store a report on every batch",
    )
    for name in ("files-per-batch", "fast-trigger", "slow-trigger", "window", "delay"):
        default = getattr(defaults, name.replace("-", "_"))
        monitor_parser.add_argument(
            f"--{name}", type=type(default), default=default, help=f"default: {default}"
        )

    dashboard_parser = add_job(
        "dashboard", _dashboard, input_help="a monitor's output folder"
    )
    dashboard_parser.add_argument(
        "--archive",
        action="store_true",
        help="the input is a table of many runs' snapshot lines",
    )
    dashboard_parser.add_argument(
        "--empty-runs",
        metavar="FOLDER",
        help="where to list the runs without data, as a table",
    )
    add_job("backfill", _backfill).add_argument(
        "--compacted", action="store_true", help="the input was compacted"
    )
    add_job("validate", _validate).add_argument(
        "--strict", action="store_true", help="fail on a bad line"
    )
    add_job("compact", _compact)
    add_job("ingest", _ingest)

    catalog = query_catalog()
    epilog = "queries:\n" + "\n".join(
        f"  {name:27}{query.__doc__}" for name, query in catalog.items()
    )
    query_parser = add_command(
        "query",
        _query,
        epilog=epilog,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.add_argument(
        "name", choices=catalog, metavar="name", help="one of the queries below"
    )
    query_parser.add_argument("data", help="folder of Parquet tables")
    query_parser.add_argument(
        "--output",
        help="new folder for the whole result; without it, the first rows are printed",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wiredesk").setLevel(logging.INFO)
    args.run(spark or build_session(args.local), args)
