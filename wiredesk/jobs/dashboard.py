"""Build dashboard chart data from CSV snapshots."""

import logging
from dataclasses import dataclass
from itertools import count, islice
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from wiredesk.operators.charts import explode_chart_points, dashboard_charts
from wiredesk.sources.feed import FeedFolder
from wiredesk.sources.snapshots import RunSnapshots, SnapshotFolder
from wiredesk.storage.plain import PlainFolder, PlainTable
from wiredesk.storage.scratch import materialize
from wiredesk.streaming.monitor import Monitor, MonitorSettings

log = logging.getLogger(__name__)

_RUNS_PER_LOG_LINE = 100

# A running monitor can replace a snapshot after its files are listed but before they are read.
_MAX_READ_ATTEMPTS = 5


@dataclass(frozen=True)
class Dashboard:
    """Dashboard build result. ``path`` is the folder of JSON Lines chart files, or None if no run had any data."""

    points: DataFrame
    empty_runs: DataFrame
    path: str | None


def _build_charts_with_retry(snapshots: RunSnapshots) -> DataFrame:
    for attempt in count(1):
        try:
            return materialize(
                dashboard_charts(
                    *map(
                        snapshots.rows, ("by_source", "trending_keywords", "by_window")
                    )
                )
            )
        except Exception as error:
            if "FILE_NOT_EXIST" not in str(error) or attempt == _MAX_READ_ATTEMPTS:
                raise


def build_dashboard(
    snapshots: RunSnapshots, output: str, empty_runs_table: str | None = None
) -> Dashboard:
    """Write JSON chart data for each run's top sources, top keywords and category timeline directly to ``output``.

    A JSON record holds the ``labels`` and ``data`` of one bar chart, or of one day of one timeline series.
    Runs without data produce no records. They are all logged, and written to ``empty_runs_table`` if provided.
    """
    charts = _build_charts_with_retry(snapshots)
    spark = charts.sparkSession
    empty_runs = snapshots.runs().join(
        charts.select("run_id").distinct(), "run_id", "left_anti"
    )
    if empty_runs_table:
        table = PlainTable(spark, empty_runs_table, empty_runs.schema)
        table.replace(empty_runs)
        empty_runs = table.read()
    run_ids = (row.run_id for row in empty_runs.toLocalIterator())
    while run_id_batch := sorted(islice(run_ids, _RUNS_PER_LOG_LINE)):
        log.warning("No snapshot data for these runs: %s", run_id_batch)

    if charts.isEmpty():
        return Dashboard(explode_chart_points(charts), empty_runs, None)
    sorted_charts = charts.hint("rebalance", "run_id").sortWithinPartitions(
        charts.columns[:4]
    )
    PlainFolder(spark, output, ".json").replace(sorted_charts.write.json)
    return Dashboard(explode_chart_points(charts), empty_runs, output)


def stream_and_report(
    spark: SparkSession,
    feed: FeedFolder,
    output: str,
    settings: MonitorSettings,
    stop_request: Event | None = None,
) -> Dashboard:
    """Run the monitor until it catches up or is stopped, then build the dashboard from its snapshots."""
    Monitor(spark, feed, output, settings).wait(stop_request)
    return build_dashboard(SnapshotFolder(spark, output), f"{output}/dashboard")
