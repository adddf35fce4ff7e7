"""Queries that run a batch job over the stored feed or snapshots and return its output."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiredesk.functions.clock import WEEK
from wiredesk.jobs.backfill import backfill
from wiredesk.jobs.compaction import compact
from wiredesk.jobs.dashboard import build_dashboard
from wiredesk.jobs.handoff import publish_snapshots
from wiredesk.jobs.history import ArticleStore, MinuteHistory, SnapshotHistory
from wiredesk.jobs.retention import RetainedHeadlines
from wiredesk.jobs.validation import validate
from wiredesk.operators.arrivals import split_by_arrival_date, split_by_period
from wiredesk.operators.counts import window_counts
from wiredesk.operators.drift import schema_drift
from wiredesk.schemas import SNAPSHOT_FIELDS, to_ddl
from wiredesk.sources.feed import record_lines
from wiredesk.sources.snapshots import Snapshot, audit_archived
from wiredesk.sources.tables import DataFolder
from wiredesk.storage.folders import Folder
from wiredesk.storage.scratch import materialize, work_folder


def headline_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the four result tables from all feed files and return their daily control totals."""
    data = DataFolder(spark, data_dir)
    work_dir = work_folder(spark, "backfill")
    feed = record_lines(data.feed_lines(), f"{work_dir}/feed")
    return backfill(spark, feed, f"{work_dir}/output", data.keyword_rule())


def feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid feed lines, quarantine invalid ones and return the status of every line."""
    tables = validate(
        DataFolder(spark, data_dir).feed_lines(), work_folder(spark, "validation")
    )
    return tables["statuses"].read().select("line_id", "file_id", "status")


def feed_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the feed into large files partitioned by arrival date and return the manifest."""
    return compact(
        DataFolder(spark, data_dir).feed_lines(), work_folder(spark, "compaction")
    )


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw feed's fields and JSON types per day, flagging new ones."""
    return schema_drift(DataFolder(spark, data_dir).feed_lines())


def dashboard_from_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each archived run's dashboard as JSON, plus a table of empty runs, and return the chart points."""
    work_dir = work_folder(spark, "dashboards")
    return build_dashboard(
        DataFolder(spark, data_dir).snapshots(),
        f"{work_dir}/charts",
        f"{work_dir}/empty_runs",
    ).points


def snapshot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files, usable rows and skipped rows for each archived run and snapshot."""
    return audit_archived(DataFolder(spark, data_dir).snapshots().lines())


def snapshot_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish minute counts as a CSV snapshot and read them back after an empty publish, which is a no-op."""
    snapshot = Snapshot(spark, work_folder(spark, "snapshots"), "by_window")
    minute_counts = materialize(window_counts(DataFolder(spark, data_dir).events()))
    snapshot.publish(minute_counts)
    snapshot.publish(minute_counts.limit(0))
    return snapshot.read()


def _read_snapshot_as_plain_csv(
    spark: SparkSession, output: str, name: str
) -> DataFrame:
    """Read a snapshot with Spark's built-in CSV reader as ``folder``, ``label``, ``window_start`` and ``n``."""
    fields = SNAPSHOT_FIELDS[name]
    *_, label_col, count_col = fields
    paths = [f"{output}/{name}"] if Folder(spark, output).exists(name) else []
    df = spark.read.csv(
        paths,
        to_ddl(fields),
        header=True,
        multiLine=True,
        lineSep="\n",
        pathGlobFilter="part-*.csv",
    )
    window_start = (
        F.col("window_start")
        if "window_start" in fields
        else F.lit(None).cast("timestamp")
    )
    normalized = df.select(
        F.lit(name), F.nullif(label_col, F.lit("")), window_start, count_col
    )
    return normalized.toDF("folder", "label", "window_start", "n")


def snapshot_handoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contents of the three fixed snapshot paths, read as plain CSV after each separate daily run."""
    data = DataFolder(spark, data_dir)
    output_dir = work_folder(spark, "handoff")
    rule = data.keyword_rule()
    dfs = [
        spark.createDataFrame(
            [],
            "run_date date, folder string, label string, window_start timestamp, n bigint",
        )
    ]
    for date, events in split_by_arrival_date(data.events().drop("id", "url")).items():
        publish_snapshots(events, output_dir, rule)
        df = reduce(
            DataFrame.union,
            [
                _read_snapshot_as_plain_csv(spark, output_dir, name)
                for name in SNAPSHOT_FIELDS
            ],
        )
        dfs.append(materialize(df.select(F.lit(date), "*")))
    return reduce(DataFrame.union, dfs)


def snapshot_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the minute counts of all archived runs into one history, in weekly batches."""
    history = SnapshotHistory(spark, work_folder(spark, "snapshot-history"))
    for batch in split_by_period(
        DataFolder(spark, data_dir).snapshots().lines(), "written_at", WEEK
    ):
        history.load(batch)
    return history.read()


def window_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each daily batch into the stored minute counts and return the result."""
    history = MinuteHistory(spark, work_folder(spark, "minute-history"))
    for batch in split_by_period(
        DataFolder(spark, data_dir)
        .events()
        .select("event_time", "category", "ingest_time")
    ):
        history.load(batch)
    return history.read()


def headline_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each daily batch and return the current version of each article."""
    articles = ArticleStore(spark, work_folder(spark, "articles"))
    for batch in split_by_period(DataFolder(spark, data_dir).events()):
        articles.load(batch)
    articles.compact()
    return articles.read()


def headline_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily batches, then count retained and expired records per event date, source and category."""
    store = RetainedHeadlines(spark, work_folder(spark, "retention"))
    for date, events in split_by_arrival_date(
        DataFolder(spark, data_dir).events()
    ).items():
        store.load(date, events)
    return store.census()
