"""Backfill the monitor's four results from archived feed files, with no watermark to drop or withhold rows."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiredesk.functions.clock import utc_date
from wiredesk.functions.text import DEFAULT_RULE, KeywordRule
from wiredesk.operators import counts
from wiredesk.schemas import SNAPSHOT_FIELDS, to_ddl
from wiredesk.sources.feed import CompactedFeed, FeedFolder
from wiredesk.storage.plain import PlainTable
from wiredesk.storage.scratch import scratch_tables

# Counts are stored per event date, so they roll up to the all-time results and can be reconciled by day.
SCHEMAS = {
    "source_counts": f"event_date date, {to_ddl(SNAPSHOT_FIELDS['by_source'])}",
    "window_counts": f"event_date date, {to_ddl(SNAPSHOT_FIELDS['by_window'])}",
    "keyword_counts": f"event_date date, {to_ddl(SNAPSHOT_FIELDS['trending_keywords'])}",
    "breaking_feed": "event_date date, event_time timestamp, source string, category string, headline string",
}


def backfilled_table(spark: SparkSession, output: str, name: str) -> PlainTable:
    """Return a table from a backfill's output folder. ``name`` must be a key of ``SCHEMAS``."""
    return PlainTable(spark, f"{output}/{name}", SCHEMAS[name])


def backfill(
    spark: SparkSession,
    feed: FeedFolder | CompactedFeed,
    output: str,
    rule: KeywordRule = DEFAULT_RULE,
) -> DataFrame:
    """Overwrite the four tables in ``output`` and return their ``control_totals``."""
    event_date = utc_date("event_time").alias("event_date")
    with scratch_tables(spark) as materialize:
        # The JSON is parsed once; each result then reads only the columns it needs.
        events = materialize(
            feed.events(spark).select("event_time", "source", "category", "headline")
        )
        results = {
            "source_counts": counts.source_counts(events, by=[event_date]),
            "window_counts": counts.window_counts(events).withColumn(
                "event_date", utc_date("window_start")
            ),
            "keyword_counts": counts.keyword_counts(events, rule, by=[event_date]),
            "breaking_feed": counts.breaking_feed(events).select(event_date, "*"),
        }
        for name, df in results.items():
            backfilled_table(spark, output, name).replace(df)
    return control_totals(spark, output)


def control_totals(spark: SparkSession, output: str) -> DataFrame:
    """Compute daily control totals from the output tables, so they reflect what was actually written."""
    metrics_by_table = {
        "source_counts": {
            "record_count": F.sum("headline_count"),
            "source_count": F.count("source"),
        },
        "window_counts": {"window_rows": F.count("*")},
        "keyword_counts": {"keyword_count": F.sum("freq")},
        "breaking_feed": {"breaking_count": F.count("*")},
    }
    daily_totals = [
        backfilled_table(spark, output, table)
        .read()
        .groupBy("event_date")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        for table, metrics in metrics_by_table.items()
    ]
    combined = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), daily_totals
    )
    return combined.groupBy("event_date").agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in combined.columns[1:]]
    )
