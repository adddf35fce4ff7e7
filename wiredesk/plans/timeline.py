"""Queries about headline volume over time."""

from pyspark.sql import DataFrame, SparkSession

from wiredesk.functions.clock import MINUTE
from wiredesk.operators import charts, counts, lateness, timeline
from wiredesk.operators.series import arrival_period_bounds
from wiredesk.sources.tables import DataFolder

# The categories that publishers are expected to use.
FEED_CATEGORIES = (
    "abroad",
    "athletics",
    "civic",
    "economy",
    "gadgets",
    "research",
    "wellness",
)


def window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count headlines per minute and category, including late data and the most recent windows."""
    return counts.window_counts(DataFolder(spark, data_dir).events())


def window_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up minute counts to 15-minute, hourly and daily totals."""
    return timeline.rollup(window_counts(spark, data_dir))


def category_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the counts to one row per minute and one column per category."""
    return timeline.pivot(window_counts(spark, data_dir), FEED_CATEGORIES)


def timeline_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align all categories on one labelled time axis, in long format."""
    return charts.timeline_grid(window_counts(spark, data_dir))


def category_series_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's line chart data as one JSON series per category."""
    return charts.as_json(charts.daily_category_series(window_counts(spark, data_dir)))


def category_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's 15-minute moving average for every minute in the feed's ingest time range."""
    events = DataFolder(spark, data_dir).events()
    return timeline.moving_average(
        counts.window_counts(events), *arrival_period_bounds(events, MINUTE)
    )


def category_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect minutes in which a category's count spikes relative to the preceding hour."""
    return timeline.detect_spikes(window_counts(spark, data_dir))


def late_headline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headlines that arrive too late for the two-minute watermark."""
    return lateness.late_rows(DataFolder(spark, data_dir).events())


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that would be dropped from the minute counts under different watermark delays."""
    return lateness.evaluate_watermark_delays(DataFolder(spark, data_dir).events())


def fast_clock_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sources with forward clock skew and count the rows the watermark drops across the feed as a result."""
    return lateness.clock_skew_losses(DataFolder(spark, data_dir).events())
