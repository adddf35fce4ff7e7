"""Queries that replay the stored headlines through one streaming job and return its result."""

from pyspark.sql import DataFrame, SparkSession

from wiredesk.functions.text import is_non_empty
from wiredesk.models.category import CategoryModel
from wiredesk.operators.groups import estimate_num_partitions
from wiredesk.sources.snapshots import Snapshot
from wiredesk.sources.tables import DataFolder
from wiredesk.storage.scratch import work_folder
from wiredesk.streaming import alerts, corrections, keywords, records, results, windows
from wiredesk.streaming.replay import DailyReplay
from wiredesk.streaming.runtime import CATCH_UP


def _prepare_replay(spark: SparkSession, data_dir: str) -> tuple[DataFolder, str]:
    return DataFolder(spark, data_dir), work_folder(spark, "replay")


def stream_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running headline count per source."""
    data, output = _prepare_replay(spark, data_dir)
    return results.start_source_counts(
        data.event_stream(), output, trigger=CATCH_UP
    ).wait()


def stream_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minute counts finalized by a two-minute watermark."""
    data, output = _prepare_replay(spark, data_dir)
    return results.start_window_counts(
        data.event_stream(), output, trigger=CATCH_UP
    ).wait()


def stream_keyword_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running count per keyword."""
    data, output = _prepare_replay(spark, data_dir)
    return results.start_keyword_counts(
        data.event_stream(), output, data.keyword_rule(), trigger=CATCH_UP
    ).wait()


def stream_trending_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published snapshot of the top 30 keywords."""
    data, output = _prepare_replay(spark, data_dir)
    results.start_trending_keywords(
        data.event_stream(), output, data.keyword_rule(), trigger=CATCH_UP
    ).wait()
    return Snapshot(spark, output, "trending_keywords").read()


def stream_breaking_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the persisted feed of breaking-news headlines."""
    data, output = _prepare_replay(spark, data_dir)
    return results.start_breaking_feed(
        data.event_stream(), output, trigger=CATCH_UP
    ).wait()


def stream_window_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minute counts archived by a stream that is restarted once per day."""
    data, output = _prepare_replay(spark, data_dir)
    for events in DailyReplay(data.headlines(), f"{output}/input").day_by_day():
        archive = windows.start_window_archive(events, output, trigger=CATCH_UP).wait()
    return archive


def stream_late_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finalized minute counts from a single run with one micro-batch per day, dropping late data."""
    data, output = _prepare_replay(spark, data_dir)
    events = DailyReplay(data.headlines(), f"{output}/input").batch_per_day()
    return windows.start_window_archive(events, output, trigger=CATCH_UP).wait()


def stream_guarded_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finalized minute counts under a watermark that ignores timestamps later than their ingest time."""
    data, output = _prepare_replay(spark, data_dir)
    events = DailyReplay(data.headlines(), f"{output}/input").batch_per_day()
    return windows.start_guarded_windows(events, output, trigger=CATCH_UP).wait()


def stream_corrected_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source, minute and keyword counts over each article's current version, updated in daily batches."""
    data, output = _prepare_replay(spark, data_dir)
    events = DailyReplay(data.headlines(), f"{output}/input").batch_per_day()
    return corrections.start_corrected_counts(
        events, output, data.keyword_rule(), CATCH_UP
    ).wait()


def stream_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count headlines per category in finalized five-minute windows that slide every minute."""
    data, output = _prepare_replay(spark, data_dir)
    events = data.event_stream()
    return windows.start_window_archive(
        events, output, "5 minutes", "1 minute", trigger=CATCH_UP
    ).wait()


def stream_open_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all minute counts, with open windows flagged as provisional."""
    data, output = _prepare_replay(spark, data_dir)
    return windows.start_open_windows(
        data.event_stream(), output, trigger=CATCH_UP
    ).wait()


def stream_approx_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct article counts per finalized hourly window and category."""
    data, output = _prepare_replay(spark, data_dir)
    return windows.start_article_estimates(
        data.event_stream(), output, trigger=CATCH_UP
    ).wait()


def stream_hourly_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 keywords per finalized hourly window."""
    data, output = _prepare_replay(spark, data_dir)
    return keywords.start_hourly_leaders(
        data.event_stream(), output, data.keyword_rule(), trigger=CATCH_UP
    ).wait()


def stream_keyword_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each keyword's completed episodes: sessions that close after 30 minutes of inactivity."""
    data, output = _prepare_replay(spark, data_dir)
    events = data.event_stream()
    num_tasks = estimate_num_partitions(data.headlines(), keywords.HEADLINES_PER_TASK)
    return keywords.start_episodes(
        events, output, data.keyword_rule(), trigger=CATCH_UP, tasks=num_tasks
    ).wait()


def stream_decayed_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 keywords by exponentially decayed count, with a one-hour half-life."""
    data, output = _prepare_replay(spark, data_dir)
    return keywords.start_fading_leaders(
        data.event_stream(), output, data.keyword_rule(), trigger=CATCH_UP
    ).wait()


def stream_heavy_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent keywords (heavy hitters) with state that doesn't grow with the vocabulary."""
    data, output = _prepare_replay(spark, data_dir)
    return keywords.start_heavy_hitters(
        data.event_stream(), output, data.keyword_rule(), trigger=CATCH_UP
    ).wait()


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records that the feed delivered more than once."""
    data, output = _prepare_replay(spark, data_dir)
    return records.start_unique_records(
        data.event_stream(), output, trigger=CATCH_UP
    ).wait()


def stream_category_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all headlines, with missing categories imputed by a saved model."""
    data, output = _prepare_replay(spark, data_dir)
    rule = data.keyword_rule()
    CategoryModel.fit(data.headlines().filter(is_non_empty("category")), rule).save(
        f"{output}/model"
    )
    model = CategoryModel.load(f"{output}/model", rule)
    return records.start_category_fill(
        data.event_stream(), model, output, CATCH_UP
    ).wait()


def stream_watch_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for headlines that contain all keywords of a watchlist term."""
    data, output = _prepare_replay(spark, data_dir)
    events = data.event_stream()
    terms = data.watch_terms()
    return alerts.start_watch_alerts(
        events, terms, output, data.keyword_rule(), CATCH_UP
    ).wait()


def stream_breaking_throttle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return breaking-news alerts, throttled to one per source every ten minutes."""
    data, output = _prepare_replay(spark, data_dir)
    return alerts.start_throttled_alerts(
        data.event_stream(), output, trigger=CATCH_UP
    ).wait()


def stream_confirmed_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each confirmed keyword with the time a third source used it."""
    data, output = _prepare_replay(spark, data_dir)
    return alerts.start_confirmations(
        data.event_stream(), output, data.keyword_rule(), trigger=CATCH_UP
    ).wait()


def stream_breaking_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each breaking report, count the other sources that covered the same story within 30 minutes."""
    data, output = _prepare_replay(spark, data_dir)
    return alerts.start_pickups(
        data.event_stream(), output, data.keyword_rule(), trigger=CATCH_UP
    ).wait()
