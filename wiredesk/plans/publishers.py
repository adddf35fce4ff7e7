"""Queries about news sources, their breaking news and the stories they share."""

from pyspark.sql import DataFrame, SparkSession

from wiredesk.operators import counts, keywords, publishers, stories, watchlist
from wiredesk.operators.groups import ranking_order, with_rank
from wiredesk.operators.similarity import most_similar
from wiredesk.sources.tables import DataFolder


def source_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sources by headline count."""
    totals = counts.source_counts(DataFolder(spark, data_dir).headlines())
    return with_rank(totals, ranking_order("headline_count", "source"))


def source_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily headline and breaking-news counts by source and category, with subtotals."""
    return publishers.daily_totals(DataFolder(spark, data_dir).events())


def source_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily data quality metrics per source: missing values, duplicates and future timestamps."""
    return publishers.feed_quality(DataFolder(spark, data_dir).headlines())


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source and category spelling variants that are counted separately from a more common spelling."""
    return publishers.label_variants(DataFolder(spark, data_dir).headlines())


def source_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages, where no record arrives from a source for more than an hour."""
    return publishers.detect_outages(DataFolder(spark, data_dir).headlines())


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each source's typical and worst-case latency from publication to ingestion."""
    return publishers.delay_quantiles(DataFolder(spark, data_dir).headlines())


def source_signature_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most distinctive keywords per source."""
    data = DataFolder(spark, data_dir)
    return keywords.signature_keywords(data.headlines(), data.keyword_rule())


def source_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's three most similar sources by keyword frequency."""
    data = DataFolder(spark, data_dir)
    features = counts.keyword_counts(
        data.headlines().dropna(subset="source"), data.keyword_rule(), by=["source"]
    )
    neighbors = most_similar(features.toDF("item", "feature", "weight"), 3)
    return neighbors.toDF("source", "rank", "other_source", "similarity")


def breaking_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored headlines that start with a breaking-news marker."""
    return counts.breaking_feed(DataFolder(spark, data_dir).events())


def breaking_share_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often each source marks its headlines as breaking, and which markers it uses."""
    return publishers.marker_usage(DataFolder(spark, data_dir).headlines())


def custom_marker_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headlines that start with a custom marker from a desk's watchlist."""
    data = DataFolder(spark, data_dir)
    return watchlist.marker_feed(data.events(), data.watch_terms())


def story_first_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first source to report each shared story and how widely it was covered."""
    data = DataFolder(spark, data_dir)
    return stories.first_reports(data.events(), data.keyword_rule())


def story_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate and near-duplicate reports into story threads."""
    data = DataFolder(spark, data_dir)
    return stories.assign_threads(data.events(), data.keyword_rule())


def story_thread_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each thread's first headline, time span and coverage, for ranking stories."""
    return stories.thread_summaries(
        DataFolder(spark, data_dir).events(), story_threads(spark, data_dir)
    )


def headline_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find articles whose headline was edited after publication, with the keywords that changed."""
    data = DataFolder(spark, data_dir)
    return stories.find_corrections(data.events(), data.keyword_rule())


def source_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sources by how often others pick up their first reports, weighting influential sources higher."""
    data = DataFolder(spark, data_dir)
    return stories.rank_sources_by_influence(data.events(), data.keyword_rule())
