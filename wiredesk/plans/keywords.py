"""Keyword queries over the stored headlines."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from wiredesk.functions.clock import utc_date
from wiredesk.functions.text import UNICODE_WORD
from wiredesk.operators import charts, cooccurrence, keywords, sketches, trends
from wiredesk.operators.counts import keyword_counts
from wiredesk.operators.groups import ranking_order, with_rank
from wiredesk.operators.watchlist import watched_words
from wiredesk.sources.tables import DataFolder
from wiredesk.storage.scratch import work_folder
from wiredesk.storage.tables import Table


def trending_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 most frequent keywords."""
    data = DataFolder(spark, data_dir)
    return keywords.top_keywords(
        keyword_counts(data.headlines(), data.keyword_rule()), 30
    )


def headline_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize every headline and flag the keywords."""
    data = DataFolder(spark, data_dir)
    return keywords.tokens(data.headlines(), data.keyword_rule())


def keyword_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all keywords by frequency."""
    data = DataFolder(spark, data_dir)
    return with_rank(
        keyword_counts(data.headlines(), data.keyword_rule()),
        ranking_order("freq", "word"),
    )


def unicode_keyword_freq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count keywords with Unicode-aware tokenization, keeping accented and non-Latin words intact."""
    data = DataFolder(spark, data_dir)
    return keyword_counts(
        data.headlines(), replace(data.keyword_rule(), pattern=UNICODE_WORD)
    )


def category_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most frequent keywords per category."""
    data = DataFolder(spark, data_dir)
    return keywords.top_keywords_per(data.headlines(), "category", data.keyword_rule())


def keyword_chart_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data for each day's top 15 keywords as JSON arrays."""
    data = DataFolder(spark, data_dir)
    daily_counts = keyword_counts(
        data.events(),
        data.keyword_rule(),
        by=[utc_date("event_time").alias("event_date")],
    )
    return charts.as_json(
        charts.ranked_bars(daily_counts, ["event_date"], "word", "freq", 15)
    )


def keyword_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest headlines for each of the top 15 keywords."""
    data = DataFolder(spark, data_dir)
    return keywords.latest_headlines(data.events(), data.keyword_rule())


def top_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 most frequent keyword bigrams and trigrams."""
    data = DataFolder(spark, data_dir)
    return keywords.top_phrases(data.headlines(), data.keyword_rule())


def breaking_keyword_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each keyword's lift (over-representation) in breaking news."""
    data = DataFolder(spark, data_dir)
    return keywords.breaking_lift(data.headlines(), data.keyword_rule())


def keyword_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect keywords whose hourly frequency spikes relative to the preceding day."""
    data = DataFolder(spark, data_dir)
    return trends.detect_bursts(data.events(), data.keyword_rule())


def keyword_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 30 keywords with their rank on the previous day."""
    data = DataFolder(spark, data_dir)
    return trends.daily_rank_changes(data.events(), data.keyword_rule())


def keyword_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each keyword was first seen, peaked and was last seen."""
    data = DataFolder(spark, data_dir)
    return trends.lifecycles(data.events(), data.keyword_rule())


def top_keyword_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts and running totals for the top 15 keywords."""
    data = DataFolder(spark, data_dir)
    return trends.top_keyword_hourly_counts(data.events(), data.keyword_rule())


def keyword_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keyword pairs that co-occur in headlines, with their lift."""
    data = DataFolder(spark, data_dir)
    return cooccurrence.pair_lift(data.headlines(), data.keyword_rule())


def keyword_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group keywords that usually co-occur under one representative keyword."""
    data = DataFolder(spark, data_dir)
    return cooccurrence.word_groups(data.headlines(), data.keyword_rule())


def keyword_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each keyword's centrality in the co-occurrence graph."""
    data = DataFolder(spark, data_dir)
    return cooccurrence.centrality(data.headlines(), data.keyword_rule())


def _write_and_read_back(df: DataFrame, table_name: str) -> DataFrame:
    spark = df.sparkSession
    table = Table(spark, work_folder(spark, table_name), df.schema)
    table.replace(df)
    return table.read()


def approx_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct keyword counts from sketches stored per day and category."""
    data = DataFolder(spark, data_dir)
    sketch_df = _write_and_read_back(
        sketches.vocabulary_sketches(data.events(), data.keyword_rule()),
        "vocabulary-sketches",
    )
    return sketches.vocabulary_sizes(sketch_df)


def approx_watched_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily frequencies of watchlist keywords from stored daily count-min sketches."""
    data = DataFolder(spark, data_dir)
    rule = data.keyword_rule()
    count_min = sketches.CountMinSketch()
    sketch_df = _write_and_read_back(
        count_min.build(data.events(), rule), "frequency-sketches"
    )
    return count_min.look_up(sketch_df, watched_words(data.watch_terms(), rule))
