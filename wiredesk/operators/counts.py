"""Core queries: source counts, window counts, keywords and breaking news. Each supports batch and streaming input."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiredesk.functions.text import (
    BREAKING_MARKERS,
    DEFAULT_RULE,
    KeywordRule,
    is_breaking,
)

WINDOW_LENGTH = "1 minute"


def source_counts(events: DataFrame, by: Sequence[Column | str] = ()) -> DataFrame:
    """Return ``headline_count`` grouped by source and any extra keys in ``by``. Null sources form their own group."""
    return events.groupBy(*by, "source").agg(F.count("*").alias("headline_count"))


def window_counts(
    events: DataFrame,
    duration: str = WINDOW_LENGTH,
    slide: str | None = None,
    key: str = "category",
) -> DataFrame:
    """Count rows per event-time window and ``key``. Windows include their start and exclude their end."""
    counts = events.groupBy(F.window("event_time", duration, slide), key).count()
    return counts.select("window.start", "window.end", key, "count").toDF(
        "window_start", "window_end", key, "count"
    )


def explode_keywords(
    events: DataFrame, rule: KeywordRule = DEFAULT_RULE, once: bool = False
) -> DataFrame:
    """Explode headlines into one ``word`` row per keyword occurrence. ``once`` deduplicates within each headline."""
    tokens = rule.tokens("headline")
    # Filter after the explode rather than inside the array to preserve whole-stage codegen.
    words = events.withColumn(
        "word", F.explode(F.array_distinct(tokens) if once else tokens)
    )
    return words.filter(rule.accepts(F.col("word")))


def keyword_counts(
    events: DataFrame, rule: KeywordRule = DEFAULT_RULE, by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return ``freq`` grouped by keyword and any extra keys in ``by``, including repeats within a headline."""
    return (
        explode_keywords(events, rule)
        .groupBy(*by, "word")
        .agg(F.count("*").alias("freq"))
    )


def breaking_feed(
    events: DataFrame, markers: Sequence[str] = BREAKING_MARKERS
) -> DataFrame:
    """Return the headlines that start with a breaking-news marker."""
    return events.filter(is_breaking("headline", markers)).select(
        "event_time", "source", "category", "headline"
    )
