"""Match headlines against the news desks' watch terms. Both operators accept batch or streaming DataFrames.

The terms are joined in rather than compiled into the query plan. They are counted and broadcast if small enough,
which avoids a skewed shuffle on common words or first letters.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiredesk.functions.plumbing import with_pushdown_barrier
from wiredesk.functions.text import DEFAULT_RULE, KeywordRule, is_non_empty, lower_ascii
from wiredesk.operators.groups import broadcast_if_small


def word_terms(watch_terms: DataFrame, rule: KeywordRule = DEFAULT_RULE) -> DataFrame:
    """Return ``term_id``, ``desk`` and distinct keywords (``wanted``) for each term of kind "words" with keywords."""
    return (
        watch_terms.filter(F.col("kind") == "words")
        .select("term_id", "desk", rule.keyword_set("term").alias("wanted"))
        .filter(F.size("wanted") > 0)
    )


def watched_words(
    watch_terms: DataFrame, rule: KeywordRule = DEFAULT_RULE
) -> DataFrame:
    """Return each distinct ``word`` watched by at least one desk."""
    return (
        word_terms(watch_terms, rule)
        .select(F.explode("wanted").alias("word"))
        .distinct()
    )


def word_alerts(
    events: DataFrame, watch_terms: DataFrame, rule: KeywordRule = DEFAULT_RULE
) -> DataFrame:
    """Return one alert per headline and term whose keywords all occur in the headline.

    Each term's join key is its longest word, which is the most likely to be rare. A headline therefore matches a
    term at most once, so no deduplication or streaming state is needed.
    """
    longest = F.array_max(
        F.transform("wanted", lambda word: F.struct(F.length(word), word.alias("word")))
    )
    terms = word_terms(watch_terms, rule).withColumn("word", longest["word"])
    return (
        events.withColumn(
            "tokens", with_pushdown_barrier(F.array_distinct(rule.tokens("headline")))
        )
        .withColumn("word", F.explode("tokens"))
        .join(broadcast_if_small(terms), "word")
        .filter(F.size(F.array_except("wanted", "tokens")) == 0)
        .select("term_id", "desk", "event_time", "id", "source", "headline")
    )


def marker_feed(events: DataFrame, watch_terms: DataFrame) -> DataFrame:
    """Return headlines that start with a desk's marker, ignoring ASCII case, with the longest matching ``marker``."""
    # All matching markers are prefixes of the same headline, so the lexicographic maximum is also the longest.
    markers_by_initial = (
        watch_terms.filter((F.col("kind") == "marker") & is_non_empty("term"))
        .select(lower_ascii("term").alias("marker"))
        .groupBy(F.left("marker", F.lit(1)).alias("initial"))
        .agg(F.collect_set("marker").alias("markers"))
    )
    matching = F.filter(
        "markers",
        lambda marker: lower_ascii(F.left("headline", F.length(marker))) == marker,
    )
    return (
        events.join(
            broadcast_if_small(markers_by_initial),
            lower_ascii(F.left("headline", F.lit(1))) == F.col("initial"),
        )
        .select(
            "event_time",
            "source",
            "category",
            "headline",
            F.array_max(matching).alias("marker"),
        )
        .filter(F.isnotnull("marker"))
    )
