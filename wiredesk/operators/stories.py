"""Story propagation across sources: first reports, source influence, threads of related reports, and corrections."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wiredesk.functions.clock import HOUR, add_seconds, period_index
from wiredesk.functions.plumbing import with_pushdown_barrier
from wiredesk.functions.text import (
    DEFAULT_RULE,
    KeywordRule,
    is_breaking,
    is_non_empty,
    sliding_ngrams,
)
from wiredesk.operators.components import connected_components
from wiredesk.operators.groups import (
    broadcast_if_small,
    global_aggregate,
    salt,
    estimate_num_partitions,
    top_k_per_group,
    with_group_aggregates,
)
from wiredesk.operators.pagerank import pagerank
from wiredesk.storage.scratch import materialize

MIN_STORY_WORDS = 3

# A phrase is treated as skewed once it occurs in about this many reports, estimated from a 1-in-N article sample.
CROWDED_REPORTS = 5000
ARTICLES_PER_SAMPLE = 100

_REPORTS_PER_TASK = 500_000


def story_key(rule: KeywordRule = DEFAULT_RULE) -> Column:
    """Build a key from a row's keywords in order, so duplicates match regardless of case, punctuation and stop words.

    The key is null for rows with fewer than ``MIN_STORY_WORDS`` keywords, and for rows without a source.
    """
    long_enough = F.filter(
        F.array(rule.keywords("headline")),
        lambda words: F.size(words) >= MIN_STORY_WORDS,
    )
    return F.when(F.isnotnull("source"), F.array_join(F.get(long_enough, 0), " "))


def _first_report_per_source(events: DataFrame, rule: KeywordRule) -> DataFrame:
    """Return the earliest event ``time`` and the number of ``rows`` per ``story`` and ``source``."""
    source_reports = events.groupBy(story_key(rule).alias("story"), "source").agg(
        F.min("event_time").alias("time"), F.count("*").alias("rows")
    )
    return materialize(source_reports).filter(F.isnotnull("story"))


def first_reports(events: DataFrame, rule: KeywordRule = DEFAULT_RULE) -> DataFrame:
    """Return each multi-source story's first source, first two sources' report times, and coverage counts."""
    source_reports = _first_report_per_source(events, rule)
    coverage = source_reports.groupBy("story").agg(
        F.count("*").alias("source_count"), F.sum("rows").alias("headline_count")
    )
    story_window = Window.partitionBy("story").orderBy("time", "source")
    return (
        top_k_per_group(source_reports, ["story"], ["time", "source"], 2)
        .select("story", "source", "time", F.lead("time").over(story_window))
        .toDF("story", "first_source", "first_time", "second_time")
        .filter(F.isnotnull("second_time"))
        .join(coverage.filter(F.col("source_count") > 1), "story")
    )


def rank_sources_by_influence(
    events: DataFrame, rule: KeywordRule = DEFAULT_RULE
) -> DataFrame:
    """Score sources by PageRank, with edges from each source to those whose stories it repeated. Scores sum to 1."""
    first_source = F.min(F.struct("time", "source"))["source"]
    edges = materialize(
        with_group_aggregates(
            _first_report_per_source(events, rule), ["story"], leader=first_source
        )
        .filter(F.col("source") != F.col("leader"))
        .groupBy("source", "leader")
        .count()
        .toDF("node", "target", "weight")
    )
    scores = pagerank(edges)
    follower_counts = edges.groupBy(F.col("target").alias("node")).count()
    return scores.join(follower_counts, "node", "left").select(
        F.col("node").alias("source"),
        F.zeroifnull("count").alias("followers"),
        (F.col("score") / global_aggregate(scores, F.sum("score"))).alias("score"),
    )


def _sessionize_spans(spans: DataFrame, keys: Sequence[str], max_gap: int) -> DataFrame:
    """Group each key's time spans into sessions, splitting on gaps longer than ``max_gap`` seconds.

    The added ``chain`` column identifies a session by its first span.
    """
    key_window = Window.partitionBy(*keys).orderBy("first", "id", "last")
    max_prior_end = F.max("last").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    within_gap = F.col("first") <= add_seconds(max_prior_end, max_gap)
    with_session_starts = spans.withColumn(
        "chain", F.when(within_gap, None).otherwise(F.struct("id", "first"))
    )
    running_window = key_window.rowsBetween(Window.unboundedPreceding, 0)
    return with_session_starts.withColumn(
        "chain", F.last("chain", ignorenulls=True).over(running_window)
    )


def _explode_phrases(reports: DataFrame, rule: KeywordRule, length: int) -> DataFrame:
    """Explode each row into one row per ``phrase`` (an n-gram of ``length`` keywords), dropping the headline."""
    words = [F.col(str(position)) for position in range(length)]
    other_columns = reports.drop("headline").columns
    return (
        reports.withColumn("words", with_pushdown_barrier(rule.keywords("headline")))
        .select(*other_columns, F.inline(sliding_ngrams(F.col("words"), length)))
        .filter(words[-1].isNotNull())
        .select(F.concat_ws(" ", *words).alias("phrase"), *other_columns)
    )


def _find_skewed_phrases(
    articles: DataFrame, rule: KeywordRule, length: int
) -> DataFrame:
    """Return the phrases that are too frequent for one task, flagged as ``crowded``.

    Frequencies are estimated from a sample. The estimate affects only partitioning, never results.
    """
    sample = articles.filter(F.pmod(F.xxhash64("id"), ARTICLES_PER_SAMPLE) == 0).select(
        "headline"
    )
    counts = _explode_phrases(sample, rule, length).groupBy("phrase").count()
    return counts.filter(
        F.col("count") * ARTICLES_PER_SAMPLE >= CROWDED_REPORTS
    ).selectExpr("phrase", "true AS crowded")


def assign_threads(
    events: DataFrame,
    rule: KeywordRule = DEFAULT_RULE,
    phrase_words: int = 4,
    max_gap: int = HOUR,
) -> DataFrame:
    """Group article IDs into threads, linking reports that share a keyword n-gram within ``max_gap`` seconds.

    To avoid pairwise comparison, reports are sessionized by phrase and each is linked to the start of its session,
    which yields the same connected components. Skewed phrases are sessionized within salt buckets first and then
    across buckets, so the largest story is spread over many tasks. All other phrases are shuffled once, and only
    their edges are materialized.
    """
    articles = events.filter(is_non_empty("id"))
    # Duplicates of a report within one max_gap period are always connected, so collapse them into one time span.
    reports = articles.groupBy(
        "id", "headline", period_index("event_time", max_gap)
    ).agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    spans = (
        _explode_phrases(
            reports.select("id", "headline", "first", "last"), rule, phrase_words
        )
        .join(
            broadcast_if_small(_find_skewed_phrases(articles, rule, phrase_words)),
            "phrase",
            "left",
        )
        .select(
            "phrase",
            F.when(F.col("crowded"), salt("id")).alias("piece"),
            "id",
            "first",
            "last",
        )
        .repartition(
            estimate_num_partitions(articles, _REPORTS_PER_TASK), "phrase", "piece"
        )
    )
    is_salted = F.isnotnull("piece")
    sessionized = materialize(
        _sessionize_spans(spans, ["phrase", "piece"], max_gap)
        .filter(is_salted | (F.col("id") != F.col("chain.id")))
        .select(
            "id",
            "chain",
            *[
                F.when(is_salted, F.col(name)).alias(name)
                for name in ("phrase", "last")
            ],
        )
    )
    salted_sessions = (
        sessionized.dropna(subset="phrase")
        .groupBy("phrase", "chain")
        .agg(F.max("last").alias("last"))
    )
    merged_sessions = _sessionize_spans(
        salted_sessions.select("phrase", "chain.*", "last"), ["phrase"], max_gap
    )
    edges = (
        sessionized.select("id", "chain.id")
        .union(merged_sessions.select("id", "chain.id"))
        .toDF("a", "b")
    )
    components = connected_components(edges.filter(F.col("a") != F.col("b"))).toDF(
        "id", "component"
    )
    article_threads = with_group_aggregates(
        materialize(components),
        ["component"],
        thread_id=F.min("id"),
        thread_size=F.count("*"),
    )
    return (
        articles.select("id")
        .distinct()
        .join(article_threads, "id", "left")
        .select(
            "id",
            F.coalesce("thread_id", "id").alias("thread_id"),
            F.coalesce("thread_size", F.lit(1)).alias("thread_size"),
        )
    )


def thread_summaries(events: DataFrame, article_threads: DataFrame) -> DataFrame:
    """Return one row per multi-article thread, with its first headline, time range and coverage counts."""
    # Aggregate resent events before the join so that a heavily duplicated ID doesn't cause skew. Grouping by the
    # join key lets the aggregation and the join share a shuffle.
    articles = events.groupBy("id").agg(
        F.collect_set("source").alias("sources"),
        F.count("*").alias("rows"),
        F.count_if(is_breaking("headline")).alias("breaking"),
        F.min(
            F.when(F.isnotnull("headline"), F.struct("event_time", "headline"))
        ).alias("opening"),
        F.min("event_time").alias("first"),
        F.max("event_time").alias("last"),
    )

    def once_per_article(name: str) -> Column:
        return F.when(F.zeroifnull("nth") == 0, F.col(name))

    return (
        articles.join(
            article_threads.filter(F.col("thread_size") > 1).hint("shuffle_hash"), "id"
        )
        .select("*", F.posexplode_outer("sources").alias("nth", "source"))
        .groupBy("thread_id", F.col("thread_size").alias("article_count"))
        .agg(
            F.count_distinct("source").alias("source_count"),
            F.sum(once_per_article("rows")).alias("headline_count"),
            F.sum(once_per_article("breaking")).alias("breaking_count"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
            F.min("opening")["headline"].alias("first_headline"),
        )
    )


def find_corrections(events: DataFrame, rule: KeywordRule = DEFAULT_RULE) -> DataFrame:
    """Return articles whose latest headline differs from their first, with the keywords added and removed."""
    version = F.struct("event_time", "ingest_time", "headline")
    articles = (
        events.filter(is_non_empty("id") & F.isnotnull("headline"))
        .groupBy("id")
        .agg(F.min(version).alias("first"), F.max(version).alias("latest"))
        .filter(F.col("first.headline") != F.col("latest.headline"))
    )
    first_words = rule.keyword_set("first.headline")
    latest_words = rule.keyword_set("latest.headline")
    return articles.select(
        "id",
        F.col("first.event_time").alias("published_at"),
        F.col("latest.event_time").alias("corrected_at"),
        F.col("first.headline").alias("first_headline"),
        F.col("latest.headline").alias("latest_headline"),
        F.array_join(F.array_except(latest_words, first_words), " ").alias(
            "words_added"
        ),
        F.array_join(F.array_except(first_words, latest_words), " ").alias(
            "words_removed"
        ),
    )
