"""Streaming alerts for the news desks, with exactly-once output."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wiredesk.functions.clock import MINUTE, add_seconds
from wiredesk.functions.text import DEFAULT_RULE, KeywordRule, is_breaking
from wiredesk.operators.counts import explode_keywords
from wiredesk.operators.groups import top_k_per_group
from wiredesk.operators.pickups import PICKUP_SECONDS, count_pickups, story_mentions
from wiredesk.operators.throttle import throttle_alerts
from wiredesk.operators.watchlist import word_alerts
from wiredesk.storage.scratch import MaterializeFn
from wiredesk.storage.tables import Table
from wiredesk.streaming.carried import (
    StepResult,
    start_stateful_append,
    start_stateful_upsert,
)
from wiredesk.streaming.runtime import (
    FAST_TRIGGER,
    MINUTE_TRIGGER,
    SLOW_TRIGGER,
    Job,
    LiveResult,
)


def start_watch_alerts(
    events: DataFrame,
    watch_terms: DataFrame,
    output: str,
    rule: KeywordRule = DEFAULT_RULE,
    trigger: str = FAST_TRIGGER,
) -> LiveResult:
    """Append an alert for each headline that contains all keywords of a watch term."""
    return Job(output, "watch_alerts", trigger).append_to_table(
        word_alerts(events, watch_terms, rule)
    )


def start_throttled_alerts(
    events: DataFrame, output: str, wait: int = 10 * MINUTE, trigger: str = FAST_TRIGGER
) -> LiveResult:
    """Emit breaking news alerts, throttled to one per source every ``wait`` seconds of ``ingest_time``.

    Batches must be in ingest time order. Ties on ingest time are broken by taking the first headline in
    code-point order. The state holds the last alert time for each source.
    """

    def step(
        batch: DataFrame, last_alerts: DataFrame, materialize: MaterializeFn
    ) -> StepResult:
        candidates = materialize(
            batch.groupBy("source", "time").agg(F.min("headline").alias("headline"))
        )
        allowed = throttle_alerts(
            candidates.drop("headline"), last_alerts, wait, materialize
        )
        join_condition = F.col("source").eqNullSafe(F.col("due_source")) & (
            F.col("time") == F.col("due_time")
        )
        alerts = candidates.join(
            allowed.toDF("due_source", "due_time"), join_condition, "left_semi"
        )
        state = (
            last_alerts.union(allowed)
            .groupBy("source")
            .agg(F.max("time").alias("time"))
        )
        return StepResult(alerts.withColumnRenamed("time", "alert_time"), state)

    return start_stateful_append(
        Job(output, "throttled_alerts", trigger),
        events.filter(is_breaking("headline")).select(
            "source", F.col("ingest_time").alias("time"), "headline"
        ),
        step,
        schema="source string, alert_time timestamp, headline string",
        state_schema="source string, time timestamp",
    )


def start_confirmations(
    events: DataFrame,
    output: str,
    rule: KeywordRule = DEFAULT_RULE,
    sources: int = 3,
    trigger: str = SLOW_TRIGGER,
) -> LiveResult:
    """Emit each keyword in the batch where its distinct source count reaches ``sources``.

    Batches must be in ingest time order. The state holds each word's earliest sources, up to that threshold.
    Each batch looks up only its own words and writes only the new (word, source) pairs.
    """
    spark = events.sparkSession
    job = Job(output, "confirmed_keywords", trigger)
    state = Table(
        spark, job.state_path, "word string, source string, time timestamp", key="word"
    )

    def step(batch: DataFrame, materialize: MaterializeFn) -> StepResult:
        first_mentions = (
            explode_keywords(batch, rule)
            .groupBy("word", "source")
            .agg(F.min("ingest_time").alias("time"))
        )
        # Each word's earliest sources in the batch are sufficient: each is either already stored or a new source.
        earliest = materialize(
            top_k_per_group(first_mentions, ["word"], ["time", "source"], sources).drop(
                "rank"
            )
        )
        existing = state.look_up(earliest)
        word_window = Window.partitionBy("word").orderBy("is_new", "time", "source")
        new_sources = materialize(
            earliest.withColumn("is_new", F.lit(True))
            .union(existing.withColumn("is_new", F.lit(False)))
            .repartition("word")
            .groupBy("word", "source")
            .agg(F.min("time").alias("time"), F.bool_and("is_new").alias("is_new"))
            .withColumns(
                {
                    "nth": F.row_number().over(word_window),
                    "first_seen": F.min("time").over(word_window),
                }
            )
            .filter(F.col("is_new") & (F.col("nth") <= sources))
        )
        confirmed = new_sources.filter(F.col("nth") == sources).selectExpr(
            "word", "first_seen", "time AS confirmed_at"
        )
        return StepResult(confirmed, new_sources.select("word", "source", "time"))

    headlines = events.filter(F.isnotnull("source")).select(
        "source", "headline", "ingest_time"
    )
    results = Table(
        spark,
        job.table_path,
        "word string, first_seen timestamp, confirmed_at timestamp",
    )
    return start_stateful_upsert(job, headlines, step, results, state)


def start_pickups(
    events: DataFrame,
    output: str,
    rule: KeywordRule = DEFAULT_RULE,
    window_seconds: int = PICKUP_SECONDS,
    delay_seconds: int = 2 * MINUTE,
    trigger: str = MINUTE_TRIGGER,
) -> LiveResult:
    """Append each breaking report with the number of other sources that picked up its story within the window.

    The watermark is the maximum event time minus ``window_seconds + delay_seconds``. A report is emitted once the
    watermark reaches it. The state holds mentions newer than the watermark, and late rows are dropped.
    """

    def get_watermark(mentions: DataFrame) -> int | None:
        return mentions.agg(
            F.unix_micros(
                add_seconds(F.max("event_time"), -window_seconds - delay_seconds)
            )
        ).first()[0]

    def step(
        batch: DataFrame, pending: DataFrame, materialize: MaterializeFn
    ) -> StepResult:
        if (previous_watermark := get_watermark(pending)) is not None:
            batch = batch.filter(F.unix_micros("event_time") > previous_watermark)
        # Rows without a story only advance the watermark, so reduce them to one row with their maximum event time.
        has_story = F.isnotnull("story")
        mentions = materialize(
            batch.union(pending)
            .withColumns(
                {
                    "source": F.when(has_story, F.col("source")),
                    "at": F.when(has_story, F.col("event_time")),
                }
            )
            .groupBy("story", "source", "at")
            .agg(
                F.max("event_time").alias("event_time"),
                F.bool_or("breaking").alias("breaking"),
            )
            .drop("at")
        )
        is_final = F.unix_micros("event_time") <= F.lit(get_watermark(mentions))
        stories = mentions.filter(has_story)
        reports = stories.filter(is_final & F.col("breaking"))
        return StepResult(
            count_pickups(reports, stories, window_seconds, materialize),
            mentions.filter(~is_final),
        )

    return start_stateful_append(
        Job(output, "pickups", trigger),
        story_mentions(events, rule),
        step,
        schema="story string, source string, event_time timestamp, pickups bigint",
        state_schema="story string, source string, event_time timestamp, breaking boolean",
    )
