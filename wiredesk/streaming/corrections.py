"""Streaming counts deduplicated by article: a correction retracts the counts of the previous version."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiredesk.functions.clock import MINUTE, floor_time
from wiredesk.functions.text import DEFAULT_RULE, KeywordRule, is_non_empty
from wiredesk.storage.scratch import MaterializeFn
from wiredesk.storage.tables import Table
from wiredesk.streaming.carried import StepResult, start_stateful_upsert
from wiredesk.streaming.runtime import SLOW_TRIGGER, Job, LiveResult

# The article fields needed for the counts. Field order sets the precedence when comparing two versions.
_VERSION_TYPE = "struct<event_time: timestamp, ingest_time: timestamp, headline: string, category: string, source: string>"
_COUNTS_SCHEMA = "result string, label string, window_start timestamp, n bigint"


def _current(articles: DataFrame) -> DataFrame:
    return articles.groupBy("id").agg(F.max("version").alias("version"))


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    return (
        deltas.groupBy("result", "label", "window_start")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") != 0)
    )


def _count_deltas(signed_versions: DataFrame, rule: KeywordRule) -> DataFrame:
    """Explode each ``version`` into source, window and keyword count deltas with signed weight ``n``."""

    def make_key(
        result: str, label: Column, window_start: Column | None = None
    ) -> Column:
        start = F.lit(window_start).cast("timestamp")
        return F.struct(
            F.lit(result).alias("result"),
            label.alias("label"),
            start.alias("window_start"),
        )

    words = rule.keywords(F.coalesce("version.headline", F.lit("")))
    keys = F.array(
        make_key("by_source", F.col("version.source")),
        make_key(
            "by_window",
            F.col("version.category"),
            floor_time("version.event_time", MINUTE),
        ),
    )
    return signed_versions.select(
        F.inline(F.concat(keys, F.transform(words, lambda w: make_key("keywords", w)))),
        "n",
    )


def start_corrected_counts(
    events: DataFrame,
    output: str,
    rule: KeywordRule = DEFAULT_RULE,
    trigger: str = SLOW_TRIGGER,
) -> LiveResult:
    """Maintain source, minute and keyword counts over each article's latest version, regardless of arrival order.

    Rows with the same id are versions of one article; each row without an id is a separate article. Each batch
    looks up only its own ids and writes only the changed articles and their count deltas.
    """
    spark = events.sparkSession
    job = Job(output, "corrected_counts", trigger)
    counts = Table(spark, job.table_path, _COUNTS_SCHEMA, _sum_deltas)
    articles = Table(
        spark, job.state_path, f"id string, version {_VERSION_TYPE}", _current, key="id"
    )

    def step(batch: DataFrame, materialize: MaterializeFn) -> StepResult:
        inserts, matched = articles.split_off_new(
            materialize(_current(batch.filter(is_non_empty("id")))), materialize
        )
        updates = materialize(
            matched.join(
                articles.look_up(matched).toDF("id", "before"), "id", "left"
            ).filter(F.isnull("before") | (F.col("version") > F.col("before")))
        )
        upserts = inserts.union(updates.drop("before"))
        additions = upserts.select("version").union(
            batch.filter(~is_non_empty("id")).select("version")
        )
        retractions = updates.filter(F.isnotnull("before")).select("before", F.lit(-1))
        deltas = _count_deltas(
            additions.withColumn("n", F.lit(1)).union(retractions), rule
        )
        return StepResult(_sum_deltas(deltas), upserts)

    version = F.struct(
        "event_time", "ingest_time", "headline", "category", "source"
    ).alias("version")
    return start_stateful_upsert(
        job, events.select("id", version), step, counts, articles
    )
