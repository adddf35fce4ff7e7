"""Keyword trends: bursts, rank changes, lifecycles and timelines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wiredesk.functions.clock import (
    DAY,
    HOUR,
    add_seconds,
    period_index,
    period_start,
    utc_date,
)
from wiredesk.functions.text import DEFAULT_RULE, KeywordRule
from wiredesk.operators.counts import keyword_counts, explode_keywords
from wiredesk.operators.groups import (
    ranking_order,
    global_aggregate,
    top_k_per_group,
    with_rank,
)
from wiredesk.operators.keywords import top_keywords
from wiredesk.operators.series import (
    arrival_period_bounds,
    expand_periods,
    with_prior_sums,
)
from wiredesk.storage.scratch import materialize


def _hourly_counts(events: DataFrame, rule: KeywordRule) -> DataFrame:
    return keyword_counts(
        events, rule, by=[period_index("event_time", HOUR).alias("hour")]
    )


def detect_bursts(
    events: DataFrame,
    rule: KeywordRule = DEFAULT_RULE,
    min_freq: int = 5,
    min_ratio: float = 5,
) -> DataFrame:
    """Return the hours in which a keyword's rate was at least ``min_ratio`` times that of the preceding 24 hours.

    The feed's first 24 hours are excluded because they lack a full baseline.
    """
    warmup_end = add_seconds(global_aggregate(events, F.min("ingest_time")), DAY)
    return (
        with_prior_sums(
            _hourly_counts(events, rule), ["word"], "hour", 24, prior_freq=F.col("freq")
        )
        .select(
            period_start("hour", HOUR).alias("hour_start"),
            "word",
            "freq",
            "prior_freq",
            (24 * F.col("freq") / (F.col("prior_freq") + 1)).alias("ratio"),
        )
        .filter((F.col("freq") >= min_freq) & (F.col("ratio") >= min_ratio))
        .filter(F.col("hour_start") >= warmup_end)
    )


def daily_rank_changes(
    events: DataFrame, rule: KeywordRule = DEFAULT_RULE, k: int = 30
) -> DataFrame:
    """Return each day's top ``k`` keywords with their previous-day rank and frequency, even outside the top ``k``."""
    daily = keyword_counts(
        events, rule, by=[utc_date("event_time").alias("event_date")]
    )
    # Rank globally across all days so that no single task has to sort a whole day's vocabulary.
    ranked = with_rank(
        daily, ["event_date", *ranking_order("freq", "word")]
    ).withColumnRenamed("rank", "place")
    top_words = top_k_per_group(ranked, ["event_date"], ["place"], k).drop("place")

    previous_day = ranked.withColumn("event_date", F.date_add("event_date", 1))
    rank_offsets = previous_day.groupBy("event_date").agg(
        F.min("place").alias("first_place")
    )
    return (
        top_words.join(
            previous_day.withColumnRenamed("freq", "previous_freq"),
            ["event_date", "word"],
            "left",
        )
        .join(rank_offsets, "event_date", "left")
        .select(
            "event_date",
            "word",
            F.col("rank").cast("bigint"),
            "freq",
            (F.col("place") - F.col("first_place") + 1).alias("previous_rank"),
            F.zeroifnull("previous_freq").alias("previous_freq"),
        )
    )


def lifecycles(events: DataFrame, rule: KeywordRule = DEFAULT_RULE) -> DataFrame:
    """Return each keyword's first and last occurrence, number of active hours and peak hour (the earliest if tied)."""
    hourly = (
        explode_keywords(events, rule)
        .groupBy("word", period_index("event_time", HOUR).alias("hour"))
        .agg(
            F.count("*").alias("n"),
            F.min("event_time").alias("first"),
            F.max("event_time").alias("last"),
        )
    )
    return hourly.groupBy("word").agg(
        F.sum("n").alias("freq"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
        F.count("*").alias("active_hours"),
        period_start(F.min(F.struct(-F.col("n"), "hour"))["hour"], HOUR).alias(
            "peak_hour"
        ),
        F.max("n").alias("peak_freq"),
    )


def top_keyword_hourly_counts(
    events: DataFrame, rule: KeywordRule = DEFAULT_RULE, k: int = 15
) -> DataFrame:
    """Return hourly and cumulative counts of the ``k`` most frequent keywords, for every hour the feed has run."""
    hourly = materialize(_hourly_counts(events, rule))
    top_words = top_keywords(
        hourly.groupBy("word").agg(F.sum("freq").alias("freq")), k
    ).collect()
    counts = hourly.filter(F.col("word").isin([row.word for row in top_words]))
    time_spine = expand_periods(
        counts.select("word").distinct(), *arrival_period_bounds(events, HOUR), "hour"
    )
    return (
        counts.withColumn("on_axis", F.lit(False))
        .unionByName(time_spine.withColumns({"freq": F.lit(0), "on_axis": F.lit(True)}))
        .groupBy("word", "hour")
        .agg(F.sum("freq").alias("freq"), F.bool_or("on_axis").alias("on_axis"))
        # Each word has one row per hour at this point, so frequent words don't skew the window.
        .withColumn(
            "running_freq",
            F.sum("freq").over(Window.partitionBy("word").orderBy("hour")),
        )
        .filter("on_axis")
        .select(
            "word",
            period_start("hour", HOUR).alias("hour_start"),
            "freq",
            "running_freq",
        )
    )
