"""Streaming keyword aggregations: hourly top-k, session windows, time-decayed top-k and heavy hitters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiredesk.functions.clock import HOUR, MICROS_PER_SECOND, period_index
from wiredesk.functions.text import DEFAULT_RULE, KeywordRule
from wiredesk.operators.counts import keyword_counts, explode_keywords
from wiredesk.operators.groups import (
    ranking_order,
    global_aggregate,
    top_k,
    top_k_per_group,
)
from wiredesk.session import session_settings
from wiredesk.storage.scratch import MaterializeFn
from wiredesk.storage.tables import Table
from wiredesk.streaming.carried import start_stateful_summary
from wiredesk.streaming.runtime import (
    LARGE_STATE_SETTINGS,
    SLOW_TRIGGER,
    WATERMARK_DELAY,
    Job,
    LiveResult,
)

# Sorting the keyword mentions from this many headlines into session windows takes a few hundred MB.
HEADLINES_PER_TASK = 200_000

# Number of candidates kept beyond the top k in the shortlist of time-decayed keywords.
SHORTLIST_MARGIN = 900

# Small enough that 2 to this power, times any mention count, does not overflow a double.
_HALF_LIVES_PER_ERA = 512


def start_hourly_leaders(
    events: DataFrame,
    output: str,
    rule: KeywordRule = DEFAULT_RULE,
    k: int = 15,
    delay: str = WATERMARK_DELAY,
    trigger: str = SLOW_TRIGGER,
) -> LiveResult:
    """Append the ``k`` most frequent keywords of each hourly window once the watermark passes its end."""
    hourly_counts = keyword_counts(
        events.withWatermark("event_time", delay),
        rule,
        by=[F.window("event_time", "1 hour")],
    )

    # All rows of a window are emitted in the same micro-batch, so a per-batch ranking covers the whole hour.
    def rank_keywords(batch: DataFrame) -> DataFrame:
        word_counts = batch.withColumn("hour_start", F.col("window.start"))
        ranked = top_k_per_group(
            word_counts, ["hour_start"], ranking_order("freq", "word"), k
        )
        return ranked.select("hour_start", "rank", "word", "freq")

    return Job(output, "hourly_keywords", trigger, LARGE_STATE_SETTINGS).append_batches(
        hourly_counts, finish=rank_keywords
    )


def start_episodes(
    events: DataFrame,
    output: str,
    rule: KeywordRule = DEFAULT_RULE,
    gap_duration: str = "30 minutes",
    delay: str = WATERMARK_DELAY,
    trigger: str = SLOW_TRIGGER,
    tasks: int | None = None,
) -> LiveResult:
    """Append each keyword episode (session window) once more than ``gap_duration`` has passed without a mention.

    Each task sorts all mentions in its input partition. For a backlog in large files, set ``tasks`` to one task per
    ``HEADLINES_PER_TASK`` headlines. Each batch is then repartitioned evenly across that many tasks, and a new job
    uses the same number of state partitions.
    """
    shuffle_settings = {}
    if tasks:
        events = events.select("event_time", "headline").repartition(tasks)
        shuffle_settings["spark.sql.shuffle.partitions"] = str(tasks)
    episodes = (
        explode_keywords(events.withWatermark("event_time", delay), rule, once=True)
        .groupBy("word", F.session_window("event_time", gap_duration))
        .agg(
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            F.count("*").alias("mentions"),
        )
        .drop("session_window")
    )
    # Merge sessions locally to limit skew: a hot key shuffles a few sessions per task instead of every mention.
    local_merge_settings = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }
    with session_settings(events.sparkSession, shuffle_settings):
        return Job(
            output,
            "keyword_episodes",
            trigger,
            LARGE_STATE_SETTINGS | local_merge_settings,
        ).append_to_table(episodes)


def _latest_weights(weights: DataFrame) -> DataFrame:
    return weights.groupBy("word", "era").agg(
        F.max("weight").alias("weight"), F.max("newest").alias("newest")
    )


def start_fading_leaders(
    events: DataFrame,
    output: str,
    rule: KeywordRule = DEFAULT_RULE,
    k: int = 30,
    half_life: int = HOUR,
    trigger: str = SLOW_TRIGGER,
) -> LiveResult:
    """Publish the top ``k`` keywords by decayed score, halving each mention's weight every ``half_life`` seconds.

    Age is relative to the maximum event time seen so far. Forward decay (Cormode et al., 2009) scales new mentions
    up instead of scaling old ones down, so a batch updates only its own words and weights never decrease. The top
    ``k`` are selected from a shortlist of the highest-weighted words. The full table is scanned only if ties with
    the k-th score, to six decimals, extend beyond the shortlist, e.g. after a long idle period.

    To prevent overflow, weights are relative to the start of an era (a fixed number of half-lives), and a mention
    counts toward its own era and the next. The null word represents rows without keywords, which also advance
    the maximum event time.
    """
    spark = events.sparkSession
    job = Job(output, "fading_keywords", trigger, LARGE_STATE_SETTINGS)
    era_seconds = _HALF_LIVES_PER_ERA * half_life

    def half_lives_into_era(micros: Column) -> Column:
        return (micros - F.col("era") * era_seconds * MICROS_PER_SECOND) / (
            half_life * MICROS_PER_SECOND
        )

    event_era = period_index("event_time", era_seconds)
    event_micros = F.unix_micros("event_time")
    running_weights = (
        events.select(
            F.explode_outer(rule.keywords("headline")).alias("word"), "event_time"
        )
        .withColumn("era", F.explode(F.array(event_era, event_era + 1)))
        .groupBy("word", "era")
        .agg(
            F.sum(2 ** half_lives_into_era(event_micros)).alias("weight"),
            F.max(event_micros).alias("newest"),
        )
    )
    weights_table = Table(
        spark, f"{job.state_path}/weights", running_weights.schema, _latest_weights
    )
    shortlist_table = Table(
        spark, f"{job.state_path}/shortlist", running_weights.schema
    )
    output_table = Table(spark, job.table_path, "word string, rank int, score double")

    def rank_keywords() -> DataFrame:
        shortlist = shortlist_table.read()
        max_event_micros = shortlist.agg(F.max("newest")).first()[0]
        current_era = max_event_micros // (era_seconds * MICROS_PER_SECOND)

        def get_top_words(df: DataFrame, limit: int) -> DataFrame:
            scores = (
                df.filter(F.isnotnull("word") & (F.col("era") <= current_era))
                .groupBy("word")
                .agg(
                    F.max(
                        F.col("weight")
                        * 0.5 ** half_lives_into_era(F.lit(max_event_micros))
                    ).alias("score")
                )
                .withColumn("behind", -F.round("score", 6))
            )
            sorted_words = F.sort_array(
                F.collect_list(F.struct("behind", "word", "score"))
            )
            return top_k(scores, [F.col("behind"), F.col("word")], limit).agg(
                sorted_words.alias("words")
            )

        ranking = get_top_words(
            shortlist.filter(F.col("era") == current_era), k + SHORTLIST_MARGIN
        )
        words = ranking.first().words
        shortlist_cutoff = words[-1].behind if len(words) == k + SHORTLIST_MARGIN else 0
        if len(words) < k or words[k - 1].behind >= shortlist_cutoff:
            ranking = get_top_words(weights_table.read(), k)
        indexed = ranking.select(
            F.posexplode(F.slice("words", 1, k)).alias("index", "leader")
        )
        return indexed.select(
            "leader.word", (F.col("index") + 1).alias("rank"), "leader.score"
        )

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        weights_table.add(updates, batch_id)
        candidates = updates.union(shortlist_table.read())
        # A subquery would bypass the cached batch and recompute all state partitions in only a few tasks.
        max_event_micros = candidates.agg(F.max("newest")).first()[0]
        # Store the maximum event time on every shortlist row. The null word sorts first, into its own extra slot.
        recent_weights = _latest_weights(candidates).withColumn(
            "newest", F.lit(max_event_micros).cast("bigint")
        )
        recent_weights = recent_weights.filter(
            half_lives_into_era(F.col("newest")) < _HALF_LIVES_PER_ERA
        )
        top_weights = top_k_per_group(
            recent_weights,
            ["era"],
            [F.isnotnull("word"), F.desc("weight")],
            k + SHORTLIST_MARGIN + 1,
        )
        shortlist_table.replace(top_weights.drop("rank"), batch_id)
        output_table.replace(rank_keywords(), batch_id)

    return LiveResult(
        job.on_results(running_weights, "update", process_batch), output_table.read
    )


def start_heavy_hitters(
    events: DataFrame,
    output: str,
    rule: KeywordRule = DEFAULT_RULE,
    min_share: float = 0.0015,
    counters: int = 4000,
    trigger: str = SLOW_TRIGGER,
) -> LiveResult:
    """Publish the keywords whose estimated count is at least ``min_share`` of all keyword occurrences.

    The state is a Misra-Gries summary, merged as in Agarwal et al., "Mergeable Summaries" (2012). It holds at
    most ``counters`` words and underestimates each count by at most ``total / (counters + 1)``. The row with a
    null word holds the exact total.
    """

    def merge_batch(
        batch: DataFrame, summary: DataFrame, _: MaterializeFn
    ) -> DataFrame:
        counts_with_total = (
            keyword_counts(batch, rule).rollup("word").agg(F.sum("freq").alias("freq"))
        )
        merged = (
            counts_with_total.union(summary)
            .groupBy("word")
            .agg(F.sum("freq").alias("freq"))
        )
        # Take the total, the retained words and the first evicted word, whose count is subtracted from every word.
        top_counts = top_k(
            merged, [F.desc("freq"), F.asc_nulls_first("word")], counters + 2
        )
        return (
            top_counts.agg(
                F.sort_array(F.collect_list(F.struct("freq", "word")), asc=False).alias(
                    "entries"
                )
            )
            .select(
                F.zeroifnull(F.get("entries", counters + 1)["freq"]).alias("toll"),
                F.inline("entries"),
            )
            .select(
                "word",
                (
                    F.col("freq") - F.when(F.isnull("word"), 0).otherwise(F.col("toll"))
                ).alias("freq"),
            )
            .filter(F.col("freq") > 0)
        )

    def select_heavy_hitters(summary: DataFrame) -> DataFrame:
        estimates = summary.select(
            "word",
            F.col("freq").alias("estimate"),
            global_aggregate(summary, F.max("freq")).alias("total"),
        )
        return estimates.filter(
            F.isnotnull("word") & (F.col("estimate") >= min_share * F.col("total"))
        )

    job = Job(output, "heavy_keywords", trigger)
    return start_stateful_summary(
        job,
        events.select("headline"),
        merge_batch,
        select_heavy_hitters,
        "word string, freq bigint",
    )
