"""Count pickups: the other sources that mention a story within a time window after a report.

A range join of reports to later mentions would be quadratic for large stories. Instead, time is bucketed into
periods of the window length. Within a period, a source covers the timestamps before its last mention, and those
within one window of its first mention in the next period. This gives at most three +1/-1 deltas per source and
period, and their running sum is the number of sources covering any timestamp.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wiredesk.functions.clock import MINUTE, add_seconds, period_index, period_start
from wiredesk.functions.text import DEFAULT_RULE, KeywordRule, is_breaking
from wiredesk.operators.stories import story_key
from wiredesk.storage.scratch import MaterializeFn, materialize

PICKUP_SECONDS = 30 * MINUTE

# Each period's running sum is computed in blocks of this length to distribute large stories across tasks.
_BLOCK_SECONDS = 10


def story_mentions(events: DataFrame, rule: KeywordRule = DEFAULT_RULE) -> DataFrame:
    """Return each event's ``story``, ``source``, ``event_time`` and ``breaking`` flag."""
    breaking = is_breaking("headline").alias("breaking")
    return events.select(
        story_key(rule).alias("story"), "source", "event_time", breaking
    )


def _coverage_intervals(mentions: DataFrame, window_seconds: int) -> DataFrame:
    """Return each source's coverage per story and ``period``: before ``until``, and from ``again_from`` onwards."""
    event_period = period_index("event_time", window_seconds)
    is_event_period = F.col("period") == event_period
    return (
        mentions.withColumn(
            "period", F.explode(F.array(event_period - 1, event_period))
        )
        .groupBy("story", "period", "source")
        .agg(
            F.max(F.when(is_event_period, F.col("event_time"))).alias("until"),
            F.min(
                F.when(~is_event_period, add_seconds("event_time", -window_seconds))
            ).alias("again_from"),
        )
    )


def _count_pickup_sources(
    coverage: DataFrame,
    reports: DataFrame,
    window_seconds: int,
    materialize_fn: MaterializeFn,
) -> DataFrame:
    """Count the ``sources`` covering a ``story`` at each ``event_time``, including at least every report's time."""

    def make_delta(time: Column, delta: int, required_col: str) -> Column:
        return F.struct(
            F.when(F.isnotnull(required_col), time).alias("event_time"),
            F.lit(delta).alias("change"),
        )

    boundaries = F.array(
        make_delta(period_start("period", window_seconds), +1, required_col="until"),
        make_delta(F.col("until"), -1, required_col="until"),
        make_delta(F.greatest("until", "again_from"), +1, required_col="again_from"),
    )
    deltas = materialize_fn(
        coverage.select("story", "period", F.inline(boundaries))
        .filter(F.isnotnull("event_time"))
        .union(reports.select("story", "period", "event_time", F.lit(0)))
        .groupBy("story", "period", "event_time")
        .agg(F.sum("change").alias("change"))
    ).withColumn("block", period_index("event_time", _BLOCK_SECONDS))

    block_keys = ["story", "period", "block"]
    running_total = F.sum(F.sum("change")).over(
        Window.partitionBy("story", "period").orderBy("block")
    )
    offsets = deltas.groupBy(*block_keys).agg(
        (running_total - F.sum("change")).alias("carried")
    )
    block_sum = F.sum("change").over(
        Window.partitionBy(*block_keys).orderBy("event_time")
    )
    return deltas.join(offsets, block_keys).select(
        "story", "event_time", (F.col("carried") + block_sum).alias("sources")
    )


def count_pickups(
    reports: DataFrame,
    mentions: DataFrame,
    window_seconds: int = PICKUP_SECONDS,
    materialize_fn: MaterializeFn = materialize,
) -> DataFrame:
    """Count ``pickups`` per report: the other sources that mention its story in the next ``window_seconds``.

    Both inputs need ``story``, ``source`` and ``event_time``, and ``reports`` must be a subset of ``mentions``.
    """
    keys = ["story", "source", "event_time"]
    reports = reports.withColumn("period", period_index("event_time", window_seconds))
    reported_periods = reports.select("story", "period").distinct()
    coverage = materialize_fn(
        _coverage_intervals(mentions, window_seconds).join(
            reported_periods, ["story", "period"]
        )
    )
    # The count includes the report's own source, unless this is its last mention with no repeat within the window.
    last_mentions = coverage.filter(
        F.isnull("again_from") | (F.col("until") < F.col("again_from"))
    )
    return (
        reports.join(
            last_mentions.selectExpr(
                "story", "source", "until AS event_time", "0 AS itself"
            ),
            keys,
            "left",
        )
        .join(
            _count_pickup_sources(coverage, reports, window_seconds, materialize_fn),
            ["story", "event_time"],
        )
        .select(
            *keys, (F.col("sources") - F.coalesce("itself", F.lit(1))).alias("pickups")
        )
    )
