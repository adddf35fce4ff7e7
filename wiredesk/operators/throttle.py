"""Per-source rate limiting: after an alert, the next alert is the first arrival once the cooldown has elapsed.

Each alert depends on the previous one, so a source's arrivals must be scanned sequentially. To bound that scan
for a source of any size, time is divided into slots of one cooldown each, aligned to the time the source may next
alert. The next alert is then always near the start of a slot, so only the earliest arrivals in each slot are
collected. If the scan needs an arrival that was not collected, it stops, and another pass resumes from there with
realigned slots. The result is exact, and a single pass is enough for all but very large backlogs.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiredesk.functions.clock import add_seconds, seconds_between
from wiredesk.operators.groups import broadcast_if_small, top_k_per_group
from wiredesk.storage.scratch import MaterializeFn, materialize

# Each pass collects at most this many slots per source, and this many arrivals per slot.
LOOKAHEAD = 1000


def _state_struct(alerts: Column, stalled: Column) -> Column:
    return F.struct(alerts.alias("alerts"), stalled.alias("stalled"))


def _run_throttle_pass(pending: DataFrame, cooldown: int) -> DataFrame:
    """Return the ``alerts`` that one pass can resolve for each source, and whether the source is ``unfinished``."""
    origin = F.coalesce("ready_at", F.timestamp_seconds(F.lit(0)))
    slotted = pending.withColumn(
        "slot", F.floor(seconds_between(origin, "time") / cooldown)
    )
    slots = (
        top_k_per_group(slotted, ["source", "slot"], ["time"], LOOKAHEAD)
        .groupBy("source", "slot")
        .agg(F.sort_array(F.collect_list("time")).alias("times"))
    )

    def process_slot(state: Column, times: Column) -> Column:
        ready_at = add_seconds(F.try_element_at(state["alerts"], F.lit(-1)), cooldown)
        next_alert = F.slice(
            F.filter(times, lambda time: ready_at.isNull() | (time >= ready_at)), 1, 1
        )
        is_stalled = (F.size(next_alert) == 0) & (F.size(times) == LOOKAHEAD)
        return F.when(state["stalled"], state).otherwise(
            _state_struct(F.concat(state["alerts"], next_alert), is_stalled)
        )

    initial_state = _state_struct(F.array().cast("array<timestamp>"), F.lit(False))
    return (
        top_k_per_group(slots, ["source"], ["slot"], LOOKAHEAD)
        .groupBy("source")
        .agg(F.sort_array(F.collect_list("times")).alias("slots"))
        .select(
            "source",
            "slots",
            F.inline(F.array(F.aggregate("slots", initial_state, process_slot))),
        )
        .select(
            "source",
            "alerts",
            (F.col("stalled") | (F.size("slots") == LOOKAHEAD)).alias("unfinished"),
        )
    )


def throttle_alerts(
    arrivals: DataFrame,
    last_alerts: DataFrame,
    cooldown: int,
    keep: MaterializeFn = materialize,
) -> DataFrame:
    """Return the arrivals that become alerts when a source's alerts must be at least ``cooldown`` seconds apart.

    All DataFrames have ``source`` and ``time``; a null source is treated as a source of its own. ``arrivals`` must
    be distinct, and ``last_alerts`` must have at most one row per source.
    """

    def get_pending_arrivals(alerts: DataFrame, how: str) -> DataFrame:
        ready_times = alerts.select(
            F.col("source").alias("alerted"),
            add_seconds("time", cooldown).alias("ready_at"),
        )
        joined = arrivals.join(
            broadcast_if_small(ready_times, keep),
            F.col("source").eqNullSafe(F.col("alerted")),
            how,
        )
        return joined.filter(
            F.isnull("ready_at") | (F.col("time") >= F.col("ready_at"))
        )

    passes = [
        keep(_run_throttle_pass(get_pending_arrivals(last_alerts, "left"), cooldown))
    ]
    while not (unfinished := passes[-1].filter("unfinished")).isEmpty():
        resume_points = unfinished.select("source", F.array_max("alerts").alias("time"))
        passes.append(
            keep(
                _run_throttle_pass(
                    get_pending_arrivals(resume_points, "inner"), cooldown
                )
            )
        )
    return reduce(DataFrame.union, passes).select(
        "source", F.explode("alerts").alias("time")
    )
