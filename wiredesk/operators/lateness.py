"""Measure the late data a watermark drops, using stored events.

The streaming per-minute counts drop late rows silently. Here events are bucketed by ingest time, one slot per trigger.
A slot's high-water mark (``front``) is the maximum event time at least two slots earlier, since Spark uses the previous
batch's watermark for lateness. A row is late if its minute ends at or before the high-water mark minus the delay.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiredesk.functions.clock import (
    MINUTE,
    add_seconds,
    floor_time,
    period_index,
    seconds_between,
)
from wiredesk.operators.groups import broadcast_if_small
from wiredesk.operators.series import with_running_max
from wiredesk.storage.scratch import materialize

TRIGGER_SECONDS = 10
DELAY_MINUTES = (0, 1, 2, 5, 15, 60, 360, 1440)

_WATERMARK_LAG_SLOTS = 2


def _with_trigger_slot(events: DataFrame, trigger_seconds: int) -> DataFrame:
    """Add the trigger ``slot`` in which each row was ingested and the ``minute_end`` of its event time."""
    minute_end = add_seconds(floor_time("event_time", MINUTE), MINUTE)
    return events.withColumns(
        {"slot": period_index("ingest_time", trigger_seconds), "minute_end": minute_end}
    )


def _high_water_marks(arrivals: DataFrame, value_col: str = "event_time") -> DataFrame:
    """Return the high-water mark (``front``) per ``slot``: the lagged running maximum of ``value_col``."""
    current_slot = F.struct("slot", F.lit(None).alias("newest"))
    effective_slot = F.struct(
        (F.col("slot") + _WATERMARK_LAG_SLOTS).alias("slot"), "newest"
    )
    lagged_maxima = (
        arrivals.groupBy("slot")
        .agg(F.max(value_col).alias("newest"))
        .select(F.inline(F.array(current_slot, effective_slot)))
        .groupBy("slot")
        .agg(F.max("newest").alias("newest"))
    )
    return with_running_max(
        materialize(lagged_maxima), "slot", "newest", "front"
    ).select("slot", "front")


def late_rows(
    events: DataFrame, delay_minutes: int = 2, trigger_seconds: int = TRIGGER_SECONDS
) -> DataFrame:
    """Return the rows dropped under this watermark delay, each with the watermark in effect when it arrived."""
    arrivals = _with_trigger_slot(events, trigger_seconds)
    return (
        arrivals.join(broadcast_if_small(_high_water_marks(arrivals)), "slot")
        .withColumn("watermark", add_seconds("front", -delay_minutes * MINUTE))
        .filter(F.col("minute_end") <= F.col("watermark"))
        .select("id", "source", "category", "event_time", "ingest_time", "watermark")
    )


def evaluate_watermark_delays(
    events: DataFrame,
    delay_minutes: Sequence[int] = DELAY_MINUTES,
    trigger_seconds: int = TRIGGER_SECONDS,
) -> DataFrame:
    """Count the dropped rows and affected one-minute windows for each candidate watermark delay."""
    slot_counts = materialize(
        _with_trigger_slot(events, trigger_seconds)
        .groupBy("slot", "minute_end")
        .agg(F.count("*").alias("rows"), F.max("event_time").alias("event_time"))
    )
    lag = seconds_between("minute_end", "front")
    loss_cols = {delay: f"lost_{index}" for index, delay in enumerate(delay_minutes)}
    minute_losses = (
        slot_counts.join(_high_water_marks(slot_counts), "slot")
        .groupBy("minute_end")
        .agg(
            F.sum("rows").alias("rows"),
            *[
                F.sum(F.when(lag >= delay * MINUTE, F.col("rows"))).alias(name)
                for delay, name in loss_cols.items()
            ],
        )
    )
    delay_metrics = [
        F.struct(
            F.lit(delay).alias("delay_minutes"),
            F.zeroifnull(F.sum(name)).alias("lost_rows"),
            F.count(name).alias("affected_minutes"),
            F.zeroifnull(F.sum(name) / F.sum("rows")).alias("lost_share"),
        )
        for delay, name in loss_cols.items()
    ]
    return minute_losses.agg(F.array(*delay_metrics).alias("outcomes")).select(
        F.inline("outcomes")
    )


def clock_skew_losses(
    events: DataFrame, delay_minutes: int = 2, trigger_seconds: int = TRIGGER_SECONDS
) -> DataFrame:
    """Count the rows dropped across the feed because of each source's clock skew.

    A future timestamp advances the watermark for all sources. A dropped row is attributed to the source that set
    its high-water mark if the row would have been on time with every event time capped at its ingest time.
    """
    slot_counts = materialize(
        _with_trigger_slot(events, trigger_seconds)
        .groupBy("slot", "minute_end")
        .agg(
            F.count("*").alias("rows"),
            F.max(F.struct("event_time", "source")).alias("claimed"),
            F.max(F.least("event_time", "ingest_time")).alias("possible"),
        )
    )
    window_expiry = add_seconds("minute_end", delay_minutes * MINUTE)
    return (
        slot_counts.join(_high_water_marks(slot_counts, "claimed"), "slot")
        .join(
            _high_water_marks(slot_counts, "possible").toDF("slot", "fair_front"),
            "slot",
        )
        .filter(
            (F.col("fair_front") < window_expiry)
            & (window_expiry <= F.col("front.event_time"))
        )
        .groupBy(F.col("front.source").alias("source"))
        .agg(
            F.sum("rows").alias("lost_rows"),
            F.count_distinct("minute_end").alias("affected_minutes"),
            F.max(seconds_between("fair_front", "front.event_time")).alias(
                "max_lead_seconds"
            ),
        )
    )
