"""Category time series. These operators take per-minute counts, whose size doesn't grow with event volume."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiredesk.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    period_index,
    period_start,
)
from wiredesk.operators.series import expand_periods, with_prior_sums
from wiredesk.storage.scratch import materialize

GRAINS = {"15m": 15 * MINUTE, "hour": HOUR, "day": DAY}


def _with_minute_index(windows: DataFrame) -> DataFrame:
    return windows.select(
        "category", period_index("window_start", MINUTE).alias("minute"), "count"
    )


def pivot(windows: DataFrame, categories: Sequence[str] | None = None) -> DataFrame:
    """Pivot to one row per window, in time order, and one column per category, filling missing counts with 0.

    Rows without a category are ignored and missing windows are not added. If ``categories`` is None, every
    category becomes a column, in sorted order, up to Spark's ``spark.sql.pivotMaxValues``.
    """
    pivoted = (
        windows.filter(F.isnotnull("category"))
        .groupBy("window_start")
        .pivot("category", None if categories is None else list(categories))
        .sum("count")
    )
    # Category names may contain dots or differ only in case, so reference the columns by positional aliases.
    aliases = [f"c{position}" for position in range(len(pivoted.columns))]
    filled = pivoted.toDF(*aliases).select(aliases[0], *map(F.zeroifnull, aliases[1:]))
    return filled.orderBy(aliases[0]).toDF(*pivoted.columns)


def rollup(windows: DataFrame, grains: Mapping[str, int] = GRAINS) -> DataFrame:
    """Roll up per-minute counts to coarser grains, with each period's peak minute (the earliest if tied)."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            floor_time("window_start", seconds).alias("period_start"),
        )
        for grain, seconds in grains.items()
    ]
    return (
        windows.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start", "category")
        .agg(
            F.sum("count").alias("count"),
            F.count("*").alias("active_minutes"),
            F.max("count").alias("peak_count"),
            F.min(F.struct(-F.col("count"), "window_start"))["window_start"].alias(
                "peak_minute"
            ),
        )
    )


def moving_average(
    windows: DataFrame, first_minute: Column, last_minute: Column, minutes: int = 15
) -> DataFrame:
    """Return each category's count and trailing average per minute index from ``first_minute`` to ``last_minute``."""
    counts = materialize(_with_minute_index(windows))
    time_spine = expand_periods(
        counts.select("category").dropna().distinct(),
        first_minute,
        last_minute,
        "minute",
    )
    gap_filled = (
        counts.withColumn("on_axis", F.lit(False))
        .unionByName(
            time_spine.withColumns({"count": F.lit(0), "on_axis": F.lit(True)})
        )
        .groupBy("category", "minute")
        .agg(F.sum("count").alias("count"), F.bool_or("on_axis").alias("on_axis"))
    )
    return (
        with_prior_sums(
            gap_filled, ["category"], "minute", minutes - 1, prior=F.col("count")
        )
        .filter("on_axis")
        .select(
            period_start("minute", MINUTE).alias("window_start"),
            "category",
            "count",
            ((F.col("prior") + F.col("count")) / minutes).alias(f"average_{minutes}"),
        )
    )


def detect_spikes(
    windows: DataFrame, minutes: int = 60, z_threshold: int = 3, min_count: int = 3
) -> DataFrame:
    """Return minutes whose count is over ``z_threshold`` standard deviations above the preceding ``minutes``' mean."""
    count = F.col("count").cast("decimal(13, 0)")
    sums = with_prior_sums(
        _with_minute_index(windows),
        ["category"],
        "minute",
        minutes,
        total=count,
        squares=count * count,
    )
    # Scale both sides to integers so that rounding error never flags a count exactly on the threshold.
    total = F.col("total").cast("decimal(17, 0)")
    excess = minutes * count - total
    scaled_variance = minutes * F.col("squares") - total * total
    return sums.filter(
        (count >= min_count)
        & (excess > 0)
        & (excess * excess > z_threshold**2 * scaled_variance)
    ).select(
        period_start("minute", MINUTE).alias("window_start"),
        "category",
        "count",
        (total.cast("double") / minutes).alias("baseline_mean"),
        (F.sqrt(scaled_variance) / minutes).alias("baseline_sd"),
    )
