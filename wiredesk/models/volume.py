"""Day-ahead forecasts of hourly headline volume per category.

Each category has its own daily seasonality, weekends have lower volume, and major stories cause unpredictable
spikes lasting a few hours. To be robust to those spikes, the forecast is the product of two medians: the category's
share of daily volume around that hour, and the total volume for that day type (weekday or weekend).
"""

import datetime
import statistics

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiredesk.functions.clock import HOUR, period_index, period_start, utc_date
from wiredesk.operators.groups import global_aggregate
from wiredesk.storage.scratch import materialize


def _is_weekend(date: datetime.date) -> bool:
    return date.weekday() >= 5


def _hourly_volume(events: DataFrame) -> DataFrame:
    """Return the row count ``n`` and earliest ingest date per non-null category, ``date`` and ``hour`` of day."""
    hour = F.pmod(period_index("event_time", HOUR), 24).cast("int")
    return (
        events.filter(F.isnotnull("category"))
        .groupBy("category", utc_date("event_time").alias("date"), hour.alias("hour"))
        .agg(F.count("*").alias("n"), utc_date(F.min("ingest_time")).alias("arrived"))
    )


def _median_with_zeros(values: Column, size: int) -> Column:
    """Return the median of the non-negative array ``values`` as if it were zero-padded to ``size`` elements."""
    descending = F.sort_array(values, asc=False)
    middle = [
        F.zeroifnull(F.get(descending, index)) for index in ((size - 1) // 2, size // 2)
    ]
    return (middle[0] + middle[1]) / 2


def forecast_day(
    past_events: DataFrame, date: datetime.date, history_days: int | None = None
) -> DataFrame:
    """Return the ``forecast`` and ``day_before`` volume for each known category and ``hour_start`` of ``date``.

    Uses the full history unless ``history_days`` limits the lookback.
    """
    volume = materialize(_hourly_volume(past_events))
    # Dates before ingestion began contain only late-arriving events and would look like very low-volume days.
    first_date = global_aggregate(volume, F.min("arrived"))
    if history_days is not None:
        first_date = F.greatest(first_date, F.date_sub(F.lit(date), history_days))
    history = volume.filter((F.col("date") >= first_date) & (F.col("date") < date))
    day_totals = history.groupBy("date").agg(F.sum("n").alias("total"))

    totals_by_date = dict(day_totals.collect())
    day_type_totals = [
        total
        for day, total in totals_by_date.items()
        if _is_weekend(day) == _is_weekend(date)
    ]
    expected_total = statistics.median(
        day_type_totals or totals_by_date.values() or [0]
    )

    # Each hour also contributes to its two adjacent hours, which triples the sample size of each median.
    shares = (
        history.join(day_totals, "date")
        .withColumn("near", F.explode(F.sequence(F.col("hour") - 1, F.col("hour") + 1)))
        .groupBy("category", F.pmod("near", 24).alias("hour"))
        .agg(F.collect_list(F.col("n") / F.col("total")).alias("shares"))
    )
    previous_day = volume.filter(F.col("date") == F.date_sub(F.lit(date), 1)).select(
        "category", "hour", "n"
    )
    return (
        volume.select("category")
        .distinct()
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .join(shares, ["category", "hour"], "left")
        .join(previous_day, ["category", "hour"], "left")
        .select(
            "category",
            period_start(F.unix_date(F.lit(date)) * 24 + F.col("hour"), HOUR).alias(
                "hour_start"
            ),
            F.zeroifnull("n").alias("day_before"),
            (
                _median_with_zeros(F.col("shares"), 3 * len(totals_by_date))
                * float(expected_total)
            ).alias("forecast"),
        )
    )


def with_actual_volume(forecasts: DataFrame, events: DataFrame) -> DataFrame:
    """Join the ``actual`` event count to each forecast."""
    actual = events.groupBy(
        "category", F.window("event_time", "1 hour")["start"].alias("hour_start")
    ).count()
    return forecasts.join(actual, ["category", "hour_start"], "left").select(
        "category",
        "hour_start",
        F.zeroifnull("count").alias("actual"),
        "day_before",
        "forecast",
    )
