"""UTC timestamp functions that use epoch arithmetic to stay independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in seconds.
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

MICROS_PER_SECOND = 1_000_000


def period_index(time: Column | str, seconds: int) -> Column:
    """Return the index of the fixed-length period containing ``time``, counted from the epoch."""
    return F.floor(F.unix_seconds(time) / seconds)


def period_start(index: Column | str, seconds: int) -> Column:
    """Return the start timestamp of the period with the given ``period_index``."""
    index = F.col(index) if isinstance(index, str) else index
    return F.timestamp_seconds(index.cast("bigint") * seconds)


def floor_time(time: Column | str, seconds: int) -> Column:
    """Round ``time`` down to the start of its epoch-aligned period."""
    return period_start(period_index(time, seconds), seconds)


def add_seconds(time: Column | str, seconds: int) -> Column:
    """Add elapsed seconds to ``time``, unaffected by daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(time) + seconds * MICROS_PER_SECOND)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(time, DAY).cast("int"))


def clock_label(time: Column | str) -> Column:
    """Format ``time`` as 24-hour ``HH:mm`` in UTC. Labels repeat daily, so sort and group by the timestamp."""
    hour = F.pmod(period_index(time, HOUR), 24)
    minute = F.pmod(period_index(time, MINUTE), 60)
    return F.concat(
        F.lpad(hour.cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(minute.cast("string"), 2, "0"),
    )
