"""Split stored data by ingestion time."""

import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiredesk.functions.clock import DAY, period_index, period_start
from wiredesk.storage.folders import Folder
from wiredesk.storage.scratch import work_folder


class LatestDaySplit(NamedTuple):
    past: DataFrame
    latest: DataFrame
    date: datetime.date


def _date_from_epoch_day(epoch_day: int) -> datetime.date:
    return datetime.date(1970, 1, 1) + datetime.timedelta(days=epoch_day)


def split_at_latest_day(df: DataFrame) -> LatestDaySplit:
    """Split at the latest UTC date of ``ingest_time``, returning earlier rows, that day's rows and the date."""
    latest_day = df.agg(period_index(F.max("ingest_time"), DAY)).first()[0] or 0
    is_latest = F.col("ingest_time") >= period_start(F.lit(latest_day), DAY)
    return LatestDaySplit(
        df.filter(~is_latest), df.filter(is_latest), _date_from_epoch_day(latest_day)
    )


def _stage_by_period(
    df: DataFrame, time_col: str, period_seconds: int
) -> dict[int, DataFrame]:
    """Stage the rows in the shared folder, partitioned by period, so even unsorted input is scanned only once."""
    spark = df.sparkSession
    staging_dir = Folder(spark, work_folder(spark, "loads"))
    df.withColumn("period", period_index(time_col, period_seconds)).write.partitionBy(
        "period"
    ).parquet(staging_dir.path)
    periods = sorted(
        int(name.removeprefix("period=")) for name in staging_dir.glob("period=*")
    )
    return {
        period: spark.read.schema(df.schema).parquet(
            f"{staging_dir.path}/period={period}"
        )
        for period in periods
    }


def split_by_period(
    df: DataFrame, time_col: str = "ingest_time", period_seconds: int = DAY
) -> list[DataFrame]:
    """Return one DataFrame per non-empty, clock-aligned period, oldest first."""
    return list(_stage_by_period(df, time_col, period_seconds).values())


def split_by_arrival_date(df: DataFrame) -> dict[datetime.date, DataFrame]:
    """Map each UTC date present in ``ingest_time`` to its rows, oldest first."""
    return {
        _date_from_epoch_day(day): batch
        for day, batch in _stage_by_period(df, "ingest_time", DAY).items()
    }
