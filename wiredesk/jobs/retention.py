"""Retention policy that bounds headline storage by expiring old records and keeping only their daily counts."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiredesk import schemas
from wiredesk.functions.clock import utc_date
from wiredesk.storage.folders import Folder
from wiredesk.storage.plain import SUPERSEDED, PlainFolder
from wiredesk.storage.tables import Table, read_parquet

RETENTION_DAYS = 3

_KEY_COLUMNS = ["event_date", "source", "category"]
_EXPIRED_SCHEMA = "event_date date, source string, category string, expired_rows bigint, last_expiry date"


def _aggregate_expired(expired: DataFrame) -> DataFrame:
    return expired.groupBy(*_KEY_COLUMNS).agg(
        F.sum("expired_rows").alias("expired_rows"),
        F.max("last_expiry").alias("last_expiry"),
    )


class RetainedHeadlines:
    """A ``records`` Parquet table partitioned by event date, plus an ``expired`` table of expired row counts.

    Records expire one partition at a time, so expiry drops whole files without rewriting any.
    """

    def __init__(self, spark: SparkSession, path: str, days: int = RETENTION_DAYS):
        self._days = days
        self._records = PlainFolder(
            spark, f"{path}/records", ".parquet", set_aside=f"{path}/{SUPERSEDED}"
        )
        self._expired = Table(
            spark, f"{path}/expired", _EXPIRED_SCHEMA, _aggregate_expired
        )
        self._finished = Folder(spark, f"{path}/loads")

    def load(self, date: datetime.date, events: DataFrame) -> None:
        """Load one complete UTC ingest date, and expire the records whose event date is ``days`` or more before it.

        Dates must be loaded in order; rerunning a completed load is a no-op. The expired counts are committed first
        and only once, so an interrupted load is recovered by retrying it, which must happen before the next load.
        """
        if self._finished.exists(str(date)):
            return
        last_ordinal = self._expired.versions.last_number()
        if last_ordinal > date.toordinal():
            raise ValueError(
                f"{date} cannot be loaded after {datetime.date.fromordinal(last_ordinal)}"
            )
        if 0 < last_ordinal < date.toordinal() and not self._finished.exists(
            str(datetime.date.fromordinal(last_ordinal))
        ):
            raise ValueError(
                f"the load of {datetime.date.fromordinal(last_ordinal)} was interrupted; repeat it first"
            )

        cutoff = date - datetime.timedelta(days=self._days)
        is_expired = F.col("event_date") <= cutoff
        new_records = events.select(
            *schemas.RECORD_FIELDS,
            "ingest_time",
            utc_date("event_time").alias("event_date"),
        )
        expired_records = new_records.unionByName(self.records()).filter(is_expired)
        expired_counts = expired_records.withColumns(
            {"expired_rows": F.lit(1), "last_expiry": F.lit(date)}
        )
        self._expired.add(_aggregate_expired(expired_counts), date.toordinal())

        def is_outdated(name: str) -> bool:
            # ISO dates sort lexicographically, except for years beyond 9999, which start with a plus sign.
            event_date = name.removeprefix("event_date=").split("/")[0]
            return (
                f"/part-{date}-" in name
                or not event_date.startswith("+")
                and event_date <= str(cutoff)
            )

        retained_records = new_records.filter(~is_expired).hint(
            "rebalance", F.col("event_date")
        )
        with self._records.staged(
            retained_records.write.partitionBy("event_date").parquet
        ) as staged_files:
            new_files = {
                name.replace("/part-", f"/part-{date}-"): path
                for name, path in staged_files.items()
            }
            self._records.swap(
                list(filter(is_outdated, self._records.files("event_date=*"))),
                new_files,
            )
        self._finished.write_text(str(date))

    def records(self) -> DataFrame:
        """Return the retained records, unchanged, with their ``event_date``."""
        folder = self._records.folder
        schema = f"{schemas.HEADLINES}, event_date date"
        return read_parquet(
            folder.spark, schema, [folder.path] if folder.exists() else []
        )

    def census(self) -> DataFrame:
        """Return retained and expired row counts and the last expiry date per event date, source and category."""
        retained_counts = (
            self.records().groupBy(*_KEY_COLUMNS).agg(F.count("*").alias("kept_rows"))
        )
        return (
            retained_counts.unionByName(self._expired.read(), allowMissingColumns=True)
            .groupBy(*_KEY_COLUMNS)
            .agg(
                *[
                    F.zeroifnull(F.sum(name)).alias(name)
                    for name in ("kept_rows", "expired_rows")
                ],
                F.max("last_expiry").alias("last_expiry"),
            )
        )
