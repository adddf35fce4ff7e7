"""Incrementally loaded history tables. Loads are idempotent and can run in any order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiredesk.functions.clock import MINUTE, floor_time, utc_date
from wiredesk.functions.text import is_non_empty
from wiredesk.sources.snapshots import parse_archived
from wiredesk.storage.scratch import materialize
from wiredesk.storage.tables import DatePartitionedTable, MergeFn, Table


def _keep_max_per_key(keys: list[str], order_by: list[str]) -> MergeFn:
    """Build a merge function keeping the max row per key. Partial aggregation drops duplicates before the shuffle."""
    return (
        lambda df: df.groupBy(*keys)
        .agg(F.max(F.struct(*order_by)).alias("row"))
        .select(*keys, "row.*")
    )


class MinuteHistory:
    """Per-minute category counts, updated incrementally for late-arriving rows without a full recompute."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "window_start timestamp, category string, count bigint, loads map<date, bigint>"
        self._table = DatePartitionedTable(
            spark, path, schema, utc_date("window_start"), self._merge
        )

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        # Each window stores its count per load, so a replayed load is not double-counted.
        return (
            df.repartition("window_start", "category")
            .select(
                "window_start", "category", F.explode("loads").alias("load", "added")
            )
            .groupBy("window_start", "category", "load")
            .agg(F.max("added").alias("added"))
            .groupBy("window_start", "category")
            .agg(
                F.sum("added").alias("count"),
                F.map_from_entries(F.collect_list(F.struct("load", "added"))).alias(
                    "loads"
                ),
            )
        )

    def load(self, events: DataFrame) -> None:
        """Load one or more complete UTC ingest dates. Only the affected event-date partitions are rewritten."""
        window_start = floor_time("event_time", MINUTE).alias("window_start")
        counts = events.groupBy(
            window_start, "category", utc_date("ingest_time").alias("load")
        ).count()
        self._table.upsert(
            materialize(counts)
            .withColumn("loads", F.create_map("load", "count"))
            .drop("load")
        )

    def read(self) -> DataFrame:
        """Return the counts, with the first and last ingest date that contributed to each."""
        load_dates = F.map_keys("loads")
        bounds = {
            "first_load": F.array_min(load_dates),
            "last_load": F.array_max(load_dates),
        }
        return self._table.read().withColumns(bounds).drop("loads")


class SnapshotHistory:
    """Per-minute counts from earlier monitor runs. The latest snapshot takes precedence on conflict."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "window_start timestamp, category string, count bigint, run_id bigint, written_at timestamp, "
            "line_id bigint"
        )
        keep_latest = _keep_max_per_key(
            ["window_start", "category"], ["written_at", "line_id", "run_id", "count"]
        )
        self._table = DatePartitionedTable(
            spark, path, schema, utc_date("window_start"), keep_latest
        )

    def load(self, snapshot_lines: DataFrame) -> None:
        """Upsert the ``by_window`` rows from archived snapshot lines."""
        self._table.upsert(
            materialize(parse_archived(snapshot_lines, "by_window").drop("window_end"))
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("line_id")


class ArticleStore:
    """The latest version of each article by event time, with ties broken by ingest time, then content.

    Ids are spread across the whole table, so it uses merge-on-read: each load writes only its own deduplicated
    rows, and the table is compacted after ``max_parts`` loads.
    """

    def __init__(self, spark: SparkSession, path: str, max_parts: int = 8):
        schema = (
            "id string, event_time timestamp, source string, category string, headline string, url string, "
            "ingest_time timestamp"
        )
        self._current = _keep_max_per_key(
            ["id"],
            ["event_time", "ingest_time", "headline", "category", "source", "url"],
        )
        self._table = Table(spark, path, schema, self._current, max_parts)

    def load(self, events: DataFrame) -> None:
        """Upsert the rows that have an id."""
        self._table.add(self._current(events.filter(is_non_empty("id"))))

    def compact(self) -> None:
        """Compact all loads into one stored row per id."""
        self._table.compact()

    def read(self) -> DataFrame:
        return self._table.read().select(
            "id", "event_time", "source", "category", "headline", "url", "ingest_time"
        )
