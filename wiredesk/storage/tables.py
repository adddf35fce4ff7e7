"""Parquet result tables that support overwrite, append and upsert with concurrent readers."""

import datetime
from collections.abc import Callable, Collection
from contextlib import AbstractContextManager
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wiredesk.operators.groups import MAX_BROADCAST_ROWS, broadcast_if_small
from wiredesk.storage.scratch import MaterializeFn, already_stored
from wiredesk.storage.versions import GRACE_SECONDS, Version, VersionStore

# Reduces rows from several writes to one row per key.
MergeFn = Callable[[DataFrame], DataFrame]

MAX_PARTS = 16

# Append-only parts of at least this size are excluded from automatic compaction.
FULL_PART_BYTES = 256 << 20

# Lookups of up to this many keys use predicate pushdown to skip Parquet pages, whose row count is capped below.
MAX_PUSHDOWN_KEYS = 1000
_ROWS_PER_KEYED_PAGE = 1000


def read_parquet(
    spark: SparkSession, schema: StructType | str, paths: Collection[str]
) -> DataFrame:
    if not paths:
        # limit(0) tells the optimizer that the relation is empty, so it can prune unions and joins with it.
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*paths)


class Table:
    """A versioned table made of parts: the latest full snapshot and the deltas written since.

    With ``merge_fn``, ``add`` is a merge-on-read upsert that writes only the changed rows. This suits keys
    such as words and ids, whose updates are scattered across the whole table.
    With ``key``, files are sorted by that column to speed up ``look_up``.

    Compaction is size-tiered: once ``max_parts`` parts of similar size accumulate, they are rewritten as one.
    A large part is skipped until a comparable amount of newer data exists, so both the part count and write
    amplification grow only logarithmically with the number of writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge_fn: MergeFn | None = None,
        max_parts: int = MAX_PARTS,
        grace_seconds: float = GRACE_SECONDS,
        key: str | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.versions = VersionStore(spark, path, grace_seconds)
        self._merge = merge_fn
        self._max_parts = max_parts
        self._key = key
        self._size_of = lru_cache(maxsize=1024)(self.versions.folder.size)

    def parts(self) -> list[Version]:
        """Return the versions that make up the current table, oldest first."""
        parts = []
        for version in sorted(
            self.versions.committed(),
            key=lambda version: (-version.number, version.first),
        ):
            if not parts or version.number < parts[-1].first:
                parts.append(version)
        return parts[::-1]

    def scan(self, parts: Collection[Version]) -> DataFrame:
        """Read the given parts without merging them."""
        return read_parquet(
            self.spark, self.schema, [self.versions.path_of(part) for part in parts]
        )

    def _merged(self, df: DataFrame, parts: Collection[Version]) -> DataFrame:
        return self._merge(df) if self._merge and len(parts) > 1 else df

    def read(self, after: int = -1) -> DataFrame:
        """Read the current rows, optionally only from parts newer than version ``after``."""
        parts = [part for part in self.parts() if part.number > after]
        return self._merged(self.scan(parts), parts)

    def _hashes(self, df: DataFrame) -> DataFrame:
        return df.select(F.xxhash64(self._key).alias("_hash"))

    def _sieve(
        self, df: DataFrame, hashes: DataFrame, how: str = "left_semi"
    ) -> DataFrame:
        return df.join(hashes, F.xxhash64(self._key) == F.col("_hash"), how)

    def split_off_new(
        self, df: DataFrame, materialize: MaterializeFn
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with definitely new keys and rows whose keys may exist. It is read several times.

        Only key hashes cross the network, provided that the matching hashes are few enough to broadcast.
        """
        inputs = broadcast_if_small(self._hashes(df), already_stored)
        hits = broadcast_if_small(
            self._hashes(self.scan(self.parts())).join(inputs, "_hash", "left_semi"),
            materialize,
        )
        return self._sieve(df, hits, "left_anti"), self._sieve(df, hits)

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows whose key is in ``keys_df``, which is read several times.

        Small key sets use predicate pushdown. Larger ones, if broadcastable, pre-filter by hash before any shuffle.
        """
        parts = self.parts()
        if not parts:
            return self.scan(parts)
        keys = [key for (key,) in keys_df.select(self._key).take(MAX_PUSHDOWN_KEYS + 1)]
        if len(keys) > MAX_PUSHDOWN_KEYS:
            candidates = self.scan(parts)
            if keys_df.count() <= MAX_BROADCAST_ROWS:
                candidates = self._sieve(candidates, F.broadcast(self._hashes(keys_df)))
            return self._merged(candidates.join(keys_df, self._key, "left_semi"), parts)
        return self._merged(self.scan(parts).filter(F.col(self._key).isin(keys)), parts)

    def _write(self, df: DataFrame, kind: str, version: int | None) -> None:
        writer = df.write
        if self._key:
            sorted_df = df.sortWithinPartitions(self._key)
            writer = sorted_df.write.option(
                "parquet.page.row.count.limit", _ROWS_PER_KEYED_PAGE
            )
        with self.versions.writing(kind, version) as path:
            writer.parquet(path)
        if kind != "added":
            self.versions.retire_all_but([part.name for part in self.parts()])

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``df``. No-op if ``version`` is already committed."""
        if not self.versions.has(version):
            self._write(df, "full", version)

    def add(self, df: DataFrame, version: int | None = None) -> None:
        """Append or upsert ``df``, which must have at most one row per key. No-op if ``version`` is committed."""
        if not self.versions.has(version):
            self._combine(self._crowded_parts())
            self._write(df, "added", version)

    def compact(self) -> None:
        """Compact all parts into one."""
        self._combine(self.parts())

    def _crowded_parts(self) -> list[Version]:
        """Select parts to compact: the longest suffix whose oldest part is small enough relative to the rest.

        At least ``max_parts`` must qualify. Merge-on-read tables compact sooner, as it saves work on every read.
        """
        parts = self.parts()
        suffix_length = 0
        newer_bytes = 0
        for count, part in enumerate(
            reversed(parts if len(parts) >= self._max_parts else []), start=1
        ):
            size = self._size_of(part.name)
            if not self._merge and size >= FULL_PART_BYTES:
                break
            if newer_bytes >= size * (0.5 if self._merge else 4):
                suffix_length = count
            newer_bytes += size
        return parts[-suffix_length:] if suffix_length >= self._max_parts else []

    def _combine(self, parts: list[Version]) -> None:
        if len(parts) > 1:
            df = self._merged(self.scan(parts), parts)
            df = df.repartitionByRange(self._key) if self._key else df.hint("rebalance")
            self._write(df, f"from{parts[0].first}", parts[-1].number)


class DatePartitionedFolder:
    """Versioned date partitions with dynamic overwrite: a write replaces only the dates it contains."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_col: str,
        grace_seconds: float = GRACE_SECONDS,
    ):
        self.column = partition_col
        self.versions = VersionStore(spark, path, grace_seconds)

    def paths(self) -> dict[datetime.date, str]:
        """Return the latest committed partition path for each date."""
        committed = {version.name for version in self.versions.committed()}
        paths_by_date = {}
        for entry in self.versions.folder.glob(f"v*/{self.column}=*"):
            name, date = entry.split(f"/{self.column}=")
            if name in committed:
                paths_by_date[datetime.date.fromisoformat(date)] = (
                    f"{self.versions.folder.path}/{entry}"
                )
        return paths_by_date

    def writing(self, version: int | None = None) -> AbstractContextManager[str]:
        """Return a context manager that yields the output path for a write partitioned by the date column."""
        return self.versions.writing("dates", version)

    def retire_replaced(self) -> None:
        self.versions.retire_all_but(
            {path.split("/")[-2] for path in self.paths().values()}
        )


class DatePartitionedTable:
    """A table whose upserts rewrite only the affected date partitions. Suited to keys that include a timestamp."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        date_expr: Column,
        merge_fn: MergeFn,
        grace_seconds: float = GRACE_SECONDS,
    ):
        self.spark = spark
        self.schema = schema
        self.folders = DatePartitionedFolder(spark, path, "date", grace_seconds)
        self._date = date_expr.alias("date")
        self._merge = merge_fn

    def read(self, dates: Collection[datetime.date] | None = None) -> DataFrame:
        """Read the current rows, optionally only from the given date partitions."""
        paths = [
            path
            for date, path in self.folders.paths().items()
            if dates is None or date in dates
        ]
        return read_parquet(self.spark, self.schema, paths)

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Atomically upsert ``df``. It is read twice, so it should be cached or materialized."""
        if self.folders.versions.has(version):
            return
        dates = {row.date for row in df.select(self._date).distinct().collect()}
        if dates:
            merged = self._merge(df.unionByName(self.read(dates)))
            with self.folders.writing(version) as path:
                merged.select("*", self._date).write.partitionBy("date").parquet(path)
            self.folders.retire_replaced()
