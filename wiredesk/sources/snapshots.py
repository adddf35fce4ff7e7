"""CSV snapshots with a header row, published by the monitor and read by the dashboard."""

from dataclasses import dataclass
from functools import partial, reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wiredesk.functions.plumbing import with_pushdown_barrier
from wiredesk.schemas import SNAPSHOT_FIELDS, SNAPSHOT_LINES, to_ddl
from wiredesk.sources.feed import parse_instant
from wiredesk.storage.plain import PlainFolder
from wiredesk.storage.tables import Table
from wiredesk.storage.versions import Version

DATA_FILES = "part-*.csv"

_CORRUPT_RECORD_COLUMN = "broken_row"
_READ_OPTIONS = {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN, "lineSep": "\n"}
_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "timeZone": "UTC",
}


def _text_schema(name: str) -> str:
    return to_ddl(
        dict.fromkeys([*SNAPSHOT_FIELDS[name], _CORRUPT_RECORD_COLUMN], "string")
    )


def _cast_field(text: Column, dtype: str) -> Column:
    if dtype == "timestamp":
        return parse_instant(text)
    if dtype == "bigint":
        return F.when(text.rlike(r"\A[+-]?\d+\z"), text.try_cast("bigint"))
    return F.nullif(text, F.lit(""))


def _parse_text_rows(raw_df: DataFrame, name: str) -> DataFrame:
    """Cast fields to the snapshot schema, dropping rows that are corrupt or lack a count or window start.

    Empty labels become null. Values are not trimmed, and the strings "null" and "nan" are preserved.
    """
    fields = SNAPSHOT_FIELDS[name]
    required_cols = [
        field
        for field, dtype in fields.items()
        if dtype == "bigint" or field == "window_start"
    ]
    return (
        raw_df.filter(F.isnull(_CORRUPT_RECORD_COLUMN))
        .drop(_CORRUPT_RECORD_COLUMN)
        .withColumns(
            {field: _cast_field(F.col(field), dtype) for field, dtype in fields.items()}
        )
        .dropna(subset=required_cols)
    )


class Snapshot:
    """One of the monitor's three snapshots, stored as ``part-*.csv`` files directly under ``<output>/<name>``."""

    def __init__(self, spark: SparkSession, output: str, name: str):
        self.spark = spark
        self.name = name
        self._files = PlainFolder(spark, f"{output}/{name}", ".csv")

    def _write(self, df: DataFrame, path: str) -> None:
        df.select(*SNAPSHOT_FIELDS[self.name]).write.options(**_WRITE_OPTIONS).csv(path)

    def publish(self, df: DataFrame) -> bool:
        """Overwrite the snapshot and return whether it was replaced. Empty input or a failed write leaves it intact."""
        if df.isEmpty():
            return False
        self._files.replace(partial(self._write, df))
        return True

    def mirror(self, table: Table) -> None:
        """Sync the snapshot with a table, writing only new parts. Do nothing if the table has no parts."""

        def write_part(part: Version, path: str) -> None:
            self._write(table.scan([part]), path)

        if parts := table.parts():
            self._files.hold({part.name: partial(write_part, part) for part in parts})

    def read(self) -> DataFrame:
        """Read all ``part-*.csv`` files. Return an empty DataFrame if the folder is missing or empty."""
        paths = [self._files.folder.path] if self._files.folder.exists() else []
        reader = self.spark.read.schema(_text_schema(self.name)).options(
            **_READ_OPTIONS
        )
        # Disable column pruning so the parser can detect rows with too few or too many fields.
        reader = reader.options(
            header=True, multiLine=True, columnPruning=False, pathGlobFilter=DATA_FILES
        )
        return _parse_text_rows(reader.csv(paths), self.name)


class RunSnapshots(Protocol):
    """Interface for reading the snapshots of one or more monitor runs."""

    def runs(self) -> DataFrame:
        """Return the ``run_id`` of every run, including runs without data."""

    def rows(self, name: str) -> DataFrame:
        """Return the rows of snapshot ``name`` with their ``run_id``."""


@dataclass(frozen=True)
class SnapshotFolder:
    """The output folder of one run."""

    spark: SparkSession
    path: str
    run_id: int = 0

    def runs(self) -> DataFrame:
        return self.spark.range(self.run_id, self.run_id + 1, numPartitions=1).toDF(
            "run_id"
        )

    def rows(self, name: str) -> DataFrame:
        df = Snapshot(self.spark, self.path, name).read()
        # A plain literal run_id would be constant-folded out of the join keys and window partitions that use it.
        return df.withColumn(
            "run_id", with_pushdown_barrier(F.lit(self.run_id).cast("bigint"))
        )


@dataclass(frozen=True)
class SnapshotArchive:
    """The output folders of multiple runs, archived in a Parquet table with one row per line of each file."""

    spark: SparkSession
    path: str

    def lines(self) -> DataFrame:
        return self.spark.read.schema(SNAPSHOT_LINES).parquet(self.path)

    def runs(self) -> DataFrame:
        return self.lines().select("run_id").distinct()

    def rows(self, name: str) -> DataFrame:
        return parse_archived(self.lines(), name)


def _in_data_file() -> Column:
    return F.col("file_name").like(DATA_FILES.replace("*", "%"))


def parse_archived(lines: DataFrame, name: str) -> DataFrame:
    """Parse the rows of snapshot ``name`` from archived lines, keeping ``run_id``, ``written_at`` and ``line_id``."""
    data = lines.filter(
        (F.col("folder") == name) & _in_data_file() & (F.col("line_no") != 1)
    )
    fields = with_pushdown_barrier(
        F.from_csv("line", _text_schema(name), _READ_OPTIONS)
    )
    return _parse_text_rows(
        data.withColumn("fields", fields).select(
            "run_id", "written_at", "line_id", "fields.*"
        ),
        name,
    )


def audit_archived(lines: DataFrame) -> DataFrame:
    """Count the files and rows that readers use or silently skip, per run and snapshot. Missing folders show zeros."""
    file_stats = lines.groupBy("run_id", "folder").agg(
        F.count_distinct(F.when(_in_data_file(), F.col("file_name"))).alias(
            "data_files"
        ),
        F.count_distinct(F.when(~_in_data_file(), F.col("file_name"))).alias(
            "stray_files"
        ),
        F.count_if(_in_data_file() & (F.col("line_no") != 1)).alias("lines"),
    )
    parsed = [
        parse_archived(lines, name).select("run_id", F.lit(name).alias("folder"))
        for name in SNAPSHOT_FIELDS
    ]
    usable_counts = (
        reduce(DataFrame.union, parsed)
        .groupBy("run_id", "folder")
        .agg(F.count("*").alias("usable_rows"))
    )
    return (
        lines.select("run_id")
        .distinct()
        .withColumn("folder", F.explode(F.lit(list(SNAPSHOT_FIELDS))))
        .join(file_stats, ["run_id", "folder"], "left")
        .join(usable_counts, ["run_id", "folder"], "left")
        .fillna(0)
        .withColumn("skipped_rows", F.col("lines") - F.col("usable_rows"))
        .drop("lines")
    )
