"""Helpers for building small test inputs and comparing results. Datetimes are naive and interpreted as UTC."""

import datetime
import math
import os
import re
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from wiredesk import schemas
from wiredesk.functions.text import DEFAULT_STOP_WORDS
from wiredesk.plans.sql import load_statement
from wiredesk.sources.feed import with_event_time

TABLE_SCHEMAS = {
    "headlines": schemas.HEADLINES,
    "feed_lines": schemas.FEED_LINES,
    "snapshot_lines": schemas.SNAPSHOT_LINES,
    "stop_words": schemas.STOP_WORDS,
    "watch_terms": schemas.WATCH_TERMS,
}
ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_timestamp(time_of_day: str, day: int = 1) -> datetime.datetime:
    return datetime.datetime.fromisoformat(f"2024-01-{day:02d}T{time_of_day}")


def truncate_to_hour(time: datetime.datetime) -> datetime.datetime:
    return time.replace(minute=0, second=0, microsecond=0)


def make_headline(
    text="plain words here", time=make_timestamp("10:00"), **overrides
) -> dict:
    """Build a headline record whose ingest time defaults to its publication time."""
    defaults = {
        "id": "a",
        "source": "wire",
        "category": "civic",
        "url": "u",
        "timestamp": time,
        "ingest_time": time,
    }
    return {"headline": text, **defaults, **overrides}


def arrow_table(records: list, schema: str) -> pa.Table:
    fields = dict(field.split() for field in schema.split(", "))
    records = [
        record if isinstance(record, dict) else dict(zip(fields, record))
        for record in records
    ]
    return pa.Table.from_pylist(
        records, pa.schema({name: ARROW_TYPES[dtype] for name, dtype in fields.items()})
    )


def make_df(spark, records: list, schema: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(records, schema))


def events(spark, headlines: list[dict]) -> DataFrame:
    return with_event_time(make_df(spark, headlines, schemas.HEADLINES))


def write_data_folder(folder: Path, **tables: list) -> str:
    tables.setdefault("stop_words", [(word,) for word in DEFAULT_STOP_WORDS])
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        c.cast(pa.timestamp("us")) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    return list(zip(*[column.to_pylist() for column in columns]))


def read_headlines(folder: str) -> list[dict]:
    """Read the headlines in a data folder, adding ``event_time`` and ``keywords`` to each record."""
    table = pq.read_table(f"{folder}/headlines.parquet")
    records = [dict(zip(table.column_names, row)) for row in rows(table)]
    return [
        {
            **row,
            "event_time": row["timestamp"] or row["ingest_time"],
            "keywords": keywords(row["headline"]),
        }
        for row in records
    ]


def keywords(text: str | None) -> list[str]:
    return [
        word
        for word in re.findall("[a-z]{3,}", (text or "").lower())
        if word not in DEFAULT_STOP_WORDS
    ]


def assert_same_rows(
    actual: DataFrame | list, expected, tolerance: float = 1e-9
) -> None:
    """Assert that the rows are equal as multisets, comparing floats within a relative tolerance."""

    def sort_key(row):
        return [repr(value) for value in row if not isinstance(value, float)]

    def values_match(a, b):
        both_floats = isinstance(a, float) and isinstance(b, float)
        return (
            math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-12)
            if both_floats
            else a == b
        )

    actual = sorted(
        rows(actual) if isinstance(actual, DataFrame) else actual, key=sort_key
    )
    expected = sorted(expected, key=sort_key)
    mismatches = [
        (a, b)
        for a, b in zip(actual, expected)
        if len(a) != len(b) or not all(map(values_match, a, b))
    ]
    assert not mismatches and len(actual) == len(
        expected
    ), f"{len(actual)} rows, not {len(expected)}: {mismatches[:3]}"


def assert_matches_sql(result_df: DataFrame, query_name: str, folder: str) -> None:
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        expected = connection.sql(load_statement(query_name)).to_arrow_table()
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, rows(expected))


def track_shuffle_bytes(spark) -> Callable[[], int]:
    """Return a function that reports the total bytes in shuffle files written by the local session after this call."""
    local_dirs = list(
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    def get_file_size(file: Path) -> int:
        try:
            return file.stat().st_size
        except FileNotFoundError:
            return 0

    existing_files = list_shuffle_files()
    return lambda: sum(map(get_file_size, list_shuffle_files() - existing_files))


class Inbox:
    """A streaming source directory. Files are added atomically, by default with increasing modification times."""

    def __init__(self, folder: Path):
        self.folder = folder / "inbox"
        self.folder.mkdir()
        self.path = str(self.folder)
        self._files = 0

    def _land(self, write_file, landed: datetime.datetime | None) -> None:
        self._files += 1
        staging_path = self.folder / f".{self._files}"
        write_file(staging_path)
        landed = landed or make_timestamp("12:00") + datetime.timedelta(
            seconds=self._files
        )
        mtime = landed.replace(tzinfo=datetime.UTC).timestamp()
        os.utime(staging_path, (mtime, mtime))
        staging_path.rename(self.folder / f"file-{self._files}")

    def add_lines(self, *lines: str, landed: datetime.datetime | None = None) -> None:
        self._land(
            lambda path: path.write_text(
                "".join(f"{line}\n" for line in lines), "utf-8"
            ),
            landed,
        )

    def add_headlines(self, headlines: list[dict]) -> None:
        self._land(
            lambda path: pq.write_table(
                arrow_table(headlines, schemas.HEADLINES), path
            ),
            None,
        )

    def headline_stream(self, spark) -> DataFrame:
        """Stream the files written by ``add_headlines``, one file per micro-batch."""
        reader = spark.readStream.schema(schemas.HEADLINES).option(
            "maxFilesPerTrigger", 1
        )
        return with_event_time(reader.parquet(self.path))


def delete_last_commits(output: str) -> None:
    """Delete each checkpoint's latest commit to simulate a crash just after the job wrote its last batch."""
    for commits_dir in Path(output).glob("checkpoints/*/commits"):
        last_batch_id = max(
            int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
