"""Readers for the Parquet tables in a data folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wiredesk import schemas
from wiredesk.functions.text import KeywordRule
from wiredesk.sources.feed import with_event_time
from wiredesk.sources.snapshots import SnapshotArchive

# Stop words are embedded as a literal in every task, so the list size is capped.
MAX_STOP_WORDS = 100_000


@dataclass(frozen=True)
class DataFolder:
    """A folder with one ``<table>.parquet`` per table, each a single file or a folder of files."""

    spark: SparkSession
    path: str

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{table}.parquet")

    def headlines(self) -> DataFrame:
        """Read all delivered records, decoded but not cleaned, with their ingest time."""
        return self._read("headlines", schemas.HEADLINES)

    def events(self) -> DataFrame:
        """Read the headlines with ``event_time`` set to the publish time, falling back to the ingest time."""
        return with_event_time(self.headlines())

    def event_stream(self) -> DataFrame:
        """Read ``events`` as a stream, consuming the existing files in place as a single backlog."""
        # The file stream source rejects a path to a single file, but accepts a glob that matches it.
        reader = self.spark.readStream.schema(schemas.HEADLINES)
        return with_event_time(reader.parquet(f"{self.path}/{{headlines.parquet}}"))

    def feed_lines(self) -> DataFrame:
        """Read the raw lines of the feed's JSON Lines files, each with its file's arrival time."""
        return self._read("feed_lines", schemas.FEED_LINES)

    def watch_terms(self) -> DataFrame:
        """Read the terms that the news desks have subscribed to for alerts."""
        return self._read("watch_terms", schemas.WATCH_TERMS)

    def snapshots(self) -> SnapshotArchive:
        """Return the archive of CSV snapshots written by earlier monitor runs."""
        return SnapshotArchive(self.spark, f"{self.path}/snapshot_lines.parquet")

    def keyword_rule(self) -> KeywordRule:
        """Build a keyword rule from this folder's stop words."""
        stop_word_rows = (
            self._read("stop_words", schemas.STOP_WORDS)
            .dropna()
            .take(MAX_STOP_WORDS + 1)
        )
        if len(stop_word_rows) > MAX_STOP_WORDS:
            raise ValueError(
                f"the stop list in {self.path} has more than {MAX_STOP_WORDS} words"
            )
        return KeywordRule(stop_words=tuple(row.word for row in stop_word_rows))
