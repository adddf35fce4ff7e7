"""Shared runtime for streaming jobs: triggers, checkpoints and sinks."""

import math
import time
import zlib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wiredesk.session import is_local, session_settings
from wiredesk.storage.folders import Folder
from wiredesk.storage.scratch import cached
from wiredesk.storage.tables import Table

# A trigger is a processing-time interval, or CATCH_UP (availableNow): process all available input, then stop.
CATCH_UP = "catch-up"
FAST_TRIGGER = "5 seconds"
SLOW_TRIGGER = "10 seconds"
# For jobs that rewrite their state in every batch.
MINUTE_TRIGGER = "1 minute"

WATERMARK_DELAY = "2 minutes"
CONSOLE_ROWS = 20

# Stateful queries run without adaptive query execution and would write a small file per state partition.
_ROWS_PER_FILE = 500_000

# For state that grows with the data: keep it in RocksDB instead of the executor heap, and checkpoint only changes.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# By default, compaction rewrites the whole file source log every 10 batches, which is quadratic in backlog size.
# The file sink log must keep the default interval because the table's readers assume it.
_FILE_SOURCE_LOG_SETTINGS = {
    "spark.sql.streaming.fileSource.log.compactInterval": "1000"
}

BatchHandler = Callable[[DataFrame, int], None]


def _single_machine_defaults(spark: SparkSession) -> dict[str, str]:
    """Return settings for checkpointing to local disk, where renames are atomic and Hadoop writes checksums.

    Spark's defaults would spawn a shell process for every rename, write a second checksum for every state
    file, and split the state into 200 partitions.
    """
    return {
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }


@dataclass(frozen=True)
class LiveResult:
    """A running query and its persisted output, which ``read`` returns as of the last completed batch."""

    query: StreamingQuery
    read: Callable[[], DataFrame]
    after_stop: Callable[[], None] | None = None

    def stop(self, timeout_seconds: float = 30) -> None:
        """Stop the query between batches, or after ``timeout_seconds``. An interrupted batch is replayed on restart."""
        deadline = time.monotonic() + timeout_seconds
        while (
            self.query.isActive
            and self.query.status["isTriggerActive"]
            and time.monotonic() < deadline
        ):
            time.sleep(0.05)
        self.query.stop()
        if self.after_stop:
            self.after_stop()

    def wait(self) -> DataFrame:
        """Wait for a ``CATCH_UP`` query to terminate and return its result."""
        try:
            self.query.awaitTermination()
        finally:
            self.stop()
        return self.read()


@dataclass(frozen=True)
class Job:
    """A named streaming query with an output directory. Restarting the same job resumes from its checkpoint.

    ``defaults`` are Spark settings for this query only. Values set explicitly on the session take precedence.
    """

    output: str
    name: str
    trigger: str
    defaults: Mapping[str, str] = field(default_factory=dict)

    @property
    def table_path(self) -> str:
        return f"{self.output}/tables/{self.name}"

    @property
    def state_path(self) -> str:
        return f"{self.output}/state/{self.name}"

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        trigger_options = (
            {"availableNow": True}
            if self.trigger == CATCH_UP
            else {"processingTime": self.trigger}
        )
        writer = (
            writer.queryName(f"{self.name}_{zlib.crc32(self.output.encode()):08x}")
            .option("checkpointLocation", f"{self.output}/checkpoints/{self.name}")
            .trigger(**trigger_options)
        )
        defaults = _FILE_SOURCE_LOG_SETTINGS | dict(self.defaults)
        if is_local(spark) and Folder(spark, self.output).is_local:
            defaults |= _single_machine_defaults(spark)
        missing_settings = {
            key: value
            for key, value in defaults.items()
            if spark.conf.get(key, None) is None
        }
        # A query runs on a cloned session, so it keeps the settings it was started with.
        with session_settings(spark, missing_settings):
            query = writer.start()
            # Wait for file sources, which initialize asynchronously and read settings from the original session.
            while query.isActive and query.status["message"].startswith("Initializing"):
                time.sleep(0.01)
        return query

    def append_to_table(
        self, stream: DataFrame, partition_by: Sequence[str] = ()
    ) -> LiveResult:
        """Append each row exactly once to a Parquet table."""
        spark = stream.sparkSession
        writer = (
            stream.writeStream.format("parquet")
            .option("path", self.table_path)
            .partitionBy(*partition_by)
        )
        query = self._start(spark, writer)
        return LiveResult(
            query, lambda: spark.read.schema(stream.schema).parquet(self.table_path)
        )

    def on_batches(
        self, stream: DataFrame, handler: BatchHandler, mode: str = "append"
    ) -> StreamingQuery:
        """Call ``handler`` with each micro-batch and its ID. The last batch may be replayed after a crash."""
        return self._start(
            stream.sparkSession,
            stream.writeStream.outputMode(mode).foreachBatch(handler),
        )

    def on_results(
        self, stream: DataFrame, mode: str, handler: BatchHandler
    ) -> StreamingQuery:
        """Run ``on_batches`` for a stateful query, whose plan must execute fully, and only once, to commit its state.

        ``handler`` receives a cached DataFrame that it can read repeatedly. It is not called for empty batches.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with cached(batch) as cached_batch:
                if row_count := cached_batch.count():
                    handler(
                        cached_batch.coalesce(math.ceil(row_count / _ROWS_PER_FILE)),
                        batch_id,
                    )

        return self.on_batches(stream, process_batch, mode)

    def append_batches(
        self,
        stream: DataFrame,
        mode: str = "append",
        finish: Callable[[DataFrame], DataFrame] = lambda df: df,
        show: BatchHandler | None = None,
    ) -> LiveResult:
        """Append each micro-batch to a table.

        Unlike the file sink in ``append_to_table``, this supports update mode, a final per-batch transformation
        (``finish``) and console output (``show``).
        """
        spark = stream.sparkSession
        table = Table(
            spark,
            self.table_path,
            finish(spark.createDataFrame([], stream.schema)).schema,
        )

        def append_batch(batch: DataFrame, batch_id: int) -> None:
            if table.versions.has(batch_id):
                # This replayed batch is already written, but must still execute to commit its state.
                batch.write.format("noop").mode("append").save()
                return
            table.add(finish(batch), batch_id)
            if show:
                show(table.read(after=batch_id - 1), batch_id)

        return LiveResult(self.on_batches(stream, append_batch, mode), table.read)


def print_rows(title: str, df: DataFrame, limit: int = CONSOLE_ROWS) -> None:
    """Print a title and the first ``limit`` rows to the console without truncation."""
    print(title)
    df.limit(limit).show(limit, truncate=False)
