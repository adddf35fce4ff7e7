"""Compact small feed files into a few large files per ingest date for faster reads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiredesk.functions.clock import utc_date
from wiredesk.sources.feed import CompactedFeed, is_blank
from wiredesk.storage.scratch import materialize


class CompactionMismatchError(RuntimeError):
    """Raised when the compacted files don't match the input lines. The files are not published."""


def _checksum_aggregates(line: Column) -> list[Column]:
    """Return aggregates for the count, byte size and order-independent checksum of the non-null lines."""
    digest = F.when(line.isNotNull(), F.xxhash64(line).cast("decimal(28, 0)"))
    return [
        F.count(line).alias("kept_lines"),
        F.zeroifnull(F.sum(F.octet_length(line))).alias("kept_bytes"),
        F.sum(digest).alias("checksum"),
    ]


def compact(lines: DataFrame, output: str) -> DataFrame:
    """Rewrite all non-blank lines unchanged and return a manifest with one row per ingest date.

    ``lines`` has ``line``, ``file_id`` and ``ingest_time``, and must contain complete dates. The new files are read
    back and verified against it before they overwrite those dates' partitions. The input is not modified.
    """
    spark = lines.sparkSession
    dated_lines = lines.withColumns(
        {"ingest_date": utc_date("ingest_time"), "blank": is_blank("line")}
    )
    manifest = materialize(
        dated_lines.groupBy("ingest_date").agg(
            F.count_distinct("file_id").alias("input_files"),
            F.count_if("blank").alias("blank_lines"),
            *_checksum_aggregates(F.when(~F.col("blank"), F.col("line"))),
        )
    )

    def write_and_verify(path: str) -> None:
        # Rebalancing coalesces a small partition into one file and splits a large one into files of the advisory size.
        non_blank_lines = (
            dated_lines.filter(~F.col("blank"))
            .select("line", "ingest_date")
            .hint("rebalance", F.col("ingest_date"))
        )
        non_blank_lines.write.partitionBy("ingest_date").text(path, lineSep="\n")

        expected = manifest.filter(F.col("kept_lines") > 0).drop(
            "input_files", "blank_lines"
        )
        actual = (
            CompactedFeed(path)
            .lines(spark)
            .groupBy("ingest_date")
            .agg(*_checksum_aggregates(F.col("line")))
        )
        if mismatches := set(expected.collect()) ^ set(actual.collect()):
            dates = sorted({str(row.ingest_date) for row in mismatches})
            raise CompactionMismatchError(
                f"the rewritten lines differ from the input for {', '.join(dates)}"
            )

    partitions = [f"ingest_date={row.ingest_date}" for row in manifest.collect()]
    CompactedFeed(output).files(spark).replace(write_and_verify, partitions)
    return manifest.drop("checksum")
