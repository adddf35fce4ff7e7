"""Validate raw feed lines and quarantine invalid ones so they are not counted as null records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiredesk.schemas import RECORD_FIELDS
from wiredesk.sources.feed import is_blank, parse_lines
from wiredesk.storage.plain import PlainTable
from wiredesk.storage.scratch import scratch_tables

ACCEPTED_STATUSES = ("ok", "incomplete")
QUARANTINED_STATUSES = ("malformed", "bad_timestamp")


class InvalidFeed(ValueError):
    """Raised in strict mode for a line that would otherwise be quarantined."""


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` and add its fields and a ``status`` column holding the first failed check, or "ok"."""
    missing_flags = [
        ~F.col("stamped") if name == "timestamp" else F.isnull(name)
        for name in RECORD_FIELDS
    ]
    status = (
        F.when(is_blank("line"), "blank")
        .when(F.col("malformed"), "malformed")
        .when(F.col("bad_timestamp"), "bad_timestamp")
        .when(F.array_contains(F.array(*missing_flags), True), "incomplete")
        .otherwise("ok")
    )
    return parse_lines(lines).select(
        *lines.columns, *RECORD_FIELDS, status.alias("status")
    )


def validate(
    lines: DataFrame, output: str, strict: bool = False
) -> dict[str, PlainTable]:
    """Overwrite and return the ``records``, ``quarantine`` and ``statuses`` tables in ``output``.

    Columns other than ``line``, such as the file and line number, pass through to all three. In ``strict`` mode an
    invalid line raises ``InvalidFeed`` and nothing is written.
    """
    spark = lines.sparkSession
    metadata_columns = [column for column in lines.columns if column != "line"]
    is_invalid = F.col("status").isin(*QUARANTINED_STATUSES)
    with scratch_tables(spark) as materialize:
        classified = materialize(
            classify_lines(lines).withColumn("line", F.when(is_invalid, F.col("line")))
        )
        results = {
            "records": classified.filter(
                F.col("status").isin(*ACCEPTED_STATUSES)
            ).select(*metadata_columns, *RECORD_FIELDS, "status"),
            "quarantine": classified.filter(is_invalid).select(
                *metadata_columns, "line", "status"
            ),
            "statuses": classified.select(*metadata_columns, "status"),
        }
        if strict and (example := results["quarantine"].drop("line").first()):
            raise InvalidFeed(f"the feed has bad lines, such as {example.asDict()}")
        tables = {
            name: PlainTable(spark, f"{output}/{name}", df.schema)
            for name, df in results.items()
        }
        for name, df in results.items():
            tables[name].replace(df)
    return tables
