"""Readers and parsers for the raw feed: JSON Lines files that land in a watched folder."""

from collections.abc import Collection
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from wiredesk.functions.clock import DAY, MICROS_PER_SECOND, period_start
from wiredesk.functions.plumbing import with_pushdown_barrier
from wiredesk.schemas import RECORD_FIELDS, to_ddl
from wiredesk.storage.folders import Folder
from wiredesk.storage.plain import PlainFolder

FILES_PER_BATCH = 5

OnMalformed = Literal["keep", "drop", "fail"]

_RECORDED_LINE = "line string, ingest_micros bigint"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
_END_OF_LINE = "wiredesk:end-of-line"

# An ISO-8601 calendar date with an optional time and offset, in extended or basic format, then its most common form.
_ISO_INSTANT = (
    r"\A(\d{4}|[+-]\d{4,6}(?=-))(-?)(\d\d)\2(\d\d)"
    r"(?:T(\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)
_COMMON_ISO_INSTANT = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"

# Maximum absolute epoch seconds that fit in a timestamp, less a one-year margin so window ends don't overflow.
_MAX_EPOCH_SECONDS = 2**63 // MICROS_PER_SECOND - 366 * DAY


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 string as a timestamp, assuming UTC if it has no offset. Return null for other input."""
    extended = F.regexp_replace(text, _ISO_INSTANT, "$1-$3-$4T$5:$6:$7.$8$9")
    padded = F.regexp_replace(
        F.regexp_replace(extended, r"(?<=[T:.])(?!\d)", "00"), r"(\.\d+)\z", "$1Z"
    )
    return (
        F.when(text.rlike(_COMMON_ISO_INSTANT), text)
        .when(text.rlike(_ISO_INSTANT), padded)
        .try_cast("timestamp")
    )


def is_blank(line: Column | str) -> Column:
    """Return whether a line is empty or contains only whitespace."""
    return ~F.rlike(line, F.lit(r"(?U)\S"))


def parse_object(line: Column | str, schema: str) -> Column:
    """Parse a line as JSON, returning null unless it is exactly one object.

    ``schema`` must be a struct or map type that can hold the string field ``id``.
    """
    # from_json ignores trailing content after the first value. To detect it, parse the line as the first
    # element of an array whose second element is a sentinel.
    wrapped = F.concat(
        F.lit('{"line_and_end":['), line, F.lit(f',{{"id":"{_END_OF_LINE}"}}]}}')
    )
    parsed = F.from_json(
        wrapped, f"line_and_end array<{schema}>, fault string", _STRICT_JSON
    )

    def is_single_object(result: Column) -> Column:
        # The parser also continues after an error inside a value, such as a truncated escape, so re-parse those lines.
        is_valid_json = (
            result["fault"].isNull() | F.json_object_keys(result["fault"]).isNotNull()
        )
        return (F.get(result["line_and_end"], 1)["id"] == _END_OF_LINE) & is_valid_json

    return F.get(
        F.get(F.filter(F.array(parsed), is_single_object), 0)["line_and_end"], 0
    )


def _decoded_field_types(fields: Collection[str]) -> dict[str, str]:
    """Return the types of the requested fields, plus ``id`` and ``timestamp``, which are always decoded."""
    return {
        name: dtype
        for name, dtype in RECORD_FIELDS.items()
        if name in {"id", "timestamp", *fields}
    }


def parse_lines(lines: DataFrame, fields: Collection[str] = RECORD_FIELDS) -> DataFrame:
    """Parse ``fields`` from each ``line`` and add the flags ``malformed``, ``stamped`` and ``bad_timestamp``.

    If a line isn't exactly one JSON object, all its fields are null. A timestamp that is neither an ISO-8601
    string nor integer epoch seconds is flagged as bad and set to null, and the other fields are preserved.
    An out-of-range integer also becomes null, but is not flagged.
    """
    # Read the timestamp as a variant to preserve its JSON type.
    field_types = _decoded_field_types(fields) | {"timestamp": "variant"}
    records = lines.withColumn(
        "record",
        with_pushdown_barrier(parse_object("line", f"struct<{to_ddl(field_types)}>")),
    )

    raw_timestamp = F.col("record.timestamp")
    json_type = F.schema_of_variant(raw_timestamp)
    seconds = raw_timestamp.try_cast("bigint")
    is_integer = json_type.rlike(r"\A(BIGINT|DECIMAL\((19|[23]\d),0\))")
    timestamp = F.when(
        json_type == "STRING", parse_instant(raw_timestamp.cast("string"))
    ).when(
        is_integer & seconds.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS),
        F.timestamp_seconds(seconds),
    )
    field_cols = {name: F.col("record")[name] for name in field_types} | {
        "timestamp": timestamp
    }
    has_timestamp = raw_timestamp.isNotNull() & ~F.is_variant_null(raw_timestamp)
    is_bad_timestamp = F.isnull("timestamp") & has_timestamp & ~is_integer
    flags = {
        "malformed": F.isnull("record"),
        "stamped": has_timestamp,
        "bad_timestamp": is_bad_timestamp,
    }
    return records.withColumns(field_cols).withColumns(flags).drop("record")


def decode(
    lines: DataFrame,
    on_malformed: OnMalformed = "keep",
    fields: Collection[str] = RECORD_FIELDS,
) -> DataFrame:
    """Decode each non-blank line into a record with its ``ingest_time``.

    Depending on ``on_malformed``, a malformed line is kept with null fields, is dropped, or fails the job. The
    optimizer can't prune the parser's schema, so pass the ``fields`` needed besides ``id`` and ``timestamp``.
    """
    error_message = F.concat(F.lit("malformed feed line: "), "line")
    filter_by_mode = {
        "keep": F.lit(True),
        "drop": ~F.col("malformed"),
        "fail": F.assert_true(~F.col("malformed"), error_message).isNull(),
    }
    records = parse_lines(lines.filter(~is_blank("line")), fields)
    return records.filter(filter_by_mode[on_malformed]).select(
        *_decoded_field_types(fields), "ingest_time"
    )


def with_event_time(
    records: DataFrame, fallback: Column | str = "ingest_time"
) -> DataFrame:
    """Add ``event_time``: the publisher's timestamp, or ``fallback`` if it is null."""
    return records.withColumn("event_time", F.coalesce("timestamp", fallback))


@dataclass(frozen=True)
class FeedFolder:
    """A folder of JSON Lines files, read recursively.

    In a live folder each line is a publisher's record, and its ingest time is the file's modification time.
    In a ``recorded`` folder each raw line is wrapped in an envelope with its ingest time, so replays are
    deterministic regardless of when they run or where the files were copied. Plain files give the same
    guarantee with ``named_by_arrival``: their names start with the original ingest time in epoch microseconds.
    """

    path: str
    recorded: bool = False
    on_malformed: OnMalformed = "keep"
    named_by_arrival: bool = False

    def _lines(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        reader = reader.option("recursiveFileLookup", True)
        if self.recorded:
            raw_df = reader.schema(_RECORDED_LINE).json(self.path)
            line = F.col("line")
            ingest_time = F.timestamp_micros("ingest_micros")
        else:
            raw_df = reader.load(self.path, "text", lineSep="\n")
            line = F.col("value")
            ingest_time = F.col("_metadata.file_modification_time")
        if self.named_by_arrival:
            ingest_time = F.timestamp_micros(
                F.substring_index("_metadata.file_name", "_", 1).cast("bigint")
            )
        return raw_df.select(
            line.alias("line"), ingest_time.alias("ingest_time"), "_metadata.file_path"
        )

    def lines(self, spark: SparkSession) -> DataFrame:
        """Read ``line``, ``ingest_time`` and ``file_path`` from all existing files."""
        return self._lines(spark.read)

    def numbered_lines(self, spark: SparkSession) -> DataFrame:
        """Return a live folder's ``lines`` with a 1-based ``line_no``. This requires reading each file whole."""
        if self.recorded:
            raise ValueError(
                "a recorded folder doesn't keep the lines' places in their original files"
            )
        files = self._lines(spark.read.option("wholetext", True))
        lines = F.split(F.regexp_replace("line", r"\r?\n\z", ""), r"\r?\n")
        numbered = files.select(
            "file_path", "ingest_time", F.posexplode(lines).alias("line_no", "line")
        )
        return numbered.withColumn("line_no", F.col("line_no") + 1)

    def line_stream(
        self, spark: SparkSession, files_per_batch: int | None = FILES_PER_BATCH
    ) -> DataFrame:
        """Stream ``lines`` from existing and new files. Without a file limit, a backlog is one micro-batch."""
        Folder(spark, self.path).create()
        reader = spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return self._lines(reader)

    def events(self, spark: SparkSession) -> DataFrame:
        """Return the decoded records of all existing files, with their event times."""
        return with_event_time(decode(self.lines(spark), self.on_malformed))

    def event_stream(
        self,
        spark: SparkSession,
        files_per_batch: int | None = FILES_PER_BATCH,
        fallback: Column | str | None = None,
        fields: Collection[str] = RECORD_FIELDS,
    ) -> DataFrame:
        """Return ``events`` as a stream, passing ``fields`` to ``decode``.

        ``fallback`` is the event time of records without a timestamp. It defaults to processing time in a
        live folder and to ingest time in a recorded one, where processing time would advance the watermark
        past all the data still to be replayed.
        """
        if fallback is None:
            fallback = "ingest_time" if self.recorded else F.current_timestamp()
        return with_event_time(
            decode(self.line_stream(spark, files_per_batch), self.on_malformed, fields),
            fallback,
        )


@dataclass(frozen=True)
class CompactedFeed:
    """The feed compacted into large files, partitioned by ingest date."""

    path: str

    def files(self, spark: SparkSession) -> PlainFolder:
        return PlainFolder(spark, self.path, ".txt")

    def lines(self, spark: SparkSession) -> DataFrame:
        """Read each ``line`` with its ``ingest_date``."""
        if not self.files(spark).files("ingest_date=*"):
            return spark.createDataFrame([], "line string, ingest_date date")
        reader = spark.read.schema("value string, ingest_date date")
        return reader.text(
            self.path, lineSep="\n", pathGlobFilter="part-*.txt"
        ).withColumnRenamed("value", "line")

    def events(self, spark: SparkSession) -> DataFrame:
        """Return the decoded records. Only the ingest date is known, so missing times default to its start."""
        lines = self.lines(spark).withColumn(
            "ingest_time", period_start(F.unix_date("ingest_date"), DAY)
        )
        return with_event_time(decode(lines))


def encode(records: DataFrame) -> DataFrame:
    """Serialize each record as a feed ``line`` with its ``ingest_time``. This is the inverse of ``decode``."""
    options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return records.select(
        F.to_json(F.struct(*RECORD_FIELDS), options).alias("line"), "ingest_time"
    )


def record_lines(lines: DataFrame, path: str) -> FeedFolder:
    """Append raw lines and their ingest times to a recorded folder."""
    lines.select(
        "line", F.unix_micros("ingest_time").alias("ingest_micros")
    ).write.json(path, mode="append")
    return FeedFolder(path, recorded=True)
