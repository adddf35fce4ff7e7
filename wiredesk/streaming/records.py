"""Record-level streaming jobs: ingestion, deduplication and category imputation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wiredesk.functions.clock import DAY, MICROS_PER_SECOND
from wiredesk.models.category import CategoryModel
from wiredesk.sources.feed import FILES_PER_BATCH, FeedFolder
from wiredesk.streaming.runtime import (
    FAST_TRIGGER,
    LARGE_STATE_SETTINGS,
    WATERMARK_DELAY,
    Job,
    LiveResult,
)

_RECORD_KEY = ["event_time", "id", "source", "category", "headline", "url"]

# The initial watermark drops rows at or before the Unix epoch, so shift the watermark column 10,000 years ahead.
_CLOCK_SHIFT_MICROS = 10_000 * 366 * DAY * MICROS_PER_SECOND


def start_ingest(
    spark: SparkSession,
    feed: FeedFolder,
    output: str,
    files_per_batch: int | None = FILES_PER_BATCH,
    fallback: Column | str | None = None,
    trigger: str = FAST_TRIGGER,
) -> LiveResult:
    """Decode incoming files and append the records, with their arrival and event times, to a Parquet table."""
    return Job(output, "headlines", trigger).append_to_table(
        feed.event_stream(spark, files_per_batch, fallback)
    )


def start_unique_records(
    events: DataFrame,
    output: str,
    delay: str = WATERMARK_DELAY,
    trigger: str = FAST_TRIGGER,
) -> LiveResult:
    """Deduplicate records on all six fields, emitting each record when it first arrives.

    A record stays in state until it is ``delay`` behind the maximum event time. Rows that arrive behind this
    watermark can't be distinguished from duplicates and are also dropped.

    ``dropDuplicates`` would shuffle all copies of a record to one task. Grouping by a hash of the fields lets
    partial aggregation combine them before the shuffle. A record is new if its first and last batch times are equal.
    """
    is_new = F.min("batch_time") == F.max("batch_time")
    event_micros = F.unix_micros("event_time")
    shifted_time = F.timestamp_micros(
        F.least(event_micros, F.lit(2**63 - 1 - _CLOCK_SHIFT_MICROS))
        + _CLOCK_SHIFT_MICROS
    )
    digest = F.unhex(
        F.sha2(F.to_json(F.struct(event_micros.alias("micros"), *_RECORD_KEY[1:])), 256)
    )
    deduplicated = (
        events.select(
            shifted_time.alias("clock"),
            digest.alias("digest"),
            F.struct(*_RECORD_KEY).alias("record"),
        )
        .withWatermark("clock", delay)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("clock", "digest")
        .agg(F.first("record").alias("record"), is_new.alias("is_new"))
        .filter("is_new")
        .select("record.*")
    )
    return Job(output, "unique_records", trigger, LARGE_STATE_SETTINGS).append_batches(
        deduplicated, "update"
    )


def start_category_fill(
    events: DataFrame, model: CategoryModel, output: str, trigger: str = FAST_TRIGGER
) -> LiveResult:
    """Append each headline to a table with its predicted category, using the prediction to fill a missing category."""
    filled = model.fill(events.select("id", "headline", "category"))
    return Job(output, "filled_categories", trigger).append_to_table(filled)
