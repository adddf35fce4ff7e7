"""Per-source reports on volume, data quality and outages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wiredesk.functions.clock import HOUR, period_index, seconds_between, utc_date
from wiredesk.functions.text import BREAKING_MARKERS, is_breaking, is_non_empty
from wiredesk.operators.groups import global_aggregate, with_group_aggregates


def daily_totals(events: DataFrame) -> DataFrame:
    """Return daily headline and breaking counts by source and category, with subtotals identified by ``level``."""
    counts = events.groupBy(
        utc_date("event_time").alias("event_date"), "source", "category"
    ).agg(
        F.count("*").alias("headlines"),
        F.count_if(is_breaking("headline")).alias("breaking"),
    )
    # Compute subtotals from pre-aggregated counts so the four grouping sets don't replicate the raw rows.
    levels = {
        "source_category": ["source", "category"],
        "source": ["source"],
        "category": ["category"],
        "total": [],
    }
    grouping_sets = [["event_date", *keys] for keys in levels.values()]
    return (
        counts.groupingSets(grouping_sets, "event_date", "source", "category")
        .agg(
            F.lit(list(levels))[F.grouping_id().cast("int")].alias("level"),
            F.sum("headlines").alias("headline_count"),
            F.sum("breaking").alias("breaking_count"),
        )
        .select(
            "event_date",
            "level",
            "source",
            "category",
            "headline_count",
            "breaking_count",
        )
    )


def marker_usage(
    headlines: DataFrame, markers: Sequence[str] = BREAKING_MARKERS
) -> DataFrame:
    """Return, per source, the number of headlines starting with each marker and the share starting with any."""
    return headlines.groupBy("source").agg(
        F.count("*").alias("headline_count"),
        *[
            F.count_if(is_breaking("headline", [marker])).alias(f"n_{marker}")
            for marker in markers
        ],
        F.avg(is_breaking("headline", markers).cast("int")).alias("marked_share"),
    )


def feed_quality(headlines: DataFrame) -> DataFrame:
    """Count rows with missing fields, future timestamps and duplicate ids per ingest date and source."""
    quality_checks = {
        "no_id": ~is_non_empty("id"),
        "no_timestamp": F.isnull("timestamp"),
        "no_category": ~is_non_empty("category"),
        "no_headline": ~is_non_empty("headline"),
        "ahead_count": F.col("timestamp") > F.col("ingest_time"),
    }
    article_id = F.when(is_non_empty("id"), F.col("id"))
    return headlines.groupBy(
        utc_date("ingest_time").alias("ingest_date"), "source"
    ).agg(
        F.count("*").alias("row_count"),
        *[
            F.count_if(condition).alias(name)
            for name, condition in quality_checks.items()
        ],
        (F.count(article_id) - F.count_distinct(article_id)).alias("repeat_count"),
    )


def label_variants(
    headlines: DataFrame, fields: Sequence[str] = ("source", "category")
) -> DataFrame:
    """Find labels that differ from a more frequent label only in case or whitespace, which splits its counts.

    Each row has the ``field``, the ``variant`` with its headline count, and the most frequent spelling (``usual``).
    """
    variants = (
        headlines.unpivot([], list(fields), "field", "variant")
        .filter(F.isnotnull("variant"))
        .groupBy("field", "variant")
        .agg(F.count("*").alias("headline_count"))
        .withColumn("folded", F.trim(F.regexp_replace(F.lower("variant"), r"\s+", " ")))
    )
    most_frequent = F.min(F.struct(-F.col("headline_count"), "variant"))["variant"]
    return (
        with_group_aggregates(
            variants,
            ["field", "folded"],
            usual=most_frequent,
            usual_count=F.max("headline_count"),
        )
        .filter(F.col("variant") != F.col("usual"))
        .select("field", "variant", "headline_count", "usual", "usual_count")
    )


def detect_outages(headlines: DataFrame, threshold_seconds: int = HOUR) -> DataFrame:
    """Find ingestion gaps longer than ``threshold_seconds`` for each source.

    ``resumed_at`` is null for an outage that is still ongoing at the end of the feed.
    """
    # An outage can't fit inside a period of the threshold length, so only each period's first and last arrival matter.
    periods = (
        headlines.filter(F.isnotnull("source"))
        .groupBy(
            "source", period_index("ingest_time", threshold_seconds).alias("period")
        )
        .agg(
            F.min("ingest_time").alias("first"),
            F.max("ingest_time").alias("silent_from"),
        )
    )
    max_ingest_time = global_aggregate(headlines, F.max("ingest_time"))
    return (
        periods.withColumn(
            "resumed_at",
            F.lead("first").over(Window.partitionBy("source").orderBy("period")),
        )
        .withColumn(
            "gap",
            seconds_between("silent_from", F.coalesce("resumed_at", max_ingest_time)),
        )
        .filter(F.col("gap") > threshold_seconds)
        .select(
            "source",
            "silent_from",
            "resumed_at",
            F.floor("gap").alias("silent_seconds"),
        )
    )


def delay_quantiles(headlines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate publish-to-ingest latency quantiles per source, in seconds. Rank error is at most n / ``accuracy``."""
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    estimates = F.percentile_approx("delay", list(quantiles.values()), accuracy)
    return (
        headlines.filter(F.isnotnull("timestamp"))
        .select("source", seconds_between("timestamp", "ingest_time").alias("delay"))
        .groupBy("source")
        .agg(
            F.count("*").alias("n"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
            F.max("delay").alias("max_delay"),
        )
    )
