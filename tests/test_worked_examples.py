"""Tests for reports on small synthetic inputs with hand-computed results."""

from tests.support import assert_same_rows, make_timestamp, events, make_headline, rows
from wiredesk.operators import lateness, publishers, stories, trends


def test_burst_requires_five_times_previous_day_rate(spark):
    before_baseline = [make_headline("ferry " * 9, make_timestamp("08:00"))]
    baseline = [make_headline("ferry " * 23 + "canal " * 24, make_timestamp("10:00"))]
    burst_hour = [
        make_headline("ferry canal " * 5 + "rare " * 4, make_timestamp("10:59", day=2))
    ]
    assert rows(
        trends.detect_bursts(events(spark, before_baseline + baseline + burst_hour))
    ) == [(make_timestamp("10:00", 2), "ferry", 5, 23, 5.0)]


def test_detects_resolved_and_ongoing_outages_over_one_hour(spark):
    arrivals = [
        ("wire", "10:00"),
        ("wire", "11:00"),
        ("wire", "12:00:01"),
        ("post", "10:30"),
        (None, "13:00"),
    ]
    result = publishers.detect_outages(
        events(
            spark,
            [
                make_headline(time=make_timestamp(time), source=source)
                for source, time in arrivals
            ],
        )
    )
    assert_same_rows(
        result,
        [
            ("wire", make_timestamp("11:00"), make_timestamp("12:00:01"), 3601),
            ("post", make_timestamp("10:30"), None, 9000),
        ],
    )


def test_variants_map_to_most_frequent_spelling(spark):
    sources = ["The Post", "The Post", "the  post ", "The Posts", None]
    result = publishers.label_variants(
        events(spark, [make_headline(source=source) for source in sources])
    )
    assert rows(result) == [("source", "the  post ", 1, "The Post", 2)]


def test_clock_skew_losses_count_only_rows_made_late_by_skew(spark):
    future_dated = make_headline(timestamp=make_timestamp("11:00"), source="fast")
    before_watermark_advance = make_headline(time=make_timestamp("10:00:10"))
    late_from_skew = [
        make_headline(time=make_timestamp(time))
        for time in ("10:01", "10:01:05", "10:05")
    ]
    already_late = make_headline(
        time=make_timestamp("09:00"), ingest_time=make_timestamp("10:05")
    )
    result = lateness.clock_skew_losses(
        events(
            spark,
            [future_dated, before_watermark_advance, *late_from_skew, already_late],
        )
    )
    assert rows(result) == [("fast", 3, 2, 3590.0)]


def test_corrections_compare_latest_headline_with_first(spark):
    versions = [
        ("a", "Ferry docks", "10:30"),
        ("a", "Ferry sinks", "10:00"),
        ("a", "Ferry lost", "10:10"),
    ]
    versions += [
        ("b", "same", "10:00"),
        ("b", "same", "10:05"),
        ("", "one", "10:00"),
        ("", "two", "10:05"),
    ]
    result = stories.find_corrections(
        events(
            spark,
            [
                make_headline(text, make_timestamp(time), id=article_id)
                for article_id, text, time in versions
            ],
        )
    )
    assert rows(result) == [
        (
            "a",
            make_timestamp("10:00"),
            make_timestamp("10:30"),
            "Ferry sinks",
            "Ferry docks",
            "docks",
            "sinks",
        )
    ]
