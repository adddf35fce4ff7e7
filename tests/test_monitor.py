"""Tests for the live monitor and for when streams emit output, drop records and evict state."""

import datetime
import json
import time
from unittest.mock import Mock

import pytest

from tests.support import Inbox, assert_same_rows, make_timestamp, make_headline, rows
from wiredesk.sources.tables import DataFolder
from wiredesk.storage.folders import Folder
from wiredesk.storage.tables import Table
from wiredesk.streaming import alerts, corrections, keywords, records
from wiredesk.streaming.runtime import CATCH_UP

LONG_TEXT = "BREAKING: ferry " + "strike " * 30


def line(time_of_day: str, source: str, text: str) -> str:
    return json.dumps(
        {
            "timestamp": f"2024-01-01T{time_of_day}Z",
            "source": source,
            "category": "civic",
            "headline": text,
        }
    )


def count_state_rows(stream) -> int:
    return stream.query.lastProgress.stateOperators[0].numRowsTotal


def test_rows_without_keywords_close_hourly_windows_and_episodes(
    spark, tmp_path, output
):
    inbox = Inbox(tmp_path)
    text_by_time = {"10:00": "ferry ferry", "10:30": "ferry", "11:02": None}
    inbox.add_headlines(
        [
            make_headline(text, make_timestamp(time_of_day))
            for time_of_day, text in text_by_time.items()
        ]
    )
    hourly_stream = keywords.start_hourly_leaders(
        inbox.headline_stream(spark), output, trigger=CATCH_UP
    )
    episode_stream = keywords.start_episodes(
        inbox.headline_stream(spark), output, trigger=CATCH_UP
    )
    assert rows(hourly_stream.wait()) == [(make_timestamp("10:00"), 1, "ferry", 3)]
    assert rows(episode_stream.wait()) == [
        ("ferry", make_timestamp("10:00"), make_timestamp("10:30"), 2)
    ]
    assert count_state_rows(hourly_stream) == count_state_rows(episode_stream) == 0


def test_deduplicates_across_batches_and_evicts_expired_state(spark, tmp_path, output):
    inbox = Inbox(tmp_path)
    record = make_headline(url=None)
    inbox.add_headlines([record, record])
    inbox.add_headlines(
        [
            record | {"ingest_time": make_timestamp("10:01")},
            record | {"headline": "corrected"},
        ]
    )
    inbox.add_headlines([make_headline("later", make_timestamp("10:30"))])
    dedup_stream = records.start_unique_records(
        inbox.headline_stream(spark), output, trigger=CATCH_UP
    )
    assert_same_rows(
        dedup_stream.wait().select("headline"),
        [(record["headline"],), ("corrected",), ("later",)],
    )
    assert count_state_rows(dedup_stream) == 1


def test_keyword_confirmation_is_emitted_once_on_third_source(spark, tmp_path, output):
    inbox = Inbox(tmp_path)

    def run_batch(*mentions):
        inbox.add_headlines(
            [
                make_headline("ferry", make_timestamp(time_of_day), source=source)
                for source, time_of_day in mentions
            ]
        )
        return rows(
            alerts.start_confirmations(
                inbox.headline_stream(spark), output, trigger=CATCH_UP
            ).wait()
        )

    assert run_batch(("a", "10:00"), ("b", "10:01"), (None, "10:02")) == []
    expected = [("ferry", make_timestamp("10:00"), make_timestamp("10:05"))]
    assert (
        run_batch(("a", "10:03"), ("b", "10:04"), ("c", "10:05"), ("d", "10:06"))
        == expected
    )
    assert run_batch(("d", "10:07"), ("e", "10:07"), ("f", "10:07")) == expected


def test_report_is_emitted_and_evicted_after_30_minute_pickup_window(
    spark, tmp_path, output
):
    inbox = Inbox(tmp_path)
    story = "ferry strike ends"

    def run_batch(*headlines):
        inbox.add_headlines(list(headlines))
        return rows(
            alerts.start_pickups(
                inbox.headline_stream(spark), output, trigger=CATCH_UP
            ).wait()
        )

    report = make_headline(f"URGENT {story}", make_timestamp("10:00"))
    expected = [(story, "wire", make_timestamp("10:00"), 1)]
    assert (
        run_batch(report, make_headline(story, make_timestamp("10:30"), source="post"))
        == []
    )
    assert run_batch(make_headline(None, make_timestamp("10:32"))) == expected
    assert run_batch(report, make_headline(None, make_timestamp("12:00"))) == expected
    assert (
        Table(spark, f"{output}/state/pickups", "story string")
        .read()
        .dropna()
        .isEmpty()
    )


def test_replay_raises_when_modification_times_cannot_be_set(spark, output):
    folder = Folder(spark, output)
    folder._fs = Mock(
        **{"getFileStatus.return_value.getModificationTime.return_value": 12_345}
    )
    with pytest.raises(OSError, match="modification times"):
        folder.set_modified("file", 1)


def test_deduplication_keeps_records_at_or_before_epoch(spark, tmp_path, output):
    inbox = Inbox(tmp_path)
    timestamps = [
        datetime.datetime(1970, 1, 1),
        datetime.datetime(1901, 1, 1),
        make_timestamp("10:00"),
    ]
    inbox.add_headlines(
        [make_headline(timestamp=timestamp) for timestamp in timestamps] * 2
    )
    deduplicated_df = records.start_unique_records(
        inbox.headline_stream(spark), output, trigger=CATCH_UP
    ).wait()
    assert_same_rows(
        deduplicated_df.select("event_time"), [(timestamp,) for timestamp in timestamps]
    )


def test_correction_retracts_older_version_regardless_of_arrival_order(
    spark, tmp_path, output
):
    inbox = Inbox(tmp_path)
    inbox.add_headlines(
        [
            make_headline("ferry ferry sinks"),
            make_headline("canal", id=""),
            make_headline("canal", id=""),
        ]
    )
    inbox.add_headlines(
        [make_headline("ferry docks", make_timestamp("10:05"), source="post")]
    )
    inbox.add_headlines(
        [
            make_headline(
                "rumour", make_timestamp("10:04"), ingest_time=make_timestamp("11:00")
            )
        ]
    )
    counts_df = corrections.start_corrected_counts(
        inbox.headline_stream(spark), output, trigger=CATCH_UP
    ).wait()
    expected = [("by_source", "wire", None, 2), ("by_source", "post", None, 1)]
    expected += [
        ("by_window", "civic", make_timestamp("10:00"), 2),
        ("by_window", "civic", make_timestamp("10:05"), 1),
    ]
    expected += [
        ("keywords", word, None, n)
        for word, n in (("canal", 2), ("ferry", 1), ("docks", 1))
    ]
    assert_same_rows(counts_df, expected)


def test_time_decayed_top_k_uses_shortlist_unless_ties_extend_beyond_it(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(keywords, "SHORTLIST_MARGIN", 1)
    inbox = Inbox(tmp_path)
    original_read = Table.read
    tables_read = []
    monkeypatch.setattr(
        Table,
        "read",
        lambda table: tables_read.append(table.versions.folder.path)
        or original_read(table),
    )

    def run_batch(text, timestamp):
        inbox.add_headlines([make_headline(text, timestamp)])
        return keywords.start_fading_leaders(
            inbox.headline_stream(spark), output, k=2, trigger=CATCH_UP
        ).wait()

    run_batch(
        "yacht " * 8 + "wharf " * 6 + "tanker tanker tanker pier pier barge canal",
        make_timestamp("10:00"),
    )
    assert_same_rows(
        run_batch("barge " * 3, make_timestamp("11:00")),
        [("yacht", 1, 4.0), ("barge", 2, 3.5)],
    )
    assert not any(path.endswith("/weights") for path in tables_read)
    assert_same_rows(
        run_batch("zebra", datetime.datetime(2025, 1, 1)),
        [("zebra", 1, 1.0), ("barge", 2, 0.0)],
    )
