"""Streaming results stay the same across multiple batches, a restart, and a batch replayed after a crash."""

import numpy as np
import pytest

from tests.support import Inbox, assert_matches_sql, delete_last_commits, read_headlines
from wiredesk.sources.tables import DataFolder
from wiredesk.streaming import alerts, corrections, keywords, records
from wiredesk.streaming.runtime import CATCH_UP


def split_into_batches(
    headlines: list[dict], order_by: str | None, num_batches: int = 4
) -> list[list[dict]]:
    """Split into batches by a time column, keeping ties together, or round-robin if ``order_by`` is None."""
    if order_by is None:
        return [headlines[start::num_batches] for start in range(num_batches)]
    time_ranges = np.array_split(
        sorted({row[order_by] for row in headlines}), num_batches
    )
    return [
        [row for row in headlines if times[0] <= row[order_by] <= times[-1]]
        for times in time_ranges
    ]


def run_with_crash(spark, start, batches, tmp_path, output):
    inbox = Inbox(tmp_path)
    for batch in batches[:2]:
        inbox.add_headlines(batch)
    start(inbox.headline_stream(spark), output=output, trigger=CATCH_UP).wait()
    delete_last_commits(output)
    for batch in batches[2:]:
        inbox.add_headlines(batch)
    return start(inbox.headline_stream(spark), output=output, trigger=CATCH_UP).wait()


@pytest.mark.parametrize(
    "start, order, statement",
    [
        (keywords.start_fading_leaders, None, "decayed_keywords"),
        (corrections.start_corrected_counts, None, "corrected_counts"),
        (keywords.start_hourly_leaders, "event_time", "hourly_keywords"),
        (keywords.start_episodes, "event_time", "keyword_episodes"),
        (records.start_unique_records, "event_time", "unique_records"),
        (alerts.start_pickups, "event_time", "breaking_pickups"),
        (alerts.start_throttled_alerts, "ingest_time", "throttled_alerts"),
        (alerts.start_confirmations, "ingest_time", "confirmed_keywords"),
    ],
)
def test_result_matches_sql_after_crash_recovery(
    spark, awkward_data, tmp_path, output, start, order, statement
):
    batches = split_into_batches(read_headlines(awkward_data), order)
    assert_matches_sql(
        run_with_crash(spark, start, batches, tmp_path, output), statement, awkward_data
    )


def test_watch_alerts_are_not_duplicated_on_replay(
    spark, awkward_data, tmp_path, output
):
    def start(events, **options):
        return alerts.start_watch_alerts(
            events, DataFolder(spark, awkward_data).watch_terms(), **options
        )

    batches = split_into_batches(read_headlines(awkward_data), None)
    assert_matches_sql(
        run_with_crash(spark, start, batches, tmp_path, output),
        "watch_alerts",
        awkward_data,
    )
