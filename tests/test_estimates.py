"""Test that approximate queries stay within their error bounds."""

import bisect
import datetime
import math
from collections import Counter, defaultdict

import pytest

from tests.support import (
    Inbox,
    delete_last_commits,
    truncate_to_hour,
    keywords,
    rows,
    read_headlines,
)
from wiredesk.plans import keywords as keyword_plans
from wiredesk.plans import publishers, streams
from wiredesk.sources.tables import DataFolder
from wiredesk.storage.tables import Table
from wiredesk.streaming.keywords import start_heavy_hitters
from wiredesk.streaming.runtime import CATCH_UP


@pytest.fixture(params=["awkward_data", "medium_data"])
def data(request):
    return request.getfixturevalue(request.param)


def is_within_tolerance(estimate: int, distinct_values: set) -> bool:
    return abs(estimate - len(distinct_values)) <= max(2, 0.05 * len(distinct_values))


def test_vocabulary_sizes_are_within_error_bounds(spark, data):
    words_by_group = defaultdict(set)
    for row in read_headlines(data):
        date = row["event_time"].date()
        category = row["category"]
        for group in [
            ("day_category", date, category),
            ("category", None, category),
            ("total", None, None),
        ]:
            words_by_group[group].update(row["keywords"])
    result = rows(keyword_plans.approx_vocabulary(spark, data))
    assert Counter(row[:3] for row in result) == Counter(
        group for group in words_by_group if words_by_group[group]
    )
    assert all(is_within_tolerance(row[3], words_by_group[row[:3]]) for row in result)


def test_watchlist_word_counts_are_within_error_bounds(spark, data):
    exact_counts = Counter(
        (row["event_time"].date(), word)
        for row in read_headlines(data)
        for word in row["keywords"]
    )
    daily_totals = Counter(date for date, _ in exact_counts.elements())
    terms = DataFolder(spark, data).watch_terms().filter("kind = 'words'").collect()
    watchlist = {word for row in terms for word in keywords(row.term)}

    result = rows(keyword_plans.approx_watched_counts(spark, data))
    assert sorted((date, word, total) for date, word, _, total in result) == sorted(
        (date, word, total)
        for date, total in daily_totals.items()
        for word in watchlist
    )
    errors_and_bounds = [
        (estimate - exact_counts[date, word], math.ceil(0.0001 * total))
        for date, word, estimate, total in result
    ]
    assert all(error >= 0 for error, _ in errors_and_bounds)
    assert sum(error <= bound for error, bound in errors_and_bounds) >= 0.99 * len(
        result
    )


def test_delay_quantiles_are_within_error_bounds(spark, data):
    delays = defaultdict(list)
    for row in read_headlines(data):
        if row["timestamp"]:
            bisect.insort(
                delays[row["source"]],
                (row["ingest_time"] - row["timestamp"]).total_seconds(),
            )
    result = rows(publishers.approx_delay_quantiles(spark, data))
    assert len(result) == len(delays)
    for source, n, *estimates, max_delay in result:
        assert (n, max_delay) == (len(delays[source]), delays[source][-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            ranks = [
                rank
                for rank, delay in enumerate(delays[source], start=1)
                if delay == estimate
            ]
            assert any(abs(rank - quantile * n) <= 0.001 * n + 1 for rank in ranks)


def test_finalized_hourly_article_counts_are_within_error_bounds(spark, data):
    headlines = read_headlines(data)
    ids_by_group = defaultdict(list)
    finalized_cutoff = max(row["event_time"] for row in headlines) - datetime.timedelta(
        minutes=62
    )
    for row in headlines:
        if (hour := truncate_to_hour(row["event_time"])) <= finalized_cutoff:
            ids_by_group[hour, row["category"]].append(row["id"])
    result = rows(streams.stream_approx_articles(spark, data))
    assert Counter(row[:3] for row in result) == Counter(
        (*group, len(ids_by_group[group])) for group in ids_by_group
    )
    assert all(
        is_within_tolerance(row[3], set(ids_by_group[row[:2]]) - {None, ""})
        for row in result
    )


def test_heavy_hitters_are_within_error_bounds(spark, data):
    exact_counts = Counter(
        word for row in read_headlines(data) for word in row["keywords"]
    )
    result = rows(streams.stream_heavy_keywords(spark, data))
    assert {
        word for word, n in exact_counts.items() if n > 0.002 * exact_counts.total()
    } <= {word for word, _, _ in result}
    for word, estimate, total in result:
        assert total == exact_counts.total()
        assert (
            exact_counts[word] >= 0.001 * total
            and abs(estimate - exact_counts[word]) <= 0.0005 * total
        )


def test_heavy_hitter_state_stays_bounded_across_batches_and_crash_recovery(
    spark, awkward_data, tmp_path, output
):
    headlines = read_headlines(awkward_data)
    inbox = Inbox(tmp_path)
    max_counters = 19

    def run_stream():
        stream_df = inbox.headline_stream(spark)
        return start_heavy_hitters(
            stream_df, output, min_share=0, counters=max_counters, trigger=CATCH_UP
        ).wait()

    inbox.add_headlines(headlines[0::3])
    inbox.add_headlines(headlines[1::3])
    run_stream()
    delete_last_commits(output)
    inbox.add_headlines(headlines[2::3])
    result = rows(run_stream())

    exact_counts = Counter(word for row in headlines for word in row["keywords"])
    estimates = Counter({word: estimate for word, estimate, _ in result})
    assert {total for _, _, total in result} == {exact_counts.total()}
    assert all(
        0
        <= exact_counts[word] - estimates[word]
        <= exact_counts.total() / (max_counters + 1)
        for word in exact_counts
    )
    assert (
        Table(spark, f"{output}/state/heavy_keywords", "word string")
        .read()
        .dropna()
        .count()
        <= max_counters
    )
