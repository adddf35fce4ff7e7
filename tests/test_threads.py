"""Tests for linking reports into threads by rare and high-frequency phrases."""

import datetime
import random
import string

from tests.support import assert_same_rows, make_timestamp, events, make_headline
from wiredesk.operators import stories


def test_unshared_phrases_are_not_materialized(spark, monkeypatch):
    materialize = stories.materialize
    materialized_dfs = []
    monkeypatch.setattr(
        stories,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    rng = random.Random(4)
    texts = [
        " ".join("".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(12))
        for _ in range(50)
    ]
    reports = [
        make_headline(text, id=f"a{i}") for i, text in enumerate([texts[0], *texts])
    ]
    expected = [("a0", "a0", 2), ("a1", "a0", 2)] + [
        (f"a{i}", f"a{i}", 1) for i in range(2, 51)
    ]
    assert_same_rows(stories.assign_threads(events(spark, reports)), expected)
    assert max(df.count() for df in materialized_dfs) <= 9


def test_high_frequency_phrase_links_reports_across_buckets(spark, monkeypatch):
    monkeypatch.setattr(stories, "CROWDED_REPORTS", 10)
    monkeypatch.setattr(stories, "ARTICLES_PER_SAMPLE", 2)
    times = [
        make_timestamp("00:00") + datetime.timedelta(hours=i, microseconds=i // 25)
        for i in range(40)
    ]
    reports = [
        make_headline("one two three four", time, id=f"a{i:02d}")
        for i, time in enumerate(times)
    ]
    reports += [
        make_headline("five six seven eight", id=article_id)
        for article_id in ("a30", "b")
    ]
    expected = [
        (f"a{i:02d}", *(("a00", 25) if i < 25 else ("a25", 16))) for i in range(40)
    ]
    assert_same_rows(
        stories.assign_threads(events(spark, reports)), [*expected, ("b", "a25", 16)]
    )
