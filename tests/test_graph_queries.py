"""Tests comparing graph queries with brute-force reference implementations."""

import datetime
from collections import Counter, defaultdict
from itertools import combinations, permutations, product

import pytest

from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_timestamp,
    events,
    make_headline,
    rows,
    read_headlines,
)
from wiredesk.functions.text import BREAKING_MARKERS, DEFAULT_RULE
from wiredesk.operators import wordsets
from wiredesk.operators.cooccurrence import word_groups
from wiredesk.operators.stories import assign_threads
from wiredesk.plans import keywords, publishers


@pytest.fixture(params=["awkward_data", "small_data"])
def data(request):
    return request.getfixturevalue(request.param)


def expected_centrality(folder):
    weights = Counter(
        pair
        for row in read_headlines(folder)
        for pair in permutations(set(row["keywords"]), 2)
    )
    degrees = Counter(word for word, _ in weights)
    return [
        (word, degrees[word], score)
        for word, score in brute_force.pagerank(weights).items()
    ]


def test_keyword_centrality(spark, data):
    assert_same_rows(
        keywords.keyword_centrality(spark, data),
        expected_centrality(data),
        tolerance=1e-7,
    )


@pytest.mark.parametrize("limit", [4, 100])
def test_oversized_headlines_are_fully_counted_without_pair_expansion(
    spark, awkward_data, monkeypatch, limit
):
    monkeypatch.setattr(wordsets, "MAX_ORDINARY_WORDS", limit)
    assert_matches_sql(
        keywords.keyword_pairs(spark, awkward_data), "keyword_pairs", awkward_data
    )
    assert_matches_sql(
        keywords.keyword_groups(spark, awkward_data), "keyword_groups", awkward_data
    )
    assert_same_rows(
        keywords.keyword_centrality(spark, awkward_data),
        expected_centrality(awkward_data),
        1e-7,
    )


def test_keyword_groups_scale_linearly_for_duplicate_oversized_headlines(spark):
    words = ["x" + "".join(letters) for letters in product("abcdefghijkl", repeat=4)][
        :20_000
    ]
    headlines_df = events(
        spark,
        [make_headline(" ".join(words))] * 3
        + [make_headline(word) for word in words[5:500]],
    )
    assert (
        wordsets.WordSets.of(headlines_df, DEFAULT_RULE)
        .frequent_pairs(3, only_connecting=True)
        .count()
        == 19_999
    )
    assert_same_rows(
        word_groups(headlines_df), [(word, words[5], 20_000) for word in words]
    )


def test_source_influence(spark, data):
    reports_by_story = defaultdict(set)
    for row in read_headlines(data):
        if len(row["keywords"]) >= 3 and row["source"] is not None:
            reports_by_story[tuple(row["keywords"])].add(
                (row["event_time"], row["source"])
            )
    edge_weights = Counter()
    for reports in reports_by_story.values():
        _, first_source = min(reports)
        edge_weights.update(
            {(source, first_source) for _, source in reports if source != first_source}
        )

    scores = brute_force.pagerank(edge_weights, dead_ends_share=True)
    follower_counts = Counter(first_source for _, first_source in edge_weights)
    expected = [
        (source, follower_counts[source], score / len(scores))
        for source, score in scores.items()
    ]
    assert_same_rows(publishers.source_influence(spark, data), expected, tolerance=1e-7)


def test_story_threads(spark, data):
    articles = [row for row in read_headlines(data) if row["id"]]
    reports_by_shingle = defaultdict(set)
    for row in articles:
        for start in range(len(row["keywords"]) - 3):
            reports_by_shingle[tuple(row["keywords"][start : start + 4])].add(
                (row["id"], row["event_time"])
            )
    edges = {(row["id"], row["id"]) for row in articles} | {
        (id_a, id_b)
        for reports in reports_by_shingle.values()
        for (id_a, time_a), (id_b, time_b) in combinations(reports, 2)
        if abs(time_a - time_b) <= datetime.timedelta(hours=1)
    }
    expected = [
        (member, min(thread), len(thread))
        for thread in brute_force.components(edges)
        for member in thread
    ]
    assert_same_rows(publishers.story_threads(spark, data), expected)


def test_one_hour_thread_gap_is_inclusive_and_not_bridged_by_resent_id(spark):
    report_times = [
        ("a", "10:30"),
        ("b", "11:30"),
        ("c", "12:30:00.000001"),
        ("a", "15:00"),
        ("d", "15:59"),
    ]
    reports_df = events(
        spark,
        [
            make_headline("one two three four", make_timestamp(time), id=article_id)
            for article_id, time in report_times
        ],
    )
    assert_same_rows(
        assign_threads(reports_df),
        [("a", "a", 3), ("b", "a", 3), ("d", "a", 3), ("c", "c", 1)],
    )


def test_thread_summaries(spark, data):
    thread_by_article = {
        article_id: (thread_id, size)
        for article_id, thread_id, size in rows(publishers.story_threads(spark, data))
    }
    reports_by_thread = defaultdict(list)
    for row in read_headlines(data):
        if row["id"] and thread_by_article[row["id"]][1] > 1:
            reports_by_thread[thread_by_article[row["id"]]].append(row)
    expected = [
        (
            *thread,
            len({row["source"] for row in reports} - {None}),
            len(reports),
            sum(
                (row["headline"] or "").lower().startswith(BREAKING_MARKERS)
                for row in reports
            ),
            min(row["event_time"] for row in reports),
            max(row["event_time"] for row in reports),
            min(
                (row["event_time"], row["headline"])
                for row in reports
                if row["headline"] is not None
            )[1],
        )
        for thread, reports in reports_by_thread.items()
    ]
    assert_same_rows(publishers.story_thread_summary(spark, data), expected)
