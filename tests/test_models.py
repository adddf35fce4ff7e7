"""Tests that evaluate the models on held-out data."""

import datetime
import random

import pytest
from tests.support import (
    Inbox,
    assert_same_rows,
    make_timestamp,
    events,
    delete_last_commits,
    make_df,
    make_headline,
    rows,
    read_headlines,
)
from wiredesk import schemas
from wiredesk.models import neighbours, volume
from wiredesk.models.category import CategoryModel
from wiredesk.models.urgency import UrgencyModel
from wiredesk.plans import streams
from wiredesk.sources.tables import DataFolder
from wiredesk.streaming.records import start_category_fill
from wiredesk.streaming.runtime import CATCH_UP


def split_past_and_latest(folder):
    headlines = read_headlines(folder)
    latest_date = max(row["ingest_time"] for row in headlines).date()
    return [
        [
            row
            for row in headlines
            if (row["ingest_time"].date() == latest_date) == is_latest
        ]
        for is_latest in (False, True)
    ]


def test_stream_fills_missing_categories(spark, medium_data):
    headlines = read_headlines(medium_data)
    result = rows(streams.stream_category_fill(spark, medium_data))
    assert_same_rows(
        [(*row[:3], row[3] is not None) for row in result],
        [
            (row["id"], row["headline"], row["category"], bool(row["keywords"]))
            for row in headlines
        ],
    )
    assert all(
        filled == (category or suggested)
        for _, _, category, suggested, filled in result
    )
    matches = [
        category == suggested
        for _, _, category, suggested, _ in result
        if category and suggested
    ]
    assert sum(matches) >= 0.75 * len(matches)


def test_category_fill_resumes_after_crash(spark, tmp_path, output):
    model = CategoryModel.fit(
        events(
            spark,
            [
                make_headline("ferry", category="sea"),
                make_headline("ballot", category="civic"),
            ],
        )
    )
    inbox = Inbox(tmp_path)
    inbox.add_headlines(
        [make_headline("Ferry!", category=""), make_headline(None, category=None)]
    )
    start_category_fill(inbox.headline_stream(spark), model, output, CATCH_UP).wait()
    delete_last_commits(output)
    inbox.add_headlines([make_headline("ballot", category="sea")])
    filled_df = start_category_fill(
        inbox.headline_stream(spark), model, output, CATCH_UP
    ).wait()
    assert_same_rows(
        filled_df.select("suggested", "filled"),
        [("sea", "sea"), (None, None), ("civic", "sea")],
    )


def test_category_model_requires_training_examples(spark):
    with pytest.raises(ValueError, match="needs examples"):
        CategoryModel.fit(
            events(spark, [make_headline(category=None), make_headline(None)])
        )


def test_saved_urgency_model_scores_words_and_ignores_breaking_marker(spark, output):
    UrgencyModel.fit(
        events(
            spark, [make_headline("Urgently: fire"), make_headline("garden party")] * 50
        )
    ).save(output)
    test_df = events(
        spark,
        [
            make_headline(text)
            for text in ("fire", "URGENTLY fire", "urgently", "", "garden")
        ],
    )
    fire, marked_fire, only_marker, empty, garden = (
        UrgencyModel.load(output).score(test_df).toPandas().score
    )
    assert fire == marked_fire > only_marker == empty > garden


def test_urgency_score_is_neutral_without_training_examples(spark):
    scored_df = UrgencyModel.fit(events(spark, [])).score(
        events(spark, [make_headline("fire")])
    )
    assert scored_df.first().score == pytest.approx(0.5)


def test_forecast_is_robust_to_volume_spike(spark):
    baseline = [
        make_headline(time=make_timestamp(f"{hour:02d}:30", day))
        for day in (1, 2, 3, 4)
        for hour in range(24)
    ] * 2
    forecast_df = volume.forecast_day(
        events(
            spark, baseline + [make_headline(time=make_timestamp("09:00", 4))] * 500
        ),
        make_timestamp("00:00", 5).date(),
    )
    assert [row.forecast for row in forecast_df.collect()] == pytest.approx([2] * 24)


def test_forecast_uses_full_history_unless_history_days_is_set(spark):
    hours = [
        make_timestamp("00:30") + datetime.timedelta(hours=hour)
        for hour in range(40 * 24)
    ]
    history_df = events(
        spark, [make_headline(time=hour) for hour in hours + hours[: 23 * 24] * 2]
    )
    # The forecast date is a Saturday. Volume was high on six of the ten weekend days, but only four of the last eight.
    for history_days, expected_hourly in ((None, 3), (28, 2)):
        forecast_df = volume.forecast_day(
            history_df, datetime.date(2024, 2, 10), history_days
        )
        assert [row.forecast for row in forecast_df.collect()] == pytest.approx(
            [expected_hourly] * 24
        )


def test_words_with_shared_context_are_nearest_neighbours(spark):
    rng = random.Random(5)
    topics = [
        (
            ["ferry", "barge", "tanker"],
            ["docks", "sails", "sinks"],
            ["harbour", "canal", "strait"],
        ),
        (
            ["mayor", "senator", "governor"],
            ["wins", "loses", "contests"],
            ["ballot", "runoff", "primary"],
        ),
    ]
    texts = [" ".join(map(rng.choice, rng.choice(topics))) for _ in range(600)]
    vectors = neighbours.word_vectors(
        events(spark, [make_headline(text) for text in texts])
    )
    terms_df = make_df(
        spark,
        [(1, "sea", "words", "The Ferry, unheard"), (2, None, "marker", "mayor")],
        schemas.WATCH_TERMS,
    )
    suggestions_df = neighbours.suggest_words(vectors, terms_df, k=2).select(
        "term_id", "desk", "word", "neighbour"
    )
    expected_pairs = [("ferry", "barge"), ("ferry", "tanker"), ("unheard", None)]
    assert_same_rows(suggestions_df, [(1, "sea", *pair) for pair in expected_pairs])
