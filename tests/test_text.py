import pytest
from pyspark.sql import functions as F

from tests.support import (
    make_timestamp,
    events,
    make_df,
    make_headline,
    truncate_to_hour,
    rows,
    write_data_folder,
)
from wiredesk.functions import clock
from wiredesk.functions.text import (
    DEFAULT_RULE,
    DEFAULT_STOP_WORDS,
    UNICODE_WORD,
    KeywordRule,
    is_breaking,
)
from wiredesk.operators.counts import breaking_feed
from wiredesk.sources import tables

CASES = [
    ("BREAKING: U.S. won't cut COVID-19 aid", ["won", "cut", "covid", "aid"], True),
    ("urgently needed: tax tax tax", ["urgently", "needed", "tax", "tax", "tax"], True),
    ("Developing nations agree", ["nations", "agree"], True),
    (" BREAKING: leading space", ["leading", "space"], False),
    ("Not breaking news", ["news"], False),
    ("line one\nURGENT: line two", ["line", "one", "line", "two"], False),
    ("Café résumé naïve", ["caf", "sum"], False),
    ("BREA\N{KELVIN SIGN}ING point", ["point"], False),
    ("123 !!", [], False),
    ("", [], False),
    (None, None, False),
]


def test_extracts_keywords_and_detects_breaking_markers(spark):
    texts = make_df(spark, [(text,) for text, _, _ in CASES], "text string")
    assert (
        rows(texts.select("text", DEFAULT_RULE.keywords("text"), is_breaking("text")))
        == CASES
    )


def test_pattern_min_length_and_stop_words_are_configurable(spark):
    rule = KeywordRule(stop_words=("été",), min_length=2, pattern=UNICODE_WORD)
    words = spark.range(1).select(
        rule.keywords(F.lit("Un ÉTÉ à Zürich, Данные the café"))
    )
    assert rows(words) == [(["un", "zürich", "данные", "the", "café"],)]


def test_custom_markers_are_matched_literally(spark):
    events_df = events(
        spark,
        [
            make_headline(text)
            for text in ("[Live] a", "L a", ".* b", "Q&A c", "Breaking d")
        ],
    )
    breaking_df = breaking_feed(events_df, ["[live]", ".*", "q&a"])
    assert rows(breaking_df.select("headline")) == [
        ("[Live] a",),
        (".* b",),
        ("Q&A c",),
    ]
    assert breaking_feed(events_df, []).isEmpty()


def test_default_stop_words_match_stored_table(spark, small_data):
    assert sorted(
        tables.DataFolder(spark, small_data).keyword_rule().stop_words
    ) == list(DEFAULT_STOP_WORDS)


def test_oversized_stop_list_raises_instead_of_truncating(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_STOP_WORDS", 10)
    with pytest.raises(ValueError, match="more than 10 words"):
        tables.DataFolder(spark, write_data_folder(tmp_path)).keyword_rule()


def test_time_functions_use_utc_and_floor_pre_epoch_timestamps(spark):
    pre_epoch = make_timestamp("23:59:59.5").replace(year=1969)
    post_epoch = make_timestamp("00:07:30")
    times = make_df(spark, [(pre_epoch,), (post_epoch,)], "time timestamp")
    result = times.select(
        clock.utc_date("time"),
        clock.clock_label("time"),
        clock.floor_time("time", clock.HOUR),
    )
    assert rows(result) == [
        (pre_epoch.date(), "23:59", truncate_to_hour(pre_epoch)),
        (post_epoch.date(), "00:07", truncate_to_hour(post_epoch)),
    ]
