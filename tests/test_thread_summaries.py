"""Tests for aggregating articles into thread summaries."""

import re

from tests.support import (
    assert_same_rows,
    make_timestamp,
    events,
    make_df,
    make_headline,
)
from wiredesk.operators.stories import thread_summaries
from wiredesk.session import session_settings


def test_multi_source_articles_are_shuffled_and_counted_once(spark, capsys):
    reports = [
        make_headline("URGENT ferry", make_timestamp("10:05"), source=source)
        for source in ("wire", "post", "post", None)
    ]
    reports += [
        make_headline(None, make_timestamp("10:00"), id="b", source=None),
        make_headline(id="c"),
    ]
    threads = [("a", "a", 2), ("b", "a", 2), ("c", "c", 1)]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        summaries = thread_summaries(
            events(spark, reports),
            make_df(spark, threads, "id string, thread_id string, thread_size bigint"),
        )
        summaries.explain()
        assert_same_rows(
            summaries,
            [
                (
                    "a",
                    2,
                    2,
                    5,
                    4,
                    make_timestamp("10:00"),
                    make_timestamp("10:05"),
                    "URGENT ferry",
                )
            ],
        )
    # One shuffle for each side of the join.
    assert (
        len(re.findall(r"Exchange hashpartitioning\(id#", capsys.readouterr().out)) == 2
    )
