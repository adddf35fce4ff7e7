"""Test how a headline backlog is partitioned for sessionization into keyword episodes."""

import math

from tests.support import assert_matches_sql, read_headlines
from wiredesk.plans.streams import stream_keyword_episodes
from wiredesk.streaming import keywords
from wiredesk.streaming.runtime import LiveResult


def test_single_large_file_is_repartitioned_by_row_count(
    spark, small_data, monkeypatch, capsys
):
    monkeypatch.setattr(
        keywords,
        "HEADLINES_PER_TASK",
        math.ceil(len(read_headlines(small_data)) / 5),
        raising=False,
    )
    original_wait, queries = LiveResult.wait, []
    monkeypatch.setattr(
        LiveResult,
        "wait",
        lambda result: queries.append(result.query) or original_wait(result),
    )
    assert_matches_sql(
        stream_keyword_episodes(spark, small_data), "keyword_episodes", small_data
    )

    queries[0].explain(extended=True)
    assert "Repartition 5, true" in capsys.readouterr().out
    assert queries[0].lastProgress.stateOperators[0].numShufflePartitions == 5
