import random

import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCS_SCHEMA,
    make_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, rows
from wiredesk.llm import lines
from wiredesk.llm.lines import drop_repeated_lines, find_repeated_line_candidates

TEXTS = [
    "Menu\none\n\nmenu\n",
    " MENU\r\ntwo\n\ntwo",
    "\tmenu\x0b",
    "ÉTÉ\nmenu\xa0",
    "été\n ",
    None,
    "",
]


def test_keeps_first_occurrence_and_normalizes_only_ascii(spark, either_join):
    cleaned = drop_repeated_lines(make_documents(spark, TEXTS).repartition(3))
    changed_rows = [(0, "Menu\none\n\n", 5, 1), (1, "two\n\ntwo", 4, 1), (2, "", 1, 1)]
    assert_same_rows(
        cleaned,
        [
            *changed_rows,
            (3, TEXTS[3], 2, 0),
            (4, TEXTS[4], 2, 0),
            (5, None, 1, 0),
            (6, "", 1, 0),
        ],
    )


def test_threshold_counts_documents_not_lines(spark):
    def get_dropped_counts(min_documents):
        cleaned = drop_repeated_lines(
            make_documents(spark, TEXTS), min_documents, keep_first=False
        )
        return [row[3] for row in sorted(rows(cleaned))]

    assert get_dropped_counts(3) == [2, 1, 1, 0, 0, 0, 0] and not any(
        get_dropped_counts(4)
    )


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    records = [(1, "a\nb"), (1, "a\nb"), (1, "c\na"), (None, "b\nd"), (None, "d\ne\nf")]
    cleaned = drop_repeated_lines(
        with_conflicting_columns(make_df(spark, records, DOCS_SCHEMA)),
        3,
        keep_first=False,
    )
    assert cleaned.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "n_lines",
        "n_dropped",
    ]
    assert_same_rows(
        cleaned.select("doc_id", "text"),
        [(1, ""), (1, ""), (1, "c"), (None, "d"), (None, "d\ne\nf")],
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(make_documents(spark, [])).isEmpty()


def test_fully_deduplicates_long_text(spark):
    numbers = [str(number) for number in range(200_000)]
    cleaned = drop_repeated_lines(
        make_documents(spark, ["\n".join(numbers[1::2]), "\n".join(numbers)])
    )
    assert max(rows(cleaned)) == (1, "\n".join(numbers[::2]), 200_000, 100_000)


@pytest.fixture(scope="module")
def scattered(spark):
    """Build a corpus with 20,000 unique lines and 300 lines shared by two documents each, mostly across partitions."""
    lines_by_doc = [
        [f"own {doc_id} {line_no}" for line_no in range(100)] for doc_id in range(200)
    ]
    for i in range(300):
        for doc_lines in random.Random(i).sample(lines_by_doc, 2):
            doc_lines.append(f"shared {i}")
    return make_documents(spark, map("\n".join, lines_by_doc)).repartition(5)


def test_candidates_include_duplicates_and_few_false_positives(scattered):
    assert 600 <= find_repeated_line_candidates(scattered).count() < 600 + 0.02 * 20_000


@pytest.mark.parametrize(
    "expected_lines, broadcast_words", [(1, 2**24), (10**7, 2**24), (None, 2)]
)
def test_result_is_independent_of_filter_size(
    scattered, monkeypatch, expected_lines, broadcast_words
):
    monkeypatch.setattr(lines, "MAX_BROADCAST_WORDS", broadcast_words)
    cleaned = rows(
        drop_repeated_lines(scattered, keep_first=False, expected_lines=expected_lines)
    )
    assert sum(row[3] for row in cleaned) == 600 and not any(
        "shared" in row[1] for row in cleaned
    )
