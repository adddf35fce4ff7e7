import random

import pytest

from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_documents,
    random_words,
    shingles,
    read_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, rows
from wiredesk.llm import licenses
from wiredesk.llm.licenses import BandingConfig, find_licenses
from wiredesk.llm.notices import STANDARD_NOTICES
from wiredesk.llm.queries import document_licenses

TEMPLATES_SCHEMA = "license string, family string, text string"

STATEMENTS = {
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
}


def test_detects_license_statements_in_corpus(spark, medium_data):
    result = rows(document_licenses(spark, medium_data))
    licenses_by_doc = {
        doc_id: set(names.split(" AND ") if names else [])
        for doc_id, names, _, _ in result
    }
    assert set().union(*licenses_by_doc.values()) == set(STATEMENTS.values())
    for row in read_rows(medium_data, "documents"):
        assert licenses_by_doc[row["doc_id"]] >= {
            name for notice, name in STATEMENTS.items() if notice in row["text"]
        }
        assert not licenses_by_doc[row["doc_id"]] or any(
            keyword in row["text"] for keyword in ("icense", "rights", "CC BY")
        )


def test_matches_each_notice_to_its_license_at_any_offset(spark, monkeypatch):
    monkeypatch.setattr(licenses, "PIECES_PER_SCAN", 50)
    notices = [notice.upper() for _, _, notice in STANDARD_NOTICES]
    texts = [
        " ".join([*random_words(n, n), notice, *random_words(n, n % 3)])
        for n, notice in enumerate(notices)
    ]
    expected = [(n, name, 1.0, n) for n, (name, _, _) in enumerate(STANDARD_NOTICES)]
    assert_same_rows(find_licenses(make_documents(spark, texts)), expected)


@pytest.mark.parametrize(
    "banding",
    [
        BandingConfig(),
        BandingConfig(shingle_words=2, window=3, stride=1, rows_per_band=2),
    ],
)
def test_partial_notice_detection_matches_brute_force(spark, either_join, banding):
    rng = random.Random(3)
    templates = {
        f"license-{size}": random_words(size, size) for size in (3, 4, 7, 15, 40, 120)
    }
    texts = [
        " ".join(
            [
                *random_words(-n, n % 7),
                *[word for word in words if rng.random() > n / 200],
                *random_words(n + 1000, 5),
            ]
        )
        for words in templates.values()
        for n in range(30)
    ]
    template_shingles = {
        name: shingles(" ".join(words), banding.shingle_words).keys()
        for name, words in templates.items()
    }
    expected = [
        (doc_id, name, containment)
        for doc_id, text in enumerate(texts)
        for name in templates
        if (
            containment := len(
                template_shingles[name] & shingles(text, banding.shingle_words).keys()
            )
            / len(template_shingles[name])
        )
        >= 0.8
    ]
    assert len(texts) / 2 < len(expected) and any(
        containment < 0.85 for _, _, containment in expected
    )
    templates_df = make_df(
        spark,
        [(name, None, " ".join(words)) for name, words in templates.items()],
        TEMPLATES_SCHEMA,
    )
    assert_same_rows(
        find_licenses(make_documents(spark, texts), templates_df, banding=banding).drop(
            "first_word"
        ),
        expected,
    )


def test_handles_edge_case_rows_ties_and_long_text(spark):
    notice = "made up terms apply"
    templates = [
        ("A", "f", notice),
        ("A", "f", notice),
        ("B", "f", notice),
        ("C", None, None),
        ("D", "g", "terms"),
    ]
    long_text = " ".join([*random_words(1, 200_000), notice])
    records = [
        (1, notice),
        (1, notice),
        (2, None),
        (3, ""),
        (4, "made up"),
        (None, notice),
        (5, long_text),
    ]
    docs = with_conflicting_columns(make_df(spark, records, DOCS_SCHEMA))
    matches = find_licenses(
        docs, make_df(spark, [*templates, (None, None, notice)], TEMPLATES_SCHEMA)
    )
    assert_same_rows(
        matches,
        [
            (doc_id, name, 1.0, offset)
            for doc_id, offset in ((1, 0), (5, 200_000))
            for name in "AB"
        ],
    )


def test_empty_inputs_return_no_rows(spark):
    assert find_licenses(make_documents(spark, [])).isEmpty()
    assert find_licenses(
        make_documents(spark, ["all rights reserved"]),
        make_df(spark, [], TEMPLATES_SCHEMA),
    ).isEmpty()


def test_band_count_is_derived_from_false_negative_rate():
    assert 0.8 ** BandingConfig().bands <= 1e-4 < 0.8 ** (BandingConfig().bands - 1)
    assert BandingConfig(miss=1e-8).bands > BandingConfig().bands
