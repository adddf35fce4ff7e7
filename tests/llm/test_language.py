import random
import zlib

import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents,
    read_rows,
    with_conflicting_columns,
)
from tests.support import make_df, rows
from wiredesk.llm import language
from wiredesk.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_filter,
)
from wiredesk.llm.queries import document_languages

LABELLED_SCHEMA = "text string, lang string"


def generate_text(lang_id: int, n_words: int, seed: int = 0) -> str:
    """Generate text in a synthetic language. All languages share an alphabet, but each has its own syllables."""
    syllable_rng = random.Random(lang_id)
    word_rng = random.Random(seed)
    syllables = [
        "".join(syllable_rng.choices("abcdefghijklmnopqrstuvwxyzéü", k=3))
        for _ in range(25)
    ]
    return " ".join(
        "".join(word_rng.choices(syllables, k=word_rng.randint(1, 3)))
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (generate_text(lang_id, 200, seed), f"l{lang_id}")
        for lang_id in range(11)
        for seed in range(1, 6)
    ]
    return train_language_filter(
        make_df(
            spark,
            [*examples, (None, "l0"), (generate_text(20, 500), None)],
            LABELLED_SCHEMA,
        )
    )


def test_identifies_language_of_held_out_documents(spark, medium_data):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(medium_data, "documents")}
    result = rows(document_languages(spark, medium_data))
    assert sorted(row[:2] for row in result) == [
        (n, zlib.crc32(str(n).encode()) % 4 == 2) for n in sorted(labels)
    ]
    correct = [
        predicted == labels[doc_id]
        for doc_id, held_out, predicted, _ in result
        if held_out
    ]
    assert sum(correct) >= 0.97 * len(correct) and all(
        0 <= row[3] <= 1 for row in result
    )


def test_distinguishes_more_than_eight_languages(spark, model):
    result = rows(
        identify_languages(
            make_documents(spark, [generate_text(n, 8).upper() for n in range(11)]),
            model,
        )
    )
    assert [(row[2], row[3] > 0.7) for row in result] == [
        (f"l{n}", True) for n in range(11)
    ]


def test_prediction_uses_full_text_of_long_document(spark, model):
    [row] = identify_languages(
        make_documents(
            spark, [f"{generate_text(1, 60_000)} {generate_text(2, 90_000)}"]
        ),
        model,
    ).collect()
    assert row.lang_pred == "l2"


def test_texts_without_letters_are_undetermined_and_unknown_scripts_score_zero(
    spark, model
):
    result = rows(
        identify_languages(
            make_documents(spark, [None, "", "12 ?! 🚨", "данные"]), model
        )
    )
    assert [row[2:] for row in result[:3]] == [("und", 0.0)] * 3
    assert result[3][2] in model.languages and result[3][3] == 0


def test_scores_correct_for_false_positives_in_saturated_filter(spark):
    large_vocab_examples = [
        (generate_text(lang_id, 300), "rich") for lang_id in range(30, 34)
    ]
    saturated_model = train_language_filter(
        make_df(spark, [*large_vocab_examples, ("aa bb", "poor")], LABELLED_SCHEMA),
        slot_bits=13,
    )
    assert saturated_model.false_positive_rates()[0] > 0.4
    cyrillic_text = "".join(random.Random(1).choices("абвгдежзиклмнопрст ", k=20_000))
    unknown, mixed = rows(
        identify_languages(
            make_documents(spark, [cyrillic_text, cyrillic_text + " aa bb" * 1000]),
            saturated_model,
        )
    )
    assert unknown[3] < 0.1 and mixed[2] == "poor"


def test_tie_break_prefers_language_with_more_examples(spark):
    tied_model = train_language_filter(
        make_df(spark, [("same words", lang) for lang in "abb"], LABELLED_SCHEMA)
    )
    assert (
        identify_languages(make_documents(spark, ["same"]), tied_model)
        .first()
        .lang_pred
        == "b"
    )


def test_filter_returns_matching_rows_unchanged(spark, model):
    docs = with_conflicting_columns(
        make_documents(
            spark,
            [
                generate_text(1, 30),
                generate_text(1, 30),
                generate_text(2, 30),
                generate_text(20, 30),
                None,
            ],
        )
    )
    docs = docs.selectExpr("*", "7 AS score")
    assert rows(filter_by_language(docs, model)) == rows(docs)[:3]
    assert rows(filter_by_language(docs, model, wanted=["l2"])) == rows(docs)[2:3]
    assert identify_languages(docs, model).columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "score",
        "lang_pred",
    ]


def test_empty_model_predicts_undetermined_and_drops_only_texts_without_letters(
    spark, model
):
    empty_model = train_language_filter(make_df(spark, [], LABELLED_SCHEMA))
    docs = make_documents(spark, ["word", "1"])
    assert [row[2:] for row in rows(identify_languages(docs, empty_model))] == [
        ("und", 0.0)
    ] * 2
    assert rows(filter_by_language(docs, empty_model)) == [(0, "word")]
    assert identify_languages(make_documents(spark, []), model).isEmpty()


def test_training_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_language_filter(
            make_df(spark, [("word", lang) for lang in "abc"], LABELLED_SCHEMA)
        )
