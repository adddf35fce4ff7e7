import math
import os
import random
import struct

import numpy as np
import pytest
import sentencepiece

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents,
    read_rows,
    with_conflicting_columns,
)
from tests.support import rows
from wiredesk.llm.queries import token_counts
from wiredesk.llm.tokens import (
    DEFAULT_MODEL,
    SPACE,
    PrefixTrie,
    UnigramModel,
    count_tokens,
    load_vocabulary,
)


def viterbi_token_count(text: str | None, vocabulary: dict[str, float]) -> int:
    """Count tokens in the Viterbi segmentation of the full text, without pre-tokenization or prefix sharing."""
    text = SPACE + text.replace(" ", SPACE) if text else ""
    best = [(0.0, 0)]
    for end, character in enumerate(text, 1):
        candidates = [
            (best[start][0] + vocabulary[text[start:end]], best[start][1] + 1)
            for start in range(max(end - 16, 0), end)
            if text[start:end] in vocabulary
        ]
        if character not in vocabulary:
            candidates.append(
                (
                    best[-1][0] + min(vocabulary.values()) - 10,
                    best[-1][1] + len(character.encode()),
                )
            )
        best.append(max(candidates, key=lambda candidate: candidate[0]))
    return best[-1][1]


def serialize_unigram_model(vocabulary: dict[str, float]) -> bytes:
    """Serialize ``<unk>`` and the given pieces as a SentencePiece protobuf model with no normalization."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    pieces = [
        encode_field(1, piece.encode()) + b"\x15" + struct.pack("<f", score)
        for piece, score in vocabulary.items()
    ]
    unknown_piece = encode_field(1, b"<unk>") + b"\x18\x02"
    normalizer_spec = encode_field(3, b"\x20\x00")
    return (
        b"".join(encode_field(1, piece) for piece in [unknown_piece, *pieces])
        + normalizer_spec
    )


def counts(spark, texts, vocabulary) -> list[int]:
    return [
        row[2] for row in rows(count_tokens(make_documents(spark, texts), vocabulary))
    ]


def test_counts_match_sentencepiece_for_unigram_model(spark, tmp_path):
    rng = random.Random(1)
    alphabet = f"abcé{SPACE}"
    pieces = {
        *alphabet,
        *("".join(rng.choices(alphabet, k=rng.randint(2, 4))) for _ in range(12)),
    }
    model_file = tmp_path / "unigram.model"
    model_file.write_bytes(
        serialize_unigram_model(
            {piece: rng.uniform(-9, -1) for piece in sorted(pieces)}
        )
    )
    texts = ["".join(rng.choices("abcé ", k=length)) for length in range(200)]
    expected = sentencepiece.SentencePieceProcessor(model_file=str(model_file)).encode(
        texts
    )
    assert counts(spark, texts, load_vocabulary(str(model_file))) == [
        len(encoded) for encoded in expected
    ]


def test_counts_match_full_text_viterbi(spark, small_data):
    edge_cases = [
        None,
        "",
        " ",
        "\n\n",
        "a\0b\0",
        "    indented   x",
        "🚨 данные 漢字",
        f"{SPACE}x",
        "1234.5",
        "a" * 100_000,
    ]
    texts = (
        edge_cases
        + edge_cases[:5]
        + [row["text"] for row in read_rows(small_data, "documents")[:30]]
    )
    vocabulary = load_vocabulary()
    assert counts(spark, texts, vocabulary) == [
        viterbi_token_count(text, vocabulary) for text in texts
    ]


def test_counts_with_ranked_vocabulary_approximate_native_tokenizer(spark, small_data):
    model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    expected = {
        row["doc_id"]: len(model.encode(row["text"]))
        for row in read_rows(small_data, "documents")
    }
    actual = dict(rows(token_counts(spark, small_data)))
    assert actual.keys() == expected.keys()
    assert sum(actual.values()) == pytest.approx(sum(expected.values()), rel=0.03)


def test_trie_stores_shared_prefix_once():
    trie = PrefixTrie(
        np.array([*b"aba", *b"abab", *b"abb", *b"b"]), np.array([3, 4, 3, 1])
    )
    assert bytes(trie.symbols[1:].tolist()) == b"abbabb" and list(trie.parents[1:]) == [
        0,
        0,
        1,
        3,
        3,
        4,
    ]
    assert list(trie.terminals) == [4, 6, 5, 2]


def test_score_ties_prefer_longer_piece():
    base_vocabulary = {SPACE: 0.0, "a": -1.0, "b": -1.0}
    assert UnigramModel(base_vocabulary | {"ab": -2.0}).count(["ab"]) == [2]
    assert UnigramModel(base_vocabulary | {"ab": math.nextafter(-2, -3)}).count(
        ["ab"]
    ) == [3]


def test_handles_extra_columns_empty_input_and_empty_vocabulary(spark):
    counts_df = count_tokens(
        with_conflicting_columns(make_documents(spark, ["é"])).selectExpr(
            "*", "-1 AS n_tokens"
        ),
        {},
    )
    assert (
        counts_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS, "n_tokens"]
        and counts_df.first().n_tokens == 5
    )
    assert counts(spark, [], {"a": -1.0}) == []
