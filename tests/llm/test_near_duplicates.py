import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_documents,
    random_words,
    shingles,
    component_ids,
    read_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, rows
from wiredesk.llm import near_duplicates
from wiredesk.llm.bagminhash import signatures
from wiredesk.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from wiredesk.llm.queries import duplicate_documents
from wiredesk.llm.texts import mix64


def compute_signatures(bags: list[dict[int, int]], n_hashes: int) -> np.ndarray:
    elements, weights, bag_ids = zip(
        *[(*entry, bag_id) for bag_id, bag in enumerate(bags) for entry in bag.items()]
    )
    return signatures(
        mix64(np.array(elements, np.uint64) + 1),
        np.array(weights),
        np.array(bag_ids),
        len(bags),
        n_hashes,
    )


def brute_force_duplicates(texts: dict[int, str]) -> list[tuple]:
    sizes = Counter()
    inverted_index = defaultdict(list)
    overlaps = Counter()
    for doc_id, text in texts.items():
        for shingle, count in shingles(text).items():
            sizes[doc_id] += count
            for other_id, other_count in inverted_index[shingle]:
                overlaps[other_id, doc_id] += min(count, other_count)
            inverted_index[shingle].append((doc_id, count))
    edges = [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if overlap / (sizes[a] + sizes[b] - overlap) >= 0.8
    ]
    return [
        (doc_id, cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in component_ids(texts, edges).items()
    ]


@pytest.mark.parametrize(
    "a, b, similarity",
    [
        ({1: 1}, {1: 2}, 1 / 2),
        ({1: 5}, {1: 7}, 5 / 7),
        ({1: 3, 2: 1, 3: 10}, {1: 1, 2: 4, 4: 2}, 2 / 19),
        ({1: 10**9, 2: 1}, {1: 6 * 10**8, 2: 1}, 0.6),
        (dict.fromkeys(range(9000), 1), dict.fromkeys(range(1000, 10_000), 1), 0.8),
        (dict.fromkeys(range(9000), 11), dict.fromkeys(range(9000), 13), 11 / 13),
    ],
)
def test_signatures_estimate_weighted_jaccard_similarity(a, b, similarity):
    sig_a, sig_b = compute_signatures([a, b], 8192)
    assert np.mean(sig_a == sig_b) == pytest.approx(
        similarity, abs=4 * (similarity * (1 - similarity) / 8192) ** 0.5
    )


def test_signature_is_independent_of_other_bags_in_batch():
    bags = [
        {element: 1 + element % 9 for element in range(start, 2 * start)}
        for start in range(1, 80)
    ]
    assert (
        compute_signatures(bags, 125)
        == np.vstack([compute_signatures([bag], 125) for bag in bags])
    ).all()


def test_corpus_clusters_match_brute_force(spark, medium_data):
    expected = brute_force_duplicates(
        {row["doc_id"]: row["text"] for row in read_rows(medium_data, "documents")}
    )
    assert_same_rows(duplicate_documents(spark, medium_data), expected)


def test_clustering_uses_exact_threshold_shingle_counts_and_transitive_matches(spark):
    words = random_words(1, 129)
    phrase = random_words(2, 5)
    texts = [
        words[:84],
        words[:104],
        words,
        words[45:128],
        phrase * 10,
        phrase * 12,
        phrase * 30,
    ]
    result = near_duplicate_classes(make_documents(spark, map(" ".join, texts)))
    assert [row[1] for row in sorted(rows(result))] == [0, 0, 0, 3, 4, 4, 6]
    assert SimilarityConfig().miss < 1e-4


def test_finds_all_duplicates_in_buckets_spanning_many_blocks(
    spark, monkeypatch, either_join
):
    monkeypatch.setattr(near_duplicates, "DOCUMENTS_PER_BLOCK", 6)
    monkeypatch.setattr(near_duplicates, "BATCH_BYTES", 2000)
    rng = random.Random(5)
    base_words = random_words(1, 100)
    prefix = random_words(2, 300)
    variants = [
        [word if rng.random() > 0.025 else rng.choice("xy") for word in base_words]
        for _ in range(60)
    ]
    bodies = [random_words(10 + n, 60) for n in range(20)]
    paired_docs = [
        prefix + body[:40] + random_words(100 * copy_no + n, 20)
        for n, body in enumerate(bodies)
        for copy_no in (1, 2)
    ]
    texts = [
        " ".join(words)
        for words in [*variants, *paired_docs, *[random_words(3, 50)] * 50]
    ]
    rng.shuffle(texts)
    # With so few bands, many similar texts collide only in oversized LSH buckets.
    result = near_duplicate_classes(
        make_documents(spark, texts), SimilarityConfig(bands=5, rows_per_band=1)
    )
    assert_same_rows(result, brute_force_duplicates(dict(enumerate(texts))))


def test_handles_edge_case_rows_and_long_texts(spark):
    long_doc = random_words(1, 150_000)
    texts = [None, None, "", "", "?!", "??", "two words", "Two, words!", "two"]
    texts += [
        " ".join(long_doc),
        " ".join(long_doc[5000:]),
        " ".join(long_doc[:100_000] + random_words(2, 50_000)),
    ]
    docs = with_conflicting_columns(
        make_df(
            spark,
            [*enumerate(texts), (6, "two words"), (None, "two words")],
            DOCS_SCHEMA,
        )
    )
    expected_clusters = [
        *enumerate([0, 1, 2, 2, 4, 5, 6, 6, 8, 9, 9, 11]),
        (6, 6),
        (None, None),
    ]
    assert_same_rows(
        near_duplicate_classes(docs),
        [
            (doc_id, cluster_id, doc_id == cluster_id)
            for doc_id, cluster_id in expected_clusters
        ],
    )

    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id"),
        [(doc_id,) for doc_id in (0, 1, 2, 4, 5, 6, 8, 9, 11, None)],
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_classes(make_documents(spark, [])).isEmpty()
