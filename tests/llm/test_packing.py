import random
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import random_words, with_conflicting_columns
from tests.support import assert_same_rows, make_df, rows
from wiredesk.llm.packing import Bins, pack_sequences
from wiredesk.llm.queries import packed_sequences, token_counts

DOC_SIZES_SCHEMA = "doc_id bigint, n_tokens bigint, source string, cluster_id bigint"


def check_packing_and_get_fill_ratio(
    pieces: list, doc_sizes: dict[int, int], capacity: int
) -> float:
    """Assert all packing invariants and return the fraction of total sequence capacity used."""
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in pieces:
        by_document[piece.doc_id].append(
            (piece.piece, piece.token_start, piece.n_tokens)
        )
        by_sequence[piece.sequence_id].append(piece)
    for doc_id, size in doc_sizes.items():
        starts = enumerate(range(0, size, capacity))
        assert sorted(by_document[doc_id]) == [
            (n, start, min(capacity, size - start)) for n, start in starts
        ]
    for sequence in by_sequence.values():
        positions = sorted(
            pos
            for piece in sequence
            for pos in range(piece.offset, piece.offset + piece.n_tokens)
        )
        assert positions == list(range(len(positions))) and len(positions) <= capacity
        assert all(
            len({piece[column] for piece in sequence}) == len(sequence)
            for column in ("source", "cluster_id")
        )
    return sum(doc_sizes.values()) / capacity / len(by_sequence)


@pytest.mark.parametrize("max_per_source", [1, 2])
def test_places_item_in_best_fit_compatible_bin(max_per_source):
    rng, bins, reference_bins = random.Random(2), Bins(50, max_per_source), []
    for _ in range(2000):
        size, source, cluster = rng.randint(1, 50), rng.randrange(6), rng.randrange(40)
        candidates = [
            (50 - sum(item[0] for item in items), bin_id)
            for bin_id, items in enumerate(reference_bins)
            if sum(item[0] for item in items) + size <= 50
            and sum(item[1] == source for item in items) < max_per_source
            and all(item[2] != cluster for item in items)
        ]
        free_space, bin_id = min(candidates, default=(50, len(reference_bins)))
        assert bins.place(size, 1 << source, 1 << cluster) == (bin_id, 50 - free_space)
        reference_bins += [[]] * (bin_id == len(reference_bins))
        reference_bins[bin_id].append((size, source, cluster))


def test_packs_entire_corpus_with_high_fill_ratio(spark, medium_data):
    doc_sizes = dict(rows(token_counts(spark, medium_data)))
    assert (
        check_packing_and_get_fill_ratio(
            packed_sequences(spark, medium_data).collect(), doc_sizes, 2048
        )
        > 0.97
    )


def test_near_duplicates_from_different_sources_get_separate_sequences(spark, tmp_path):
    text = " ".join(random_words(1, 60))
    duplicates = [
        (1, f"{text} one", "a"),
        (2, f"{text} two", "b"),
        (2, f"{text} two", "c"),
        (None, f"{text} three", "d"),
    ]
    docs = make_df(
        spark,
        [*duplicates, (3, "something else", "e")],
        "doc_id bigint, text string, source string",
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    pieces = sorted(
        rows(packed_sequences(spark, str(tmp_path)).select("source", "sequence_id"))
    )
    assert [source for source, _ in pieces] == list("abcde")
    assert (
        len({sequence_id for _, sequence_id in pieces[:4]})
        == len({sequence_id for _, sequence_id in pieces})
        == 4
    )


def test_distributes_hot_source_and_hot_cluster_across_shards(spark):
    rng = random.Random(4)
    records = [
        (
            n,
            rng.randint(1, 150),
            "hot" if n % 3 == 0 else f"s{n % 40}",
            n * (n % 3 != 1),
        )
        for n in range(3000)
    ]
    pieces = pack_sequences(
        make_df(spark, records, DOC_SIZES_SCHEMA), capacity=64, shard_size=500
    ).collect()
    assert (
        check_packing_and_get_fill_ratio(
            pieces, {row[0]: row[1] for row in records}, 64
        )
        > 0.95
    )
    shard_sizes = Counter(
        piece.sequence_id >> 32 for piece in pieces if piece.piece == 0
    )
    assert len(shard_sizes) == 6 and max(shard_sizes.values()) < 600
    reordered = pack_sequences(
        make_df(spark, records[::-1], DOC_SIZES_SCHEMA).repartition(4),
        capacity=64,
        shard_size=500,
    )
    assert sorted(reordered.collect()) == sorted(pieces)


def test_handles_edge_case_rows(spark):
    records = [
        (1, None, "a", 1),
        (2, 0, "a", 2),
        (3, -5, "a", 3),
        (4, 4, "a", 4),
        (4, 4, "a", 4),
    ]
    records += [(5, 3, None, None), (None, 2, None, None), (6, 20, "a", 6)]
    packed = pack_sequences(
        with_conflicting_columns(make_df(spark, records, DOC_SIZES_SCHEMA)), capacity=10
    )
    assigned = [
        (4, 4, 0, 0),
        (4, 4, 1, 0),
        (5, 3, 0, 4),
        (None, 2, 0, 7),
        (6, 10, 2, 0),
        (6, 10, 3, 0),
    ]
    unassigned = [(doc_id, 0, None, None) for doc_id in (1, 2, 3)]
    assert_same_rows(
        packed.select("doc_id", "n_tokens", "sequence_id", "offset"),
        assigned + unassigned,
    )


def test_handles_long_document_and_empty_input(spark):
    packed = pack_sequences(
        make_df(spark, [(1, 10**8 + 1, "a", 1)], DOC_SIZES_SCHEMA), capacity=1000
    )
    assert rows(packed.selectExpr("count(DISTINCT sequence_id)", "sum(n_tokens)")) == [
        (10**5 + 1, 10**8 + 1)
    ]
    assert pack_sequences(make_df(spark, [], DOC_SIZES_SCHEMA)).isEmpty()
