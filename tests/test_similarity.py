"""Tests for similarity search over many short vectors using a few probe (query) vectors."""

import random

from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_df, rows, track_shuffle_bytes
from wiredesk.operators import kernels, similarity
from wiredesk.session import session_settings

ENTRIES_SCHEMA = "item string, feature string, weight bigint"


def test_long_probe_is_not_replicated_to_every_item_tile(spark, monkeypatch):
    monkeypatch.setattr(similarity, "ITEMS_PER_TILE", 32)
    entries = [
        (item, f"f{n}", n) for n in range(1, 4001) for item in ("probe", f"i{n}")
    ]
    entries_df = make_df(spark, entries, ENTRIES_SCHEMA)
    get_shuffle_bytes = track_shuffle_bytes(spark)
    neighbours_df = similarity.most_similar(
        entries_df, 2, probes=entries_df.filter("item = 'probe'")
    )
    assert sorted(row[:3] for row in rows(neighbours_df)) == [
        ("probe", 1, "i4000"),
        ("probe", 2, "i3999"),
    ]
    assert get_shuffle_bytes() < 1_500_000


def test_batched_short_vector_search_matches_tiled_search_including_ties(
    spark, monkeypatch
):
    monkeypatch.setattr(similarity, "ITEMS_PER_TILE", 150)
    monkeypatch.setattr(similarity, "ENTRIES_PER_TASK", 600)
    monkeypatch.setattr(kernels, "_ITEMS_PER_STRIP", 5)
    rng = random.Random(8)
    vectors = {
        f"i{n}": {f"f{rng.randrange(25)}": rng.randint(1, 3) for _ in range(1 + n % 7)}
        for n in range(200)
    }
    vectors |= {
        f"twin{n}": {"f0": 1 + n % 3, "f1": 2 + 2 * (n % 3)} for n in range(90)
    } | {"alone": {"own": 1}}
    entries_df = make_df(
        spark,
        [
            (item, *entry)
            for item, vector in vectors.items()
            for entry in vector.items()
        ],
        ENTRIES_SCHEMA,
    )
    expected = [
        row for row in rows(similarity.most_similar(entries_df, 3)) if row[0] != "i7"
    ]
    assert_same_rows(
        similarity.most_similar(
            entries_df, 3, probes=entries_df.filter(F.col("item") != "i7")
        ),
        expected,
    )


def test_task_multiplies_entries_in_bounded_chunks(spark, monkeypatch):
    original_multiply = kernels._multiply

    def multiply_with_size_limit(left, items, *args):
        if max(len(items), left.lengths.sum()) > 400:
            raise MemoryError("too many entries at once")
        return original_multiply(left, items, *args)

    monkeypatch.setattr(kernels, "_multiply", multiply_with_size_limit)
    feature_ranges = {"a": range(6400), "b": range(1600, 8000), "c": range(4800, 11200)}
    entries_df = make_df(
        spark,
        [
            (item, f"f{n}", 1)
            for item, feature_range in feature_ranges.items()
            for n in feature_range
        ],
        ENTRIES_SCHEMA,
    )
    expected = [("a", 1, "b", 0.75), ("b", 1, "a", 0.75), ("c", 1, "b", 0.5)]
    assert_same_rows(similarity.most_similar(entries_df, 1), expected)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_same_rows(similarity.most_similar(entries_df, 1), expected)


def test_probe_matches_long_vector_on_single_shared_feature(spark):
    entries_df = make_df(
        spark,
        [("long", f"f{n}", 1) for n in range(2500)] + [("short", "other", 1)],
        ENTRIES_SCHEMA,
    )
    probes_df = make_df(
        spark, [("probe", "f7", 3), ("stranger", "unknown", 1)], ENTRIES_SCHEMA
    )
    assert_same_rows(
        similarity.most_similar(entries_df, 2, probes_df), [("probe", 1, "long", 0.02)]
    )
