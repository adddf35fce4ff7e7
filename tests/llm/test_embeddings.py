import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import component_ids, read_rows, with_conflicting_columns
from tests.support import assert_same_rows, rows
from wiredesk.llm import embeddings
from wiredesk.llm.embeddings import (
    near_duplicate_vectors,
    passes_needed,
    prefilter_windows,
    sketch_radius,
)
from wiredesk.llm.queries import duplicate_embeddings


def make_embeddings(spark, vectors, ids=None, kind=pa.float64()):
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table({"vec_id": ids, "embedding": pa.array(list(vectors), pa.list_(kind))})
    )


def normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def brute_force_duplicates(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = normalize(vectors.astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    cluster_ids = component_ids(range(len(vectors)), np.argwhere(adjacency).tolist())
    return [
        (i, adjacency[i].sum().item(), cluster_ids[i], cluster_ids[i] == i)
        for i in cluster_ids
    ]


def test_duplicate_embeddings_match_brute_force(spark, medium_data):
    sorted_rows = sorted(
        read_rows(medium_data, "embeddings"), key=lambda row: row["vec_id"]
    )
    expected = brute_force_duplicates(
        np.array([row["embedding"] for row in sorted_rows])
    )
    assert_same_rows(duplicate_embeddings(spark, medium_data), expected)


def test_finds_all_pairs_in_clusters_larger_than_window(
    spark, monkeypatch, either_join
):
    monkeypatch.setattr(embeddings, "VECTORS_PER_BLOCK", 40)
    rng = np.random.default_rng(1)
    clusters = [
        normalize(rng.normal(size=32)) + spread * normalize(rng.normal(size=(150, 32)))
        for spread in (0.05, 0.23, 0.33)
    ]
    vectors = np.vstack(
        [*clusters, clusters[2][[0] * 300], rng.normal(size=(200, 32))]
    ).astype(np.float32)
    rng.shuffle(vectors)
    assert_same_rows(
        near_duplicate_vectors(
            make_embeddings(spark, vectors, kind=pa.float32()), window=16
        ),
        brute_force_duplicates(vectors),
    )


@pytest.mark.parametrize("passes_per_sort", [4, embeddings.PASSES_PER_SORT])
def test_finds_isolated_pairs_at_threshold_but_not_below(
    spark, monkeypatch, passes_per_sort
):
    monkeypatch.setattr(embeddings, "PASSES_PER_SORT", passes_per_sort)
    rng = np.random.default_rng(2)
    anchors = normalize(rng.normal(size=(2000, 64)))
    noise = rng.normal(size=(2000, 64))
    orthogonal = normalize(
        noise - anchors * (noise * anchors).sum(axis=1, keepdims=True)
    )
    cosines = np.repeat([[0.9 + 1e-9], [0.9 - 1e-9]], 1000, axis=0)
    vectors = np.vstack(
        [anchors, cosines * anchors + np.sqrt(1 - cosines**2) * orthogonal]
    )
    n_links = [
        row[1]
        for row in sorted(
            rows(near_duplicate_vectors(make_embeddings(spark, vectors), window=32))
        )
    ]
    assert sum(n_links[:1000]) >= 990 and not any(n_links[1000:2000])


@pytest.mark.parametrize("spread", [0.2, 0.45], ids=["linked crowd", "unlinked crowd"])
def test_links_border_points_of_hot_cluster(spark, monkeypatch, spread):
    monkeypatch.setattr(embeddings, "VECTORS_PER_BLOCK", 200)
    rng = np.random.default_rng(4)
    cluster = normalize(
        normalize(rng.normal(size=64)) + spread * normalize(rng.normal(size=(1000, 64)))
    )
    anchors = cluster[:200]
    noise = rng.normal(size=(200, 64))
    cosines = rng.uniform(0.9, 0.91, (200, 1))
    orthogonal = normalize(
        noise - anchors * (noise * anchors).sum(axis=1, keepdims=True)
    )
    vectors = np.vstack(
        [
            cluster,
            cosines * anchors + np.sqrt(1 - cosines**2) * orthogonal,
            rng.normal(size=(1800, 64)),
        ]
    )
    assert_same_rows(
        near_duplicate_vectors(make_embeddings(spark, vectors), window=16),
        brute_force_duplicates(vectors),
    )


def test_handles_edge_case_vectors_and_ids(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    valid = [
        [1.0, 1.0],
        [1e300, 1e300],
        [1e-300, 1e-300],
        [1.0, 1.0],
        [-1.0, -1.0],
        [1.0, 1.0, 0.0],
        [1.0] * 20_000,
    ]
    ids = [*range(15), 8, None]
    result = near_duplicate_vectors(
        with_conflicting_columns(
            make_embeddings(spark, invalid + valid + [[1.0, 1.0]] * 2, ids)
        )
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (*range(8), 12, 13, 14, None)]
    assert_same_rows(
        result, singletons + [(vec_id, 3, 8, vec_id == 8) for vec_id in range(8, 12)]
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(make_embeddings(spark, [])).isEmpty()


def test_passes_needed_grows_with_vector_count():
    assert [passes_needed(n, 0.9, 256, 1e-3) for n in (0, 256, 10**4, 10**6)] == [
        1,
        1,
        12,
        41,
    ]


@pytest.mark.parametrize("batch_rows", [1, 3, 5, 17, 1000])
def test_prefilter_keeps_similar_sketches_across_components_and_boundary_rows(
    batch_rows,
):
    sketches = np.random.default_rng(3).integers(-(2**63), 2**63, (100, 4))
    components = np.arange(100)
    for row, neighbor, flipped_bits in [
        (10, 15, 3),
        (20, 26, 0),
        (30, 31, 4),
        (40, 41, 0),
        (60, 61, 0),
    ]:
        sketches[neighbor] = sketches[row] ^ [0, 0, 2**flipped_bits - 1, 0]
    components[41] = 40
    partition = pa.table(
        {
            "id": range(100),
            "rank": range(501, 601),
            "sketch": list(sketches),
            "component": components,
        }
    )
    candidates = prefilter_windows(
        iter(partition.to_batches(batch_rows)), radius=3, window=5
    )
    assert pa.Table.from_batches(candidates)["id"].to_pylist() == [
        *range(5),
        10,
        15,
        60,
        61,
        *range(95, 100),
    ]


def test_sketch_radius_grows_as_threshold_decreases():
    assert (
        sketch_radius(1.0)
        == 0
        < sketch_radius(0.99)
        < sketch_radius(0.9)
        < 128
        < sketch_radius(0.01)
    )
