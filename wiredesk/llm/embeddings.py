"""Find near-duplicate embeddings with sorted random-projection LSH (Charikar, 2002; Ravichandran et al., 2005).

Each pass packs the signs of 64 random projections into a key, sorts the vectors by key, and compares each one
with a sliding window of its successors. Verified links from all passes are merged into connected components. In
dense regions a window can't cover all of a vector's neighbours, so runs (buckets of keys with a common prefix)
longer than a window are compared exhaustively. The links within each component are then counted exactly.

The sort carries a 32-byte sketch per vector, regardless of dimensionality. A full vector is joined in only if its
sketch is close to another in the window and earlier passes haven't already connected the two.
"""

import math
from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiredesk.llm.graph import LINKS_SCHEMA, connected_components, spanning_links
from wiredesk.llm.joins import join_lookup, tiles
from wiredesk.llm.texts import to_list_array
from wiredesk.operators.groups import with_rank
from wiredesk.storage.scratch import materialize, scratch_tables

VECTORS_PER_BLOCK = 1024

# The initial passes connect most close duplicates, so later passes don't need to fetch those vectors again.
# The remaining passes are sorted in batches to bound the shuffle size.
INITIAL_PASSES = 2
PASSES_PER_SORT = 32

# Probability that the sketch prefilter rejects a pair whose similarity is exactly at the threshold.
SKETCH_MISS_RATE = 1e-6

_WINDOWS_PER_RUN = 16
_KEY_BITS = 64
# Each pass is seeded with its index, so the four 64-bit sketch words use seeds outside that range.
_SKETCH_SEEDS = range(2**32, 2**32 + 4)


def prefix_bits(n_vectors: int, window: int) -> int:
    """Return the key prefix length, in bits, at which the average run fits in a window."""
    return math.ceil(math.log2(max(n_vectors / window, 1)))


def passes_needed(n_vectors: int, min_cosine: float, window: int, miss: float) -> int:
    """Return the number of passes needed to find a pair at the threshold with probability ``1 - miss``.

    Assumes uniformly distributed vectors. A pass finds the pair if their keys have a common prefix long enough
    that at most ``window`` other keys share it.
    """
    same_sign_prob = 1 - math.acos(min_cosine) / math.pi
    collision_prob = same_sign_prob ** math.log2(max(n_vectors / window, 1))
    return (
        1
        if collision_prob == 1
        else math.ceil(math.log(miss) / math.log1p(-collision_prob))
    )


def sketch_radius(min_cosine: float) -> int:
    """Return the Hamming distance that linked vectors' sketches exceed with probability <= ``SKETCH_MISS_RATE``."""
    n = _KEY_BITS * len(_SKETCH_SEEDS)
    mismatch_prob = math.acos(min_cosine) / math.pi
    cdf = accumulate(
        math.comb(n, k) * mismatch_prob**k * (1 - mismatch_prob) ** (n - k)
        for k in range(n + 1)
    )
    return sum(probability < 1 - SKETCH_MISS_RATE for probability in cdf)


def _normalize_by_dimension(
    vectors: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimensionality, yielding each group's row indices and L2-normalized float64 matrix."""
    lengths = vectors.value_lengths().to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        matrix = (
            vectors.take(rows)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, length)
        )
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        yield rows, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _projection_signs(vector: Column, seeds: range) -> Column:
    """Pack the signs of 64 random projections into one long per seed."""

    @F.arrow_udf("array<long>")
    def compute_signs(vectors: pa.Array) -> pa.Array:
        packed_signs = np.zeros((len(vectors), len(seeds)), np.int64)
        for rows, matrix in _normalize_by_dimension(vectors):
            for column, seed in enumerate(seeds):
                hyperplanes = np.random.default_rng(seed).standard_normal(
                    (matrix.shape[1], _KEY_BITS)
                )
                packed_signs[rows, column] = np.packbits(
                    matrix @ hyperplanes > 0, axis=1
                ).view(">i8")[:, 0]
        return to_list_array(packed_signs.ravel(), np.full(len(vectors), len(seeds)))

    return compute_signs(vector)


def prefilter_windows(
    batches: Iterator[pa.RecordBatch], radius: int, window: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``id`` and ``rank`` of rows whose ``sketch`` is close to one from another ``component`` in the window.

    The input must have consecutive ranks. Rows at either end are always emitted, because their windows cross the
    partition boundary.
    """
    carryover, carryover_mask, head_end_rank = [], np.zeros(0, bool), None
    for batch in filter(len, batches):
        rows = pa.concat_batches([*carryover, batch])
        ranks = rows["rank"].to_numpy()
        components = rows["component"].to_numpy()
        words = (
            rows["sketch"]
            .flatten()
            .to_numpy()
            .view(np.uint64)
            .reshape(len(rows), -1)
            .T.copy()
        )
        head_end_rank = head_end_rank or ranks[0] + window
        is_candidate = ranks < head_end_rank
        is_candidate[: len(carryover_mask)] |= carryover_mask
        for offset in range(1, min(window + 1, len(rows))):
            distances = np.bitwise_count(words[:, offset:] ^ words[:, :-offset]).sum(
                axis=0, dtype=np.uint16
            )
            is_match = (distances <= radius) & (
                components[offset:] != components[:-offset]
            )
            is_candidate[offset:] |= is_match
            is_candidate[:-offset] |= is_match
        n_complete = max(len(rows) - window, 0)
        yield rows.select(["id", "rank"]).take(
            np.flatnonzero(is_candidate[:n_complete])
        )
        carryover, carryover_mask = [rows[n_complete:]], is_candidate[n_complete:]
    yield from (tail.select(["id", "rank"]) for tail in carryover)


def _link_neighbours(run: pa.Table, min_cosine: float, window: int) -> pa.Table:
    """Return links connecting each vector in a run to the similar vectors within the next ``window`` ranks."""
    run = run.sort_by("rank")
    ranks = run["rank"].to_numpy()
    left = []
    right = []
    for rows, matrix in _normalize_by_dimension(run["vector"].combine_chunks()):
        for start in range(0, len(rows), window):
            cosines = (
                matrix[start : start + window] @ matrix[start : start + 2 * window].T
            )
            first, second = (
                rows[start + indices] for indices in np.nonzero(cosines >= min_cosine)
            )
            in_window = (first < second) & (ranks[second] <= ranks[first] + window)
            left.append(first[in_window])
            right.append(second[in_window])
    return spanning_links(
        run["id"].to_numpy(), np.concatenate(left), np.concatenate(right)
    )


def _compute_lsh_keys(
    vectors: DataFrame, components: DataFrame, passes: range
) -> DataFrame:
    """Return the ``key``, ``length``, ``sketch`` and current ``component`` (if any) for each ``id`` and ``pass``."""
    vector = F.col("vector")
    hash_cols = _projection_signs(vector, passes).alias("keys"), _projection_signs(
        vector, _SKETCH_SEEDS
    ).alias("sketch")
    keyed = join_lookup(
        vectors.select("id", F.size(vector).alias("length"), *hash_cols),
        components,
        "id",
        "left",
    )
    return (
        materialize(keyed)
        .select("*", F.posexplode("keys").alias("pass", "key"))
        .drop("keys")
    )


def _find_window_links(
    vectors: DataFrame,
    components: DataFrame,
    passes: range,
    min_cosine: float,
    window: int,
) -> DataFrame:
    """Return the links that the given passes add to the existing ``components``.

    Rows are sorted by key and prefiltered by sketch, then verified in rank ranges that overlap by one window.
    """
    keyed = _compute_lsh_keys(vectors, components, passes)
    radius = sketch_radius(min_cosine)
    candidates = (
        with_rank(keyed, ["pass", "length", "key", F.xxhash64("id", "pass")])
        .select(
            "id", "rank", "sketch", F.coalesce("component", "id").alias("component")
        )
        .mapInArrow(
            lambda batches: prefilter_windows(batches, radius, window),
            "id long, rank long",
        )
    )
    run_ids = [
        F.floor((F.col("rank") + offset) / (_WINDOWS_PER_RUN * window))
        for offset in (0, window)
    ]
    return (
        join_lookup(vectors.select("id", "vector"), candidates, "id")
        .withColumn("run", F.explode(F.array_distinct(F.array(*run_ids))))
        .groupBy("run")
        .applyInArrow(
            lambda run: _link_neighbours(run, min_cosine, window), LINKS_SCHEMA
        )
        .distinct()
    )


def _prefilter_tile(tile: pa.Table, radius: int) -> pa.Table:
    """Keep rows whose ``sketch`` is close to one from another ``component`` in the tile's other (or only) block."""
    blocks = tile["block"].to_numpy()
    components = tile["component"].to_numpy()
    words = (
        tile["sketch"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(len(tile), -1)
        .T
    )
    low = np.flatnonzero(blocks == blocks.min())
    high = np.flatnonzero(blocks == blocks.max())
    distances = np.zeros((len(low), len(high)), np.uint16)
    for word in words:
        distances += np.bitwise_count(word[low, None] ^ word[high])
    is_match = (distances <= radius) & (components[low, None] != components[high])
    candidates = np.union1d(low[is_match.any(axis=1)], high[is_match.any(axis=0)])
    return tile.select(["id", "component", "run", "tile"]).take(candidates)


def _link_in_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return links connecting all similar vectors in the tile that belong to different components."""
    components = tile["component"].to_numpy()
    left = []
    right = []
    for rows, matrix in _normalize_by_dimension(tile["vector"].combine_chunks()):
        first, second = np.nonzero(
            (matrix @ matrix.T >= min_cosine)
            & (components[rows, None] < components[rows])
        )
        left.append(rows[first])
        right.append(rows[second])
    return spanning_links(
        tile["id"].to_numpy(), np.concatenate(left), np.concatenate(right)
    )


def _find_long_run_links(
    vectors: DataFrame, keyed: DataFrame, bits: int, min_cosine: float, window: int
) -> DataFrame:
    """Find cross-component links in runs of keys that share a ``bits``-bit prefix and are longer than a window.

    Each run is prefiltered and verified in tiles. Pairs within its largest component are skipped.
    """
    prefix = F.shiftrightunsigned("key", _KEY_BITS - bits)
    radius = sketch_radius(min_cosine)
    bucketed = keyed.select(
        "id", "sketch", "component", F.xxhash64("pass", "length", prefix).alias("run")
    )
    long_runs = (
        bucketed.groupBy("run")
        .count()
        .filter(F.col("count") > window + 1)
        .select("run")
    )
    long_run_rows = join_lookup(bucketed, long_runs, "run", spread_by="id")
    sizes = long_run_rows.dropna(subset="component").groupBy("run", "component").count()
    largest = sizes.groupBy("run").agg(
        F.max(F.struct("count", "component"))["component"].alias("largest")
    )
    component = F.coalesce("component", "id")
    members = join_lookup(long_run_rows, largest, "run", "left", spread_by="id").select(
        "id",
        "sketch",
        "run",
        component.alias("component"),
        component.eqNullSafe(F.col("largest")).alias("settled"),
    )
    candidates = (
        tiles(members, "run", F.lit(1 / VECTORS_PER_BLOCK))
        .withColumn("tile", F.shiftleft("tile.low", 32) + F.col("tile.high"))
        .groupBy("run", "tile")
        .applyInArrow(
            lambda tile: _prefilter_tile(tile, radius),
            "id long, component long, run long, tile long",
        )
    )
    return (
        join_lookup(vectors.select("id", "vector"), candidates, "id")
        .groupBy("run", "tile")
        .applyInArrow(lambda tile: _link_in_tile(tile, min_cosine), LINKS_SCHEMA)
        .distinct()
    )


def _find_components_multipass(
    vectors: DataFrame, min_cosine: float, window: int, miss: float
) -> DataFrame:
    """Run all passes and label each linked ``id`` with the smallest reachable id as its ``component``.

    Any two vectors in the same run are compared, either in a window or in a tile. The probability of that depends
    only on their angle, not on the local density. Window passes run first because they remove most of the tile work.
    """
    bits = prefix_bits(vectors.count(), window)
    n_passes = passes_needed(window << bits, min_cosine, window, miss)
    components = vectors.select("id", F.col("id").alias("component")).filter(
        F.lit(False)
    )
    # A checkpoint would propagate its size estimate to the next iteration, whose joins inflate it exponentially
    # until query planning takes longer than execution. Scratch files report their actual size.
    with scratch_tables(vectors.sparkSession) as write_scratch:
        for start, end in pairwise(
            [0, *range(INITIAL_PASSES, n_passes, PASSES_PER_SORT), n_passes]
        ):
            links = _find_window_links(
                vectors, components, range(start, end), min_cosine, window
            )
            components = write_scratch(
                connected_components(links.union(components.select("component", "id")))
            )
        for start, end in pairwise(
            [*range(0, n_passes, PASSES_PER_SORT), n_passes] if bits else []
        ):
            links = _find_long_run_links(
                vectors,
                _compute_lsh_keys(vectors, components, range(start, end)),
                bits,
                min_cosine,
                window,
            )
            components = write_scratch(
                connected_components(links.union(components.select("component", "id")))
            )
        return materialize(components)


def _cosine(left: Column, right: Column) -> Column:
    @F.arrow_udf("double")
    def cosine(first: pa.Array, second: pa.Array) -> pa.Array:
        cosines = np.zeros(len(first))
        with np.errstate(invalid="ignore"):
            for (rows, a), (_, b) in zip(
                _normalize_by_dimension(first), _normalize_by_dimension(second)
            ):
                cosines[rows] = (a * b).sum(axis=1)
        return pa.array(np.nan_to_num(cosines))

    return cosine(left, right)


def _count_links_in_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Count the rows linked to each vector in the tile's other (or only) block."""
    blocks = tile["block"].to_numpy()
    copies = tile["copies"].to_numpy()
    counts = np.zeros(len(tile), np.int64)
    for rows, matrix in _normalize_by_dimension(tile["vector"].combine_chunks()):
        linked = np.triu(matrix @ matrix.T >= min_cosine, 1)
        if blocks.min() < blocks.max():
            linked &= blocks[rows, None] != blocks[rows]
        counts[rows] = (linked | linked.T) @ copies[rows]
    return pa.table({"id": tile["id"], "n": counts})


def _count_links(members: DataFrame, min_cosine: float) -> DataFrame:
    """Return the number of linked rows ``n`` for each ``id`` in a component, excluding its exact duplicates.

    By the triangle inequality, vectors within half the threshold angle of their component's centroid are all linked
    to each other, so they are counted without pairwise comparison. The rest are compared with all members in tiles.
    """
    centroids = (
        members.select("component", F.posexplode("vector"))
        .groupBy("component", "pos")
        .agg(F.avg("col").alias("mean"))
        .groupBy("component")
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "mean")))["mean"].alias(
                "centre"
            )
        )
    )
    is_near_centroid = (
        _cosine(F.col("vector"), F.col("centre"))
        > math.cos(math.acos(min_cosine) / 2) + 1e-9
    )
    members = join_lookup(
        members,
        centroids,
        "component",
        payload_bytes=8 * F.size("centre"),
        spread_by="id",
    )
    members = materialize(
        members.withColumn("settled", is_near_centroid).drop("centre")
    )

    core = members.filter("settled").select("id", "component", "copies")
    core_sizes = core.groupBy("component").agg(F.sum("copies").alias("size"))
    core_counts = join_lookup(core, core_sizes, "component", spread_by="id").select(
        "id", F.col("size") - F.col("copies")
    )
    tile_counts = (
        tiles(members, "component", F.lit(1 / VECTORS_PER_BLOCK))
        .groupBy("component", "tile")
        .applyInArrow(
            lambda tile: _count_links_in_tile(tile, min_cosine), "id long, n long"
        )
    )
    return tile_counts.union(core_counts).groupBy("id").agg(F.sum("n").alias("n"))


def near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    window: int = 256,
    miss: float = 1e-3,
) -> DataFrame:
    """Cluster near-duplicate vectors, returning ``n_links``, ``component_id`` and ``kept`` for each ``vec_id``.

    ``component_id`` is the smallest id in the connected component, and ``kept`` is true for the row with that id.
    Two ``embedding`` vectors are linked if their double-precision cosine similarity is at least ``min_cosine``. A
    pair exactly at the threshold is missed with probability at most ``miss``, even in dense regions. Identical
    vectors are deduplicated before the search and are always linked.

    Vectors of different dimensionality are never linked. Neither are vectors that are null, empty or all zero, contain
    a null or non-finite value, or have no id. A duplicated ``vec_id`` produces one row, using its minimum valid vector.
    """
    if not 0 < min_cosine <= 1 or window < 1 or not 0 < miss < 1:
        raise ValueError(
            "min_cosine must be in (0, 1], miss in (0, 1), and the window positive"
        )
    is_finite = F.forall(
        "embedding", lambda value: F.abs(value.cast("double")) < math.inf
    )
    is_valid = (
        is_finite
        & F.exists("embedding", lambda value: value != 0)
        & F.col("vec_id").isNotNull()
    )
    digest = F.unhex(F.sha2(F.col("vector").cast("string"), 256))
    rows = materialize(
        embeddings.select(
            F.col("vec_id").cast("long"),
            F.when(is_valid, F.col("embedding")).alias("vector"),
        )
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("digest", digest)
    )
    distinct = materialize(
        rows.dropna()
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("id"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
        )
    )
    labelled = join_lookup(
        distinct,
        _find_components_multipass(distinct, min_cosine, window, miss),
        "id",
        "left",
    )
    counts = _count_links(
        labelled.dropna(subset="component").drop("digest"), min_cosine
    )

    n_links = F.coalesce("n", F.lit(0)) + F.col("copies") - 1
    linked = join_lookup(
        labelled.filter(F.col("component").isNotNull() | (F.col("copies") > 1)),
        counts,
        "id",
        "left",
    )
    linked = linked.select(
        "digest",
        n_links.alias("n_links"),
        F.coalesce("component", "id").alias("component"),
    )
    component_id = F.coalesce("component", "vec_id")
    return join_lookup(
        rows.drop("vector"),
        linked,
        "digest",
        "left",
        payload_bytes=32,
        spread_by="vec_id",
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
