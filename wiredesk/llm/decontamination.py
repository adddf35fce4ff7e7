"""Detect benchmark contamination in documents with a size-partitioned MinHash containment search.

The Jaccard similarity of a short item and a long document is too low for MinHash to detect. Items are therefore
partitioned by size in powers of two, and each partition scans the documents in segments as long as its largest
item. With both set sizes bounded, a containment threshold translates to a minimum number of matching MinHash
values (based on Zhu et al., "LSH Ensemble", 2016). Candidates are then verified by exact containment.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiredesk.llm.joins import assign_block
from wiredesk.llm.texts import (
    to_list_array,
    sizes_to_offsets,
    chunks,
    mix64,
    concat_ranges,
    shingle_bags,
    shingle_hashes,
    word_hashes,
)
from wiredesk.storage.scratch import materialize

# A benchmark whose index would exceed this size is split into shards that are searched sequentially.
MAX_INDEX_BYTES = 64 << 20

_LEAKS_TYPE = "array<struct<item_id: long, containment: double>>"
_PREFILTER_BITS = 20


@dataclass(frozen=True)
class ContainmentConfig:
    """Parameters of the containment search.

    An item has leaked if a text contains at least a ``threshold`` fraction of its distinct ``shingle_words``-word
    shingles. The false negative probability is at most ``miss``, regardless of where those shingles occur.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    permutations: int = 64
    miss: float = 1e-6

    def min_matches(self, stretch: int) -> int:
        """Return the number of MinHash matches required for an item of ``stretch / 2`` to ``stretch`` shingles.

        ``stretch`` is the segment length. A permutation matches if a shared shingle is the minimum of both the
        item and the segment containing it. Their union has at most ``min_size + stretch - 1`` shingles for the
        smallest item, which is the worst case.
        """
        min_size, n = stretch // 2, self.permutations
        match_prob = self.threshold * min_size / (min_size + stretch - 1)
        cdf = accumulate(
            math.comb(n, k) * match_prob**k * (1 - match_prob) ** (n - k)
            for k in range(n + 1)
        )
        matches = sum(probability <= self.miss for probability in cdf)
        if not matches:
            raise ValueError(
                f"{n} permutations are too few for the threshold {self.threshold}"
            )
        return matches

    def permuted(self, shingles: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the shingles' 32-bit hash values for each permutation."""
        odd_hashes = shingles.astype(np.uint32) | 1
        for multiplier in (
            mix64(np.arange(1, self.permutations + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        ):
            yield odd_hashes * multiplier


def _sketch_items(benchmark: DataFrame, containment: ContainmentConfig) -> DataFrame:
    """Compute the distinct ``width``-word ``shingles`` and ``signature`` of each unique item with at least one word."""

    def build_sketch_batch(
        width: int, item_ids: pa.Array, texts: list[str]
    ) -> pa.RecordBatch:
        shingles, _, text_idx = shingle_bags(texts, width)
        _, starts, sizes = np.unique(text_idx, return_index=True, return_counts=True)
        minhashes = np.stack(
            [np.minimum.reduceat(v, starts) for v in containment.permuted(shingles)],
            axis=1,
        )
        signatures = to_list_array(
            minhashes.ravel().view(np.int32),
            np.full(len(texts), containment.permutations),
        )
        columns = [
            item_ids,
            np.full(len(texts), width),
            to_list_array(shingles.view(np.int64), sizes),
            signatures,
        ]
        return pa.record_batch(
            columns, names=["item_id", "width", "shingles", "signature"]
        )

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for texts in chunks([batch["text"]]):
                widths = np.minimum(word_hashes(texts)[1], containment.shingle_words)
                for width in np.unique(widths[widths > 0]).tolist():
                    items = np.flatnonzero(widths == width)
                    yield build_sketch_batch(
                        width,
                        batch["item_id"].take(offset + items),
                        [texts[item] for item in items],
                    )
                offset += len(texts)

    items = benchmark.select(
        F.col("item_id").cast("long"), F.col("text").cast("string")
    ).distinct()
    return items.mapInArrow(
        sketch_batches,
        "item_id long, width long, shingles array<long>, signature array<int>",
    )


class _SizePartition:
    """Index of the item signatures in one size range, sorted by permutation and MinHash value."""

    def __init__(self, items: np.ndarray, signatures: np.ndarray, min_matches: int):
        self.min_matches = min_matches
        keys = (np.arange(signatures.shape[1]) << 32 | signatures).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._items = items[order // signatures.shape[1]]
        # Most values match no signature. A lookup table on the low bits rejects them faster than a binary search.
        self._screen = np.zeros(
            1 << max(_PREFILTER_BITS, (4 * len(keys)).bit_length()), bool
        )
        self._screen[self._slot(signatures)] = True

    def _slot(self, values: np.ndarray) -> np.ndarray:
        return values >> 1 & len(self._screen) - 1

    def candidates(self, minhashes: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
        """Return packed (text, item) pairs with enough matches. ``minhashes`` has shape (permutations, segments)."""
        permutations, segments = np.divmod(
            np.flatnonzero(self._screen.take(self._slot(minhashes))), len(text_idx)
        )
        keys = permutations << 32 | minhashes[permutations, segments]
        starts = np.searchsorted(self._keys, keys)
        n_items = np.searchsorted(self._keys, keys, "right") - starts
        pairs = (
            np.repeat(text_idx[segments], n_items) << 32
            | self._items[concat_ranges(starts, n_items)]
        )
        matches = np.unique(pairs * len(minhashes) + np.repeat(permutations, n_items))
        pairs, n_matches = np.unique(matches // len(minhashes), return_counts=True)
        return pairs[n_matches >= self.min_matches]


class _BenchmarkIndex:
    """Per-task search index over a benchmark or one of its shards."""

    def __init__(self, sketches: pa.Table, containment: ContainmentConfig):
        self._containment = containment
        self._item_ids = sketches["item_id"].combine_chunks()
        shingles = sketches["shingles"].combine_chunks()
        self._sizes = shingles.value_lengths().to_numpy()
        self._shingles = shingles.flatten().to_numpy().view(np.uint64)
        self._starts = sizes_to_offsets(self._sizes)
        signatures = (
            sketches["signature"].combine_chunks().flatten().to_numpy().view(np.uint32)
        )
        signatures = signatures.reshape(-1, containment.permutations)
        segment_sizes = 1 << np.frexp(self._sizes)[1]
        widths = sketches["width"].to_numpy()
        self._partitions = {}
        for width, segment_size in sorted(
            set(zip(widths.tolist(), segment_sizes.tolist()))
        ):
            items = np.flatnonzero((widths == width) & (segment_sizes == segment_size))
            partition = _SizePartition(
                items, signatures[items], containment.min_matches(segment_size)
            )
            self._partitions.setdefault(width, {})[segment_size] = partition

    def _candidates(
        self, shingles: np.ndarray, sizes: np.ndarray, width: int
    ) -> Iterator[np.ndarray]:
        offsets = sizes_to_offsets(sizes)
        for segment_size, partition in self._partitions[width].items():
            is_long_enough = sizes >= math.floor(
                self._containment.threshold * (segment_size // 2)
            )
            n_segments = -(-sizes // segment_size) * is_long_enough
            text_idx = np.repeat(np.arange(len(sizes)), n_segments)
            # One column per segment; each text's final segment is padded with its last shingle.
            positions = (
                offsets[text_idx]
                + concat_ranges(0, n_segments) * segment_size
                + np.arange(segment_size)[:, None]
            )
            segments = shingles[np.minimum(positions, offsets[text_idx + 1] - 1)]
            minhashes = np.stack(
                [values.min(axis=0) for values in self._containment.permuted(segments)]
            )
            yield partition.candidates(minhashes, text_idx)

    def _shares(self, texts: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate (text, item) pairs for one shingle width and their exact containment scores."""
        shingles, sizes = shingle_hashes(texts, width)
        offsets = sizes_to_offsets(sizes)
        pairs = np.sort(np.concatenate(list(self._candidates(shingles, sizes, width))))
        text_idx, items = np.divmod(pairs, 1 << 32)
        scores = np.zeros(len(pairs))
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(text_idx, prepend=-1)), len(pairs)]
        ):
            text_shingles = shingles[
                offsets[text_idx[start]] : offsets[text_idx[start] + 1]
            ]
            item_sizes = self._sizes[items[start:end]]
            present = np.isin(
                self._shingles[
                    concat_ranges(self._starts[items[start:end]], item_sizes)
                ],
                text_shingles,
            )
            scores[start:end] = (
                np.add.reduceat(
                    present, sizes_to_offsets(item_sizes)[:-1], dtype=np.int64
                )
                / item_sizes
            )
        return pairs, scores

    def search(self, texts: list[str]) -> pa.ListArray:
        results = [
            (np.zeros(0, np.int64), np.zeros(0)),
            *[self._shares(texts, width) for width in self._partitions],
        ]
        pairs, scores = map(np.concatenate, zip(*results))
        order = np.argsort(pairs)
        leaked = order[scores[order] >= self._containment.threshold]
        text_idx, items = np.divmod(pairs[leaked], 1 << 32)
        fields = [self._item_ids.take(items), pa.array(scores[leaked])]
        leaks = pa.StructArray.from_arrays(fields, ["item_id", "containment"])
        return to_list_array(leaks, np.bincount(text_idx, minlength=len(texts)))


def _build_leak_expressions(
    benchmark: DataFrame, containment: ContainmentConfig
) -> Iterator[Column]:
    """Return one expression per broadcast-sized benchmark shard that finds its leaks in the ``text`` column."""
    containment.min_matches(stretch=2**31)
    sketches = materialize(_sketch_items(benchmark, containment))
    index_bytes = (
        sketches.agg(
            F.sum(8 * F.size("shingles") + 28 * containment.permutations)
        ).first()[0]
        or 1
    )
    n_shards = math.ceil(index_bytes / MAX_INDEX_BYTES)

    def search_shard(shard: int) -> Column:
        items = sketches.filter(
            assign_block(F.struct("item_id", "signature"), n_shards) == shard
        ).toArrow()
        broadcast_items = benchmark.sparkSession.sparkContext.broadcast(
            items.combine_chunks()
        )

        @F.arrow_udf(_LEAKS_TYPE)
        def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(
                _BenchmarkIndex(broadcast_items.value, containment).search,
                chunks(batches),
            )

        return search(F.col("text").cast("string"))

    return map(search_shard, range(n_shards))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    containment: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Add a ``leaks`` column with the ``item_id`` and ``containment`` of each benchmark item found, sorted by id.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Matching ignores case and punctuation and compares
    shingles as 64-bit hashes. An item shorter than a shingle matches wherever all its words appear consecutively.
    Null or empty texts and items never match. Items are deduplicated, and duplicate rows get the same result.

    Documents are not shuffled. If the benchmark is too large to broadcast, they are materialized between shards.
    """
    leak_exprs = _build_leak_expressions(benchmark, containment)
    docs = docs.withColumn("leaks", next(leak_exprs))
    for shard_leaks in leak_exprs:
        docs = materialize(docs).withColumn("leaks", F.concat("leaks", shard_leaks))
    return docs.withColumn("leaks", F.sort_array("leaks"))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    containment: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Drop the rows for which ``find_leaks`` would report a leak, leaving the others unchanged."""
    for shard, leaks in enumerate(_build_leak_expressions(benchmark, containment)):
        docs = (materialize(docs) if shard else docs).filter(F.size(leaks) == 0)
    return docs
