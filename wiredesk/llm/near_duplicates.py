"""Near-duplicate detection using the weighted Jaccard similarity of bags of word shingles.

1. A single scan computes each text's digest and BagMinHash band keys. Exact duplicates are linked by digest,
   and only the one with the smallest id continues to the next step.
2. Each LSH bucket takes its smallest id as its leader, and documents with the same leader form a candidate
   group. Every colliding pair is therefore in some group, without materializing the pairs.
3. Candidate groups are split into bounded-size blocks. A task computes the exact overlaps within a block and
   emits at most one edge per document.
4. In multi-block groups, documents that could still match another duplicate class are also compared across blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiredesk.llm import bagminhash
from wiredesk.llm.graph import LINKS_SCHEMA, connected_components
from wiredesk.llm.joins import join_lookup, assign_block, tiles
from wiredesk.llm.overlaps import link_similar, cross_class_overlap
from wiredesk.llm.texts import (
    GOLDEN_GAMMA,
    to_list_array,
    chunks,
    mix64,
    concat_ranges,
    shingle_bags,
)
from wiredesk.session import session_settings
from wiredesk.storage.scratch import materialize

DOCUMENTS_PER_BLOCK = 128
SHINGLES_PER_BLOCK = 500_000

# Arrow batch size for sending texts and bags to Python. Each task holds several off-heap copies of a batch.
BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are near duplicates if the similarity of their ``shingle_words``-word shingles is at least ``threshold``.

    Similarity is weighted Jaccard: the sum of per-shingle minimum counts divided by the sum of maximum counts.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    rows_per_band: int = 5

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.rows_per_band) < 1
        ):
            raise ValueError(
                "the threshold must be in (0, 1], and all other settings positive"
            )

    @property
    def miss(self) -> float:
        """LSH false negative rate for a pair exactly at the threshold: 5 in 100,000 by default."""
        return (1 - self.threshold**self.rows_per_band) ** self.bands


def _sketch(text: Column, config: SimilarityConfig) -> Column:
    """Compute a text's bag ``size`` and LSH band keys (``bands``). A text without words has no band keys."""
    n_hashes = config.bands * config.rows_per_band

    @F.arrow_udf("size long, bands array<long>")
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in chunks(batches):
            shingles, counts, doc_indices = shingle_bags(texts, config.shingle_words)
            sizes = np.bincount(doc_indices, counts, len(texts)).astype(np.int64)
            signatures = bagminhash.signatures(
                shingles, counts, doc_indices, len(texts), n_hashes
            )[sizes > 0]
            positional_hashes = mix64(
                signatures + (np.arange(n_hashes, dtype=np.uint64) << np.uint64(32))
            )
            band_keys = (
                positional_hashes.reshape(-1, config.rows_per_band)
                .sum(axis=1)
                .view(np.int64)
            )
            bands = to_list_array(band_keys, (sizes > 0) * config.bands)
            yield pa.StructArray.from_arrays(
                [pa.array(sizes), bands], ["size", "bands"]
            )

    return sketch(text)


def _shingle_bag(text: Column, config: SimilarityConfig) -> Column:
    """Encode a text's bag as a set with one hash per shingle occurrence, so set overlap equals bag overlap."""

    @F.arrow_udf("array<long>")
    def encode_bag(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in chunks(batches):
            shingles, counts, doc_indices = shingle_bags(texts, config.shingle_words)
            hashes = (
                np.repeat(shingles, counts)
                + concat_ranges(0, counts).view(np.uint64) * GOLDEN_GAMMA
            )
            yield to_list_array(
                hashes.view(np.int64),
                np.bincount(doc_indices, counts, len(texts)).astype(np.int64),
            )

    return encode_bag(text)


def _verify_candidates(
    members_df: DataFrame, bags_df: DataFrame, part: str, threshold: float
) -> DataFrame:
    """Return edges verified by exact similarity within each ``part`` (block or tile) of each candidate group."""
    joined_df = join_lookup(bags_df, members_df.select("id", "leader", part), "id")
    return joined_df.groupBy("leader", part).applyInArrow(
        lambda docs: link_similar(docs, threshold), LINKS_SCHEMA
    )


def _block_load() -> Column:
    """Return the fraction of a block's capacity that a document uses, based on its ``size``."""
    return F.least(
        F.greatest(F.col("size") / SHINGLES_PER_BLOCK, F.lit(1 / DOCUMENTS_PER_BLOCK)),
        F.lit(0.5),
    )


def _build_candidate_groups(unique_docs_df: DataFrame) -> DataFrame:
    """Return each member (``id``, ``size``) of each ``leader``'s group, leader included, with its ``n_blocks``."""
    bands_df = unique_docs_df.select("id", "size", F.explode("bands").alias("band"))
    buckets_df = bands_df.groupBy("band").agg(
        F.min("id").alias("leader"), F.count("*").alias("n")
    )
    collisions_df = join_lookup(
        bands_df, buckets_df.filter(F.col("n") > 1).drop("n"), "band", spread_by="id"
    )
    members_df = materialize(collisions_df.select("leader", "id", "size").distinct())
    block_counts_df = members_df.groupBy("leader").agg(
        F.ceil(F.sum(_block_load())).alias("n_blocks")
    )
    return join_lookup(members_df, block_counts_df, "leader", spread_by="id")


def _find_cross_block_links(
    groups_df: DataFrame, bags_df: DataFrame, classes_df: DataFrame, threshold: float
) -> DataFrame:
    """Find edges between duplicate classes that were missed by splitting large candidate groups into blocks.

    Two lossless pruning rules avoid an all-pairs comparison. First, a document can match another class only
    through shingles that occur outside its own, which excludes texts that only share a common passage or are
    heavily edited. Second, members of a group's largest class need not be compared with each other.
    """
    groups_df = join_lookup(groups_df, classes_df, "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )
    docs_df = materialize(groups_df.select("id", "size", "component").distinct())
    n_blocks = docs_df.agg(F.ceil(F.sum(_block_load()))).first()[0]
    candidates_df = cross_class_overlap(
        join_lookup(bags_df, docs_df, "id"), n_blocks
    ).filter(F.col("share") >= threshold)
    members_df = join_lookup(groups_df, candidates_df, "id")
    class_sizes_df = members_df.groupBy("leader", "component").agg(
        F.count("*").alias("n"), F.min("size").alias("size")
    )
    largest_class = F.max_by("component", "n").alias("largest")
    group_stats_df = class_sizes_df.groupBy("leader").agg(
        largest_class, F.min("size").alias("least")
    )

    # Similarity upper bound: assume a match contains all cross-class shingles and is the shortest in the group.
    overlap = F.round(F.col("share") * F.col("size"))
    members_df = (
        join_lookup(members_df, group_stats_df, "leader", spread_by="id")
        .filter(
            overlap / (F.col("size") + F.greatest("least", overlap) - overlap)
            >= threshold
        )
        .select(
            "leader",
            "id",
            "size",
            (F.col("component") == F.col("largest")).alias("settled"),
        )
    )
    return _verify_candidates(
        tiles(members_df, "leader", _block_load()), bags_df, "tile", threshold
    )


def _search_duplicates(docs_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    texts_df = docs_df.select(
        F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string")
    ).dropna()
    digest = F.unhex(F.sha2("text", 256))
    sketch = _sketch(F.col("text"), config)
    sketches_df = materialize(
        texts_df.select("id", digest.alias("digest"), sketch.alias("sketch"))
    )
    unique_docs_df = materialize(
        sketches_df.groupBy("digest")
        .agg(
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
            F.first("sketch").alias("sketch"),
        )
        .select("digest", "id", "copies", "sketch.*")
    )
    canonical_df = unique_docs_df.filter(F.col("copies") > 1).select(
        "digest", F.col("id").alias("a")
    )
    exact_edges_df = sketches_df.select("digest", F.col("id").alias("b"))
    exact_edges_df = join_lookup(
        exact_edges_df, canonical_df, "digest", payload_bytes=32, spread_by="b"
    ).select("a", "b")

    groups_df = _build_candidate_groups(unique_docs_df)
    candidates_df = join_lookup(
        texts_df, groups_df.select("id").distinct(), "id"
    ).distinct()
    bags_df = materialize(
        candidates_df.select("id", _shingle_bag(F.col("text"), config).alias("bag"))
    ).filter(F.size("bag") > 0)
    # In large groups, hash each member twice over about twice as many blocks so near duplicates connect across blocks.
    total_blocks = 2 * F.col("n_blocks") - 1
    blocks = [
        assign_block(F.struct("leader", "id", F.lit(replica)), total_blocks)
        for replica in range(2)
    ]
    blocked_df = groups_df.withColumn(
        "block", F.explode(F.array_distinct(F.array(*blocks)))
    )
    classes_df = connected_components(
        exact_edges_df.union(
            _verify_candidates(blocked_df, bags_df, "block", config.threshold)
        )
    )

    large_groups_df = groups_df.filter(F.col("n_blocks") > 1)
    if large_groups_df.isEmpty():
        return classes_df
    cross_block_edges_df = _find_cross_block_links(
        large_groups_df, bags_df, classes_df, config.threshold
    )
    return connected_components(
        cross_block_edges_df.union(classes_df.select("component", "id"))
    )


def _compute_duplicate_classes(
    docs_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Map each ``id`` that has a duplicate to the smallest id in its class (``component``). Runs eagerly."""
    with session_settings(
        docs_df.sparkSession,
        {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)},
    ):
        return _search_duplicates(docs_df, config)


def near_duplicate_classes(
    docs_df: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (the smallest id in its class) and ``kept`` (whether they match).

    A class is a connected component of the near-duplicate graph. Every edge is verified on the full bags of 64-bit
    shingle hashes, and no colliding pair is skipped, regardless of bucket size. Case and punctuation are ignored.
    A text shorter than a shingle counts as one shingle. Texts without words, including empty ones, match only exact
    duplicates, and null texts match nothing. Rows with the same ``doc_id`` share a class. Rows with a null
    ``doc_id`` are kept, with a null class.
    """
    ids_df = docs_df.select(F.col("doc_id").cast("long").alias("id"))
    class_id = F.coalesce("component", "id")
    return join_lookup(
        ids_df, _compute_duplicate_classes(docs_df, config), "id", "left"
    ).select(
        F.col("id").alias("doc_id"),
        class_id.alias("class_id"),
        class_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs_df: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``near_duplicate_classes`` marks as kept, unchanged.

    Rows with the same ``doc_id`` are deduplicated to the one whose JSON representation sorts first.
    """
    keyed_df = docs_df.select(
        F.col("doc_id").cast("long").alias("id"), F.struct("*").alias("row")
    )
    duplicates_df = (
        _compute_duplicate_classes(docs_df, config)
        .filter(F.col("id") != F.col("component"))
        .select("id")
    )
    deduped_df = join_lookup(keyed_df, duplicates_df, "id", "left_anti")
    repeated_ids_df = (
        keyed_df.dropna(subset="id")
        .groupBy("id")
        .count()
        .filter(F.col("count") > 1)
        .select("id")
    )
    if not repeated_ids_df.isEmpty():
        min_rows_df = (
            join_lookup(deduped_df, repeated_ids_df, "id")
            .groupBy("id")
            .agg(F.min_by("row", F.to_json("row")).alias("row"))
        )
        deduped_df = join_lookup(deduped_df, repeated_ids_df, "id", "left_anti").union(
            min_rows_df
        )
    return deduped_df.select("row.*")
