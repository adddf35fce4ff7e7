"""Exact overlaps between shingle bags, represented as arrays of distinct hashes and processed in bounded blocks."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wiredesk.llm.graph import spanning_links
from wiredesk.llm.joins import assign_block
from wiredesk.storage.scratch import materialize

_SHINGLES_PER_STRIP = 4096


def _count_overlaps(rows: np.ndarray, columns: np.ndarray, n_rows: int) -> np.ndarray:
    """Count the columns shared by each pair of rows in a sparse binary matrix. Entries must be sorted by column."""
    columns = np.cumsum(np.diff(columns, prepend=columns[:1]) != 0)
    strip_ids, offsets = np.divmod(columns, _SHINGLES_PER_STRIP)
    overlaps = np.zeros((n_rows, n_rows))
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(strip_ids, prepend=-1)), len(rows)]
    ):
        submatrix = np.zeros((n_rows, offsets[end - 1] + 1), np.float32)
        submatrix[rows[start:end], offsets[start:end]] = 1
        overlaps += submatrix @ submatrix.T
    return overlaps


def link_similar(docs: pa.Table, threshold: float) -> pa.Table:
    """Return spanning edges for a block's documents (``id``, ``bag``) whose Jaccard similarity meets ``threshold``."""
    bags = docs["bag"].combine_chunks()
    sizes = bags.value_lengths().to_numpy()
    shingles = bags.flatten().to_numpy()
    order = np.argsort(shingles)
    doc_indices = np.repeat(np.arange(len(docs), dtype=np.int32), sizes)[order]
    shingles = shingles[order]
    equals_next = shingles[1:] == shingles[:-1]
    is_shared = np.append(equals_next, False) | np.append(False, equals_next)

    is_candidate = (
        np.bincount(doc_indices[is_shared], minlength=len(docs)) / sizes >= threshold
    )
    entry_mask = is_shared & is_candidate[doc_indices]
    sizes = sizes[is_candidate]
    overlaps = _count_overlaps(
        (np.cumsum(is_candidate) - 1)[doc_indices[entry_mask]],
        shingles[entry_mask],
        len(sizes),
    )
    left, right = np.nonzero(
        np.triu(overlaps / (sizes[:, None] + sizes - overlaps) >= threshold, 1)
    )
    return spanning_links(docs["id"].to_numpy()[is_candidate], left, right)


def _aggregate_by_key(table: pa.Table, key: str, **aggregates: str) -> pa.Table:
    """Group by ``key`` and aggregate the given columns, preserving their names."""
    return (
        table.group_by(key, use_threads=False)
        .aggregate([*aggregates.items()])
        .rename_columns([key, *aggregates])
    )


def _shard_shingles(docs: pa.Table, n_shards: int) -> pa.Table:
    """Group a block's distinct shingles by ``shard``, each with its minimum and maximum component id in the block."""
    components = docs["component"].take(pc.list_parent_indices(docs["bag"]))
    shingles = pa.table(
        {"shingle": pc.list_flatten(docs["bag"]), "low": components, "high": components}
    )
    shingles = _aggregate_by_key(shingles, "shingle", low="min", high="max")
    shingles = shingles.append_column(
        "shard", pa.array(shingles["shingle"].to_numpy() % n_shards)
    )
    shards = _aggregate_by_key(
        shingles, "shard", shingle="list", low="list", high="list"
    )
    return shards.append_column("block", pa.repeat(docs["block"][0], len(shards)))


def _find_shared_shingles(shard: pa.Table) -> pa.Table:
    """Return, for each ``block``, its shingles in this shard that occur in more than one component."""
    shingles = pa.table(
        {name: pc.list_flatten(shard[name]) for name in ("shingle", "low", "high")}
    )
    shingles = shingles.append_column(
        "block", shard["block"].take(pc.list_parent_indices(shard["shingle"]))
    )
    shared = _aggregate_by_key(shingles, "shingle", low="min", high="max").filter(
        pc.field("low") < pc.field("high")
    )
    return _aggregate_by_key(
        shingles.filter(pc.is_in(shingles["shingle"], shared["shingle"])),
        "block",
        shingle="list",
    )


def _shares(docs: pa.Table, shared_shingles: pa.Table) -> pa.Table:
    doc_indices = pc.list_parent_indices(docs["bag"]).to_numpy()
    is_shared = pc.is_in(
        pc.list_flatten(docs["bag"]), pc.list_flatten(shared_shingles["shingle"])
    ).to_numpy()
    return pa.table(
        {
            "id": docs["id"],
            "share": np.bincount(doc_indices, is_shared) / np.bincount(doc_indices),
        }
    )


def cross_class_overlap(docs_df: DataFrame, n_blocks: int) -> DataFrame:
    """For each document (``id``, ``bag``, ``component``), return the ``share`` of its bag found in other components.

    Documents are hash-partitioned into blocks, and shingles into the same number of shards. Each block sends one
    row of distinct shingles per shard, so a shingle that occurs in every document is shuffled only once per block.
    """
    blocks = docs_df.withColumn("block", assign_block("id", n_blocks)).groupBy("block")
    shards_df = blocks.applyInArrow(
        lambda block: _shard_shingles(block, n_blocks),
        "shard long, shingle array<long>, low array<long>, high array<long>, block long",
    )
    shared_df = materialize(
        shards_df.groupBy("shard").applyInArrow(
            _find_shared_shingles, "block long, shingle array<long>"
        )
    )
    return blocks.cogroup(shared_df.groupBy("block")).applyInArrow(
        _shares, "id long, share double"
    )
