"""Best-fit packing of documents into training sequences, separating duplicates and documents from the same source."""

import math
from bisect import bisect_left, insort
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiredesk.llm.joins import assign_block
from wiredesk.storage.scratch import materialize

# A sequence ID stores the shard ID in its high bits and the index within the shard in this many low bits.
_SEQUENCE_BITS = 32


class Bins:
    """Bins sorted by remaining capacity, each with bitmasks of the sources and clusters it no longer accepts."""

    def __init__(self, capacity: int, max_per_source: int = 1):
        self._capacity = capacity
        self._max_per_source = max_per_source
        self._of_source = Counter()
        self._open: list[tuple[int, int, int, int]] = []
        self.count = 0

    def place(self, size: int, source_bit: int, cluster_bit: int) -> tuple[int, int]:
        """Place an item in the best-fitting bin that accepts its source and cluster, opening a new bin if needed.

        Ties go to the oldest bin. Returns the bin ID and the item's offset within the bin.
        """
        for i in range(bisect_left(self._open, (size,)), len(self._open)):
            remaining, bin_id, source_mask, cluster_mask = self._open[i]
            if not (source_mask & source_bit or cluster_mask & cluster_bit):
                del self._open[i]
                break
        else:
            remaining = self._capacity
            bin_id = self.reserve(1)
            source_mask = 0
            cluster_mask = 0
        if remaining > size:
            self._of_source[bin_id, source_bit] += 1
            if self._of_source[bin_id, source_bit] >= self._max_per_source:
                source_mask |= source_bit
            insort(
                self._open,
                (remaining - size, bin_id, source_mask, cluster_mask | cluster_bit),
            )
        return bin_id, self._capacity - remaining

    def reserve(self, n_bins: int) -> int:
        """Allocate ``n_bins`` consecutive bin IDs and return the first."""
        self.count += n_bins
        return self.count - n_bins


def _label_bitmasks(labels: pa.ChunkedArray) -> list[int]:
    """Assign a distinct bit to each repeated label. Null and unique labels get 0, so they never conflict."""
    values = labels.to_pylist()
    repeated = [
        value
        for value, count in Counter(values).items()
        if count > 1 and value is not None
    ]
    label_to_bit = {value: 1 << i for i, value in enumerate(repeated)}
    return [label_to_bit.get(value, 0) for value in values]


def _pack_shard(docs: pa.Table, capacity: int, max_per_source: int) -> pa.Table:
    """Pack one shard, appending each document's first full bin and the bin and offset of its remainder."""
    sort_keys = [
        ("rest", "descending"),
        *[(name, "ascending") for name in ("doc_id", "total", "source", "cluster_id")],
    ]
    docs, bins = docs.sort_by(sort_keys), Bins(capacity, max_per_source)
    sizes = [divmod(total, capacity) for total in docs["total"].to_pylist()]
    placements = [
        (
            bins.reserve(n_full),
            *(bins.place(remainder, source, cluster) if remainder else (None, None)),
        )
        for (n_full, remainder), source, cluster in zip(
            sizes, _label_bitmasks(docs["source"]), _label_bitmasks(docs["cluster_id"])
        )
    ]
    for name, values in zip(
        ("first_full_bin", "rest_bin", "rest_offset"), zip(*placements)
    ):
        docs = docs.append_column(name, pa.array(values, pa.int64()))
    return docs


def pack_sequences(
    docs: DataFrame,
    capacity: int = 2048,
    max_per_source: int = 1,
    shard_size: int = 4096,
) -> DataFrame:
    """Pack documents (``doc_id``, ``n_tokens``, ``source``, ``cluster_id``) into sequences of ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``source``, ``cluster_id``, the ``piece`` index, ``token_start`` within
    the document, ``n_tokens``, ``sequence_id`` and ``offset`` within the sequence. Only documents longer than
    ``capacity`` are split, into full sequences plus a remainder, and no tokens are dropped. A sequence contains at
    most one piece per duplicate cluster and ``max_per_source`` pieces per source; nulls never conflict. Increase
    ``max_per_source`` if most short documents share a source, since each would otherwise need its own sequence.

    Documents are hash-partitioned into shards of about ``shard_size``, which distributes sources and clusters evenly.
    Each shard is packed longest first, with ties broken by ``doc_id``. A null or non-positive token count yields one
    row with 0 tokens and a null ``sequence_id``. Duplicate rows and null IDs are packed like any other row.
    """
    if min(capacity, max_per_source, shard_size) < 1:
        raise ValueError("capacity, max_per_source and shard_size must be positive")
    total = F.greatest(F.col("n_tokens").cast("long"), F.lit(0))
    id_cols = (
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        F.col("cluster_id").cast("long"),
    )
    docs = materialize(
        docs.select(*id_cols, total.alias("total")).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    n_shards = max(1, math.ceil(docs.count() / shard_size))
    shard = assign_block(F.coalesce("doc_id", "row"), n_shards)
    packed = (
        docs.select(
            *id_cols,
            "total",
            (F.col("total") % capacity).alias("rest"),
            shard.alias("shard")
        )
        .groupBy("shard")
        .applyInArrow(
            lambda shard_docs: _pack_shard(shard_docs, capacity, max_per_source),
            "doc_id long, source string, cluster_id long, total long, rest long, shard long, "
            "first_full_bin long, rest_bin long, rest_offset long",
        )
    )

    start = F.col("token_start")
    starts = F.sequence(
        F.lit(0).cast("long"), F.greatest(F.col("total") - 1, F.lit(0)), F.lit(capacity)
    )
    is_full = F.col("total") - start >= capacity
    bin_id = F.when(is_full, F.col("first_full_bin") + F.col("piece")).otherwise(
        F.col("rest_bin")
    )
    return packed.select(
        "*", F.posexplode(starts).alias("piece", "token_start")
    ).select(
        "doc_id",
        "source",
        "cluster_id",
        "piece",
        "token_start",
        F.least(F.col("total") - start, F.lit(capacity)).alias("n_tokens"),
        (F.shiftleft("shard", _SEQUENCE_BITS) + bin_id).alias("sequence_id"),
        F.when(is_full, 0).otherwise(F.col("rest_offset")).alias("offset"),
    )
