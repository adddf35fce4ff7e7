"""Exact nearest neighbours by cosine similarity, for sparse vectors stored as ``item``, ``feature``, ``weight`` rows.

A self-join on the feature would emit one row per item pair and shared feature, which blows up on common words.
Instead, the vectors are split into partitions of bounded size. Each task multiplies one partition by one tile of
probes (query vectors), and receives only the probe features that occur in its partition.

Long vectors are grouped into tiles and sharded by feature, and the partial products are summed as vectors.
A task processes its shard block by block, so it holds little more than the product of two tiles in memory.
Short vectors are hashed whole into buckets, so a task can compute their full cosines and emit only the top matches.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wiredesk.functions.plumbing import with_pushdown_barrier
from wiredesk.operators import kernels
from wiredesk.operators.groups import (
    broadcast_if_small,
    ranking_order,
    top_k_per_group,
    with_rank,
)
from wiredesk.storage.scratch import MaterializeFn, materialize

ITEMS_PER_TILE = 2048
ENTRIES_PER_TASK = 1_000_000
BLOCKS_PER_SHARD = 32
RANKING_DECIMALS = 9

# Cosines that differ by more than this can't round to the same value.
_TIE_TOLERANCE = 2 * 10.0**-RANKING_DECIMALS

# Probes are shuffled as numeric arrays, where this many entries take up as much space as one row.
_PACKED_PER_ROW = 4


@dataclass(frozen=True)
class _Tiling:
    """An assignment of items to tiles.

    ``items`` holds each item's ``tile`` and its offset within that tile (``place``).
    ``tiles`` holds each tile's ``size``, number of ``entries`` and maximum ``norm``.
    """

    items: DataFrame
    tiles: list[Row]

    def locate(self, vectors: DataFrame) -> DataFrame:
        return vectors.join(
            broadcast_if_small(self.items.select("item", "tile", "place")),
            "item",
            "left",
        )


def _select_entries(vectors: DataFrame) -> DataFrame:
    return vectors.select("item", "feature", F.col("weight").cast("double"))


def _sizes(vectors: DataFrame) -> DataFrame:
    norm = F.sqrt(F.sum(F.col("weight") * F.col("weight")))
    return materialize(
        vectors.groupBy("item").agg(norm.alias("norm"), F.count("*").alias("entries"))
    )


def _assign_tiles(sizes: DataFrame) -> _Tiling:
    index = F.col("rank") - 1
    items = with_rank(sizes, ranking_order("entries", "item")).withColumns(
        {
            "tile": F.floor(index / ITEMS_PER_TILE).cast("int"),
            "place": (index % ITEMS_PER_TILE).cast("int"),
        }
    )
    tiles = items.groupBy("tile").agg(F.count("*"), F.sum("entries"), F.max("norm"))
    return _Tiling(
        items, sorted(tiles.toDF("tile", "size", "entries", "norm").collect())
    )


def _plan_partitions(
    left: _Tiling, right: _Tiling, num_entries: int
) -> tuple[Column, list[tuple[int, int | None]]]:
    """Return an expression for an entry's partition ID, and the ``(tile, size)`` of each partition.

    A bucket of short vectors is represented as a tile whose size is None.
    """
    parallelism = left.items.sparkSession.sparkContext.defaultParallelism
    capacity = min(ENTRIES_PER_TASK, num_entries // parallelism + 1)
    probe_load = (
        max((tile.entries for tile in left.tiles), default=0)
        / _PACKED_PER_ROW
        / ENTRIES_PER_TASK
    )
    shard_counts = [
        math.ceil(tile.entries / capacity + probe_load) for tile in right.tiles
    ]
    num_buckets = (
        num_entries - sum(tile.entries for tile in right.tiles)
    ) // capacity + 1

    partition_id = sum(shard_counts) + F.pmod(F.xxhash64("item"), num_buckets)
    if shard_counts:
        offset, count = (
            F.get(F.lit(values), "tile")
            for values in (list(accumulate(shard_counts, initial=0)), shard_counts)
        )
        partition_id = F.coalesce(
            offset + F.pmod(F.xxhash64("feature"), count), partition_id
        )
    tiles = [
        (tile.tile, tile.size)
        for tile, count in zip(right.tiles, shard_counts)
        for _ in range(count)
    ]
    return partition_id, tiles + [
        (len(shard_counts) + bucket, None) for bucket in range(num_buckets)
    ]


def _dot_products(
    probes: DataFrame,
    left: _Tiling,
    vectors: DataFrame,
    right: _Tiling,
    num_entries: int,
    top_k: int,
) -> DataFrame:
    """Compute the dot products (``dots``) of each probe with the items of each right ``tile``.

    A probe is identified by ``left_tile`` and ``place``. For a bucket, only the ``top_k`` matches and their ties
    are returned, with the items in ``others`` and their norms in ``norms``.
    """
    partition_id, tiles = _plan_partitions(left, right, num_entries)
    left_sizes = [tile.size for tile in left.tiles] or [0]
    tolerance = _TIE_TOLERANCE * max((tile.norm for tile in left.tiles), default=0)
    num_shards = sum(size is not None for _, size in tiles)
    num_partitions = max(
        len(tiles) * len(left_sizes),
        vectors.sparkSession.sparkContext.defaultParallelism,
    )
    tile_products = kernels.tile_products
    best_products = kernels.best_products

    def partition_by_task(df: DataFrame) -> DataFrame:
        task_id = F.col("part") * len(left_sizes) + F.col("left_tile")
        block_id = F.when(
            F.col("part") < num_shards, F.pmod(F.hash("feature"), BLOCKS_PER_SHARD)
        ).otherwise(0)
        keyed = df.withColumns({"task": task_id.cast("int"), "piece": block_id}).drop(
            "part", "left_tile"
        )
        # Sort by task, block and side. Spark sorts on one packed key much faster than on three columns.
        side = (F.size("places") == 0).cast("int")
        sort_key = (
            F.col("task").cast("bigint") * BLOCKS_PER_SHARD + F.col("piece")
        ) * 2 + side
        return keyed.repartitionById(num_partitions, "task").sortWithinPartitions(
            sort_key
        )

    def multiply_blocks(batches):
        for task_id, rows in kernels.runs(batches, "task"):
            partition_index, left_tile = divmod(task_id, len(left_sizes))
            tile, size = tiles[partition_index]
            blocks = kernels.iter_matrix_blocks(rows, left_sizes[left_tile])
            products = (
                tile_products(*next(blocks), size, blocks)
                if size
                else best_products(*next(blocks), top_k, tolerance)
            )
            yield from kernels.to_labelled_batches(
                products, left_tile=left_tile, tile=tile
            )

    right_entries = right.locate(vectors).withColumns(
        {"part": partition_id, "item": F.when(F.isnull("tile"), F.col("item"))}
    )
    probes_by_feature = (
        left.locate(probes)
        .withColumnRenamed("tile", "left_tile")
        .repartition("left_tile", "feature")
        .groupBy("left_tile", "feature")
        .agg(
            F.collect_list("place").alias("places"),
            F.collect_list("weight").alias("weights"),
        )
    )
    matched_probes = probes_by_feature.join(
        right_entries.select("feature", "part").distinct(), "feature"
    )
    replicated = right_entries.withColumn(
        "left_tile", F.explode(F.sequence(F.lit(0), F.lit(len(left_sizes) - 1)))
    )
    # Use empty arrays instead of nulls: Spark takes quadratic time to write consecutive null arrays to Arrow.
    empty_probes = {
        "places": F.array().cast("array<int>"),
        "weights": F.array().cast("array<double>"),
    }
    item_type = vectors.schema["item"].dataType.simpleString()
    schema = f"place int, dots array<double>, others array<{item_type}>, norms array<double>, left_tile int, tile int"
    return (
        partition_by_task(
            matched_probes.unionByName(
                replicated.drop("tile").withColumns(empty_probes),
                allowMissingColumns=True,
            )
        )
        .mapInArrow(multiply_blocks, schema)
        .groupBy("left_tile", "place", "tile")
        .agg(
            vector_to_array(Summarizer.sum(array_to_vector("dots"))).alias("dots"),
            F.first("others").alias("others"),
            F.first("norms").alias("norms"),
        )
    )


def most_similar(
    vectors: DataFrame,
    k: int,
    probes: DataFrame | None = None,
    keep: MaterializeFn = materialize,
) -> DataFrame:
    """Return each item's ``k`` nearest neighbours as ``item``, ``rank``, ``other`` and ``similarity``.

    Weights must be positive. Self-matches and pairs with no shared feature are excluded. Similarities are ranked
    to nine decimals, with ties broken by name. If ``probes``, a smaller set of query vectors, is given, their
    neighbours are returned instead. Both inputs are read several times, so they are materialized with ``keep``.
    """
    vectors = keep(_select_entries(vectors))
    sizes = _sizes(vectors)
    if probes is None:
        probes = vectors
        left = right = _assign_tiles(sizes)
    else:
        probes = keep(_select_entries(probes))
        left = _assign_tiles(_sizes(probes))
        right = _assign_tiles(
            sizes.filter(F.col("entries") > ENTRIES_PER_TASK / ITEMS_PER_TILE)
        )
    num_entries = sizes.agg(F.sum("entries")).first()[0] or 0

    members = F.sort_array(F.collect_list(F.struct("place", "item", "norm")))
    tiles = right.items.groupBy("tile").agg(
        members["item"].alias("tile_others"), members["norm"].alias("tile_norms")
    )
    cosines = F.zip_with(
        "dots", "norms", lambda dot, other_norm: dot / (F.col("norm") * other_norm)
    )
    # Only a tile's top k + 1 (which may include the item itself) and their ties can qualify, so prune the rest.
    cutoff = F.zeroifnull(F.get(F.sort_array("cosines", asc=False), k)) - _TIE_TOLERANCE
    candidates = (
        _dot_products(probes, left, vectors, right, num_entries, k + 1)
        .join(
            left.items.selectExpr("tile AS left_tile", "place", "item", "norm"),
            ["left_tile", "place"],
        )
        .join(tiles, "tile", "left")
        .withColumns(
            {name: F.coalesce(name, f"tile_{name}") for name in ("others", "norms")}
        )
        .select("item", "others", with_pushdown_barrier(cosines).alias("cosines"))
        .withColumn("cutoff", F.greatest(cutoff, F.lit(0.0)))
        .select(
            "item",
            "others",
            "cutoff",
            F.posexplode("cosines").alias("place", "similarity"),
        )
        .filter(F.col("similarity") > F.col("cutoff"))
        .select("item", F.get("others", "place").alias("other"), "similarity")
        .filter(F.col("other") != F.col("item"))
    )
    order = ranking_order(F.round("similarity", RANKING_DECIMALS), "other")
    return top_k_per_group(candidates, ["item"], order, k).select(
        "item", "rank", "other", "similarity"
    )
