"""Cluster linked rows by computing the connected components of a graph with integer node ids."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wiredesk.llm.joins import join_lookup, assign_block
from wiredesk.llm.texts import mix64
from wiredesk.operators.kernels import connected_component_labels
from wiredesk.storage.scratch import materialize

LINKS_SCHEMA = "a long, b long"
LINKS_PER_BLOCK = 500_000


def spanning_links(ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Reduce the row pairs (``left``, ``right``) to at most one link per row, preserving connectivity."""
    roots = ids[connected_component_labels(left, right, len(ids))]
    return pa.table({"a": roots[roots != ids], "b": ids[roots != ids]})


def _find_block_roots(links: pa.Table) -> pa.Table:
    """Map each node to its lowest-ranked reachable node. Ranks are pseudorandom so that chains contract quickly."""
    endpoints = np.stack([links["a"].to_numpy(), links["b"].to_numpy()])
    ranks, first_idx, inverse = np.unique(
        mix64(endpoints.view(np.uint64)).view(np.int64),
        return_index=True,
        return_inverse=True,
    )
    nodes = endpoints.ravel()[first_idx]
    roots = connected_component_labels(*inverse.reshape(endpoints.shape), len(nodes))
    return pa.table({"id": nodes, "root": nodes[roots], "rank": ranks[roots]})


def _find_roots(links: DataFrame) -> DataFrame:
    """Map each linked ``id`` to the ``root`` node that represents its component."""
    links = materialize(links)
    n_blocks = max(1, math.ceil(links.count() / LINKS_PER_BLOCK))
    blocks = links.groupBy(assign_block(F.struct("a", "b"), n_blocks).alias("block"))
    local_roots = blocks.applyInArrow(
        _find_block_roots, "id long, root long, rank long"
    )
    if n_blocks == 1:
        return materialize(local_roots.drop("rank"))

    rank_window = Window.partitionBy("id").orderBy("rank")
    min_rank_root = F.first("root").over(rank_window)
    row_number = F.row_number().over(rank_window)
    local_roots = materialize(
        local_roots.select(
            "id", "root", min_rank_root.alias("a"), row_number.alias("nth")
        )
    )
    root_links = (
        local_roots.filter(F.col("root") != F.col("a"))
        .select("a", F.col("root").alias("b"))
        .distinct()
    )
    parents = local_roots.filter(F.col("nth") == 1).select("id", "a")
    resolved = join_lookup(
        parents, _find_roots(root_links).toDF("a", "root"), "a", "left", spread_by="id"
    )
    return materialize(resolved.select("id", F.coalesce("root", "a").alias("root")))


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``id`` in the undirected links (``a``, ``b``) with the smallest reachable id as its ``component``.

    Links are hash-partitioned on both endpoints into blocks of bounded size, so high-degree nodes don't cause skew.
    Each block computes local roots for its nodes. If a node has different roots in different blocks, those roots
    are linked, forming a smaller graph that is solved recursively.
    """
    roots = _find_roots(links)
    component_ids = roots.groupBy("root").agg(F.min("id").alias("component"))
    return join_lookup(roots, component_ids, "root", spread_by="id").drop("root")
