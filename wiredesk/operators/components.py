"""Connected components of a graph with string node IDs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wiredesk.operators import kernels
from wiredesk.storage.scratch import materialize

_HASH_DIGITS = 8


def _add_hash_prefix(node_col: str) -> Column:
    """Prefix the node ID with its hash. Random ordering shrinks chains by a fraction per pass, not by one node."""
    return F.concat(
        F.lpad(
            F.hex(F.xxhash64(node_col).bitwiseAND(16**_HASH_DIGITS - 1)),
            _HASH_DIGITS,
            "0",
        ),
        node_col,
    )


def _strip_hash_prefix(node_col: str) -> Column:
    return F.substr(node_col, F.lit(_HASH_DIGITS + 1))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column undirected edge list with its ``component``, the ID of one member.

    Each task runs union-find on its local edges and emits a root per node. When tasks assign different roots to a
    node, those root pairs become the edges of a smaller graph for the next pass (based on Thota et al., "Building
    Graphs at a Large Scale: Union Find Shuffle", 2021). Edges are partitioned by both endpoints to avoid skew: even
    a node with a third of all edges emits one row per task rather than one per neighbour.
    """
    src_col, dst_col = edges.columns
    remaining_edges = edges.select(
        _add_hash_prefix(src_col).alias("a"), _add_hash_prefix(dst_col).alias("b")
    )
    parents_by_pass = []
    while not parents_by_pass or not remaining_edges.isEmpty():
        # Sort for determinism: a retried task must produce the same chunks, and thus the same roots, as the original.
        sorted_edges = remaining_edges.distinct().sortWithinPartitions("a", "b")
        local_roots = sorted_edges.mapInArrow(
            kernels.local_roots, "node string, root string"
        )
        window = Window.partitionBy("node").orderBy("root")
        roots = materialize(
            local_roots.withColumns(
                {
                    "parent": F.first("root").over(window),
                    "nth": F.row_number().over(window),
                }
            )
        )
        parents_by_pass.append(roots.filter(F.col("nth") == 1).select("node", "parent"))
        remaining_edges = (
            roots.filter(F.col("root") != F.col("parent"))
            .select("root", "parent")
            .toDF("a", "b")
        )

    labels = parents_by_pass.pop()
    for parents in reversed(parents_by_pass):
        resolved = materialize(labels).toDF("parent", "top")
        labels = parents.join(resolved, "parent", "left").select(
            "node", F.coalesce("top", "parent").alias("parent")
        )
    return labels.select(
        _strip_hash_prefix("node").alias("node"),
        _strip_hash_prefix("parent").alias("component"),
    )
