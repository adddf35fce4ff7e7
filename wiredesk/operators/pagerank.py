"""Weighted PageRank with a guaranteed error bound.

The state holds each node's accumulated score and its residual: score received but not yet propagated. Plain power
iteration can take over a hundred steps to converge. This implementation recombines the steps of a short cycle
to minimize the residual (reduced rank extrapolation; Sidi, 2008), and usually converges in two or three
cycles. Each cycle is materialized once, and only aggregates are collected to the driver.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wiredesk.operators.groups import NUM_SALTS, salt
from wiredesk.storage.scratch import cached, truncate_lineage, materialize

MAX_STEPS_PER_CYCLE = 10
MAX_CYCLES = 50

MIN_LINKS_PER_TASK = 50_000
MAX_LINKS_PER_TASK = 5_000_000

# A node is a hub if its out-degree exceeds both this threshold and 0.1% of all links.
HUB_LINKS = 1_000_000

# Takes a ``value`` per node ``id`` and returns the sum of each node's incoming contributions.
PropagateFn = Callable[[DataFrame], DataFrame]


def _index_nodes(
    edges: DataFrame, cliques: DataFrame | None, undirected: bool
) -> DataFrame:
    """Return each ``node`` with its ``out_degree``, ``total`` weight and a numeric ``id`` that is cheap to hash."""
    if undirected:
        endpoints = edges.selectExpr(
            "explode(array(node, target)) AS node", "weight", "1 AS edges"
        )
    else:
        endpoints = edges.selectExpr("node", "weight", "1 AS edges").union(
            edges.selectExpr("target", "0", "0")
        )
    if cliques is not None:
        num_peers = F.count("*").over(Window.partitionBy("clique")) - 1
        endpoints = endpoints.union(
            cliques.select("node", F.col("weight") * num_peers, F.lit(0))
        )
    nodes = endpoints.groupBy("node").agg(
        F.sum("weight").alias("total"), F.sum("edges").alias("out_degree")
    )
    return materialize(nodes.withColumn("id", F.monotonically_increasing_id()))


def _propagate_within_cliques(members: DataFrame, values: DataFrame) -> DataFrame:
    """Compute each member's incoming contribution as the clique total minus its own contribution."""
    contrib = F.col("share") * F.col("value")
    return members.join(values, "id").select(
        "id", F.sum(contrib).over(Window.partitionBy("clique")) - contrib
    )


def _choose_partition_count(num_links: int, num_cores: int) -> int:
    """Choose the link partition count. AQE doesn't resize cached tables, and each partition adds per-step overhead."""
    min_partitions, max_partitions = (
        math.ceil(num_links / size) for size in (MAX_LINKS_PER_TASK, MIN_LINKS_PER_TASK)
    )
    return max(2, min_partitions, min(num_cores, max_partitions))


def _index_links(edges: DataFrame, nodes: DataFrame, undirected: bool) -> DataFrame:
    """Return (``id``, ``target_id``, ``weight``) links. Undirected edges are mirrored only after the id joins."""
    links = (
        edges.join(
            nodes.selectExpr("node AS target", "id AS target_id").hint("shuffle_hash"),
            "target",
        )
        .join(nodes.select("node", "id").hint("shuffle_hash"), "node")
        .select("id", "target_id", "weight")
    )
    bidirectional_expr = (
        "inline(array(struct(id, target_id), struct(target_id AS id, id AS target_id)))"
    )
    return links.selectExpr(bidirectional_expr, "weight") if undirected else links


@contextmanager
def _cached_propagator(
    links: DataFrame, cliques: DataFrame | None, nodes: DataFrame, damping: float
) -> Iterator[PropagateFn]:
    """Yield a propagation function over partitioned, cached links, so each step shuffles only values.

    Hub links are salted. Partitions are sorted by target, so each step aggregates targets sequentially and avoids
    random access into a hash table of all targets.
    """
    num_links = nodes.agg(F.sum("out_degree")).first()[0] or 0
    num_partitions = _choose_partition_count(
        num_links, links.sparkSession.sparkContext.defaultParallelism
    )
    hub_ids = [
        row.id
        for row in nodes.filter(
            F.col("out_degree") > max(HUB_LINKS, num_links // 1000)
        ).collect()
    ]
    is_hub = F.col("id").isin(hub_ids)
    join_keys = ["id", "piece"] if hub_ids else ["id"]
    share = (damping * F.col("weight") / F.col("total")).alias("share")

    def copartition(node_df: DataFrame) -> DataFrame:
        salts = F.explode(
            F.sequence(F.lit(0), F.when(is_hub, NUM_SALTS - 1).otherwise(0))
        )
        salted = node_df.withColumn("piece", salts) if hub_ids else node_df
        return salted.repartition(num_partitions, *join_keys).hint("shuffle_hash")

    transitions = (
        links.withColumn("piece", F.when(is_hub, salt("target_id")).otherwise(0))
        .repartition(num_partitions, *join_keys)
        .join(copartition(nodes.select("id", "total")), join_keys)
        .select(*join_keys, "target_id", share)
    )
    members = (
        None
        if cliques is None
        else materialize(cliques.join(nodes, "node").select("clique", "id", share))
    )

    with cached(transitions.sortWithinPartitions("target_id")) as cached_df:
        cached_df.count()

        def propagate(values: DataFrame) -> DataFrame:
            contribs = cached_df.join(copartition(values), join_keys).selectExpr(
                "target_id", "share * value AS part"
            )
            if members is not None:
                contribs = contribs.union(_propagate_within_cliques(members, values))
            return truncate_lineage(
                contribs.groupBy("target_id").sum("part").toDF("id", "value")
            )

        yield propagate


def _run_power_iterations(
    state: DataFrame, propagate: PropagateFn, count: int
) -> DataFrame:
    """Return ``id``, ``total``, ``score`` and the residuals after 0 to ``count`` steps as ``r0``, ``r1``, etc."""
    state_exprs = {"total": "double(total)", "score": "score", "r0": "residual"}
    column_dfs = {
        name: state.selectExpr("id", f"{expr} AS value")
        for name, expr in state_exprs.items()
    }
    for step in range(count):
        column_dfs[f"r{step + 1}"] = propagate(column_dfs[f"r{step}"])
    tagged_dfs = [
        df.selectExpr("*", f"{tag} AS tag")
        for tag, df in enumerate(column_dfs.values())
    ]
    pivot_exprs = [
        F.expr(f"sum(if(tag = {tag}, value, 0)) AS {name}")
        for tag, name in enumerate(column_dfs)
    ]
    # Each node appears at most once per task, so partial aggregation before the shuffle would only widen the rows.
    return materialize(
        reduce(DataFrame.union, tagged_dfs)
        .repartition("id")
        .groupBy("id")
        .agg(*pivot_exprs)
    )


def _undirected_tolerance_factor(first_cycle: DataFrame, count: int) -> str:
    """Return SQL for a per-node residual tolerance multiplier that preserves the error bound on undirected graphs.

    On these graphs, residuals proportional to total node weight produce errors in the same proportion. Half of the
    bound can therefore scale with ``total`` times the minimum score-to-total ratio, so the step count no longer
    grows with the largest hub. The sum of the first cycle's steps is a lower bound on the scores.
    """
    score_lower_bound = " + ".join(f"r{step}" for step in range(count + 1))
    min_ratio = (
        first_cycle.selectExpr(f"min(try_divide({score_lower_bound}, total))").first()[
            0
        ]
        or 0.0
    )
    return f"((1 + {min_ratio:.17e} * total) / 2)"


def _solve_step_weights(steps: DataFrame, count: int, tol_factor: str) -> np.ndarray:
    """Solve for the step weights that minimize the sum of squared residuals, normalized by ``tol_factor``."""
    terms = [f"((r{step} - r{step + 1}) / {tol_factor})" for step in range(count)] + [
        f"(r0 / {tol_factor})"
    ]
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    products = steps.selectExpr(
        [f"sum({terms[i]} * {terms[j]})" for i, j in pairs]
    ).first()
    gram = np.zeros((len(terms), len(terms)))
    for (i, j), product in zip(pairs, products):
        gram[i, j] = gram[j, i] = product or 0.0
    scale = np.sqrt(gram.diagonal()[:-1])
    scale[scale == 0] = 1.0
    return (
        np.linalg.lstsq(gram[:-1, :-1] / np.outer(scale, scale), gram[:-1, -1] / scale)[
            0
        ]
        / scale
    )


def _combine_steps(
    steps: DataFrame, count: int, tol_factor: str
) -> tuple[DataFrame, float]:
    """Return the state after a cycle and its maximum absolute residual, normalized by ``tol_factor``.

    Power iteration gives every step weight 1 and always reduces the residual's L1 norm. The fitted weights
    are used only if they reduce it further, so they can accelerate convergence but never prevent it.
    """

    def build_weighted_sum(term: str, weights: np.ndarray) -> str:
        return " + ".join(
            f"{weight:.17e} * {term.format(step, step + 1)}"
            for step, weight in enumerate(weights)
        )

    candidates = [np.ones(count), _solve_step_weights(steps, count, tol_factor)]
    residuals = [
        f"r0 - ({build_weighted_sum('(r{} - r{})', weights)})" for weights in candidates
    ]
    norms = steps.selectExpr(
        [f"array(sum(abs({r})), max(abs({r}) / {tol_factor}))" for r in residuals]
    ).first()
    best_idx = min(range(len(candidates)), key=lambda i: norms[i][0] or 0.0)
    score = f"score + {build_weighted_sum('r{}', candidates[best_idx])}"
    state = steps.selectExpr(
        "id", "total", f"{score} AS score", f"{residuals[best_idx]} AS residual"
    )
    return state, norms[best_idx][1] or 0.0


def _estimate_cycle_steps(target_residual: float, residual: float, pace: float) -> int:
    """Estimate the next cycle's steps from the convergence rate ``pace`` plus a margin of two, up to a full cycle."""
    steps_needed = (
        math.log(target_residual / residual) / math.log(pace) + 2
        if pace < 1
        else math.inf
    )
    return math.ceil(min(steps_needed, MAX_STEPS_PER_CYCLE))


def pagerank(
    edges: DataFrame,
    cliques: DataFrame | None = None,
    damping: float = 0.85,
    tolerance: float = 1e-7,
    undirected: bool = False,
) -> DataFrame:
    """Solve ``score = 1 - damping + damping * incoming score`` on edges (``node``, ``target``, ``weight``).

    Each node distributes its score in proportion to its positive edge weights. Dangling nodes distribute nothing;
    normalizing the scores to sum to 1 gives the variant in which they distribute uniformly. The result
    has ``node``, ``score`` and ``out_degree``, and every score is within the relative ``tolerance``.

    ``cliques`` (``clique``, ``node``, ``weight``) define implicit edges of that weight between all clique members.
    These are never materialized and don't count towards ``out_degree``. Both inputs are read more than once.

    If ``undirected`` is set, each edge is listed once and applies in both directions.
    """
    nodes = _index_nodes(edges, cliques, undirected)
    state = nodes.select(
        "id", "total", F.lit(0.0).alias("score"), F.lit(1 - damping).alias("residual")
    )
    # The same operator maps residuals to errors and the constant term to scores, which bounds the relative error.
    target_residual = tolerance * (1 - damping)
    residual = 1 - damping
    num_steps = MAX_STEPS_PER_CYCLE
    with _cached_propagator(
        _index_links(edges, nodes, undirected), cliques, nodes, damping
    ) as propagate:
        for cycle in range(MAX_CYCLES):
            prev_residual, steps = residual, _run_power_iterations(
                state, propagate, num_steps
            )
            if cycle == 0:
                tol_factor = (
                    _undirected_tolerance_factor(steps, num_steps)
                    if undirected
                    else "1"
                )
            state, residual = _combine_steps(steps, num_steps, tol_factor)
            if residual <= target_residual:
                return state.join(nodes, "id").selectExpr(
                    "node", "score + residual AS score", "out_degree"
                )
            num_steps = _estimate_cycle_steps(
                target_residual,
                residual,
                pace=(residual / prev_residual) ** (1 / num_steps),
            )
    raise RuntimeError(
        f"PageRank did not reach the tolerance {tolerance} in {MAX_CYCLES} cycles"
    )
