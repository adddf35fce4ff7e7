"""Brute-force reference implementations of the graph algorithms."""

import numpy as np


def components(edges) -> list[set]:
    groups = []
    for edge in edges:
        overlapping = [group for group in groups if not group.isdisjoint(edge)]
        groups = [group for group in groups if group.isdisjoint(edge)] + [
            set(edge).union(*overlapping)
        ]
    return groups


def pagerank(
    weights: dict[tuple[str, str], int], dead_ends_share: bool = False
) -> dict[str, float]:
    """Compute PageRank by solving the linear system score = 0.15 + 0.85 * incoming score."""
    node_index = {
        node: index
        for index, node in enumerate({node for edge in weights for node in edge})
    }
    transition = np.zeros((len(node_index), len(node_index)))
    for (source, target), weight in weights.items():
        transition[node_index[target], node_index[source]] = weight
    if dead_ends_share:
        transition[:, transition.sum(axis=0) == 0] = 1
    transition /= np.maximum(transition.sum(axis=0), 1)
    scores = np.linalg.solve(
        np.eye(len(node_index)) - 0.85 * transition, np.full(len(node_index), 0.15)
    )
    return dict(zip(node_index, scores.tolist()))
