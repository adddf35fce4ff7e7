"""Tests for PageRank on undirected graphs, with each edge listed once."""

from collections import Counter

from tests import brute_force
from tests.support import assert_same_rows, make_df
from wiredesk.operators import pagerank


def test_undirected_edges_count_in_both_directions_with_salted_hub(spark, monkeypatch):
    monkeypatch.setattr(pagerank, "HUB_LINKS", 4)
    edges = (
        [("hub", f"n{n}", n + 1) for n in range(3)]
        + [(f"n{n}", "hub", 2) for n in (3, 4)]
        + [("n0", "n1", 5)]
    )
    weights = {edge: weight for a, b, weight in edges for edge in ((a, b), (b, a))}
    degrees = Counter(node for node, _ in weights)
    scores = pagerank.pagerank(
        make_df(spark, edges, "node string, target string, weight bigint"),
        undirected=True,
    )
    expected = [
        (node, score, degrees[node])
        for node, score in brute_force.pagerank(weights).items()
    ]
    assert_same_rows(scores, expected, 1e-7)
