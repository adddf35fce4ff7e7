"""Tests for shingling, joins, tiling and connected components, and the query plans of the operators using them."""

import random
import re
from collections import defaultdict
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from tests.llm.corpus import shingles, component_ids
from tests.support import assert_same_rows, make_df, rows
from wiredesk.llm import graph, queries
from wiredesk.llm.joins import join_lookup, tiles
from wiredesk.llm.texts import chunks, shingle_bags, shingle_hashes


def test_chunks_preserve_whole_texts_and_order():
    texts = ["a" * 5000, None, "", "é", *["b" * 100] * 30]
    text_chunks = list(chunks([pa.array(texts), pa.array([], pa.string())], 1000))
    assert len(text_chunks) > 5 and sum(text_chunks, []) == [
        text or "" for text in texts
    ]


def test_shingle_bags_count_shingles_per_text():
    texts = [
        "one two three four five six",
        "",
        "?!",
        "One, TWO",
        "a b " * 20,
        "ÉTÉ — Данные 1 2 3 4",
    ]
    _, counts, text_ids = shingle_bags(texts, 5)
    assert [sorted(counts[text_ids == n]) for n in range(len(texts))] == [
        sorted(shingles(t).values()) for t in texts
    ]


def test_shingles_ignore_case_and_punctuation_but_not_order():
    hashes, sizes = shingle_hashes(["Été, ab", "été\nAB!", "ab été", "été ba"], 5)
    assert list(sizes) == [1] * 4 and hashes[0] == hashes[1] and len(set(hashes)) == 3


def test_join_lookup_matches_all_rows_of_hot_key(spark, either_join):
    records = [(row_id, "hot" if row_id % 3 else None) for row_id in range(300)] + [
        (300, "cold"),
        (301, "unknown"),
    ]
    lookup = make_df(
        spark, [("hot", 1), ("cold", 2), ("unused", 3)], "name string, n int"
    )
    joined = join_lookup(
        make_df(spark, records, "id bigint, name string"),
        lookup,
        "name",
        "left",
        spread_by="id",
    )
    assert_same_rows(
        joined,
        [(name, row_id, {"hot": 1, "cold": 2}.get(name)) for row_id, name in records],
    )


def test_tiles_are_bounded_and_cover_pairs_with_an_unsettled_member(spark):
    members = spark.range(240).select(
        "id", (F.col("id") % 2).alias("team"), (F.col("id") % 8 != 0).alias("settled")
    )
    ids_by_tile = defaultdict(set)
    for row in tiles(members, "team", F.lit(0.1)).collect():
        ids_by_tile[row.team, row.tile].add(row.id)
    covered_pairs = {
        pair for ids in ids_by_tile.values() for pair in combinations(sorted(ids), 2)
    }
    assert covered_pairs >= {
        (a, b) for a, b in combinations(range(0, 240, 2), 2) if a % 8 == 0 or b % 8 == 0
    }
    assert {team for team, _ in ids_by_tile} == {0} and max(
        map(len, ids_by_tile.values())
    ) < 40


@pytest.mark.parametrize("links_per_block", [60, 10_000])
def test_connected_components_on_path_star_and_random_graphs(
    spark, monkeypatch, links_per_block
):
    monkeypatch.setattr(graph, "LINKS_PER_BLOCK", links_per_block)
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(100)] + [(2**62, -n) for n in range(1, 100)]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(80)]
    expected = component_ids({node for edge in edges for node in edge}, edges)
    assert (
        dict(
            rows(
                graph.connected_components(make_df(spark, edges, "a bigint, b bigint"))
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "query, forbidden",
    [
        (queries.document_licenses, "Python|Arrow|Pandas"),
        (queries.url_verdicts, "Python|Arrow|Pandas"),
        (queries.token_counts, "Exchange"),
        (queries.boilerplate_lines, "BatchEvalPython"),
        (queries.page_texts, "BatchEvalPython"),
    ],
)
def test_plans_have_no_cross_join_and_no_unchecked_broadcast(
    spark, small_data, no_broadcasts, monkeypatch, capsys, query, forbidden
):
    original_checkpoint = DataFrame.checkpoint
    monkeypatch.setattr(
        DataFrame, "checkpoint", lambda df: df.explain() or original_checkpoint(df)
    )
    query(spark, small_data).explain()
    assert not re.search(
        f"CartesianProduct|Broadcast|{forbidden}", capsys.readouterr().out
    )


@pytest.mark.parametrize(
    "query", [queries.document_languages, queries.benchmark_leaks, queries.page_texts]
)
def test_plans_have_one_python_udf_and_no_hash_shuffle(
    spark, small_data, capsys, query
):
    query(spark, small_data).explain()
    plan = capsys.readouterr().out
    assert (
        len(set(re.findall(r"pythonUDF\d+#\d+", plan))) == 1
        and "Exchange hash" not in plan
    )
