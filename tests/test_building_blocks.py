"""Test the distributed algorithms against brute force, with limits lowered to exercise their large-scale code paths."""

import datetime
import math
import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import assert_same_rows, make_timestamp, make_df, rows
from wiredesk.operators import kernels, pagerank, series, similarity, throttle
from wiredesk.operators.components import connected_components
from wiredesk.operators.groups import ranking_order, with_group_aggregates, with_rank
from wiredesk.operators.timeline import detect_spikes
from wiredesk.session import session_settings


@pytest.fixture(autouse=True)
def many_partitions(spark):
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "7",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def draw():
    return random.Random(3)


def test_ranks_are_global_across_partitions(spark, draw):
    counts = [(f"w{i}", draw.choice([1, 1, 1, 2, 50])) for i in range(500)] + [
        (None, 2)
    ]
    ranked_df = with_rank(
        make_df(spark, counts, "word string, n bigint"), ranking_order("n", "word")
    )
    sorted_counts = sorted(counts, key=lambda row: (-row[1], row[0] is None, row[0]))
    assert_same_rows(
        ranked_df, [(*row, rank) for rank, row in enumerate(sorted_counts, start=1)]
    )


def test_group_aggregates_spread_skewed_key_across_partitions(spark):
    skewed_df = spark.range(3000).select(F.least("id", F.lit(100)).alias("key"), "id")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = rows(
            with_group_aggregates(skewed_df, ["key"], size=F.count("*")).select(
                "*", F.spark_partition_id()
            )
        )
    assert sorted(row[:3] for row in result) == [
        (min(n, 100), n, 1 if n < 100 else 2900) for n in range(3000)
    ]
    assert max(Counter(row[3] for row in result).values()) < 600


def test_rolling_sums_and_running_max_span_block_boundaries(spark, draw, monkeypatch):
    monkeypatch.setattr(series, "PERIODS_PER_BLOCK", 8)
    values = {
        period: draw.randrange(100 + period)
        for period in sorted(draw.sample(range(-50, 150), 60))
    }
    sparse_df = make_df(
        spark,
        [(None, *item) for item in values.items()],
        "key string, period bigint, n bigint",
    )

    sums_df = series.with_prior_sums(
        sparse_df, ["key"], "period", 11, prior=F.col("n")
    ).select("period", "prior")
    assert_same_rows(
        sums_df,
        [
            (period, sum(values.get(period - lag, 0) for lag in range(1, 12)))
            for period in values
        ],
    )
    running_max_df = series.with_running_max(sparse_df, "period", "n", "peak").select(
        "period", "peak"
    )
    assert_same_rows(running_max_df, zip(values, accumulate(values.values(), max)))
    periods_df = series.expand_periods(
        sparse_df.select("key").distinct(), F.lit(-3), F.lit(21), "period"
    )
    assert_same_rows(periods_df, [(None, period) for period in range(-3, 22)])


def test_spike_threshold_is_exclusive(spark):
    scale = 10**9
    baseline = [
        (make_timestamp("10:00") + datetime.timedelta(minutes=m), 2 * scale)
        for m in range(0, 60, 2)
    ]
    latest_counts = {"on": 4 * scale, "above": 4 * scale + 1}
    window_counts = [
        (time, category, count)
        for category in latest_counts
        for time, count in [
            *baseline,
            (make_timestamp("11:00"), latest_counts[category]),
        ]
    ]
    spikes = rows(
        detect_spikes(
            make_df(
                spark,
                window_counts,
                "window_start timestamp, category string, count bigint",
            )
        )
    )
    assert_same_rows(
        [row for row in spikes if row[0] == make_timestamp("11:00")],
        [(make_timestamp("11:00"), "above", 4 * scale + 1, 1e9, 1e9)],
    )


def test_connected_components_on_chain_star_and_random_graphs(spark, draw):
    edges = (
        [(f"chain{n:03d}", f"chain{n + 1:03d}") for n in range(150)]
        + [("hub", f"spoke{n}") for n in range(200)] * 2
        + [(f"r{draw.randrange(200)}", f"r{draw.randrange(200)}") for _ in range(120)]
        + [("loop", "loop"), ("", "é")]
    )
    members = defaultdict(list)
    for node, component in rows(
        connected_components(make_df(spark, edges, "a string, b string"))
    ):
        members[component].append(node)
    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, brute_force.components(edges))
    )
    assert all(component in nodes for component, nodes in members.items())


def test_pagerank_with_salted_hub_dangling_nodes_and_slowly_mixing_cycles(
    spark, draw, monkeypatch
):
    monkeypatch.setattr(pagerank, "HUB_LINKS", 20)
    weights = {("hub", f"n{n}"): n + 1 for n in range(40)} | {
        (f"ring{n}", f"ring{(n + 1) % 5}"): 1 for n in range(5)
    }
    weights |= {
        (f"n{draw.randrange(20)}", draw.choice(["hub", "ring0", "n30"])): 2
        for _ in range(25)
    }
    edges = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = make_df(spark, edges, "node string, target string, weight bigint")
    assert_same_rows(
        pagerank.pagerank(edges_df).drop("out_degree"),
        brute_force.pagerank(weights).items(),
        1e-7,
    )


def test_nearest_neighbours_across_tiles_and_shards(spark, draw, monkeypatch):
    monkeypatch.setattr(similarity, "ITEMS_PER_TILE", 8)
    monkeypatch.setattr(similarity, "ENTRIES_PER_TASK", 10)
    monkeypatch.setattr(kernels, "MAX_SPARSE_PRODUCTS", 4)
    vectors = {
        f"i{n:02d}": {f"f{draw.randrange(12)}": draw.randint(1, 3) for _ in range(3)}
        for n in range(20)
    }
    vectors |= {f"twin{n}": {"f0": n, "f1": 2 * n} for n in range(1, 8)} | {
        "alone": {"own": 1}
    }

    def cosine_similarity(a, b):
        dot = sum(weight * b.get(key, 0) for key, weight in a.items())
        return dot / math.hypot(*a.values()) / math.hypot(*b.values())

    expected = []
    for item, vector in vectors.items():
        candidates = [
            (other, cosine_similarity(vector, vectors[other]))
            for other in vectors
            if other != item
        ]
        top_k = sorted(
            (pair for pair in candidates if pair[1]),
            key=lambda pair: (-round(pair[1], 9), pair[0]),
        )[:3]
        expected += [(item, rank, *pair) for rank, pair in enumerate(top_k, start=1)]

    entries = [
        (item, *entry) for item, vector in vectors.items() for entry in vector.items()
    ]
    entries = make_df(spark, entries, "item string, feature string, weight bigint")
    assert_same_rows(similarity.most_similar(entries, 3), expected)
    probe_results_df = similarity.most_similar(
        entries, 3, probes=entries.filter("item >= 'i15'")
    )
    assert_same_rows(probe_results_df, [row for row in expected if row[0] >= "i15"])


def test_throttle_is_exact_across_multiple_passes(spark, draw, monkeypatch):
    monkeypatch.setattr(throttle, "LOOKAHEAD", 6)
    cooldown = datetime.timedelta(seconds=60)
    arrivals = {
        (
            source,
            make_timestamp("10:00") + datetime.timedelta(seconds=draw.randrange(span)),
        )
        for source, count, span in [
            ("dense", 600, 800),
            (None, 30, 900),
            ("rare", 3, 90_000),
        ]
        for _ in range(count)
    }
    last_alert_times = {
        "dense": make_timestamp("09:59:40"),
        None: make_timestamp("10:01"),
        "gone": make_timestamp("08:00"),
    }
    schema = "source string, time timestamp"
    inputs = make_df(spark, list(arrivals), schema), make_df(
        spark, list(last_alert_times.items()), schema
    )
    alerts_df = throttle.throttle_alerts(*inputs, cooldown.seconds)

    expected = []
    for source, time in sorted(arrivals, key=lambda arrival: arrival[1]):
        if (
            source not in last_alert_times
            or time >= last_alert_times[source] + cooldown
        ):
            last_alert_times[source] = time
            expected.append((source, time))
    assert_same_rows(alerts_df, expected)
