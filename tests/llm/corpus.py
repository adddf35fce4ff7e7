"""Synthetic data and reference implementations for testing the corpus operators."""

import random
import re
from collections import Counter

import pyarrow.parquet as pq

from tests.support import make_df

DOCS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "id",
    "row",
    "doc",
    "key",
    "words",
    "start",
    "size",
    "host",
    "digest",
    "lines",
    "_salt",
    "odd.name",
]


def random_words(seed: int, n_words: int) -> list[str]:
    """Generate seeded random words. Different seeds share words only by chance."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(10**6)}" for _ in range(n_words)]


def make_documents(spark, texts):
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, list(enumerate(texts)), DOCS_SCHEMA)


def with_conflicting_columns(df):
    return df.selectExpr("*", *[f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS])


def shingles(text: str | None, width: int = 5) -> Counter:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return Counter(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def component_ids(nodes, edges) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in nodes}
