"""Main-text extraction from web pages using wrapper induction.

A host generates its pages from a few templates. Each page is aligned with another from the same host, preferably
with the same layout, using simple tree matching (Yang, 1991), and Spark aggregates the results: blocks with constant
text are template, and slots with variable text hold the content. Only hashed DOM skeletons are shuffled.
"""

import json
import pickle
from collections import Counter, defaultdict
from collections.abc import Container, Iterator
from functools import lru_cache
from itertools import pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from wiredesk.llm.dom import (
    ARTICLE,
    CONTAINER_TAGS,
    HEADLINE,
    MAIN,
    PROSE_TAGS,
    Node,
    parse,
)
from wiredesk.llm.joins import join_lookup, assign_block
from wiredesk.llm.texts import chunks
from wiredesk.llm.urls import extract_host
from wiredesk.storage.scratch import materialize

PAGES_PER_SHARD = 256

# Up to this size, joining all of a host's wrappers to each page is cheaper than reparsing the page to get its layout.
MAX_HOST_WRAPPER_BYTES = 16 << 10

# (slot, {block key: plain-text length}, child skeletons). Consecutive blocks with the same slot share one skeleton.
Skeleton = tuple[int, dict[int, int], list]

# Initial maximum distance from the diagonals when aligning long lists of children.
_INITIAL_BAND_WIDTH = 32
# Pages sharing this fraction of their text are near-duplicates and provide no evidence about the template.
_DUPLICATE_THRESHOLD = 0.9
# Page pairs required to classify an unnamed block as template, since articles can share a paragraph by chance.
_MIN_UNNAMED_VOTES = 4
# Page pairs required to trust a layout's own statistics, regardless of its share of the host's pages.
_MIN_LAYOUT_PAIRS = 4
# Content score multiplier, applied once if a subtree contains the headline and again if it contains an article.
_LANDMARK_BOOST = 4

_SUBJECT = ("layout", "size", "slot", "key")
_TALLIES = ("pages", "pairs", "nodes", "chars")
_VOTES_SCHEMA = ", ".join(
    ["host string", *[f"{name} long" for name in _SUBJECT + _TALLIES]]
)


def _block_key(block: Node) -> int:
    return xxh3_64_intdigest(block.text.encode(), block.slot) >> 1


def build_skeleton(node: Node) -> Skeleton:
    children = []
    for child in node.children:
        if child.children:
            children.append(build_skeleton(child))
        elif children and children[-1][0] == child.slot and children[-1][1]:
            children[-1][1][_block_key(child)] = child.plain
        else:
            children.append((child.slot, {_block_key(child): child.plain}, []))
    return node.slot, {}, children


def hash_layout(page: Node) -> int:
    """Hash the slots of a page's containers, named blocks and landmarks. Plain prose doesn't affect the hash."""
    slots, nodes = set(), [page]
    for node in nodes:
        nodes += node.children
        if node.names or node.marks or node.tag in ("div", "section"):
            slots.add(node.slot)
    return xxh3_64_intdigest(repr(sorted(slots)).encode()) >> 1


def _flatten_skeleton(skeleton: Skeleton) -> list[Skeleton]:
    nodes = [skeleton]
    for node in nodes:
        nodes += node[2]
    return nodes


def _align(
    left: list[Skeleton], right: list[Skeleton], band: int
) -> tuple[int, tuple | None]:
    """Find the best alignment of two lists within ``band`` of the diagonals through their start and end."""
    behind = band + max(len(left) - len(right), 0)
    ahead = band + max(len(right) - len(left), 0)
    # One row of the DP table: for each prefix of ``right``, the best score and a linked list of its matches.
    row = [(0, None)] * (len(right) + 1)
    for i, child in enumerate(left):
        start = max(i - behind, 0)
        diagonal = row[start]
        for j in range(start, min(i + ahead + 1, len(right))):
            best = max(row[j + 1], row[j], key=itemgetter(0))
            if child[0] == right[j][0]:
                score, pairs = match_trees(child, right[j])
                if diagonal[0] + score > best[0]:
                    best = diagonal[0] + score, (pairs, diagonal[1])
            diagonal, row[j + 1] = row[j + 1], best
    return row[-1]


def _score_upper_bound(
    children: list[Skeleton], other: Skeleton, n_matches: int
) -> int:
    """Return an upper bound on the score from matching ``n_matches`` of the children against ``other``."""
    other_nodes = _flatten_skeleton(other)
    slots = {node[0] for node in other_nodes}
    keys = {key for node in other_nodes for key in node[1]}
    scores = [
        sum(
            2 - keys.isdisjoint(node[1])
            for node in _flatten_skeleton(child)
            if node[0] in slots
        )
        for child in children
    ]
    return sum(sorted(scores)[-n_matches:])


def match_trees(
    a: Skeleton, b: Skeleton
) -> tuple[int, list[tuple[Skeleton, Skeleton]]]:
    """Return the score and node pairs of the best matching between two trees with equal roots.

    The matching preserves labels, parents and sibling order. A pair scores 1, or 2 if it shares a text block, so
    that constant nodes are paired correctly among similar siblings. An alignment that leaves the band must skip
    more than ``band`` children on both sides, so the band is widened until the remaining children can't beat the
    in-band score.
    """
    (_, a_blocks, a_children), (_, b_blocks, b_children) = a, b
    score = 0
    match_chain = None
    matched = [(a, b)]
    band = _INITIAL_BAND_WIDTH
    while a_children and b_children:
        score, match_chain = _align(a_children, b_children, band)
        remaining = min(len(a_children), len(b_children)) - band - 1
        if remaining <= 0 or score >= min(
            _score_upper_bound(a_children, b, remaining),
            _score_upper_bound(b_children, a, remaining),
        ):
            break
        band *= 4
    while match_chain:
        pairs, match_chain = match_chain
        matched += pairs
    return score + 2 - a_blocks.keys().isdisjoint(b_blocks), matched


def _count_variable_chars(
    skeleton: Skeleton,
    constant_keys: Container[tuple[int, int]],
    node_stats: list[tuple[int, int, int]],
) -> int:
    """Count non-constant characters, appending (slot, occurrences, variable chars) to ``node_stats`` for each node."""
    slot, blocks, children = skeleton
    variable_chars = sum(
        chars for key, chars in blocks.items() if (slot, key) not in constant_keys
    )
    variable_chars += sum(
        _count_variable_chars(child, constant_keys, node_stats) for child in children
    )
    node_stats.append((slot, len(blocks) or 1, variable_chars))
    return variable_chars


def _tally_shard_votes(shard: pa.Table) -> pa.Table:
    """Align consecutive pages in a shard and aggregate the votes per ``layout`` and per host (null layout).

    ``size`` is the page count of the layout or host. Rows with a ``key`` count the ``pairs`` in which that block was
    constant. Rows without one count the ``pages`` and ``pairs`` containing the slot, its ``nodes``, and their
    variable ``chars``.
    """
    shard = shard.sort_by([("layout", "ascending"), ("order", "ascending")])
    host_scope = None, shard["host_pages"][0].as_py()
    layout_scopes = zip(shard["layout"].to_pylist(), shard["layout_pages"].to_pylist())
    tallies = defaultdict(lambda: defaultdict(Counter))

    def load_and_count(
        layout_scope: tuple[int, int], serialized: pa.Scalar
    ) -> tuple[set[tuple], Skeleton]:
        scopes = {host_scope, layout_scope}
        skeleton = pickle.loads(serialized.as_py())
        slots = {node[0] for node in _flatten_skeleton(skeleton)}
        for scope in scopes:
            tallies[scope]["pages"].update(slots)
        return scopes, skeleton

    for (a_scopes, a), (b_scopes, b) in pairwise(
        map(load_and_count, layout_scopes, shard["skeleton"])
    ):
        pairs = match_trees(a, b)[1]
        constant_blocks = {
            (left[0], key): left[1][key]
            for left, right in pairs
            for key in left[1].keys() & right[1].keys()
        }
        node_stats = []
        variable_chars = _count_variable_chars(
            a, constant_blocks, node_stats
        ) + _count_variable_chars(b, constant_blocks, node_stats)
        if variable_chars > (1 - _DUPLICATE_THRESHOLD) * (
            variable_chars + 2 * sum(constant_blocks.values())
        ):
            for tally in map(tallies.get, a_scopes & b_scopes):
                tally["blocks"].update(constant_blocks.keys())
                tally["pairs"].update({left[0] for left, _ in pairs})
                for slot, occurrences, chars in node_stats:
                    tally["nodes"][slot] += occurrences
                    tally["chars"][slot] += chars
    rows = []
    for scope, tally in tallies.items():
        rows += [
            (*scope, slot, key, 0, votes, 0, 0)
            for (slot, key), votes in tally["blocks"].items()
        ]
        rows += [
            (*scope, slot, None, *[tally[name][slot] for name in _TALLIES])
            for slot in tally["pages"]
        ]
    columns = {
        name: pa.array(values, pa.int64())
        for name, values in zip(_SUBJECT + _TALLIES, zip(*rows))
    }
    return pa.table({"host": pa.repeat(shard["host"][0], len(rows)), **columns})


def _tally_votes(pages: DataFrame) -> DataFrame:
    """Shard the pages and sum the results of ``_tally_shard_votes``.

    Large layouts are hash-partitioned into dedicated shards to spread them across tasks. A host's small layouts
    are pooled into shared shards without being split, so pages with a unique layout are also aligned.
    """

    @F.arrow_udf("layout long, skeleton binary")
    def outline_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in chunks(batches):
            outlines = [
                (hash_layout(page), pickle.dumps(build_skeleton(page)))
                for page in map(parse, texts)
            ]
            yield pa.array(
                outlines, pa.struct({"layout": pa.int64(), "skeleton": pa.binary()})
            )

    pages = pages.select(
        extract_host(F.col("url")).alias("host"),
        F.xxhash64("page_id", "url").alias("order"),
        "html",
    )
    outlined = pages.filter(F.col("host") != "").withColumn(
        "outline", outline_udf(F.col("html").cast("string"))
    )
    skeletons = materialize(outlined.select("host", "order", "outline.*")).withColumn(
        "kind", _host_layout_key()
    )

    size = F.col("layout_pages")
    host_bytes = F.octet_length("host")
    is_large = size > PAGES_PER_SHARD
    layouts = skeletons.groupBy("host", "kind").agg(F.count("*").alias("layout_pages"))
    hosts = layouts.groupBy("host").agg(
        F.sum(size).alias("host_pages"), F.sum(F.when(~is_large, size)).alias("pooled")
    )
    sizes = join_lookup(
        layouts,
        hosts.filter(F.col("host_pages") > 1),
        "host",
        payload_bytes=host_bytes,
        spread_by="kind",
    )
    dedicated_shard = F.xxhash64(
        "layout", assign_block("order", F.ceil(size / PAGES_PER_SHARD))
    )
    shared_shard = assign_block("layout", F.ceil(F.col("pooled") / PAGES_PER_SHARD))
    return (
        join_lookup(skeletons, sizes.drop("host"), "kind", spread_by="order")
        .withColumn("shard", F.when(is_large, dedicated_shard).otherwise(shared_shard))
        .groupBy("host", "shard")
        .applyInArrow(_tally_shard_votes, _VOTES_SCHEMA)
        .groupBy("host", *_SUBJECT)
        .agg(*[F.sum(name).alias(name) for name in _TALLIES])
    )


def _host_layout_key() -> Column:
    """Hash ``host`` and ``layout`` into a single join key."""
    return F.xxhash64("host", "layout")


def induce_wrappers(
    pages: DataFrame, min_constancy: float = 0.75, min_support: float = 0.01
) -> DataFrame:
    """Learn a wrapper for each ``layout`` of every ``host`` with at least two pages (``page_id``, ``url``, ``html``).

    ``template`` maps each block to the number of aligned pairs in which it was constant. It includes blocks that
    were constant in at least ``min_constancy`` of the pairs containing their slot, per layout or host-wide.
    ``slots`` maps each slot to its mean number of variable characters per node. A wrapper only covers slots found
    in at least ``min_support`` of its layout's pages, so its size doesn't grow with the host. Each host also gets a
    fallback wrapper, with a null layout, for unseen layouts.
    """
    votes = materialize(_tally_votes(pages)).withColumn(
        "place", F.xxhash64("host", "layout", "slot")
    )
    pairs = F.col("pairs")
    is_host_level = F.col("layout").isNull()
    min_pages = min_support * F.col("size")
    has_enough_pairs = pairs >= F.least(
        F.when(is_host_level, min_pages), F.lit(_MIN_LAYOUT_PAIRS)
    )
    slots = votes.filter(F.col("key").isNull())
    blocks = votes.filter(F.col("key").isNotNull() & has_enough_pairs)
    template = (
        join_lookup(
            blocks,
            slots.select("place", pairs.alias("among")),
            "place",
            spread_by="key",
        )
        .filter(pairs >= min_constancy * F.col("among"))
        .select("place", "key", F.lit(True).alias("constant"), pairs.alias("amount"))
    )
    weights = slots.filter((has_enough_pairs | is_host_level) & (F.col("nodes") > 0))
    entries = template.union(
        weights.select("place", "slot", F.lit(False), F.col("chars") / F.col("nodes"))
    )

    join_keys = F.posexplode(F.array(F.xxhash64("host", "slot"), "place")).alias(
        "is_own", "place"
    )
    frequent_slots = slots.filter(F.col("pages") >= min_pages).select(
        "host", "layout", join_keys
    )
    is_constant = F.col("constant")
    return (
        join_lookup(frequent_slots, entries, "place", spread_by="layout")
        .groupBy("host", "layout", "key", "constant")
        .agg(
            F.max("amount").cast("long").alias("votes"),
            F.max_by("amount", "is_own").alias("chars"),
        )
        .groupBy("host", "layout")
        .agg(
            F.map_from_entries(
                F.collect_list(F.when(is_constant, F.struct("key", "votes")))
            ).alias("template"),
            F.map_from_entries(
                F.collect_list(F.when(~is_constant, F.struct("key", "chars")))
            ).alias("slots"),
        )
    )


class _Wrapper:
    """Extracts main text using a layout's learned wrapper. An empty wrapper relies only on the page's markup."""

    def __init__(self, spec: dict):
        self._template = {
            int(key): votes for key, votes in spec.get("template", {}).items()
        }
        self._slots = {
            int(slot): chars for slot, chars in spec.get("slots", {}).items()
        }

    def main_text(self, node: Node) -> str:
        headlines = []
        self._strip_template(node)
        while content_child := _find_content_child(node):
            if not content_child.marks & HEADLINE:
                preceding = node.children[: node.children.index(content_child)]
                headlines += [
                    block
                    for child in preceding
                    for block in _text_blocks(child)
                    if block.tag == "h1"
                ]
            node = content_child
        return "\n\n".join(
            block.text for block in (*headlines[-1:], *_text_blocks(node))
        )

    def _is_template(self, node: Node) -> bool:
        votes = (
            self._template.get(_block_key(node), 0)
            if node.text and self._template
            else 0
        )
        return votes >= (1 if node.names else _MIN_UNNAMED_VOTES)

    def _is_widget(self, node: Node) -> bool:
        """Return whether the node is a named container with a constant label, such as a comment section or an ad."""
        is_named_container = (
            node.tag in ("div", "section")
            and node.names
            and node.children
            and not node.marks
        )
        return bool(is_named_container) and self._is_template(node.children[0])

    def _strip_template(self, node: Node, has_unique_slot: bool = True) -> None:
        """Remove template blocks and widgets embedded among paragraphs, then weight the remaining nodes.

        A node with a unique slot is weighted by that slot's mean variable text length on the host, so a short
        article isn't outweighed by its comments. Other nodes are weighted by their own text length.
        """
        widgets = set(filter(self._is_widget, node.children))
        slot_counts = Counter(child.slot for child in node.children)
        children = [child for child in node.children if not self._is_template(child)]
        for child in children:
            is_unique = has_unique_slot and slot_counts[child.slot] == 1
            child.weight = child.plain
            if child.children:
                self._strip_template(child, is_unique)
            if is_unique:
                child.weight = self._slots.get(child.slot, child.weight)
        if widgets:
            paragraph_weights = [
                self._slots.get(child.slot, child.plain)
                for child in children
                if child.tag == "p"
            ]
            widgets = {
                widget
                for widget in widgets
                if len(paragraph_weights) > 1 or widget.weight < sum(paragraph_weights)
            }
        node.children = [
            child
            for child in children
            if (child.text or child.children) and child not in widgets
        ]
        node.weight = sum(child.weight for child in node.children)
        if node.tag != "h1" and not any(
            child.marks & HEADLINE for child in node.children
        ):
            node.marks &= ~HEADLINE


class _WrapperSelector:
    """Selects the wrapper for a page's layout, falling back to the host-level wrapper."""

    def __init__(self, wrappers_json: str | None):
        self._by_layout = {
            spec.get("layout"): _Wrapper(spec)
            for spec in json.loads(wrappers_json or "[]")
        }
        self._general = self._by_layout.pop(None, _Wrapper({}))

    def main_text(self, html: str) -> str:
        node = parse(html)
        return self._by_layout.get(hash_layout(node), self._general).main_text(node)


def _content_score(node: Node) -> float:
    return node.weight * _LANDMARK_BOOST ** (
        bool(node.marks & HEADLINE) + bool(node.marks & (ARTICLE | MAIN))
    )


def _find_content_child(node: Node) -> Node | None:
    """Return the child containing all of the content, or None if the node itself is the content root."""
    containers = [
        child
        for child in node.children
        if child.tag in CONTAINER_TAGS or child.marks & (ARTICLE | MAIN)
    ]
    if node.tag == "article" or not containers:
        return None
    landmarks = [
        child
        for child in containers
        if child.marks & HEADLINE and child.marks & (ARTICLE | MAIN)
    ]
    if len(landmarks) == 1:
        return landmarks[0]
    best = max(containers, key=_content_score)
    is_repeated = (best.names or best.tag == "section") and sum(
        child.slot == best.slot for child in containers
    ) > 1
    if not best.marks & (ARTICLE | MAIN) and (
        is_repeated or any(child.tag in PROSE_TAGS for child in node.children)
    ):
        return None
    return (
        best
        if _content_score(best)
        >= 2 * sum(child.weight for child in node.children if child is not best)
        else None
    )


def _text_blocks(node: Node, in_article: bool = False) -> Iterator[Node]:
    """Yield a subtree's text blocks. Outside ``<article>``, link-heavy non-prose blocks are skipped as navigation."""
    in_article = in_article or node.tag == "article"
    if node.text and (
        in_article or node.tag in PROSE_TAGS or 2 * node.plain >= len(node.text)
    ):
        yield node
    for child in node.children:
        yield from _text_blocks(child, in_article)


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add a ``text`` column with the article blocks from the full ``html``, in order and separated by blank lines.

    Boilerplate identified by the markup is removed along with the layout's template; the remaining subtree with
    the variable slots is the article. By default, ``wrappers`` are induced from ``pages``. If the URL is null or
    the host has no wrapper, only the page's markup is used. Null or empty HTML yields an empty string.
    Duplicate rows and pages get the same text and aren't mistaken for template.
    """

    @F.arrow_udf("string")
    def main_text_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        get_selector = lru_cache(maxsize=256)(_WrapperSelector)
        for html_batch, wrapper_batch in batches:
            wrapper_iter = iter(wrapper_batch)
            for texts in chunks([html_batch]):
                yield pa.array(
                    [
                        get_selector(next(wrapper_iter).as_py()).main_text(text)
                        for text in texts
                    ],
                    pa.string(),
                )

    @F.arrow_udf("long")
    def layout_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in chunks(batches):
            yield pa.array([hash_layout(parse(text)) for text in texts], pa.int64())

    wrapper_struct = F.struct("layout", "template", "slots")
    wrapper_bytes = F.octet_length("wrapper")
    wrapper_json = F.to_json(F.array(wrapper_struct))
    specs = materialize(
        induce_wrappers(pages).dropna(subset="layout") if wrappers is None else wrappers
    )
    host_sizes = specs.groupBy("host").agg(
        F.sum(F.octet_length(wrapper_json)).alias("bytes")
    )
    df = pages.select(
        extract_host(F.col("url")).alias("host"), "page_id", F.struct("*").alias("row")
    )
    if host_sizes.filter(F.col("bytes") > MAX_HOST_WRAPPER_BYTES).isEmpty():
        by_host = specs.groupBy("host").agg(
            F.to_json(F.collect_list(wrapper_struct)).alias("wrapper")
        )
        df = join_lookup(
            df,
            by_host,
            "host",
            "left",
            payload_bytes=wrapper_bytes,
            spread_by="page_id",
        )
    else:
        by_layout = specs.dropna(subset="layout").select(
            _host_layout_key().alias("kind"), wrapper_json.alias("wrapper")
        )
        df = df.withColumn(
            "layout", layout_udf(F.col("row.html").cast("string"))
        ).withColumn("kind", _host_layout_key())
        df = join_lookup(
            df,
            by_layout,
            "kind",
            "left",
            payload_bytes=wrapper_bytes,
            spread_by="page_id",
        )
        if wrappers is not None:
            fallbacks = specs.filter(F.col("layout").isNull()).select(
                "host", wrapper_json.alias("general")
            )
            df = join_lookup(
                df,
                fallbacks,
                "host",
                "left",
                payload_bytes=F.octet_length("general"),
                spread_by="page_id",
            )
            df = df.withColumn("wrapper", F.coalesce("wrapper", "general"))
    df = df.select(
        "row", main_text_udf(F.col("row.html").cast("string"), "wrapper").alias("text")
    )
    return df.select(F.col("row").withField("text", F.col("text")).alias("row")).select(
        "row.*"
    )
