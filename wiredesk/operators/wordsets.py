"""Keyword co-occurrence in headlines, computed so that no single headline can dominate the cost.

Headlines are first deduplicated by keyword set, so duplicates add no work. Ordinary sets are small enough to
pair their words directly. An oversized set (see ``WordSets.giants``), such as a whole article sent as a headline,
is stored as one row per word instead, and is still counted in full.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiredesk.functions.text import KeywordRule
from wiredesk.operators.groups import broadcast_if_small, with_group_aggregates
from wiredesk.storage.scratch import MaterializeFn, already_stored, materialize

# Sets with more words than this are treated as oversized.
MAX_ORDINARY_WORDS = 512

# Maximum number of words on each side of the cross product generated from a single row.
WORDS_PER_TILE = 64


def _count_word_pairs(sets: DataFrame) -> DataFrame:
    """Return ``word_a``, ``word_b`` and their co-occurrence count ``together``. Large sets are split into tiles."""
    fits_one_tile = F.size("words") <= WORDS_PER_TILE
    step = F.lit(WORDS_PER_TILE)
    tiles = (
        sets.filter(~fits_one_tile)
        .withColumn("a", F.explode(F.sequence(F.lit(1), F.size("words"), step)))
        .withColumn("b", F.explode(F.sequence("a", F.size("words"), step)))
        .select(
            "set_id",
            "a",
            "b",
            "rows",
            *[F.slice("words", side, step).alias(f"words_{side}") for side in "ab"],
        )
        .repartition("set_id", "a", "b")
        .select("words_a", "words_b", "rows")
    )
    return (
        tiles.union(sets.filter(fits_one_tile).select("words", "words", "rows"))
        .select(F.explode("words_a").alias("word_a"), "words_b", "rows")
        .select("word_a", F.explode("words_b").alias("word_b"), "rows")
        .filter(F.col("word_a") < F.col("word_b"))
        .groupBy("word_a", "word_b")
        .agg(F.sum("rows").alias("together"))
    )


def _collect_word_sets(members: DataFrame) -> DataFrame:
    return members.groupBy("set_id", "rows").agg(
        F.sort_array(F.collect_list("word")).alias("words")
    )


def _symmetrize_pairs(pairs: DataFrame, keep: MaterializeFn = materialize) -> DataFrame:
    """Return each pair in both directions, as ``word``, ``other`` and ``together``."""
    materialized = keep(pairs)
    return materialized.union(materialized.select("word_b", "word_a", "together")).toDF(
        "word", "other", "together"
    )


def _group_equivalent_words(
    members: DataFrame, word_counts: DataFrame | None = None
) -> DataFrame:
    """Return each ``word`` with the ``size`` and representative (``proxy``) of its equivalence class.

    Words are equivalent if they occur in exactly the same sets. The proxy is the first word in sort order or,
    if ``word_counts`` is given, the one with the fewest ``rows``.
    """
    # Two independent hash sums fingerprint a word's sets without collecting their IDs.
    hash_sums = [
        F.sum(F.xxhash64(F.lit(seed), "set_id").cast("decimal(28, 0)"))
        for seed in range(2)
    ]
    signatures = members.groupBy("word").agg(F.struct(*hash_sums).alias("signature"))
    proxy = F.min("word")
    if word_counts is not None:
        signatures = signatures.join(word_counts, "word")
        proxy = F.min(F.struct("rows", "word"))["word"]
    word_classes = with_group_aggregates(
        signatures, ["signature"], proxy=proxy, size=F.count("*")
    )
    return materialize(word_classes.select("word", "proxy", "size"))


def _count_proxy_cooccurrences(
    members: DataFrame, word_classes: DataFrame
) -> DataFrame:
    """Return the co-occurrence count ``together`` for each ``proxy`` and ``other_proxy``, including self-pairs."""
    proxies = members.join(
        word_classes.filter(F.col("word") == F.col("proxy")), "word", "left_semi"
    )
    self_pairs = (
        proxies.groupBy("word")
        .agg(F.sum("rows").alias("rows"))
        .select("word", "word", "rows")
    )
    return (
        _symmetrize_pairs(_count_word_pairs(_collect_word_sets(proxies)))
        .union(self_pairs)
        .toDF("proxy", "other_proxy", "together")
    )


def _pairs_with_proxies(
    members: DataFrame, word_counts: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return the pairs in the members' sets that include a proxy (its class's rarest word) or appear in ``edges``."""
    word_classes = _group_equivalent_words(members, word_counts).drop("size")
    cooccurrences = _count_proxy_cooccurrences(members, word_classes)
    edges_with_proxies = (
        edges.drop("together")
        .join(word_classes, "word")
        .join(word_classes.toDF("other", "other_proxy"), "other")
    )
    return (
        edges_with_proxies.join(cooccurrences, ["proxy", "other_proxy"])
        .select("word", "other", "together")
        .union(
            word_classes.join(cooccurrences, "proxy").select(
                "word", "other_proxy", "together"
            )
        )
        .filter(F.col("word") != F.col("other"))
        .select(
            F.least("word", "other").alias("word_a"),
            F.greatest("word", "other").alias("word_b"),
            "together",
        )
        .distinct()
    )


@dataclass(frozen=True)
class WordSets:
    """The distinct keyword sets of a collection of headlines.

    ``sets`` has the columns ``set_id``, ``words`` and ``rows``. ``giants`` holds the oversized sets exploded to one
    row per ``word``, or is None if there are none.
    """

    sets: DataFrame
    giants: DataFrame | None

    @classmethod
    def of(cls, headlines: DataFrame, rule: KeywordRule) -> Self:
        counts = headlines.groupBy(rule.keyword_set("headline").alias("words")).agg(
            F.count("*").alias("rows")
        )
        sets = materialize(
            counts.withColumn("set_id", F.monotonically_increasing_id())
        ).filter(F.size("words") > 0)
        oversized = sets.filter(F.size("words") > MAX_ORDINARY_WORDS)
        if oversized.isEmpty():
            return cls(sets, None)
        return cls(
            sets,
            materialize(
                oversized.select("set_id", F.explode("words").alias("word"), "rows")
            ),
        )

    def ordinary_pairs(self) -> DataFrame:
        return _count_word_pairs(
            self.sets.filter(F.size("words") <= MAX_ORDINARY_WORDS)
        )

    def ordinary_links(self) -> DataFrame:
        """Return the pairs from ordinary sets in both directions, as ``word``, ``other`` and ``together``."""
        return _symmetrize_pairs(self.ordinary_pairs())

    def word_rows(self) -> DataFrame:
        """Count the ``rows`` that contain each ``word``."""
        return (
            self.sets.withColumn("word", F.explode("words"))
            .groupBy("word")
            .agg(F.sum("rows").alias("rows"))
        )

    def frequent_pairs(
        self, min_support: int, only_connecting: bool = False
    ) -> DataFrame:
        """Return ``word_a``, ``word_b`` and ``together`` for pairs that co-occur in at least ``min_support`` rows.

        Within oversized sets, only words that reach the threshold in those sets alone are paired. Any other word
        needs an ordinary row to reach it, so its few oversized sets are only checked for its ordinary neighbours.

        Words in exactly the same oversized sets are equivalent there, and anything that overlaps with one of them
        overlaps at least as much with the rarest. With ``only_connecting``, a pair found only in oversized sets is
        returned only if it includes such a rarest word. This yields the same connected components at linear cost.
        """
        is_frequent = F.col("together") >= min_support
        if self.giants is None:
            return self.ordinary_pairs().filter(is_frequent)

        members = materialize(
            with_group_aggregates(
                self.giants, ["word"], enough=F.sum("rows") >= min_support
            )
        )
        other_members = members.selectExpr(
            "set_id", "word AS other", "enough AS other_enough"
        )
        edges = self.ordinary_links()
        is_ordered = F.col("word") < F.col("other")
        low_support_pairs = (
            edges.join(members.filter(~F.col("enough")), "word")
            .join(other_members, ["set_id", "other"])
            .filter(F.col("other_enough") | is_ordered)
            .select(F.least("word", "other"), F.greatest("word", "other"), "rows")
        )
        frequent_members = members.filter("enough")
        if only_connecting:
            oversized_set_pairs = _pairs_with_proxies(
                frequent_members, self.word_rows(), edges
            )
        else:
            oversized_set_pairs = _count_word_pairs(
                _collect_word_sets(frequent_members)
            )
        counts = oversized_set_pairs.union(low_support_pairs).union(
            edges.filter(is_ordered)
        )
        return (
            counts.groupBy("word_a", "word_b")
            .agg(F.sum("together").alias("together"))
            .filter(is_frequent)
        )

    def neighbours_beyond(self, pairs: DataFrame) -> DataFrame:
        """For each ``word`` in an oversized set, count its ``extra`` neighbours there that are not in ``pairs``.

        ``pairs`` must already be materialized. Words in exactly the same oversized sets have the same neighbours,
        so one proxy represents them all.
        """
        word_classes = _group_equivalent_words(self.giants)
        proxies = word_classes.filter(F.col("word") == F.col("proxy"))
        cooccurrences = _count_proxy_cooccurrences(self.giants, word_classes).drop(
            "together"
        )
        other_classes = word_classes.selectExpr("word AS other", "proxy AS other_proxy")
        neighbour_classes = cooccurrences.join(
            proxies.selectExpr("word AS other_proxy", "size"), "other_proxy"
        )
        existing_edges = (
            _symmetrize_pairs(pairs, already_stored)
            .join(broadcast_if_small(word_classes, already_stored), "word")
            .join(broadcast_if_small(other_classes, already_stored), "other")
            .join(cooccurrences, ["proxy", "other_proxy"])
        )
        return (
            word_classes.join(
                materialize(
                    neighbour_classes.groupBy("proxy").agg(F.sum("size").alias("met"))
                ),
                "proxy",
            )
            .join(existing_edges.groupBy("word").count(), "word", "left")
            .select("word", (F.col("met") - 1 - F.zeroifnull("count")).alias("extra"))
        )
