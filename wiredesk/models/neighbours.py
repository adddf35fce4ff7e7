"""Distributional similarity between keywords.

A word's vector holds its smoothed pointwise mutual information (PMI) with each context word. These count-based
vectors perform as well as trained embeddings on word similarity (Levy, Goldberg and Dagan, 2015) and need only
aggregations, so the vocabulary never has to fit on one machine.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiredesk.functions.text import DEFAULT_RULE, KeywordRule, sliding_ngrams
from wiredesk.operators.groups import broadcast_if_small
from wiredesk.operators.similarity import most_similar
from wiredesk.operators.watchlist import word_terms
from wiredesk.storage.scratch import already_stored, materialize

# Smoothing exponent for context word frequencies; keeps rare context words from dominating a vector.
CONTEXT_SMOOTHING = 0.75

# Weight of a unique feature added to each vector. It barely affects cosine similarities for frequent words, but
# shrinks them for rare words whose few contexts could match by chance.
SUPPORT_SHRINKAGE = 10.0


def word_vectors(
    headlines: DataFrame, rule: KeywordRule = DEFAULT_RULE, window_size: int = 2
) -> DataFrame:
    """Build sparse vectors (``item``, ``feature``, ``weight``) from keywords at most ``window_size`` positions apart.

    ``support`` is the item's total co-occurrence count. Headlines are deduplicated so that syndicated stories
    don't inflate the association between their words.
    """
    keyword_lists = headlines.select(
        rule.keywords("headline").alias("words")
    ).distinct()
    word, *following = [F.col(str(position)) for position in range(window_size + 1)]
    # Count, join and store each unordered pair once; expand it to both directions only at the end.
    sorted_pairs = [
        F.struct(F.least(word, other).alias("a"), F.greatest(word, other).alias("b"))
        for other in following
    ]
    pair_counts = materialize(
        keyword_lists.select(F.inline(sliding_ngrams(F.col("words"), window_size + 1)))
        .select(F.inline(F.array(*sorted_pairs)))
        .filter(F.col("a") != F.col("b"))
        .groupBy("a", "b")
        .count()
    )
    pair_words = pair_counts.select(F.explode(F.array("a", "b")).alias("word"), "count")
    word_support = materialize(
        pair_words.groupBy("word").agg(F.sum("count").alias("support"))
    )
    context_total = word_support.agg(
        F.sum(F.col("support") ** CONTEXT_SMOOTHING)
    ).first()[0]
    pairs = pair_counts
    for side in "ab":
        pairs = pairs.join(
            word_support.toDF(side, f"support_{side}").hint("shuffle_hash"), side
        )

    def build_entry(item: str, feature: str) -> Column:
        count = F.col("count")
        support = F.col(f"support_{item}")
        context_prob = F.col(f"support_{feature}") ** CONTEXT_SMOOTHING / context_total
        # Discount rare pairs: one co-occurrence gets half weight, and frequent pairs approach full weight.
        weight = F.log1p(count / support / context_prob) * count / (count + 1)
        fields = {
            "item": F.col(item),
            "feature": F.col(feature),
            "weight": weight,
            "support": support,
        }
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    return materialize(pairs).select(
        F.inline(F.array(build_entry("a", "b"), build_entry("b", "a")))
    )


def suggest_words(
    vectors: DataFrame,
    watch_terms: DataFrame,
    rule: KeywordRule = DEFAULT_RULE,
    k: int = 5,
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each watch term keyword, along with the keyword's ``support``.

    A keyword that shares no context with any other word gets one row with a null neighbour. ``vectors`` is scanned
    several times, so it should be backed by materialized data, like the output of ``word_vectors``.
    """
    word_support = materialize(
        vectors.groupBy("item").agg(F.max("support").alias("support"))
    )
    watch_keywords = word_terms(watch_terms, rule).select(
        "term_id", "desk", F.explode("wanted").alias("item")
    )
    entries = vectors.drop("support")
    shrinkage_entries = word_support.select(
        "item", F.concat(F.lit(" "), "item"), F.lit(SUPPORT_SHRINKAGE)
    )
    query_vectors = materialize(
        entries.join(
            broadcast_if_small(watch_keywords.select("item")), "item", "left_semi"
        )
    )
    neighbours = most_similar(
        entries.union(shrinkage_entries), k, query_vectors, keep=already_stored
    )
    return (
        watch_keywords.join(neighbours, "item", "left")
        .join(word_support, "item", "left")
        .select(
            "term_id",
            "desk",
            "item",
            "rank",
            "other",
            "similarity",
            F.zeroifnull("support").alias("support"),
        )
        .withColumnsRenamed({"item": "word", "other": "neighbour"})
    )
