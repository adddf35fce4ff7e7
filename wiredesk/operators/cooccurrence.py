"""Keyword co-occurrence in headlines: pairs, clusters and centrality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiredesk.functions.text import DEFAULT_RULE, KeywordRule
from wiredesk.operators.components import connected_components
from wiredesk.operators.groups import global_aggregate, with_group_aggregates
from wiredesk.operators.pagerank import pagerank
from wiredesk.operators.wordsets import WordSets
from wiredesk.storage.scratch import materialize


def _find_frequent_itemsets(
    word_sets: WordSets, min_count: int, only_connecting: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return the words and pairs in at least ``min_count`` rows. Pairs include word counts ``rows_a``, ``rows_b``."""
    words = materialize(word_sets.word_rows().filter(F.col("rows") >= min_count))
    pairs = (
        word_sets.frequent_pairs(min_count, only_connecting)
        .join(words.toDF("word_a", "rows_a"), "word_a")
        .join(words.toDF("word_b", "rows_b"), "word_b")
    )
    return words, pairs


def pair_lift(
    headlines: DataFrame, rule: KeywordRule = DEFAULT_RULE, min_count: int = 5
) -> DataFrame:
    """Compute lift (observed / expected co-occurrence) for keyword pairs in at least ``min_count`` headlines."""
    word_sets = WordSets.of(headlines, rule)
    _, pairs = _find_frequent_itemsets(word_sets, min_count)
    lift = (
        F.col("together")
        / F.col("rows_a")
        * global_aggregate(word_sets.sets, F.sum("rows"))
        / F.col("rows_b")
    )
    return pairs.select("word_a", "word_b", "together", lift.alias("lift"))


def word_groups(
    headlines: DataFrame,
    rule: KeywordRule = DEFAULT_RULE,
    min_count: int = 3,
    min_jaccard: float = 1 / 3,
) -> DataFrame:
    """Cluster co-occurring keywords, labelling each cluster with the word that appears in the most headlines.

    Two words are connected if they co-occur in at least ``min_count`` headlines and their Jaccard similarity is at
    least ``min_jaccard``. Clusters are the connected components; isolated words are omitted.
    """
    words, pairs = _find_frequent_itemsets(
        WordSets.of(headlines, rule), min_count, only_connecting=True
    )
    union_count = F.col("rows_a") + F.col("rows_b") - F.col("together")
    edges = pairs.filter(F.col("together") / union_count >= min_jaccard)
    members = connected_components(edges.select("word_a", "word_b")).toDF(
        "word", "component"
    )
    return with_group_aggregates(
        materialize(members.join(words, "word")),
        ["component"],
        lead_word=F.min(F.struct(-F.col("rows"), "word"))["word"],
        group_size=F.count("*"),
    ).select("word", "lead_word", "group_size")


def centrality(headlines: DataFrame, rule: KeywordRule = DEFAULT_RULE) -> DataFrame:
    """Compute each keyword's TextRank (Mihalcea and Tarau, 2004) on the headline co-occurrence graph."""
    word_sets = WordSets.of(headlines, rule)
    pairs = materialize(word_sets.ordinary_pairs())
    edges = pairs.toDF("node", "target", "weight")
    if word_sets.giants is None:
        return pagerank(edges, undirected=True).selectExpr(
            "node AS word", "out_degree AS degree", "score"
        )
    return (
        pagerank(
            edges,
            cliques=word_sets.giants.toDF("clique", "node", "weight"),
            undirected=True,
        )
        .withColumnRenamed("node", "word")
        .join(word_sets.neighbours_beyond(pairs), "word", "left")
        .select(
            "word",
            (F.col("out_degree") + F.zeroifnull("extra")).alias("degree"),
            "score",
        )
    )
