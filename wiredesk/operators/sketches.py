"""Probabilistic sketches that estimate keyword cardinality and frequency without the vocabulary or the headlines."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiredesk.functions.clock import utc_date
from wiredesk.functions.text import DEFAULT_RULE, KeywordRule
from wiredesk.operators.counts import keyword_counts, explode_keywords
from wiredesk.operators.groups import global_aggregate

# HyperLogLog with 2^14 registers takes about 8 KB and has a standard error of 0.8%.
HLL_PRECISION = 14


def vocabulary_sketches(
    events: DataFrame, rule: KeywordRule = DEFAULT_RULE
) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of the keywords per date and category."""
    return (
        explode_keywords(events, rule)
        .groupBy(utc_date("event_time").alias("event_date"), "category")
        .agg(F.hll_sketch_agg("word", HLL_PRECISION).alias("sketch"))
    )


def vocabulary_sizes(sketches: DataFrame) -> DataFrame:
    """Estimate the number of distinct keywords per date and category, per category, and in total."""
    level = F.when(F.grouping("event_date") == 0, "day_category").when(
        F.grouping("category") == 0, "category"
    )
    return (
        sketches.rollup("category", "event_date")
        .agg(
            level.otherwise("total").alias("level"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_words"),
        )
        .select("level", "event_date", "category", "distinct_words")
    )


@dataclass(frozen=True)
class CountMinSketch:
    """Daily count-min sketches (Cormode and Muthukrishnan, 2005), stored as tables of their non-zero counters.

    The sketch never underestimates. With probability ``confidence`` it overestimates by at most ``error`` times
    the daily total. Each day takes at most ``depth * width`` rows, regardless of vocabulary size.
    """

    error: float = 0.0001
    confidence: float = 0.997

    @property
    def width(self) -> int:
        return math.ceil(math.e / self.error)

    @property
    def depth(self) -> int:
        return math.ceil(-math.log(1 - self.confidence))

    def _counters(self) -> Column:
        """Return the counter indices that ``word`` hashes to, one per layer."""
        buckets = [
            F.pmod(F.xxhash64(F.lit(layer), "word"), self.width)
            for layer in range(self.depth)
        ]
        return F.array(
            *[layer * self.width + bucket for layer, bucket in enumerate(buckets)]
        )

    def build(self, events: DataFrame, rule: KeywordRule = DEFAULT_RULE) -> DataFrame:
        """Build the daily sketches as rows of ``event_date``, ``counter`` index and counter value ``n``."""
        return (
            keyword_counts(
                events, rule, by=[utc_date("event_time").alias("event_date")]
            )
            .withColumn("counter", F.explode(self._counters()))
            .groupBy("event_date", "counter")
            .agg(F.sum("freq").alias("n"))
        )

    def look_up(self, sketches: DataFrame, words: DataFrame) -> DataFrame:
        """Return the frequency ``estimate`` of each ``word`` per sketched date, with that date's exact ``total``."""
        # Each occurrence increments exactly one counter in the first layer, so that layer sums to the total.
        totals = (
            sketches.filter(F.col("counter") < self.width)
            .groupBy("event_date")
            .agg(F.sum("n").alias("total"))
        )
        return (
            words.withColumn(
                "dates",
                global_aggregate(
                    totals, F.collect_list(F.struct("event_date", "total"))
                ),
            )
            .select("word", F.inline("dates"))
            .withColumn("counter", F.explode(self._counters()))
            .join(sketches, ["event_date", "counter"], "left")
            .groupBy("event_date", "word", "total")
            .agg(F.min(F.zeroifnull("n")).alias("estimate"))
            .select("event_date", "word", "estimate", "total")
        )
