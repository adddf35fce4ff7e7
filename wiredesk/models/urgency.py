"""Headline urgency scoring using naive Bayes on keywords, excluding the breaking-news marker.

Logistic regression ranks held-out headlines only marginally better and needs dozens of passes over the training data.
"""

from typing import Self

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiredesk.functions.text import DEFAULT_RULE, KeywordRule, is_breaking
from wiredesk.models.base import HASHED_FEATURES, TextModel

# Additive smoothing pseudocount per word and class, so that rare words have little effect on the score.
SMOOTHING = 25.0


def _feature_words(rule: KeywordRule) -> Column:
    """Return the distinct keywords, excluding a breaking headline's first token to prevent label leakage."""
    has_marker = is_breaking("headline")
    words = F.filter(
        rule.tokens("headline"),
        lambda token, index: rule.accepts(token) & ((index > 0) | ~has_marker),
    )
    return F.array_distinct(F.coalesce(words, F.array()))


class UrgencyModel(TextModel):
    @classmethod
    def fit(
        cls,
        headlines: DataFrame,
        rule: KeywordRule = DEFAULT_RULE,
        num_features: int = HASHED_FEATURES,
    ) -> Self:
        """Train on all non-null headlines with balanced class weights."""
        labelled = headlines.filter(F.isnotnull("headline")).withColumn(
            "label", is_breaking("headline").cast("int")
        )
        class_counts = dict(labelled.groupBy("label").count().collect())
        class_weights = F.lit(
            [
                sum(class_counts.values()) / 2 / class_counts.get(label, 1)
                for label in (0, 1)
            ]
        )
        weight = class_weights[F.col("label")].alias("weight")
        examples = labelled.select("label", _feature_words(rule).alias("words"), weight)
        # One empty example per class keeps the model binary even if the training data contains only one class.
        placeholders = headlines.sparkSession.range(2, numPartitions=1).select(
            "id", F.array(), F.lit(1.0)
        )
        stages = [
            HashingTF(inputCol="words", outputCol="features", numFeatures=num_features),
            NaiveBayes(weightCol="weight", smoothing=SMOOTHING),
        ]
        return cls(Pipeline(stages=stages).fit(examples.union(placeholders)), rule)

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``score`` column from 0 to 1. Above 0.5, the words are more typical of breaking than regular news."""
        scored = self.pipeline.transform(
            df.withColumn("words", _feature_words(self.rule))
        )
        return scored.select(
            *df.columns, vector_to_array("probability")[1].alias("score")
        )
