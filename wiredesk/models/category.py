"""Headline category classification using multinomial naive Bayes on keywords.

Training is a single aggregation. Scoring needs no shuffle, so it can run as a stateless streaming transformation.
"""

from typing import Self

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiredesk.functions.text import DEFAULT_RULE, KeywordRule
from wiredesk.models.base import HASHED_FEATURES, TextModel
from wiredesk.operators.groups import ranking_order, top_k

# The model is sent to every task, so cap its weights at 256 MB.
MAX_WEIGHTS = 2**25


class CategoryModel(TextModel):
    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        rule: KeywordRule = DEFAULT_RULE,
        num_features: int = HASHED_FEATURES,
    ) -> Self:
        """Train on all rows with a non-null ``headline`` and ``category``.

        Raises ``ValueError`` if there are no such rows or the model would exceed ``MAX_WEIGHTS``.
        """
        examples = examples.dropna(subset=["headline", "category"])
        limit = MAX_WEIGHTS // num_features
        counts = top_k(
            examples.groupBy("category").count(),
            ranking_order("count", "category"),
            limit + 1,
        )
        categories = [row.category for row in counts.collect()]
        if not 0 < len(categories) <= limit:
            raise ValueError(
                f"a category model with {num_features} features needs examples of 1 to {limit} categories"
            )

        hashing_tf = HashingTF(
            inputCol="words", outputCol="features", numFeatures=num_features
        )
        labelled = examples.select(
            rule.keyword_set("headline").alias("words"),
            (F.array_position(F.lit(categories), F.col("category")) - 1).alias("label"),
        )
        nb_model = NaiveBayes(
            smoothing=0.3, rawPredictionCol="", probabilityCol=""
        ).fit(hashing_tf.transform(labelled))
        label_converter = IndexToString(
            inputCol="prediction", outputCol="predicted", labels=categories
        )
        return cls(PipelineModel([hashing_tf, nb_model, label_converter]), rule)

    def _score(self, df: DataFrame) -> DataFrame:
        words = self.rule.keyword_set(F.coalesce("headline", F.lit("")))
        return self.pipeline.transform(df.withColumn("words", words))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``predicted`` column. Headlines without keywords get the most frequent category."""
        return self._score(df).select(*df.columns, "predicted")

    def fill(self, df: DataFrame) -> DataFrame:
        """Impute missing categories.

        Adds ``suggested`` (the prediction, or null without keywords) and ``filled`` (the existing category, or the
        suggestion if the category is null or empty).
        """
        suggested = F.when(F.size("words") > 0, F.col("predicted"))
        filled = F.coalesce(F.nullif("category", F.lit("")), "suggested")
        return (
            self._score(df)
            .select(*df.columns, suggested.alias("suggested"))
            .withColumn("filled", filled)
        )


def accuracy_by_category(predictions: DataFrame) -> DataFrame:
    """Compute ``test_rows`` and ``accuracy`` per category, weighting each prediction by ``copies``."""
    correct_count = F.when(
        F.col("predicted") == F.col("category"), F.col("copies")
    ).otherwise(0)
    return predictions.groupBy("category").agg(
        F.sum("copies").alias("test_rows"),
        (F.sum(correct_count) / F.sum("copies")).alias("accuracy"),
    )
