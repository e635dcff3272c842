"""A reranker trained on relevance labels, using logistic regression over question-text similarity features."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.text import null_to_empty, words
from civiclake.functions.vectors import dot
from civiclake.operators.skew import hash_bucket
from civiclake.runtime import materialize, run_concurrently, create_small_df
from civiclake.search.embedding import Embedder
from civiclake.search.lookup import extract_request_ids
from civiclake.search.rerank import word_share
from civiclake.sources.tables import Table

FEATURES = (
    "word_share",
    "similarity",
    "share_by_similarity",
    "question_length",
    "names_an_id",
    "names_this_id",
)


def with_features(pairs: DataFrame, embedder: Embedder) -> DataFrame:
    """Add a ``features`` array column, in `FEATURES` order, to (``question``, ``text``) pairs."""
    embedded_df = embedder.embed(
        embedder.embed(pairs, "question").withColumnRenamed("embedding", "_meaning"),
        "text",
    )
    similarity_df = embedded_df.withColumns(
        {"_share": word_share(), "_similarity": dot("_meaning", "embedding")}
    )
    mentioned_ids = extract_request_ids(null_to_empty("question"))
    features = F.array(
        "_share",
        "_similarity",
        F.col("_share") * F.col("_similarity"),
        F.log1p(F.size(words("question"))),
        (F.size(mentioned_ids) > 0).cast("double"),
        F.arrays_overlap(
            mentioned_ids, extract_request_ids(null_to_empty("text"))
        ).cast("double"),
    )
    return similarity_df.select(*pairs.columns, features.alias("features"))


@dataclass(frozen=True)
class LearnedPairModel:
    """Predicts the probability that a pair is relevant. `coefficients` has one per feature, then the intercept."""

    embedder: Embedder
    coefficients: Sequence[float]

    def score(self, pairs: DataFrame) -> DataFrame:
        scored_df = with_features(pairs, self.embedder).withColumn(
            "score", _predict_probability(F.lit(list(self.coefficients)))
        )
        return scored_df.drop("features")

    def save(self, table: Table) -> None:
        rows = list(zip((*FEATURES, "intercept"), self.coefficients))
        table.overwrite(
            create_small_df(
                table.spark, rows, "feature string, coefficient double"
            ).coalesce(1)
        )

    @classmethod
    def load(cls, table: Table, embedder: Embedder) -> "LearnedPairModel":
        coefficients_by_name = dict(table.read().collect())
        return cls(
            embedder, [coefficients_by_name[name] for name in (*FEATURES, "intercept")]
        )


def train(
    pairs: DataFrame, embedder: Embedder, num_folds: int = 4
) -> tuple[LearnedPairModel, DataFrame]:
    """Train on the pairs that have a ``label``. Returns the model and all pairs with an out-of-fold ``score``.

    Pairs are hashed into folds by question, and each fold is scored by a model trained on the others. This prevents
    label leakage between pairs that share a question.
    """
    fold = F.col("fold")
    features_df = with_features(pairs, embedder).drop("question", "text")
    examples_df = materialize(
        features_df.withColumn("fold", hash_bucket(num_folds, "question_id"))
    )
    labelled_df = examples_df.filter(F.col("label").isNotNull())
    training_sets = [
        labelled_df,
        *[labelled_df.filter(fold != held_out) for held_out in range(num_folds)],
    ]
    full_coefficients, *fold_coefficients = run_concurrently(
        pairs.sparkSession,
        *[partial(_fit_logistic_regression, train_df) for train_df in training_sets]
    )
    out_of_fold_coefficients = F.array(
        [F.lit(coefficients) for coefficients in fold_coefficients]
    )[fold]
    scored_df = examples_df.withColumn(
        "score", _predict_probability(out_of_fold_coefficients)
    ).drop("features", "fold")
    return LearnedPairModel(embedder, full_coefficients), scored_df


def _fit_logistic_regression(examples: DataFrame) -> list[float]:
    num_positive, num_negative = examples.agg(
        F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    ).first()
    if not num_positive or not num_negative:
        return [0.0] * len(FEATURES) + [
            math.log((num_positive + 1) / (num_negative + 1))
        ]
    train_df = examples.select("label", array_to_vector("features").alias("features"))
    model = LogisticRegression(regParam=0.001, tol=1e-3).fit(train_df)
    return [*model.coefficients.toArray().tolist(), model.intercept]


def _predict_probability(coefficients: Column) -> Column:
    return 1 / (1 + F.exp(-dot(F.array_append("features", 1.0), coefficients)))
