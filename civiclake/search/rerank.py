"""Reranking models for question-text pairs. They are expensive, so only a few candidates per question are scored."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from civiclake.functions.text import null_to_empty, words
from civiclake.operators.ranking import top_k_per_group


class PairModel(Protocol):
    def score(self, pairs: DataFrame) -> DataFrame:
        """Add a ``score`` column with the relevance of each ``text`` to its ``question``."""


def word_share(
    question: Column | str = "question", text: Column | str = "text"
) -> Column:
    """Return the fraction of the question's distinct words that occur in the text, or 0 if it has no words."""
    question_words = F.array_distinct(words(question))
    return F.coalesce(
        F.try_divide(
            F.size(F.array_intersect(question_words, words(text))),
            F.size(question_words),
        ),
        F.lit(0.0),
    )


@dataclass(frozen=True)
class WordOverlapModel:
    """The default pair model, which needs no pretrained weights. See `word_share`."""

    def score(self, pairs: DataFrame) -> DataFrame:
        return pairs.withColumn("score", word_share())


@dataclass(frozen=True)
class BatchPairModel:
    """Runs any Python model on the executors.

    `load` is called once per Python worker and returns a function from arrays of questions and texts to scores.
    """

    load: Callable[[], Callable[[np.ndarray, np.ndarray], np.ndarray]]
    batch_size: int = 256

    def score(self, pairs: DataFrame) -> DataFrame:
        predict = predict_batch_udf(
            self.load, return_type=DoubleType(), batch_size=self.batch_size
        )
        return pairs.withColumn(
            "score", predict(null_to_empty("question"), null_to_empty("text"))
        )


def rerank(
    pairs: DataFrame, model: PairModel, tie_breakers: Sequence[str], k: int = 3
) -> DataFrame:
    """Return the top `k` pairs per question, ordered by model score and then by the `tie_breakers` columns."""
    return top_k_per_group(
        model.score(pairs), ["question_id"], [F.desc("score"), *tie_breakers], k
    )
