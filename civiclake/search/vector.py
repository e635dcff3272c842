"""Exact vector search by cosine similarity."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.search.arrays import to_matrix, normalize_rows
from civiclake.search.scan import best_chunks


def find_nearest_chunks(
    questions: DataFrame, vectors: DataFrame, k: int = 6
) -> DataFrame:
    """Return the top `k` chunks per question, with the cosine similarity of their ``embedding`` as ``score``.

    A zero vector has similarity 0 with everything. Other columns of `vectors` are passed through to the hits.
    """
    is_packed = dict(questions.dtypes)["embedding"] == "binary"
    return best_chunks(
        questions.withColumnRenamed("embedding", "features"),
        vectors.withColumnRenamed("embedding", "features"),
        _make_cosine_scorer,
        question_bytes=F.length("features") if is_packed else 4 * F.size("features"),
        k=k,
        decimals=6,
    )


def _make_cosine_scorer(questions: pa.Array) -> Callable[[pa.Array], np.ndarray]:
    normalized_questions = normalize_rows(to_matrix(questions))
    return lambda chunks: normalized_questions @ normalize_rows(to_matrix(chunks)).T
