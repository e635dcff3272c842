"""Reciprocal rank fusion (Cormack, Clarke and Büttcher, 2009)."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.operators.ranking import top_k_per_group
from civiclake.search.documents import CHUNK_KEY


def reciprocal_rank_fusion(
    rankings: Mapping[str, DataFrame],
    k: int = 6,
    rank_constant: int = 60,
    chunk: Sequence[str] = (*CHUNK_KEY, "chunk_id"),
) -> DataFrame:
    """Fuse rankings into the top `k` hits per question, scored by the sum of 1 / (`rank_constant` + rank).

    Each input rank is kept in a column named after its key in `rankings`. Ties are broken by those ranks, in order.
    """
    hits = [
        ranking.select("question_id", *chunk, F.col("rank").alias(name))
        for name, ranking in rankings.items()
    ]
    candidates = (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True), hits
        )
        .groupBy("question_id", *chunk)
        .agg(*[F.min(name).alias(name) for name in rankings])
    )
    score = reduce(
        operator.add,
        [
            F.coalesce(1.0 / (rank_constant + F.col(name)), F.lit(0.0))
            for name in rankings
        ],
    )
    order_by = [F.desc("score"), *[F.asc_nulls_last(name) for name in rankings]]
    return top_k_per_group(
        candidates.withColumn("score", score), ["question_id"], order_by, k
    )
