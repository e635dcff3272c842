"""Exact top-k search in one pass over the corpus.

Each task scores its partition of the chunks against the questions and emits only its top `k` per question, so
the shuffle holds tasks x questions x k rows regardless of corpus size.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from civiclake.operators.ranking import top_k_per_group
from civiclake.operators.skew import explode_buckets, hash_bucket
from civiclake.runtime import materialize
from civiclake.search.arrays import to_contiguous_array
from civiclake.search.documents import CHUNK_KEY

# Given the questions' features, returns a function from chunks' features to a questions x chunks score matrix.
Scorer = Callable[[pa.Array], Callable[[pa.Array], np.ndarray]]

# Per-task limits, which also cap the broadcast size. A question's size includes the hits retained for it.
QUESTION_BYTES_PER_TASK = 64 << 20
CHUNKS_PER_TILE = 50_000
_BYTES_OF_HITS = 1024

# Number of questions scored together. Up to this many can be sized without materializing them.
QUESTIONS_PER_GROUP = 1024

_TILE_KEY = 50_000

_TILE_KEY = ["_lane", "_shard"]
_SCORES_AT_ONCE = 1 << 22
_HIT_SORT_KEYS = [
    ("question_id", "ascending"),
    ("level", "descending"),
    *[(name, "ascending") for name in CHUNK_KEY],
]


def best_chunks(
    questions: DataFrame,
    corpus: DataFrame,
    scorer: Scorer,
    question_bytes: Column,
    k: int,
    decimals: int,
) -> DataFrame:
    """Return the top `k` chunks per question, as ``question_id``, ``rank``, ``score`` and the corpus's own columns.

    Both tables have a ``features`` column for `scorer`. Scores are compared at `decimals` places, so floating-point
    summation order can't affect the ranking, and ties are broken by corpus order.

    If all questions fit in one task, they are broadcast and the corpus is not shuffled. Otherwise both sides are
    hash-partitioned into tiles of bounded size. The cost is questions x chunks, which only approximate search avoids.
    """
    passthrough_fields = [field for field in corpus.schema if field.name != "features"]
    schema = (
        StructType([*passthrough_fields, questions.schema["question_id"]])
        .add("score", "double")
        .add("level", "double")
    )
    schema = schema.toNullable()

    def search_partition(
        question_table: pa.Table, batches: Iterable[pa.RecordBatch]
    ) -> pa.Table:
        offsets = range(0, len(question_table), QUESTIONS_PER_GROUP)
        accumulators = [
            _TopKAccumulator(
                question_table.slice(offset, QUESTIONS_PER_GROUP), scorer, k, decimals
            )
            for offset in offsets
        ]
        for batch in batches:
            sorted_batch = batch.sort_by([(name, "ascending") for name in CHUNK_KEY])
            for accumulator in accumulators:
                accumulator.offer(sorted_batch)
        hit_tables = [
            accumulator.hits()
            for accumulator in accumulators
            if accumulator.best is not None
        ]
        return (
            pa.concat_tables(hit_tables)
            if hit_tables
            else to_arrow_schema(schema).empty_table()
        )

    questions = questions.select(
        "question_id", "features", (question_bytes + _BYTES_OF_HITS).alias("bytes")
    )
    if (question_table := _collect_if_small(questions)) is None:
        questions = materialize(questions)
        num_question_buckets = math.ceil(
            questions.agg(F.sum("bytes")).first()[0] / QUESTION_BYTES_PER_TASK
        )
        question_table = questions.toArrow() if num_question_buckets == 1 else None
    if question_table is None:
        hits = _search_in_tiles(
            questions,
            materialize(corpus),
            num_question_buckets,
            search_partition,
            schema,
        )
    else:
        broadcast_questions = corpus.sparkSession.sparkContext.broadcast(question_table)
        hits = corpus.mapInArrow(
            lambda batches: iter(
                search_partition(broadcast_questions.value, batches).to_batches()
            ),
            schema,
        )
    return top_k_per_group(
        hits, ["question_id"], [F.desc("level"), *CHUNK_KEY], k
    ).drop("level")


def top_k_per_row(
    scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, column and value of each row's top `k` scores. Ties go to the lower column. Mutates `scores`."""
    rows = np.arange(len(scores))
    columns, values = [], []
    for _ in range(min(k, scores.shape[1])):
        columns.append(scores.argmax(axis=1))
        values.append(scores[rows, columns[-1]])
        scores[rows, columns[-1]] = -np.inf
    return np.tile(rows, len(columns)), np.concatenate(columns), np.concatenate(values)


def _collect_if_small(questions: DataFrame) -> pa.Table | None:
    """Collect the questions if they are few and small, else return None. Never fetches more than fits in one task."""
    is_small = F.col("bytes") <= QUESTION_BYTES_PER_TASK // (QUESTIONS_PER_GROUP + 1)
    collected = (
        questions.withColumn("features", F.when(is_small, F.col("features")))
        .limit(QUESTIONS_PER_GROUP + 1)
        .toArrow()
    )
    return (
        collected
        if len(collected) <= QUESTIONS_PER_GROUP
        and not collected["features"].null_count
        else None
    )


def _search_in_tiles(
    questions: DataFrame,
    corpus: DataFrame,
    num_question_buckets: int,
    search_fn: Callable,
    schema: StructType,
) -> DataFrame:
    """Search every corpus shard with every bucket of questions. Both inputs should already be materialized."""
    num_shards = corpus.count() // CHUNKS_PER_TILE + 1
    tiled_questions = questions.withColumns(
        {
            "_lane": hash_bucket(num_question_buckets, "question_id"),
            "_shard": explode_buckets(num_shards),
        }
    )
    tiled_chunks = corpus.withColumns(
        {
            "_lane": explode_buckets(num_question_buckets),
            "_shard": hash_bucket(num_shards, *CHUNK_KEY),
        }
    )
    tiles = tiled_questions.groupBy(_TILE_KEY).cogroup(tiled_chunks.groupBy(_TILE_KEY))
    return tiles.applyInArrow(
        lambda left, right: search_fn(left, right.drop_columns(_TILE_KEY).to_batches()),
        schema,
    )


class _TopKAccumulator:
    """Tracks a task's top-k hits for a group of questions.

    The k-th best score so far serves as a threshold, which avoids sorting most batches.
    """

    def __init__(self, questions: pa.Table, scorer: Scorer, k: int, decimals: int):
        self._ids = questions["question_id"]
        self._score = scorer(to_contiguous_array(questions["features"]))
        self._k, self._decimals = k, decimals
        self._bars = np.full(len(questions), -np.inf)
        self.best: pa.Table | None = None

    def offer(self, chunks: pa.RecordBatch) -> None:
        """Score `chunks` and update the top-k hits. The chunks must be in corpus order."""
        batch_size = max(1, _SCORES_AT_ONCE // len(self._ids))
        for offset in range(0, len(chunks), batch_size):
            self._keep_best(self._contenders(chunks.slice(offset, batch_size)))

    def hits(self) -> pa.Table:
        """Return the top-k hits, replacing each question's index within the group with its id."""
        ids = self._ids.take(self.best["question_id"])
        return self.best.set_column(
            self.best.schema.get_field_index("question_id"), "question_id", ids
        )

    def _contenders(self, chunks: pa.RecordBatch) -> pa.Table:
        scores = self._score(chunks["features"])
        qualifying_rows = np.flatnonzero(
            scores.max(axis=1).round(self._decimals) >= self._bars
        )
        rows, columns, rounded_scores = top_k_per_row(
            scores[qualifying_rows].round(self._decimals), self._k
        )
        return (
            pa.table(chunks.drop_columns("features").take(columns))
            .append_column("question_id", pa.array(qualifying_rows[rows]))
            .append_column("score", pa.array(scores[qualifying_rows[rows], columns]))
            .append_column("level", pa.array(rounded_scores))
        )

    def _keep_best(self, candidates: pa.Table) -> None:
        ranked = (
            candidates
            if self.best is None
            else pa.concat_tables([self.best, candidates])
        ).sort_by(_HIT_SORT_KEYS)
        question_indices = ranked["question_id"].to_numpy()
        ranks = np.arange(1, len(ranked) + 1) - np.searchsorted(
            question_indices, question_indices
        )
        self._bars[question_indices[ranks == self._k]] = ranked["level"].to_numpy()[
            ranks == self._k
        ]
        self.best = ranked.filter(ranks <= self._k)
