"""Streaming search jobs: incremental event indexing and question answering."""

from pyspark.sql import DataFrame, SparkSession

from civiclake.operators.messages import accepted_events
from civiclake.runtime import materialize
from civiclake.schema import KEY
from civiclake.search.embedding import Embedder
from civiclake.search.index import SearchIndex
from civiclake.search.rerank import PairModel, WordOverlapModel
from civiclake.sources.tables import Table
from civiclake.streaming.consumer import (
    has_replacements,
    consume,
    first_per_key_changes,
)


class IndexStream:
    """Maintains a search ``index`` over each request's accepted message with the lowest offset."""

    def __init__(self, spark: SparkSession, out: str, embedder: Embedder):
        self.checkpoint = f"{out}/checkpoint"
        self.index = SearchIndex(spark, f"{out}/index", embedder)

    def run(self, messages: DataFrame, interval: str | None = None) -> None:
        events = accepted_events(messages).withColumnRenamed("msg_offset", "row_no")
        consume(
            first_per_key_changes(events, [KEY], "row_no"),
            self.checkpoint,
            self._store,
            interval,
            stateful=True,
        )

    def _store(self, changes: DataFrame, tag: str) -> None:
        write = self.index.replace if has_replacements(changes) else self.index.add
        write(changes, tag)


class AnswerStream:
    """Searches the current index for each incoming question and appends the hits to ``answers`` exactly once."""

    def __init__(
        self,
        spark: SparkSession,
        out: str,
        index: SearchIndex,
        pair_model: PairModel = WordOverlapModel(),
    ):
        self.checkpoint = f"{out}/checkpoint"
        self.index = index
        self.pair_model = pair_model
        self.answers = Table(
            spark,
            f"{out}/answers",
            schema="question_id bigint, rank int, chunk_id string, score double, text string",
        )

    def run(self, questions: DataFrame, interval: str | None = None) -> None:
        consume(questions, self.checkpoint, self._store, interval)

    def _store(self, questions: DataFrame, tag: str) -> None:
        if not self.answers.has(tag):
            hits = self.index.searcher().answer(
                materialize(questions, self.index.spark), self.pair_model
            )
            self.answers.append(
                hits.select("question_id", "rank", "chunk_id", "score", "text"), tag
            )
