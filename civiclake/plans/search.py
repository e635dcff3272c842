"""The search job: index the events, answer a table of questions, and prepare prompts and metrics."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.runtime import run_concurrently
from civiclake.search import answers
from civiclake.search.embedding import Embedder
from civiclake.search.index import SearchIndex
from civiclake.search.rerank import PairModel, WordOverlapModel
from civiclake.sources.tables import Table

logger = logging.getLogger(__name__)


class SearchJob:
    """Manages the ``index`` and the ``hits``, ``prompts`` and ``metrics`` tables. A rerun overwrites them.

    A run answers all its questions in one pass. Enable `postings` if the index will serve many subsequent searches.
    """

    def __init__(
        self,
        spark: SparkSession,
        out: str,
        embedder: Embedder,
        pair_model: PairModel = WordOverlapModel(),
        postings: bool = False,
    ):
        self.spark = spark
        self.pair_model = pair_model
        self.index = SearchIndex(spark, f"{out}/index", embedder, postings=postings)
        self.hits = Table(spark, f"{out}/hits")
        self.prompts = Table(spark, f"{out}/prompts")
        self.metrics = Table(spark, f"{out}/metrics")

    def run(self, records: DataFrame, questions: DataFrame) -> None:
        self.index.rebuild(records)
        self.answer(questions)

    def answer(self, questions: DataFrame) -> None:
        """Answer questions (``question_id``, ``question``) from the persisted index. No language model is called."""
        self.hits.overwrite(self.index.searcher().answer(questions, self.pair_model))
        hits = self.hits.read()
        run_concurrently(
            self.spark,
            lambda: self.prompts.overwrite(answers.prompts(questions, hits)),
            lambda: self.metrics.overwrite(answers.metrics(questions, hits)),
        )

    def report(self) -> dict[str, int]:
        """Return the counts of chunks, questions, and questions with weak retrieval results."""
        question_count, weak_count = (
            self.metrics.read().agg(F.count("*"), F.count_if(~F.col("good"))).first()
        )
        chunk_count = self.index.snapshot().read("chunks").count()
        report = {
            "chunks": chunk_count,
            "questions": question_count,
            "weak_questions": weak_count,
        }
        logger.info(
            "answered %(questions)d questions from %(chunks)d chunks, %(weak_questions)d of them weakly",
            report,
        )
        return report
