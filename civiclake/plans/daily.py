"""The daily pipeline: ingestion, lakehouse, quality gate and search as one restartable application."""

import logging
import time
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.plans.ingest import IngestJob, read_validated
from civiclake.plans.lakehouse import Lakehouse
from civiclake.plans.quality_gate import QualityGate
from civiclake.plans.search import SearchJob
from civiclake.runtime import scratch_scope, create_small_df
from civiclake.schema import FIELDS
from civiclake.search.embedding import Embedder
from civiclake.search.rerank import PairModel, WordOverlapModel
from civiclake.sources.tables import Table, validate_or_generate_tag
from civiclake.sources.topics import Topic

logger = logging.getLogger(__name__)

_LEDGER_SCHEMA = (
    "run_id string, task_no int, task string, status string, rows_out bigint"
)


class Outcome(NamedTuple):
    status: str
    rows_out: int | None


class DailyRun:
    """Records each task's outcome in a ledger as it finishes. A restart with the same `run_id` skips recorded tasks."""

    def __init__(
        self,
        spark: SparkSession,
        out: str,
        embedder: Embedder,
        pair_model: PairModel = WordOverlapModel(),
        run_id: str | None = None,
        topic: Topic | None = None,
        retry_seconds: float = 60,
    ):
        self.spark = spark
        self.run_id = validate_or_generate_tag(run_id)
        self.retry_seconds = retry_seconds
        self.ingest = IngestJob(spark, f"{out}/ingest", self.run_id, topic)
        self.lakehouse = Lakehouse(spark, f"{out}/lakehouse")
        self.gate = QualityGate(spark, f"{out}/quality", self.run_id)
        self.search = SearchJob(
            spark, f"{out}/search/{self.run_id}", embedder, pair_model
        )
        self._ledger = Table(spark, f"{out}/tasks", schema=_LEDGER_SCHEMA)

    def run(
        self, export: DataFrame, changes: DataFrame | None, questions: DataFrame
    ) -> bool:
        """Run the tasks in order and return whether all succeeded. Search is skipped if the quality gate fails.

        The quality gate and search read the raw export, not the validated records. Each run has its own search
        directory, so a failed run has no answers rather than stale ones from an earlier run.
        """

        def ingest() -> Outcome:
            counts = self.ingest.run(export.select("row_no", *FIELDS), ["row_no"])
            return Outcome("success", counts["accepted"])

        def lakehouse() -> Outcome:
            report = self.lakehouse.run(
                read_validated(self.spark, self.ingest.validated_path), changes
            )
            return Outcome("success", report["rows"]["silver"])

        def quality_gate() -> Outcome:
            result = self.gate.run(export)
            return Outcome("success" if result.passed else "failed", result.rows)

        def rag() -> Outcome:
            self.search.run(export, questions)
            return Outcome("success", self.search.report()["chunks"])

        task_statuses = dict(self.tasks().select("task", "status").collect())
        all_succeeded = True
        for task_no, task in enumerate((ingest, lakehouse, quality_gate, rag), start=1):
            name = task.__name__
            if name not in task_statuses:
                outcome = (
                    self._with_one_retry(task)
                    if all_succeeded
                    else Outcome("skipped", None)
                )
                entry = create_small_df(
                    self.spark, [(self.run_id, task_no, name, *outcome)], _LEDGER_SCHEMA
                )
                self._ledger.append(entry, f"{self.run_id}.{name}")
                task_statuses[name] = outcome.status
            logger.info("task %s: %s", name, task_statuses[name])
            all_succeeded = all_succeeded and task_statuses[name] == "success"
        return all_succeeded

    def tasks(self) -> DataFrame:
        """Return the ledger entries for this run."""
        return self._ledger.read().filter(F.col("run_id") == self.run_id).drop("run_id")

    def _with_one_retry(self, task: Callable[[], Outcome]) -> Outcome:
        with scratch_scope():
            try:
                return task()
            except Exception:
                logger.exception(
                    "task %s broke off; trying once more in %s s",
                    task.__name__,
                    self.retry_seconds,
                )
            time.sleep(self.retry_seconds)
            return task()
