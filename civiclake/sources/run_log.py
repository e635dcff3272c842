"""Append-only JSON Lines log of the start and outcome of each job run."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.schema import RUN_LOG_SCHEMA
from civiclake.sources.tables import Table

_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def run_uuid(*parts: Column) -> Column:
    """Build a name-based (version 3) UUID, which is deterministic across task and job retries."""
    digest = F.md5(F.concat_ws("/", *parts))
    return F.regexp_replace(
        digest, r"(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )


@dataclass(frozen=True)
class RunLog:
    spark: SparkSession
    path: str
    namespace: str = "civiclake"
    producer: str = "civiclake"

    def __post_init__(self) -> None:
        if not (self.namespace and self.producer):
            raise ValueError("a run log needs a namespace and a producer")

    def read(self) -> DataFrame:
        return self._table().read()

    def append(self, events: DataFrame, tag: str | None = None) -> None:
        self._table().append(events, tag)

    def record(self, job_name: str, runs: DataFrame, tag: str | None = None) -> None:
        """Append a START event, then a COMPLETE or FAIL event, for each row of `runs` (``run_id``, ``passed``)."""
        event_types = F.array(
            F.lit("START"), F.when(F.col("passed"), "COMPLETE").otherwise("FAIL")
        )
        events = runs.select(
            F.lit(datetime.now(UTC)).alias("event_time"),
            F.explode(event_types).alias("event_type"),
            F.struct("run_id").alias("run"),
            F.struct(
                F.lit(self.namespace).alias("namespace"), F.lit(job_name).alias("name")
            ).alias("job"),
            F.lit(self.producer).alias("producer"),
        )
        self.append(events, tag)

    def _table(self) -> Table:
        return Table(
            self.spark,
            self.path,
            file_format="json",
            schema=RUN_LOG_SCHEMA,
            options=_JSON_OPTIONS,
        )
