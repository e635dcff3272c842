"""Ingestion: publish records to a message topic, validate them and write the accepted records as CSV."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.operators import messages
from civiclake.schema import EVENT_SCHEMA
from civiclake.sources import storage
from civiclake.sources.csv_files import read_csv, write_csv
from civiclake.sources.tables import validate_or_generate_tag
from civiclake.sources.topics import FileTopic, Topic
from civiclake.streaming.ingest import IngestStream

logger = logging.getLogger(__name__)


class IngestJob:
    """Manages the topic, consumer checkpoint, per-run accepted and rejected messages, and ``validated`` output.

    Rerunning with the same `run_id` resumes the run without publishing duplicates. With a new `run_id`, the
    consumer reads only the messages published since its last checkpoint.
    """

    def __init__(
        self,
        spark: SparkSession,
        out: str,
        run_id: str | None = None,
        topic: Topic | None = None,
    ):
        self.spark = spark
        self.run_id = validate_or_generate_tag(run_id)
        self.topic = topic or FileTopic(spark, f"{out}/topic")
        self.validated_path = f"{out}/validated"
        self.consumer = IngestStream(
            spark, f"{out}/runs/{self.run_id}", checkpoint=f"{out}/checkpoint"
        )
        self._published = f"{out}/runs/{self.run_id}/published"

    def run(
        self,
        records: DataFrame,
        order: Sequence[str],
        canaries: bool = True,
        leading: DataFrame | None = None,
    ) -> dict[str, int]:
        """Ingest the nine event fields of `records` and return the message counts.

        Offsets follow `order` if it is a single unique numeric column, and the DataFrame's row order otherwise.
        Canaries are corrupted copies of the first records; pass `leading` if a small subset is known to contain them.
        If a canary is accepted, the run fails before overwriting the validated output.
        """
        if not storage.has_success_marker(self.spark, self._published):
            self.topic.publish(
                messages.encode(
                    records, position=order[0] if len(order) == 1 else None
                ),
                self.run_id,
            )
            if canaries:
                canary_df = messages.canaries(
                    records if leading is None else leading, order
                )
                self.topic.publish(
                    messages.encode(canary_df), f"{self.run_id}.canaries"
                )
            storage.write_success_marker(self.spark, self._published)
        counts = self.consumer.run(self.topic.stream())
        accepted = self.consumer.accepted.read()
        if canaries and not accepted.filter(messages.has_canary_fault()).isEmpty():
            raise RuntimeError("validation accepted a canary message")
        write_csv(
            accepted.withColumnRenamed("msg_offset", "row_no"), self.validated_path
        )
        logger.info(
            "ingested %(total)d messages: %(accepted)d accepted, %(rejected)d rejected",
            counts,
        )
        return counts

    def verdicts(self) -> DataFrame:
        """Return the validation result of every message in the run, from the validated CSV and the rejected table."""
        accepted = (
            read_validated(self.spark, self.validated_path)
            .drop("row_no")
            .withColumn("accepted", F.lit(True))
        )
        rejected = self.consumer.verdicts().filter("NOT accepted").drop("msg_offset")
        return accepted.unionByName(rejected, allowMissingColumns=True)


def read_validated(spark: SparkSession, path: str) -> DataFrame:
    """Read the validated records. ``row_no`` is each record's topic offset."""
    if not storage.has_success_marker(spark, path):
        raise FileNotFoundError(f"ingestion has not finished writing {path}")
    return read_csv(spark, path, f"row_no bigint, {EVENT_SCHEMA}")
