"""Streaming validation of the event topic, with hourly validation metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.operators.messages import validate_messages
from civiclake.operators.validation import validation_counts
from civiclake.runtime import cached
from civiclake.schema import EVENT_SCHEMA, FIELDS
from civiclake.sources.tables import Table
from civiclake.streaming.consumer import consume


class IngestStream:
    """Routes each message to ``accepted`` or ``rejected``. Rejected rows include the raw payload and first error."""

    def __init__(self, spark: SparkSession, out: str, checkpoint: str | None = None):
        self.checkpoint = checkpoint or f"{out}/checkpoint"
        self.accepted = Table(
            spark, f"{out}/accepted", schema=f"msg_offset bigint, {EVENT_SCHEMA}"
        )
        self.rejected = Table(
            spark,
            f"{out}/rejected",
            schema=f"msg_offset bigint, {EVENT_SCHEMA}, error_field string, error_rule string, payload string",
        )

    def run(self, messages: DataFrame, interval: str | None = None) -> dict[str, int]:
        """Consume the messages and return ``total``, ``accepted`` and ``rejected`` counts over all stored rows."""
        validated = validate_messages(messages.select("msg_offset", "payload"))
        records = validated.withColumn(
            "payload", F.when(~F.col("accepted"), F.col("payload"))
        )
        consume(records, self.checkpoint, self._store, interval)
        return self.verdicts().agg(*validation_counts()).first().asDict()

    def verdicts(self) -> DataFrame:
        """Return the union of accepted and rejected rows, with an ``accepted`` flag."""
        accepted = self.accepted.read().withColumn("accepted", F.lit(True))
        rejected = (
            self.rejected.read().withColumn("accepted", F.lit(False)).drop("payload")
        )
        return accepted.unionByName(rejected, allowMissingColumns=True)

    def _store(self, batch: DataFrame, tag: str) -> None:
        with cached(batch):
            accepted = batch.filter("accepted").select("msg_offset", *FIELDS)
            rejected = batch.filter("NOT accepted").select(
                "msg_offset", *FIELDS, "error_field", "error_rule", "payload"
            )
            self.accepted.append(accepted, tag)
            self.rejected.append(rejected, tag)


class HourlyCountStream:
    """Maintains ``counts`` of total, accepted, rejected and malformed messages per UTC hour of ``sent_at``."""

    def __init__(self, spark: SparkSession, out: str):
        self.checkpoint = f"{out}/checkpoint"
        self.counts = Table(
            spark,
            f"{out}/hourly_counts",
            key=["window_start"],
            schema="window_start timestamp, total bigint, accepted bigint, rejected bigint, malformed bigint",
        )

    def run(self, messages: DataFrame, interval: str | None = None) -> None:
        """Update the counts. There is no watermark: late messages always count, and state is only one row per hour."""
        hourly_counts = (
            validate_messages(messages)
            .groupBy(F.window("sent_at", "1 hour"))
            .agg(
                *validation_counts(),
                F.count_if(~F.col("well_formed")).alias("malformed"),
            )
        )
        updates = hourly_counts.withColumn("window_start", F.col("window.start")).drop(
            "window"
        )
        consume(updates, self.checkpoint, self.counts.upsert, interval, stateful=True)
