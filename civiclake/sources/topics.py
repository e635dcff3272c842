"""File-backed and Kafka message topics. Both expose ``msg_offset``, ``sent_at`` and ``payload`` columns."""

import uuid
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.schema import MESSAGE_SCHEMA
from civiclake.sources import storage
from civiclake.sources.inputs import file_stream_options
from civiclake.sources.tables import validate_or_generate_tag


class Topic(Protocol):
    def publish(self, messages: DataFrame, tag: str | None = None) -> None:
        """Publish the ``payload`` column as unkeyed messages. An optional ``position`` column gives their order."""

    def read(self) -> DataFrame:
        """Return all messages currently on the topic."""

    def stream(self, **options: str) -> DataFrame:
        """Return the messages as a stream. A consumer without a checkpoint starts at the earliest offset."""


class FileTopic:
    """A topic in a shared folder, for Spark's file stream source. Each published batch is a Parquet subfolder.

    Publishing is atomic, and a batch is skipped if its tag already exists. A batch's offsets are greater than
    all earlier ones, may have gaps, and follow ``position`` order without requiring a sort.
    Concurrent publishers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def publish(self, messages: DataFrame, tag: str | None = None) -> None:
        tag = validate_or_generate_tag(tag)
        if tag in self._publications():
            return
        base_offset = self._next_offset()
        relative_offset = F.monotonically_increasing_id()
        if "position" in messages.columns:
            relative_offset = F.col("position") - (
                messages.agg(F.min("position")).first()[0] or 0
            )
        offset = (relative_offset + base_offset).alias("msg_offset")
        staging_folder = f"{self.path}/pending-{uuid.uuid4().hex}"
        records = messages.select(
            offset, F.current_timestamp().alias("sent_at"), "payload"
        )
        records.write.options(**storage.PARQUET_COMPRESSION_OPTIONS).parquet(
            staging_folder
        )
        storage.rename(
            self.spark, staging_folder, f"{self.path}/sent-{base_offset:019d}-{tag}"
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(
            *self._publications().values()
        )

    def stream(self, **options: str) -> DataFrame:
        reader = self.spark.readStream.schema(MESSAGE_SCHEMA).options(
            **file_stream_options(self.spark) | options
        )
        return reader.parquet(f"{self.path}/sent-*")

    def _publications(self) -> dict[str, str]:
        """Map each published batch's tag to its folder, oldest first."""
        names = [
            name
            for name in storage.list_folder(self.spark, self.path)
            if name.startswith("sent-")
        ]
        return {name.split("-", 2)[2]: f"{self.path}/{name}" for name in names}

    def _next_offset(self) -> int:
        """Return the next offset. Folder names sort by base offset, so only the last non-empty batch is needed."""
        for folder in reversed(self._publications().values()):
            max_offset = (
                self.spark.read.schema(MESSAGE_SCHEMA)
                .parquet(folder)
                .agg(F.max("msg_offset"))
                .first()[0]
            )
            if max_offset is not None:
                return max_offset + 1
        return 0


class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka`` package.

    Spark's Kafka sink has at-least-once delivery, so a retried publish can produce duplicate messages. The silver
    layer deduplicates them to one row per request.
    """

    def __init__(self, spark: SparkSession, bootstrap_servers: str, name: str):
        self.spark = spark
        self._sink = {"kafka.bootstrap.servers": bootstrap_servers, "topic": name}
        self._source = {
            "kafka.bootstrap.servers": bootstrap_servers,
            "subscribe": name,
            "startingOffsets": "earliest",
        }

    def publish(self, messages: DataFrame, tag: str | None = None) -> None:
        messages.select(F.col("payload").alias("value")).write.format("kafka").options(
            **self._sink
        ).save()

    def read(self) -> DataFrame:
        return from_kafka(
            self.spark.read.format("kafka").options(**self._source).load()
        )

    def stream(self, **options: str) -> DataFrame:
        return from_kafka(
            self.spark.readStream.format("kafka")
            .options(**self._source | options)
            .load()
        )


def from_kafka(records: DataFrame, max_partitions: int = 1 << 16) -> DataFrame:
    """Convert Kafka records to messages, interleaving per-partition offsets so that ``msg_offset`` is unique."""
    return records.select(
        (F.col("offset") * max_partitions + F.col("partition")).alias("msg_offset"),
        F.col("timestamp").alias("sent_at"),
        F.col("value").cast("string").alias("payload"),
    )
