"""Queries that stream a table until all available input is processed, then return the job's stored output."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.queries.lakehouse import silver_rows
from civiclake.queries.search import word_vectors
from civiclake.runtime import scratch_dir
from civiclake.schema import KEY
from civiclake.search.documents import CHUNK_KEY
from civiclake.search.index import SearchIndex
from civiclake.sources.inputs import read_table, stream_table
from civiclake.streaming.ingest import HourlyCountStream, IngestStream
from civiclake.streaming.lakehouse import GoldStream, SilverStream, UpsertStream
from civiclake.streaming.quality import ConsistencyAlertStream, QualityStream
from civiclake.streaming.search import AnswerStream, IndexStream

logger = logging.getLogger(__name__)


def _read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "event_messages", spread=True)


def stream_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every message from the accepted and rejected tables with its validation result."""
    job = IngestStream(spark, scratch_dir(spark, "stream"))
    logger.info("messages consumed: %s", job.run(_read_message_stream(spark, data_dir)))
    return job.verdicts()


def stream_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, accepted, rejected and malformed message counts per hour."""
    job = HourlyCountStream(spark, scratch_dir(spark, "stream"))
    job.run(_read_message_stream(spark, data_dir))
    return job.counts.read()


def stream_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table from the topic, keeping each request's accepted message with the lowest offset."""
    job = SilverStream(spark, scratch_dir(spark, "stream"))
    job.run(_read_message_stream(spark, data_dir))
    return job.silver.read()


def stream_gold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate request counts per city and per event type from the topic."""
    job = GoldStream(spark, scratch_dir(spark, "stream"))
    job.run(_read_message_stream(spark, data_dir))
    return job.gold.read()


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of event updates into the silver table and return each row with its last applied update."""
    job = UpsertStream(spark, scratch_dir(spark, "stream"))
    job.start_from(silver_rows(spark, data_dir))
    job.run(stream_table(spark, data_dir, "event_updates"))
    return job.silver.read().drop("first_update_no")


def stream_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six quality checks on all distinct rows consumed from the topic."""
    job = QualityStream(spark, scratch_dir(spark, "stream"))
    job.run(_read_message_stream(spark, data_dir))
    return job.report()


def stream_consistency_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each request that appears in the topic with more than one city."""
    job = ConsistencyAlertStream(spark, scratch_dir(spark, "stream"))
    job.run(_read_message_stream(spark, data_dir))
    return job.alerts.read()


def stream_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chunks indexed from the topic with their keyword index token counts and embeddings."""
    job = IndexStream(
        spark, scratch_dir(spark, "stream"), word_vectors(spark, data_dir)
    )
    job.run(_read_message_stream(spark, data_dir))
    snapshot = job.index.snapshot()
    indexed_chunks_df = snapshot.read("chunks").join(
        snapshot.read("vectors"), list(CHUNK_KEY)
    )
    return indexed_chunks_df.select(
        KEY, "pos", "text", F.col("length").alias("token_count"), "embedding"
    )


def stream_answer_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer a stream of questions about the reviewed export and return the stored answers."""
    output_dir = scratch_dir(spark, "stream")
    index = SearchIndex(spark, f"{output_dir}/index", word_vectors(spark, data_dir))
    index.rebuild(read_table(spark, data_dir, "reviewed_records"))
    job = AnswerStream(spark, output_dir, index)
    job.run(stream_table(spark, data_dir, "questions"))
    return job.answers.read()
