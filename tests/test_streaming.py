"""The streaming jobs on rows out of order, in several batches, with a stop before every write."""

import json
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from civiclake.operators.messages import accepted_events
from civiclake.queries import lakehouse_sql, streams_sql
from civiclake.queries.lakehouse import silver_rows
from civiclake.queries.search import word_vectors
from civiclake.runtime import create_small_df
from civiclake.search.index import SearchIndex
from civiclake.sources.inputs import read_table, stream_parquet
from civiclake.sources.topics import FileTopic
from civiclake.streaming.ingest import HourlyCountStream, IngestStream
from civiclake.streaming.lakehouse import GoldStream, SilverStream, UpsertStream
from civiclake.streaming.quality import ConsistencyAlertStream, QualityStream
from civiclake.streaming.search import AnswerStream, IndexStream
from tests.support import (
    assert_matches_sql,
    assert_same_index,
    assert_same_rows,
    event,
    collect_sorted_rows,
    run_concurrently,
    stopping_at_each_write,
)


@pytest.fixture(scope="module", autouse=True)
def few_state_stores(spark):
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", usual)


@pytest.fixture(scope="module")
def finished(spark, odd_dir, tmp_path_factory):
    """Gives each kind of job after it was fed a table, whose rows are stored in no order, in thirds."""
    root = tmp_path_factory.mktemp("streams")
    model = word_vectors(spark, odd_dir)
    index = SearchIndex(spark, str(root / "index"), model)
    index.rebuild(read_table(spark, odd_dir, "reviewed_records"))
    UpsertStream(spark, str(root / "UpsertStream")).start_from(
        silver_rows(spark, odd_dir)
    )

    def deliver(kind, name, *arguments, thirds=(0, 1, 2)):
        table = pq.read_table(f"{odd_dir}/{name}.parquet")
        inbox = root / f"{kind.__name__}-inbox"
        new_job = partial(kind, spark, str(root / kind.__name__), *arguments)
        inbox.mkdir()
        for number, third in enumerate(thirds):
            pq.write_table(
                table.take(list(range(third, len(table), 3))),
                inbox / f"{number}.parquet",
            )
            assert (
                run_to_end(lambda: new_job().run(stream_parquet(spark, str(inbox)))) > 0
            )
        return new_job()

    on_the_topic = (
        SilverStream,
        GoldStream,
        QualityStream,
        ConsistencyAlertStream,
        IngestStream,
        HourlyCountStream,
    )
    deliveries = {
        IndexStream: partial(deliver, IndexStream, "event_messages", model),
        AnswerStream: partial(deliver, AnswerStream, "questions", index),
        UpsertStream: partial(
            deliver, UpsertStream, "event_updates", thirds=(0, 1, 2, 0)
        ),
        **{kind: partial(deliver, kind, "event_messages") for kind in on_the_topic},
    }
    with stopping_at_each_write() as run_to_end:
        jobs = run_concurrently(deliveries)
    return lambda kind: jobs[kind].result()


def test_every_message_lands_in_one_output(spark, finished, odd_dir):
    job = finished(IngestStream)
    assert_matches_sql(job.verdicts(), streams_sql.MESSAGE_VERDICTS, odd_dir)
    rejected = job.rejected.read().select("msg_offset", "payload")
    assert rejected.exceptAll(
        read_table(spark, odd_dir, "event_messages").select(rejected.columns)
    ).isEmpty()


def test_late_messages_count_in_their_hour(finished, odd_dir):
    assert_matches_sql(
        finished(HourlyCountStream).counts.read(), streams_sql.HOURLY_COUNTS, odd_dir
    )


def test_silver_keeps_the_lowest_offset_and_bronze_everything(spark, finished, odd_dir):
    job = finished(SilverStream)
    assert_matches_sql(job.silver.read(), streams_sql.SILVER_FROM_MESSAGES, odd_dir)
    assert_same_rows(
        job.bronze.read(), accepted_events(read_table(spark, odd_dir, "event_messages"))
    )


def test_gold_counts_each_request_once(finished, odd_dir):
    assert_matches_sql(
        finished(GoldStream).gold.read(), streams_sql.GOLD_FROM_MESSAGES, odd_dir
    )


def test_late_and_resent_changes_end_as_if_in_order(spark, finished, odd_dir):
    job = finished(UpsertStream)
    job.start_from(silver_rows(spark, odd_dir))
    merged = job.silver.read().drop("first_update_no")
    assert_matches_sql(merged, lakehouse_sql.MERGED_SILVER_WITH_LAST_CHANGE, odd_dir)


def test_the_quality_report_spans_batches(finished, odd_dir):
    assert_matches_sql(
        finished(QualityStream).report(), streams_sql.MESSAGE_CHECK_REPORT, odd_dir
    )


def test_alerts_span_batches(finished, odd_dir):
    assert_matches_sql(
        finished(ConsistencyAlertStream).alerts.read(),
        streams_sql.CONSISTENCY_ALERTS,
        odd_dir,
    )


def test_a_streamed_index_equals_one_built_at_once(spark, finished, odd_dir, tmp_path):
    streamed = finished(IndexStream).index
    fresh = SearchIndex(spark, str(tmp_path), streamed.embedder)
    accepted = accepted_events(read_table(spark, odd_dir, "event_messages"))
    fresh.rebuild(accepted.withColumn("row_no", F.col("msg_offset")))
    assert_same_index(streamed, fresh)


def test_each_question_is_answered_once(finished, odd_dir):
    assert_matches_sql(
        finished(AnswerStream).answers.read(), streams_sql.ANSWERS, odd_dir
    )


def test_an_alert_is_stored_by_the_batch_that_reveals_it(spark, tmp_path):
    topic = FileTopic(spark, str(tmp_path / "topic"))
    job = ConsistencyAlertStream(spark, str(tmp_path / "out"))
    seen = []
    for city in ("A", " A", "B"):
        topic.publish(
            create_small_df(spark, [(json.dumps(event(city=city)),)], "payload string")
        )
        job.run(topic.stream())
        seen.append(
            collect_sorted_rows(job.alerts.read(), "first_city", "conflict_city")
        )
    assert seen == [[], [], [("A", "B")]]


def test_a_late_message_with_another_city_becomes_the_first(spark, tmp_path):
    job = ConsistencyAlertStream(spark, str(tmp_path / "out"))
    inbox = str(tmp_path / "inbox")
    for offset, city in [(9, "A"), (5, "A"), (1, "B")]:
        message = create_small_df(
            spark,
            [(offset, json.dumps(event(city=city)))],
            "msg_offset bigint, payload string",
        )
        message.write.mode("append").parquet(inbox)
        job.run(stream_parquet(spark, inbox))
    assert collect_sorted_rows(job.alerts.read()) == [
        ("GOV-2026-0001", 1, "B", 5, "A", 2)
    ]


def test_an_empty_topic_leaves_empty_tables_and_the_session_as_it_was(spark, tmp_path):
    job = SilverStream(spark, str(tmp_path / "out"))
    job.run(FileTopic(spark, str(tmp_path / "topic")).stream())
    assert job.silver.read().isEmpty()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
