"""Tests for batch job outputs, crash recovery and idempotency."""

from unittest.mock import patch

import pytest

from civiclake.operators.validation import EVENT_RULES
from civiclake.plans.daily import DailyRun
from civiclake.plans.ingest import IngestJob, read_validated
from civiclake.plans.lakehouse import Lakehouse
from civiclake.plans.publish import OpenTablePublisher
from civiclake.plans.quality_gate import QualityGate
from civiclake.queries import lakehouse_sql
from civiclake.queries.lakehouse import publish_open_tables
from civiclake.runtime import create_small_df
from civiclake.schema import EVENT_SCHEMA, FIELDS
from civiclake.search.embedding import HashingEmbedder
from civiclake.sources.csv_files import read_csv, write_csv
from civiclake.sources.topics import FileTopic
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    event,
    events,
    get_physical_plan,
    collect_sorted_rows,
    stopping_at_each_write,
)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def questions(spark):
    return create_small_df(
        spark, [(1, "ندوة في أبها")], "question_id bigint, question string"
    )


def export_files(spark, *contents):
    rows = [
        (file_id, f"{file_id}.csv", content) for file_id, content in enumerate(contents)
    ]
    return create_small_df(
        spark, rows, "file_id bigint, file_name string, content string"
    )


def test_ingestion_resumes_without_duplicates_and_reads_incrementally(spark, out):
    records_df = events(spark, event(1), event(1), event(2, city=None))
    with stopping_at_each_write() as run_with_restarts:
        assert (
            run_with_restarts(
                lambda: IngestJob(spark, out, "monday").run(records_df, ["row_no"])
            )
            == 2
        )
    assert IngestJob(spark, out, "monday").run(records_df, ["row_no"]) == {
        "total": 5,
        "accepted": 2,
        "rejected": 3,
    }

    job = IngestJob(spark, out, "tuesday")
    assert job.run(events(spark, event(3)), ["row_no"], canaries=False) == {
        "total": 1,
        "accepted": 1,
        "rejected": 0,
    }
    assert collect_sorted_rows(
        read_validated(spark, job.validated_path), "request_id"
    ) == [("GOV-2026-0003",)]
    assert job.topic.read().count() == 6


def test_rerun_does_not_republish_when_topic_ignores_tags(spark, out, tmp_path):
    class UntaggedTopic(FileTopic):
        def publish(self, messages, tag=None):
            super().publish(messages)

    topic = UntaggedTopic(spark, str(tmp_path / "topic"))
    for _ in range(2):
        assert (
            IngestJob(spark, out, "monday", topic).run(
                events(spark, event()), ["row_no"]
            )["total"]
            == 2
        )


def test_accepted_canary_fails_ingestion(spark, out):
    with patch.dict(EVENT_RULES, request_id=None), pytest.raises(
        RuntimeError, match="canary"
    ):
        IngestJob(spark, out).run(events(spark, event()), ["row_no"])


def test_lakehouse_run_is_idempotent(spark, out):
    records_df = events(spark, event(1), event(1, city="later"), event(2))
    changes_df = events(
        spark, event(2, city="B"), event(request_id=None, city="B"), number="update_no"
    )
    first_run, second_run = (
        Lakehouse(spark, out).run(records_df, changes_df) for _ in range(2)
    )
    assert first_run == second_run
    assert "Join" not in get_physical_plan(Lakehouse(spark, out).silver.read())
    assert first_run["rows"] == {
        "bronze": 3,
        "silver": 3,
        "events_by_city": 2,
        "events_by_type": 1,
    }
    assert [row["city"] for row in first_run["preview"]] == ["أبها", "B", "B"]


def test_falls_back_to_raw_files_only_when_validated_output_is_missing(
    spark, out, tmp_path
):
    lakehouse = Lakehouse(spark, out)
    validated_dir = tmp_path / "validated"
    files_df = export_files(
        spark, "a,b,c,d,e,f,g,h,i,j\nNA,,,,,,,,raw,x", "too,few\n1,2"
    )
    lakehouse.load_validated_or_raw(str(validated_dir), files_df)
    assert collect_sorted_rows(lakehouse.silver.read(), "entity", "request_id") == [
        ("NA", "raw")
    ]
    assert collect_sorted_rows(lakehouse.skipped_files.read()) == [(1, "1.csv", 2)]

    validated_dir.mkdir()
    with pytest.raises(FileNotFoundError, match="not finished"):
        lakehouse.load_validated_or_raw(str(validated_dir), files_df)
    write_csv(events(spark, event(7)), str(validated_dir))
    lakehouse.load_validated_or_raw(str(validated_dir), files_df)
    assert collect_sorted_rows(lakehouse.silver.read(), "request_id") == [
        ("GOV-2026-0007",)
    ]


def test_rejected_file_appends_no_rows_to_bronze(spark, out):
    lakehouse = Lakehouse(spark, out)
    lakehouse.bronze.overwrite(events(spark, event(city="old")).drop("row_no"))
    outcomes_df = lakehouse.append_files(
        export_files(spark, "title,المدينة\nt,new", "city,budget,\nrefused,5,")
    )
    assert collect_sorted_rows(outcomes_df) == [
        (0, True, [], 1),
        (1, False, ["budget", ""], 0),
    ]
    assert collect_sorted_rows(lakehouse.bronze.read(), "city") == [("new",), ("old",)]
    assert lakehouse.bronze.read().columns == list(FIELDS)


def test_bronze_row_count_matches_reported_appends(spark, out):
    lakehouse = Lakehouse(spark, out)
    files_df = export_files(spark, "city\nnew")
    for _ in range(2):
        lakehouse.load(events(spark, event()))
        with stopping_at_each_write() as run_with_restarts:
            run_with_restarts(lambda: lakehouse.append_files(files_df, "same"))
        assert lakehouse.bronze.read().count() == 2
    assert collect_sorted_rows(
        lakehouse.append_files(files_df, "same"), "rows_appended"
    ) == [(1,)]
    assert lakehouse.bronze.read().count() == 3


def test_restarted_merge_does_not_reapply_batches(spark, out):
    lakehouse = Lakehouse(spark, out)
    lakehouse.load(events(spark, event(1)))
    changes_df = events(
        spark, event(request_id=None), event(1), event(1), number="update_no"
    )
    changes_df = changes_df.selectExpr("*", "update_no div 2 AS batch_id")
    with stopping_at_each_write() as run_with_restarts:
        run_with_restarts(lambda: lakehouse.merge_batches(changes_df, "monday"))
    assert collect_sorted_rows(lakehouse.merge_batches(changes_df, "monday")) == [
        (0, True, None),
        (1, False, "GOV-2026-0001"),
    ]
    assert collect_sorted_rows(
        lakehouse.silver.read(), "inserted_by", "last_batch_id"
    ) == [(None, None), (1, 0)]


def test_interrupted_quarantine_release_does_not_lose_or_duplicate_rows(spark, out):
    records_df = events(
        spark, event(1), event(2, city=" A "), event(2, city="A"), event(3, venue="")
    )
    gate = QualityGate(spark, out)
    gate.run_each(records_df.selectExpr("*", "least(row_no, 2) AS delivery_id"))
    with stopping_at_each_write() as run_with_restarts:
        assert run_with_restarts(gate.release) == 2
    assert collect_sorted_rows(gate.release(), "row_no", "held_for") == [
        (2, None),
        (3, "uniqueness"),
        (4, "schema"),
    ]
    assert collect_sorted_rows(gate.production.read(), "row_no", "city") == [
        (1, "أبها"),
        (2, "A"),
    ]
    assert collect_sorted_rows(
        spark.read.csv(gate.quarantine_path, header=True), "held_for"
    ) == [("schema",), ("uniqueness",)]


def test_interrupted_publish_keeps_previous_version_in_catalogue(spark, out):
    publisher = OpenTablePublisher(spark, out)
    publisher.publish({"a": spark.range(1), "b": spark.range(0)})

    def republish():
        assert spark.read.parquet(publisher.folders()["a"]).count() == 1
        publisher.publish({"a": spark.range(3).selectExpr("nullif(id, 0) AS id")})

    with stopping_at_each_write() as run_with_restarts:
        assert run_with_restarts(republish) == 2
    catalogue_rows = collect_sorted_rows(publisher.catalogue.read().drop("folder"))
    assert catalogue_rows == [("a", "id", "bigint", 3, 1), ("b", "id", "bigint", 0, 0)]


def test_published_folders_contain_merged_tables_without_stale_data(spark, odd_dir):
    folders = dict(
        publish_open_tables(spark, odd_dir).select("table_name", "folder").collect()
    )
    assert set(folders) == {"production", "silver", "events_by_city", "events_by_type"}
    silver_df = spark.read.parquet(folders["silver"], recursiveFileLookup=True)
    assert_matches_sql(silver_df, lakehouse_sql.MERGED_SILVER, odd_dir)


def test_failed_quality_gate_leaves_production_unchanged(spark, out):
    passed_result = QualityGate(spark, out).run(events(spark, event(1), event(1)))
    gate = QualityGate(spark, out)
    failed_result = gate.run(events(spark, event(2, city=None), event(3)))
    assert (
        passed_result.passed,
        passed_result.rows,
        passed_result.profile["duplicate_rows"],
    ) == (True, 1, 1)
    assert (
        not failed_result.passed
        and not any(failed_result.checks.values())
        and failed_result.expectations["not_null(city)"] == 1
    )
    assert collect_sorted_rows(gate.production.read(), "request_id") == [
        ("GOV-2026-0001",)
    ]
    assert gate.stored_rows(failed_result).count() == 2
    assert collect_sorted_rows(gate.run_log.read(), "event_type") == [
        ("COMPLETE",),
        ("FAIL",),
        ("START",),
        ("START",),
    ]
    assert gate.run_log.read().select("run").distinct().count() == 2


def test_per_delivery_gate_overwrites_production_and_quarantine(spark, out):
    for invalid_delivery_id in (1, 2):
        records_df = events(
            spark,
            *[
                event(title=None if delivery_id == invalid_delivery_id else "fine")
                for delivery_id in (1, 2)
            ],
            number="delivery_id",
        )
        gate = QualityGate(spark, out)
        gate.run_each(records_df)
        quarantined_df = read_csv(
            spark, gate.quarantine_path, f"delivery_id bigint, {EVENT_SCHEMA}"
        )
        assert collect_sorted_rows(quarantined_df, "delivery_id") == [
            (invalid_delivery_id,)
        ]
        assert collect_sorted_rows(gate.production.read(), "delivery_id") == [
            (3 - invalid_delivery_id,)
        ]


def test_daily_run_recovers_from_crash_before_each_write(spark, out, questions):
    export_df = events(spark, event(1), event(1), event(2))
    changes_df = events(spark, event(request_id=None), number="update_no")

    def create_daily_run():
        return DailyRun(
            spark, out, HashingEmbedder(8), run_id="monday", retry_seconds=0
        )

    with stopping_at_each_write() as run_with_restarts:
        assert (
            run_with_restarts(
                lambda: create_daily_run().run(export_df, changes_df, questions)
            )
            > 0
        )
    daily_run = create_daily_run()
    assert collect_sorted_rows(daily_run.tasks()) == [
        (1, "ingest", "success", 3),
        (2, "lakehouse", "success", 3),
        (3, "quality_gate", "success", 2),
        (4, "rag", "success", 6),
    ]
    output_tables = [
        daily_run.ingest.topic,
        daily_run.lakehouse.bronze,
        daily_run.gate.production,
        daily_run.gate.run_log,
        daily_run.search.hits,
    ]
    assert [table.read().count() for table in output_tables] == [5, 3, 2, 2, 3]

    failing_run = DailyRun(spark, out, HashingEmbedder(8), run_id="tuesday")
    assert not failing_run.run(events(spark, event(city=None)), None, questions)
    assert not failing_run.search.hits.exists()


def test_crashed_task_is_retried_once_and_failed_gate_skips_search(
    spark, out, questions, tmp_path
):
    export_df = events(spark, event(1, city="A"), event(1, city="B"))
    daily_run = DailyRun(spark, out, HashingEmbedder(8), retry_seconds=0)
    with patch.object(
        daily_run.lakehouse, "run", side_effect=SimulatedCrash
    ) as mock_run, pytest.raises(SimulatedCrash):
        daily_run.run(export_df, None, questions)
    assert mock_run.call_count == 2

    assert not daily_run.run(export_df, None, questions)
    assert collect_sorted_rows(daily_run.tasks())[2:] == [
        (3, "quality_gate", "failed", 2),
        (4, "rag", "skipped", None),
    ]
    assert collect_sorted_rows(daily_run.lakehouse.silver.read(), "city") == [("A",)]
    assert not (tmp_path / "out" / "search").exists()
