"""Tests for stored tables, CSV files, topics, the run log and scratch directories."""

import json
import os
import uuid
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from civiclake.queries.ingestion import publish_messages
from civiclake.queries.quality import record_run_events
from civiclake.queries.quality_sql import DELIVERY_VERDICTS
from civiclake.runtime import scratch_dir, scratch_scope, create_small_df
from civiclake.schema import ARABIC_HEADERS, FIELDS
from civiclake.sources import csv_files, inputs, storage, tables
from civiclake.sources.run_log import RunLog
from civiclake.sources.tables import SchemaMismatchError, Table
from civiclake.sources.topics import FileTopic, from_kafka
from tests.support import assert_matches_sql, assert_same_rows, collect_sorted_rows


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_small_df(spark, rows, "k string, v int")


@pytest.fixture
def table(spark, tmp_path, pairs):
    table = Table(spark, str(tmp_path / "a table"), key=["k"])
    table.overwrite(pairs(("a", 1), ("b", 2), (None, 3)))
    return table


def test_table_can_be_overwritten_from_itself(table):
    snapshot_df = table.read()
    table.overwrite(snapshot_df.filter("v > 1"))
    assert collect_sorted_rows(table.read(), "v") == [(2,), (3,)]
    assert snapshot_df.count() == 3


def test_failed_write_leaves_table_unchanged(table, pairs):
    original_rows = collect_sorted_rows(table.read())
    with pytest.raises(Exception, match="lost"):
        table.overwrite(
            table.read().withColumn(
                "v", F.when(F.col("v") < 3, 0).otherwise(F.raise_error("lost"))
            ),
            "t",
        )
    assert collect_sorted_rows(table.read()) == original_rows
    table.overwrite(pairs(("c", 4)), "t")
    assert collect_sorted_rows(table.read()) == [("c", 4)]


def test_tagged_write_is_idempotent(spark, table, pairs):
    table.append(pairs(("c", 4)), "batch.1")
    table.compact()
    Table(spark, table.path).append(pairs(("c", 4)), "batch.1")
    assert table.read().count() == 4
    with pytest.raises(ValueError, match="tag"):
        table.append(pairs(), "../elsewhere")


def test_upsert_replaces_rows_by_key_except_null_keys(spark, table, pairs):
    table.upsert(pairs(("a", 10), ("a", 11), (None, 12)))
    table.append(pairs(("c", 13)))
    table.upsert(pairs(("c", 14)))
    expected = [(None, 3), (None, 12), ("a", 10), ("a", 11), ("b", 2), ("c", 14)]
    assert collect_sorted_rows(table.read()) == expected
    with pytest.raises(ValueError, match="key"):
        Table(spark, table.path).read()
    table.compact()
    assert collect_sorted_rows(Table(spark, table.path).read()) == expected
    assert len(table.superseded_folders()) == 4


def test_table_auto_compacts_at_upsert_threshold(table, pairs, monkeypatch):
    monkeypatch.setattr(tables, "UPSERTS_BEFORE_COMPACTION", 2)
    for value in (4, 5):
        assert table.is_compact() == (value == 4)
        table.upsert(pairs(("a", value)))
    assert table.is_compact()
    assert collect_sorted_rows(table.read()) == [(None, 3), ("a", 5), ("b", 2)]


def test_append_enforces_stored_schema(spark, table, pairs):
    reopened_table = Table(spark, table.path)
    with pytest.raises(SchemaMismatchError) as exc_info:
        reopened_table.append(
            pairs(("c", 4)).withColumns({"budget": F.lit("9"), "v": F.lit("text")})
        )
    assert (exc_info.value.unknown, exc_info.value.mistyped) == (["budget"], ["v"])
    reopened_table.append(pairs(("c", 4)).select("k"))
    assert collect_sorted_rows(table.read()) == [
        (None, 3),
        ("a", 1),
        ("b", 2),
        ("c", None),
    ]


def test_csv_export_round_trips_and_overwrites_previous_export(spark, tmp_path):
    values = [
        "a\r\nb",
        "\r",
        "\n",
        " a ",
        '"',
        '""',
        "a\\",
        '\\"',
        "#x",
        "\x00a",
        "N/A",
        ",",
        "\t",
        "ج",
        "",
        None,
    ]
    df = create_small_df(
        spark,
        [(value, index, value) for index, value in enumerate(values)],
        "a string, n int, b string",
    )
    for _ in range(2):
        csv_files.write_csv(df, str(tmp_path / "out"))
    assert_same_rows(
        csv_files.read_csv(spark, str(tmp_path / "out"), df.schema),
        df.replace("", None),
    )


def test_failed_export_preserves_previous_export(spark, tmp_path, pairs):
    exported_df = pairs(("a", 1))
    csv_files.write_csv(exported_df, str(tmp_path / "out"))
    with pytest.raises(Exception, match="lost"):
        csv_files.write_csv(
            spark.range(1).select(F.raise_error("lost").cast("string")),
            str(tmp_path / "out"),
        )
    assert_same_rows(
        csv_files.read_csv(spark, str(tmp_path / "out"), exported_df.schema),
        exported_df,
    )


def test_failed_append_is_not_visible_to_streams(table):
    with pytest.raises(Exception, match="lost"):
        table.append(table.read().withColumn("v", F.raise_error("lost").cast("int")))
    assert not [name for name in os.listdir(table.path) if "-append-" in name]


def test_first_non_empty_files_skips_empty_and_header_only_files(spark):
    contents = [
        "",
        "\ufeff",
        "a,b\r\n\r\n",
        '"a\nb"\n',
        '\ufeff\n"a\nb",c\n\n1',
        "a\n,",
        "a\n1",
    ]
    files_df = create_small_df(
        spark, list(enumerate(contents)), "file_id bigint, content string"
    )
    assert collect_sorted_rows(
        csv_files.first_non_empty_files(files_df, 2), "file_id"
    ) == [(4,), (5,)]


def test_offsets_follow_position_regardless_of_row_order(spark, tmp_path):
    topic = FileTopic(spark, str(tmp_path))
    for _ in range(2):
        topic.publish(
            create_small_df(
                spark,
                [("c", 9), ("a", -5), ("b", 0)],
                "payload string, position bigint",
            )
        )
    assert (
        "".join(
            payload
            for _, payload in collect_sorted_rows(topic.read(), "msg_offset", "payload")
        )
        == "abcabc"
    )


def test_export_does_not_overwrite_unrelated_files(tmp_path, pairs):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        csv_files.write_csv(pairs(), str(tmp_path))


@pytest.mark.parametrize("uniform", [False, True])
def test_exports_on_disk_are_read_in_order(spark, tmp_path, uniform):
    lines = [
        ",".join(ARABIC_HEADERS.values()),
        'one,NA,"a, ""b""",,,,,, x ',
        "",
        "two,t",
    ]
    (tmp_path / "export.csv").write_text(
        "\r\n".join(lines), encoding="utf-8-sig", newline=""
    )
    records_df = inputs.read_records(spark, str(tmp_path), uniform=uniform).orderBy(
        "row_no"
    )
    assert records_df.select(
        "entity", "event_type", "title", "request_id"
    ).collect() == [
        ("one", None, 'a, "b"', " x "),
        ("two", "t", None, None),
    ]


def test_rename_by_position_keeps_extra_columns(pairs):
    assert csv_files.rename_by_position(pairs(), ["x"]).columns == ["x", "v"]
    with pytest.raises(ValueError, match="at least 9"):
        csv_files.rename_by_position(pairs())


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a")
    initial_fingerprint = inputs.fingerprint_files(spark, str(tmp_path))
    assert inputs.fingerprint_files(spark, str(tmp_path)) == initial_fingerprint
    (tmp_path / "b.csv").write_text("b")
    assert inputs.fingerprint_files(spark, str(tmp_path)) != initial_fingerprint


def test_file_topic_publish_is_idempotent_per_tag(spark, tmp_path):
    topic = FileTopic(spark, str(tmp_path))
    for tag, payloads in [("z", "aab"), ("z", "aab"), ("y", "c")]:
        topic.publish(
            create_small_df(
                spark, [(payload,) for payload in payloads], "payload string"
            ),
            tag,
        )
    offsets, payloads = zip(*collect_sorted_rows(topic.read(), "msg_offset", "payload"))
    assert "".join(payloads) == "aabc"
    assert len(set(offsets)) == 4


def test_kafka_records_get_distinct_offsets(spark):
    records = [
        (partition, 7, datetime(2026, 7, 1), "ج".encode()) for partition in (0, 1)
    ]
    kafka_df = create_small_df(
        spark,
        records,
        "partition int, offset bigint, timestamp timestamp, value binary",
    )
    assert collect_sorted_rows(
        from_kafka(kafka_df, max_partitions=10), "msg_offset", "payload"
    ) == [(70, "ج"), (71, "ج")]


def test_published_messages_deserialize_to_source_records(spark, odd_dir):
    published_df = publish_messages(spark, odd_dir)
    assert_matches_sql(
        published_df.drop("payload"),
        f"SELECT {', '.join(FIELDS)} FROM event_records",
        odd_dir,
    )
    for row in published_df.collect():
        assert json.loads(row.payload) == {name: row[name] for name in FIELDS}


def test_run_log_stores_events_unchanged(spark, tmp_path, sample_dir):
    events_df = inputs.read_table(spark, sample_dir, "run_log")
    log = RunLog(spark, str(tmp_path))
    log.append(events_df)
    log.record(
        "job", create_small_df(spark, [("new", False)], "run_id string, passed boolean")
    )
    assert_same_rows(log.read().filter("NOT run.run_id <=> 'new'"), events_df)
    assert collect_sorted_rows(
        log.read().filter("run.run_id = 'new'"), "event_type"
    ) == [("FAIL",), ("START",)]


def test_each_delivery_is_logged_as_separate_run(spark, odd_dir):
    run_events_df = record_run_events(spark, odd_dir)
    event_types_sql = "unnest(['START', if(destination = 'production', 'COMPLETE', 'FAIL')]) AS event_type"
    assert_matches_sql(
        run_events_df.select("delivery_id", "event_type"),
        f"SELECT delivery_id, {event_types_sql} FROM ({DELIVERY_VERDICTS})",
        odd_dir,
    )
    runs = run_events_df.drop("event_type").distinct().collect()
    assert (
        len({uuid.UUID(run.run_id) for run in runs})
        == len(runs)
        == run_events_df.count() / 2
    )
    assert {run.job_name for run in runs} == {"quality_gate"}


def test_scratch_dirs_are_deleted_on_scope_exit(spark):
    outer_dir = scratch_dir(spark, "outer")
    with scratch_scope():
        inner_dir = scratch_dir(spark, "inner")
        assert os.path.dirname(inner_dir) == os.path.dirname(outer_dir)
    assert storage.exists(spark, outer_dir) and not storage.exists(spark, inner_dir)


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_dir(SimpleNamespace(sparkContext=spark_context, conf={}), "step")
