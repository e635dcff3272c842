"""End-to-end tests that run each CLI command against input files."""

import csv
import json

import pytest

from civiclake.cli import EXIT_GATE_FAILED, main
from civiclake.schema import ARABIC_HEADERS
from civiclake.search.segments import SegmentStore
from tests.support import event


@pytest.fixture
def run(spark, capsys, tmp_path):
    def run_command(command: str, expected_exit_code: int = 0) -> dict:
        assert main(command.replace("@", f"{tmp_path}/").split()) == expected_exit_code
        return json.loads(capsys.readouterr().out)

    def write_export(name, *records):
        with open(tmp_path / name, "w", encoding="utf-8-sig", newline="") as file:
            csv.writer(file).writerows(
                [ARABIC_HEADERS.values(), *[record.values() for record in records]]
            )

    write_export("good.csv", event(1), event(2, title='two\nlines, "quoted"'))
    write_export("bad.csv", event(3, city=None))
    write_export("changes.csv", event(1, city="A"), event(1, city="B"), event(4))
    (tmp_path / "questions.txt").write_text("ندوة في أبها\nlines\n", encoding="utf-8")
    return run_command


def test_pipeline_stages_run_individually(run):
    assert run("ingest --records @good.csv --out @in") == {
        "total": 4,
        "accepted": 2,
        "rejected": 2,
    }
    lakehouse_report = run(
        "lakehouse --validated @in/validated --changes @changes.csv --out @lake"
    )
    assert (
        lakehouse_report["rows"]["silver"] == 3
        and lakehouse_report["preview"][0]["city"] == "B"
    )
    assert run("append --exports @bad.csv --out @lake") == {
        "files": 1,
        "refused": 0,
        "rows": 1,
    }
    assert len(run("compact --out @lake/silver --key request_id")["superseded"]) == 1
    assert (
        run("lakehouse --validated @missing --raw-exports @*.csv --out @lake")["rows"][
            "bronze"
        ]
        == 6
    )
    assert run("quality-gate --records @good.csv --out @gate")["rows"] == 2
    assert (
        run("quality-gate --records @bad.csv --out @gate", EXIT_GATE_FAILED)["profile"][
            "nulls_city"
        ]
        == 1
    )
    gate_report = run("quality-gate --records @*.csv --each file_id --out @gate")
    assert (gate_report["production"], gate_report["quarantine"]) == (1, 2)
    assert run("release --each file_id --out @gate") == {
        "released": 1,
        "schema": 1,
        "consistency": 2,
    }
    assert (
        run(
            "search --records @good.csv --questions @questions.txt --hashed-words --out @search"
        )["chunks"]
        == 6
    )
    assert run("refresh-index --changes @changes.csv --hashed-words --out @search") == {
        "added": 3,
        "changed": 2,
    }


def test_daily_run_is_idempotent_for_the_same_inputs(run, odd_dir):
    model_path = f"{odd_dir}/token_vectors.parquet"
    command = f"daily-run --records @good.csv --questions @questions.txt --word-vectors {model_path} --out @day"
    report = run(command)
    assert [task["rows_out"] for task in report["tasks"]] == [2, 2, 2, 6]
    assert run(command) == report
    assert (
        run(command.replace(f"--word-vectors {model_path}", "--hashed-words"))["run_id"]
        != report["run_id"]
    )


def test_reported_paths_are_plain_parquet_and_search_reads_production(
    spark, run, odd_dir
):
    production_path = run("quality-gate --records @good.csv --out @gate")["folders"][
        "production"
    ]
    assert spark.read.parquet(production_path).count() == 2
    assert (
        run(
            "search --records @gate/production --questions @questions.txt --hashed-words --out @s"
        )["chunks"]
        == 6
    )

    assert run("ingest --records @changes.csv --splittable --out @in")["accepted"] == 3
    silver_path = run("lakehouse --validated @in/validated --out @lake")["folders"][
        "silver"
    ]
    assert sorted(row.city for row in spark.read.parquet(silver_path).collect()) == [
        "A",
        "أبها",
    ]
    assert (
        run(f"merge-batches --changes {odd_dir}/event_updates.parquet --out @lake")[
            "accepted"
        ]
        > 0
    )
    published_paths = run("publish --lakehouse @lake --gate @gate --out @open")[
        "folders"
    ]
    rows = {
        name: spark.read.parquet(path).collect()
        for name, path in published_paths.items()
    }
    assert (
        len(rows["production"])
        == 2
        < len(rows["silver"])
        == sum(row["count"] for row in rows["events_by_city"])
    )


def test_search_with_trained_models(run, odd_dir):
    record_args = f"--records {odd_dir}/event_records.parquet"
    label_args = f"--question-log {odd_dir}/question_log.parquet --judgments {odd_dir}/judgments.parquet"
    assert run(f"train-word-vectors {record_args} --out @words")["tokens"] > 20
    assert (
        run(
            f"train-reranker {record_args} {label_args} --word-vectors @words --out @pairs"
        )["labelled_pairs"]
        > 20
    )
    model_args = "--word-vectors @words --learned-pair-model @pairs"
    assert (
        run(
            f"search {record_args} --questions @questions.txt {model_args} --out @search"
        )["questions"]
        == 2
    )


def test_streaming_commands_consume_topic(spark, run, tmp_path):
    run("ingest --records @good.csv --topic @topic --out @in")
    assert run("stream-ingest --topic @topic --out @checked")["total"] == 4
    run("stream-index --topic @topic --hashed-words --out @live")
    assert (
        SegmentStore(spark, f"{tmp_path}/live/index").snapshot().read("vectors").count()
        == 6
    )


def test_query_command_writes_results(run, odd_dir):
    assert run(f"query quality.quality_report --data {odd_dir} --out @report") == {
        "rows": 6
    }
