"""Command-line interface: ``python -m civiclake <job> ...``. Each job prints its report as JSON."""

import argparse
import hashlib
import importlib
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.learning import reranker, word_vectors
from civiclake.operators.merge import EVENT_MERGE
from civiclake.plans.daily import DailyRun
from civiclake.plans.ingest import IngestJob, read_validated
from civiclake.plans.lakehouse import Lakehouse
from civiclake.plans.publish import OpenTablePublisher
from civiclake.plans.quality_gate import QualityGate
from civiclake.plans.search import SearchJob
from civiclake.search import onnx_models
from civiclake.search.documents import build_event_documents
from civiclake.search.embedding import Embedder, HashingEmbedder, WordVectorEmbedder
from civiclake.search.evaluation import build_judged_pairs, get_logged_questions
from civiclake.search.index import SearchIndex
from civiclake.search.rerank import PairModel, WordOverlapModel
from civiclake.sources import inputs
from civiclake.sources.csv_files import read_export_files
from civiclake.sources.run_log import RunLog
from civiclake.sources.tables import Table
from civiclake.sources.topics import FileTopic, KafkaTopic, Topic
from civiclake.streaming.ingest import HourlyCountStream, IngestStream
from civiclake.streaming.lakehouse import GoldStream, SilverStream, UpsertStream
from civiclake.streaming.quality import ConsistencyAlertStream, QualityStream
from civiclake.streaming.search import AnswerStream, IndexStream

Options = argparse.Namespace

EXIT_GATE_FAILED = 3

_RUN_INPUTS = (
    "records",
    "changes",
    "questions",
    "word_vectors",
    "sentence_model",
    "pair_model",
    "learned_pair_model",
)

_TOPIC_STREAMS = {
    "stream-ingest": IngestStream,
    "stream-counts": HourlyCountStream,
    "stream-silver": SilverStream,
    "stream-gold": GoldStream,
    "stream-quality": QualityStream,
    "stream-alerts": ConsistencyAlertStream,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return its exit code: `EXIT_GATE_FAILED` if the quality gate rejected the data, otherwise 0."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("civiclake").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"civiclake {options.job}").getOrCreate()
    report = options.run(spark, options) or {}
    print(json.dumps(report, ensure_ascii=False, default=str))
    return 0 if report.get("passed", True) else EXIT_GATE_FAILED


def _ingest(spark: SparkSession, options: Options) -> dict:
    """Publish exports to the topic, validate the messages, and write valid records to <out>/validated."""
    run_id = options.run_id or inputs.fingerprint_files(spark, options.records)
    records, order_cols = inputs.scan_records(
        spark, options.records, **_csv_options(options)
    )
    job = IngestJob(spark, options.out, run_id, _create_topic(spark, options))
    return job.run(
        records.orderBy(*order_cols) if len(order_cols) > 1 else records,
        order_cols,
        canaries=not options.no_canaries,
    )


def _lakehouse(spark: SparkSession, options: Options) -> dict:
    """Build the bronze, silver and gold layers, merging any change requests before aggregating gold."""
    lakehouse = Lakehouse(spark, options.out)
    if options.raw_exports:
        lakehouse.load_validated_or_raw(
            options.validated, read_export_files(spark, options.raw_exports)
        )
    else:
        lakehouse.load(read_validated(spark, options.validated))
    report = lakehouse.finish(_read_changes(spark, options))
    return report | {
        "folders": {
            name: table.folder() for name, table in lakehouse.open_tables().items()
        }
    }


def _merge_batches(spark: SparkSession, options: Options) -> dict:
    """Merge batches of change requests into silver in order; rejection reasons go to <out>/merged_batches."""
    lakehouse = Lakehouse(spark, options.out)
    results_df = lakehouse.merge_batches(
        spark.read.parquet(options.changes),
        inputs.fingerprint_files(spark, options.changes),
    )
    lakehouse.gold.rebuild(lakehouse.silver.read())
    batch_counts = dict(
        results_df.groupBy("accepted").agg(F.count_distinct("batch_id")).collect()
    )
    return {
        "accepted": batch_counts.get(True, 0),
        "refused": batch_counts.get(False, 0),
    }


def _publish(spark: SparkSession, options: Options) -> dict:
    """Publish silver, gold and production as plain Parquet folders, with metadata in <out>/catalogue."""
    tables = Lakehouse(spark, options.lakehouse).open_tables()
    if (
        options.gate
        and (production := QualityGate(spark, options.gate).production).exists()
    ):
        tables["production"] = production
    publisher = OpenTablePublisher(spark, options.out)
    publisher.publish({name: table.read() for name, table in tables.items()})
    return {"folders": publisher.folders()}


def _append(spark: SparkSession, options: Options) -> dict:
    """Append CSV exports to bronze; files with unknown columns are rejected and listed in <out>/appended_files."""
    lakehouse = Lakehouse(spark, options.out)
    results_df = lakehouse.append_files(
        read_export_files(spark, options.exports),
        inputs.fingerprint_files(spark, options.exports),
    )
    totals_df = results_df.agg(
        F.count("*").alias("files"),
        F.count_if(~F.col("accepted")).alias("refused"),
        F.sum("rows_appended").alias("rows"),
    )
    return totals_df.first().asDict()


def _quality_gate(spark: SparkSession, options: Options) -> dict:
    """Run quality checks on an export and route it to <out>/production or <out>/quarantine."""
    run_log = RunLog(
        spark,
        options.run_log or f"{options.out}/run_log",
        options.namespace,
        options.producer,
    )
    gate = QualityGate(spark, options.out, options.run_id, run_log=run_log)
    if options.each:
        report = dict(
            gate.run_each(_read_records(spark, options), options.each)
            .groupBy("destination")
            .count()
            .collect()
        )
    else:
        report = asdict(gate.run(_read_records(spark, options)))
    return report | {
        "folders": (
            {"production": gate.production.folder()}
            if report.get("passed", True)
            else {}
        )
    }


def _release(spark: SparkSession, options: Options) -> dict:
    """After quality-gate --each, move valid rows from <out>/quarantine to <out>/production."""
    results_df = QualityGate(spark, options.out).release(options.each)
    return dict(
        results_df.groupBy(F.coalesce("held_for", F.lit("released"))).count().collect()
    )


def _search(spark: SparkSession, options: Options) -> dict:
    """Index the events, answer the questions, and store hits, prompts and metrics."""
    job = SearchJob(
        spark,
        options.out,
        _load_embedder(spark, options),
        _load_pair_model(spark, options),
        options.postings,
    )
    job.run(
        _read_records(spark, options), inputs.read_questions(spark, options.questions)
    )
    return job.report()


def _refresh_index(spark: SparkSession, options: Options) -> dict:
    """Apply change requests to the index in <out>, embedding only the chunks that change."""
    index = SearchIndex(spark, f"{options.out}/index", _load_embedder(spark, options))
    diff_df = index.refresh(
        _read_changes(spark, options), inputs.fingerprint_files(spark, options.changes)
    )
    return dict(diff_df.groupBy("change").count().collect())


def _daily_run(spark: SparkSession, options: Options) -> dict:
    """Run ingestion, lakehouse, quality gate and search in order; search is skipped if the gate fails."""
    run = DailyRun(
        spark,
        options.out,
        _load_embedder(spark, options),
        _load_pair_model(spark, options),
        options.run_id or _compute_run_id(spark, options),
        _create_topic(spark, options),
        options.retry_seconds,
    )
    passed = run.run(
        _read_records(spark, options),
        _read_changes(spark, options),
        inputs.read_questions(spark, options.questions),
    )
    return {
        "run_id": run.run_id,
        "passed": passed,
        "tasks": [row.asDict() for row in sorted(run.tasks().collect())],
    }


def _train_word_vectors(spark: SparkSession, options: Options) -> dict:
    """Learn word vectors from the events, and write them to the new folder <out> for --word-vectors."""
    word_vectors.train(
        build_event_documents(_read_records(spark, options))
    ).write.parquet(options.out)
    return {"tokens": spark.read.parquet(options.out).count()}


def _train_reranker(spark: SparkSession, options: Options) -> dict:
    """Train a reranker on relevance labels and save it to <out> for use with --learned-pair-model."""
    questions = get_logged_questions(spark.read.parquet(options.question_log))
    pairs = build_judged_pairs(
        spark.read.parquet(options.judgments),
        questions,
        build_event_documents(_read_records(spark, options)),
    )
    model, scored_df = reranker.train(pairs, _load_embedder(spark, options))
    model.save(Table(spark, options.out))
    is_correct = (F.round("score") == F.col("label")).cast("int")
    return (
        scored_df.agg(
            F.count("label").alias("labelled_pairs"),
            F.avg(is_correct).alias("held_out_accuracy"),
        )
        .first()
        .asDict()
    )


def _topic_stream(spark: SparkSession, options: Options) -> dict | None:
    return _TOPIC_STREAMS[options.job](spark, options.out).run(
        _read_message_stream(spark, options), options.every
    )


def _stream_index(spark: SparkSession, options: Options) -> None:
    """Incrementally update the search index in <out> as events arrive on the topic."""
    IndexStream(spark, options.out, _load_embedder(spark, options)).run(
        _read_message_stream(spark, options), options.every
    )


def _stream_upsert(spark: SparkSession, options: Options) -> None:
    """Upsert a stream of change requests into a copy of a lakehouse's silver table."""
    job = UpsertStream(spark, options.out)
    job.start_from(Lakehouse(spark, options.lakehouse).silver.read())
    job.run(inputs.stream_parquet(spark, options.changes), options.every)


def _stream_answers(spark: SparkSession, options: Options) -> None:
    """Answer a stream of questions from a stored index."""
    index = SearchIndex(spark, options.index, _load_embedder(spark, options))
    job = AnswerStream(spark, options.out, index, _load_pair_model(spark, options))
    job.run(inputs.stream_parquet(spark, options.questions), options.every)


def _compact(spark: SparkSession, options: Options) -> dict:
    """Compact the table at <out> into one folder and list the superseded folders that can be expired."""
    table = Table(spark, options.out, options.key)
    table.compact()
    return {"superseded": table.superseded_folders()}


def _query(spark: SparkSession, options: Options) -> dict:
    """Run a query from civiclake.queries on a folder of Parquet tables and write the result to a new folder."""
    module_name, _, query_name = options.name.rpartition(".")
    getattr(importlib.import_module(f"civiclake.queries.{module_name}"), query_name)(
        spark, options.data
    ).write.parquet(options.out)
    return {"rows": spark.read.parquet(options.out).count()}


def _read_records(spark: SparkSession, options: Options) -> DataFrame:
    if (table := Table(spark, options.records)).exists():
        return inputs.ensure_order_column(table.read())[0]
    return inputs.read_records(spark, options.records, **_csv_options(options))


def _csv_options(options: Options) -> dict[str, bool]:
    return {
        "uniform": options.uniform or options.splittable,
        "multi_line": not options.splittable,
    }


def _compute_run_id(spark: SparkSession, options: Options) -> str:
    """Derive a deterministic run ID from the fingerprints of the input data and model files."""
    fingerprints = [
        f"{name}={inputs.fingerprint_files(spark, path)}"
        for name in _RUN_INPUTS
        if (path := getattr(options, name))
    ]
    return hashlib.sha256(",".join(fingerprints).encode()).hexdigest()[:16]


def _read_changes(spark: SparkSession, options: Options) -> DataFrame | None:
    return (
        inputs.read_records(spark, options.changes, EVENT_MERGE.order)
        if options.changes
        else None
    )


def _create_topic(spark: SparkSession, options: Options) -> Topic | None:
    if not options.topic:
        return None
    if options.topic.startswith("kafka://"):
        bootstrap_servers, _, topic_name = options.topic.removeprefix(
            "kafka://"
        ).partition("/")
        return KafkaTopic(spark, bootstrap_servers, topic_name)
    return FileTopic(spark, options.topic)


def _read_message_stream(spark: SparkSession, options: Options) -> DataFrame:
    return (
        inputs.stream_parquet(spark, options.messages)
        if options.messages
        else _create_topic(spark, options).stream()
    )


def _load_embedder(spark: SparkSession, options: Options) -> Embedder:
    if options.sentence_model:
        return onnx_models.sentence_model(options.sentence_model)
    return (
        WordVectorEmbedder(spark.read.parquet(options.word_vectors))
        if options.word_vectors
        else HashingEmbedder()
    )


def _load_pair_model(spark: SparkSession, options: Options) -> PairModel:
    if options.learned_pair_model:
        return reranker.LearnedPairModel.load(
            Table(spark, options.learned_pair_model), _load_embedder(spark, options)
        )
    return (
        onnx_models.pair_model(options.pair_model)
        if options.pair_model
        else WordOverlapModel()
    )


def _build_parent_parsers() -> dict[str, argparse.ArgumentParser]:
    names = (
        "records",
        "resuming",
        "publishing",
        "consuming",
        "every",
        "embedder",
        "questions",
    )
    parent_parsers = {name: argparse.ArgumentParser(add_help=False) for name in names}
    topic_help = "a topic folder, or kafka://<servers>/<topic>"

    records_parser = parent_parsers["records"]
    records_parser.add_argument(
        "--records",
        required=True,
        help="CSV exports, a .parquet path, or a gate's production table",
    )
    records_parser.add_argument(
        "--uniform",
        action="store_true",
        help="the CSV files share one header and may be huge",
    )
    records_parser.add_argument(
        "--splittable",
        action="store_true",
        help="as --uniform, and no cell holds a line break",
    )
    parent_parsers["resuming"].add_argument(
        "--run-id", help="repeating an id resumes that run"
    )
    parent_parsers["publishing"].add_argument(
        "--topic", help=f"{topic_help}; by default a folder under <out>"
    )
    source_group = parent_parsers["consuming"].add_mutually_exclusive_group(
        required=True
    )
    source_group.add_argument("--topic", help=topic_help)
    source_group.add_argument(
        "--messages", help="Parquet with msg_offset, sent_at and payload"
    )
    parent_parsers["every"].add_argument(
        "--every", help="keep running, e.g. '1 minute'; by default stop when drained"
    )
    embedder_group = parent_parsers["embedder"].add_mutually_exclusive_group(
        required=True
    )
    embedder_group.add_argument("--word-vectors", help="Parquet with token and weights")
    embedder_group.add_argument(
        "--sentence-model", help="a folder with model.onnx and tokenizer.json"
    )
    embedder_group.add_argument(
        "--hashed-words",
        action="store_true",
        help="embed without a model, by shared words only",
    )
    parent_parsers["questions"].add_argument(
        "--questions", required=True, help="a .parquet path, or text with one per line"
    )
    reranker_group = parent_parsers["questions"].add_mutually_exclusive_group()
    reranker_group.add_argument(
        "--pair-model", help="a folder with model.onnx and tokenizer.json"
    )
    reranker_group.add_argument(
        "--learned-pair-model", help="the output of train-reranker"
    )
    return parent_parsers


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="civiclake", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    parent_parsers = _build_parent_parsers()

    def add_job(
        name: str, handler: Callable, *groups: str, summary: str | None = None
    ) -> argparse.ArgumentParser:
        summary = (summary or handler.__doc__).splitlines()[0].replace("``", "")
        job_parser = subparsers.add_parser(
            name,
            parents=[parent_parsers[group] for group in groups],
            help=summary,
            description=summary,
        )
        job_parser.add_argument("--out", required=True, help="the job's output folder")
        job_parser.set_defaults(run=handler)
        return job_parser

    changes_help = "change requests, as CSV or Parquet"
    add_job("ingest", _ingest, "records", "resuming", "publishing").add_argument(
        "--no-canaries", action="store_true"
    )

    job_parser = add_job("lakehouse", _lakehouse)
    job_parser.add_argument(
        "--validated", required=True, help="the validated folder that ingest wrote"
    )
    job_parser.add_argument(
        "--raw-exports", help="CSV exports to load instead if that folder is missing"
    )
    job_parser.add_argument("--changes", help=changes_help)

    add_job("append", _append).add_argument("--exports", required=True)

    job_parser = add_job("merge-batches", _merge_batches)
    job_parser.add_argument(
        "--changes",
        required=True,
        help="Parquet with update_no, batch_id and the nine fields",
    )

    job_parser = add_job("publish", _publish)
    job_parser.add_argument(
        "--lakehouse", required=True, help="the output folder of a lakehouse job"
    )
    job_parser.add_argument("--gate", help="the output folder of a quality-gate job")

    job_parser = add_job("quality-gate", _quality_gate, "records", "resuming")
    job_parser.add_argument(
        "--each", metavar="COLUMN", help="gate each delivery_id or file_id on its own"
    )
    job_parser.add_argument("--run-log", help="by default <out>/run_log")
    job_parser.add_argument("--namespace", default=RunLog.namespace)
    job_parser.add_argument("--producer", default=RunLog.producer)

    add_job("release", _release).add_argument(
        "--each", metavar="COLUMN", required=True, help="as given to quality-gate"
    )

    job_parser = add_job("search", _search, "records", "questions", "embedder")
    job_parser.add_argument(
        "--postings",
        action="store_true",
        help="also store postings, which speed up stream-answers",
    )

    add_job("refresh-index", _refresh_index, "embedder").add_argument(
        "--changes", required=True, help=changes_help
    )

    job_parser = add_job(
        "daily-run",
        _daily_run,
        "records",
        "resuming",
        "publishing",
        "questions",
        "embedder",
    )
    job_parser.add_argument("--changes", help=changes_help)
    job_parser.add_argument(
        "--retry-seconds",
        type=float,
        default=60,
        help="the wait before a broken task is tried again",
    )

    add_job("train-word-vectors", _train_word_vectors, "records")
    job_parser = add_job("train-reranker", _train_reranker, "records", "embedder")
    job_parser.add_argument(
        "--question-log", required=True, help="Parquet with log_id and question"
    )
    job_parser.add_argument(
        "--judgments",
        required=True,
        help="Parquet with log_id, request_id and relevant",
    )

    for name, stream_cls in _TOPIC_STREAMS.items():
        add_job(name, _topic_stream, "consuming", "every", summary=stream_cls.__doc__)
    add_job("stream-index", _stream_index, "consuming", "every", "embedder")
    add_job(
        "stream-answers", _stream_answers, "questions", "every", "embedder"
    ).add_argument("--index", required=True)

    job_parser = add_job("stream-upsert", _stream_upsert, "every")
    job_parser.add_argument(
        "--lakehouse", required=True, help="the output folder of a lakehouse job"
    )
    job_parser.add_argument(
        "--changes", required=True, help="Parquet with update_no and the nine fields"
    )

    add_job("compact", _compact).add_argument(
        "--key", nargs="*", default=(), help="needed if the table takes upserts"
    )

    job_parser = add_job("query", _query)
    job_parser.add_argument("name", help="e.g. reports.venue_clashes")
    job_parser.add_argument("--data", required=True)
    return parser
