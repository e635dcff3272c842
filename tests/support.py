"""Test helpers for building small inputs and comparing results."""

import io
import itertools
import math
import re
import uuid
from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from civiclake.functions.text import WHITESPACE
from civiclake.runtime import create_small_df
from civiclake.schema import EVENT_SCHEMA, FIELDS
from civiclake.search.index import SearchIndex
from civiclake.search.segments import Segment
from civiclake.sources.tables import Table


def event(number: int = 1, **changes) -> dict:
    """Build a valid synthetic event record, then apply the field overrides in `changes`."""
    return {
        "entity": "هيئة المكتبات",
        "event_type": "ندوة",
        "title": "مستقبل القراءة",
        "start_date": "3/9/2026",
        "end_date": "3/11/2026",
        "venue_type": "قاعات",
        "venue": "قاعة النخيل",
        "city": "أبها",
        "request_id": f"GOV-2026-{number:04d}",
    } | changes


def events(spark: SparkSession, *records: dict, number: str = "row_no") -> DataFrame:
    """Create a DataFrame of the records, with 1-based row numbers in the column named by `number`."""
    rows = [
        (index, *(record[name] for name in FIELDS))
        for index, record in enumerate(records, start=1)
    ]
    return create_small_df(spark, rows, f"{number} bigint, {EVENT_SCHEMA}")


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = map(tuple, df.select(*columns or df.columns).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_table(result_df.toArrow(), run_sql(sql, data_dir))


def assert_same_rows(actual_df: DataFrame, expected_df: DataFrame) -> None:
    assert sorted(actual_df.columns) == sorted(expected_df.columns)
    assert_same_table(
        actual_df.toArrow(), expected_df.select(actual_df.columns).toArrow()
    )


def assert_same_index(actual: SearchIndex, expected: SearchIndex) -> None:
    """Assert that two indexes have the same records, chunks, vectors, terms and totals, ignoring `row_no`."""

    def read_index_tables(index: SearchIndex) -> list[DataFrame]:
        keywords = index.searcher().keywords
        snapshot = index.snapshot()
        totals_df = create_small_df(
            index.spark,
            [(keywords.chunk_total, keywords.token_total)],
            "chunks int, tokens int",
        )
        return [
            *map(snapshot.read, ("records", "chunks", "vectors", "postings")),
            keywords.weighted_terms,
            totals_df,
        ]

    for actual_df, expected_df in zip(
        read_index_tables(actual), read_index_tables(expected)
    ):
        assert_same_rows(actual_df.drop("row_no"), expected_df.drop("row_no"))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing floats with a small tolerance."""
    assert [
        (field.name, _normalize_type_name(field.type)) for field in actual.schema
    ] == [(field.name, _normalize_type_name(field.type)) for field in expected.schema]
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def _normalize_type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {data_type.value_type}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _to_sorted_rows(table: pa.Table) -> list[list]:
    rows = [
        [
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in row.values()
        ]
        for row in table.to_pylist()
    ]
    return sorted(
        rows,
        key=lambda row: repr(
            [value for value in row if not isinstance(value, float | list)]
        ),
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return got == wanted


@contextmanager
def moved_bytes(spark: SparkSession) -> Iterator[dict[str, int]]:
    """Yield a dict, populated on exit with the bytes ``shuffled``, ``spilled`` and ``written`` by the block's jobs."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = {}
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    # In long sessions, Spark soon evicts skipped stages from the status store. They did no I/O, so ignore them.
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if sc.statusTracker().getStageInfo(stage_id)
    }
    stages = list(map(jvm_sc.statusStore().lastStageAttempt, stage_ids))
    metrics["shuffled"] = sum(stage.shuffleWriteBytes() for stage in stages)
    metrics["spilled"] = sum(stage.diskBytesSpilled() for stage in stages)
    metrics["written"] = sum(stage.outputBytes() for stage in stages)


def run_concurrently(tasks: Mapping[Hashable, Callable]) -> dict[Hashable, Future]:
    """Run slow setup tasks concurrently, since a single task on small tables leaves most cores idle.

    Any exception is stored in the task's future and raised in the test that requests its result.
    """
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(task) for name, task in tasks.items()}


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stopping_at_each_write() -> Iterator[Callable[[Callable[[], object]], int]]:
    """Inject a crash before the first attempt at each table or segment write.

    Yields a function that restarts a job until it completes and returns the number of restarts.
    """
    attempted_writes = set()

    def inject_crash(write: Callable, get_write_key: Callable[..., str]) -> Callable:
        def write_or_crash(*args):
            # Strip directory numbers and generated tags, which change on retry, so the same write has the same key.
            write_key = re.sub("[0-9a-f]{32}|[0-9]{8}-", "", get_write_key(*args))
            if write_key not in attempted_writes:
                attempted_writes.add(write_key)
                raise SimulatedCrash("stopped on purpose")
            return write(*args)

        return write_or_crash

    table_write = inject_crash(
        Table._write, lambda table, df, mode, tag: f"{table.path}/{mode}/{tag}"
    )
    segment_write = inject_crash(
        Segment.write, lambda segment, name, *_: f"{segment.folder}/{name}"
    )

    def run_with_restarts(job: Callable[[], object]) -> int:
        for restarts in itertools.count():
            try:
                job()
                return restarts
            except (SimulatedCrash, StreamingQueryException) as error:
                if "stopped on purpose" not in str(error):
                    raise

    with patch.object(Table, "_write", table_write), patch.object(
        Segment, "write", segment_write
    ):
        yield run_with_restarts


def area_under_curve(scores: Sequence[float], labels: Sequence[int]) -> float:
    """Compute ROC AUC: the probability that a positive example outscores a negative one, with ties counting half."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    differences = scores[labels == 1][:, None] - scores[labels == 0]
    return float(np.mean(differences > 0) + np.mean(differences == 0) / 2)


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    # The WHITESPACE literal contains line breaks; replace it to keep each operator on a single line.
    return output.getvalue().replace(WHITESPACE, "<white space>")
