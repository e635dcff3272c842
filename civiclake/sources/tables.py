"""File-backed tables with atomic, idempotent writes.

Spark's built-in overwrite clears the target folder before writing, so an interrupted job loses the table, and a
query can't overwrite its own input. To avoid this, every write goes to a new numbered subfolder::

    silver/00000001-overwrite-<tag>/
    silver/00000002-upsert-<tag>/

A write is committed once its subfolder has a ``_SUCCESS`` marker. The current snapshot is the latest overwrite plus
all later commits. Nothing is ever deleted, and concurrent writers are not supported.
"""

import operator
import re
import uuid
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from civiclake.sources import storage
from civiclake.sources.inputs import file_stream_options

_TAG_PATTERN = r"[A-Za-z0-9_.-]+"
_WRITE_FOLDER_PATTERN = re.compile(
    rf"([0-9]+)-(overwrite|append|upsert)-({_TAG_PATTERN})"
)

# Upserts are merged on read, so a table is compacted once it has accumulated this many.
UPSERTS_BEFORE_COMPACTION = 100


class SchemaMismatchError(ValueError):
    """Raised when a write contains unknown columns or columns of the wrong type."""

    def __init__(self, unknown: Sequence[str], mistyped: Sequence[str]):
        self.unknown = list(unknown)
        self.mistyped = list(mistyped)
        super().__init__(
            f"unknown columns: {self.unknown}; columns of the wrong type: {self.mistyped}"
        )


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Conform `rows` to `schema`. Missing columns become null; unknown or mistyped ones raise `SchemaMismatchError`."""
    expected = {field.name: _normalize_type(field.dataType) for field in schema}
    actual = {field.name: _normalize_type(field.dataType) for field in rows.schema}
    unknown = [name for name in actual if name not in expected]
    mistyped = [
        name
        for name in actual
        if name in expected and actual[name] not in (expected[name], "void")
    ]
    if unknown or mistyped:
        raise SchemaMismatchError(unknown, mistyped)
    return rows.to(schema.toNullable())


def _normalize_type(kind: DataType) -> str | dict:
    """Normalize a data type for comparison, ignoring nullability and nested field order."""
    if isinstance(kind, StructType):
        return {field.name: _normalize_type(field.dataType) for field in kind}
    return kind.simpleString()


def validate_or_generate_tag(tag: str | None) -> str:
    """Return `tag` after validating it for use in a folder name, or generate a unique tag if it is None."""
    if tag is None:
        return uuid.uuid4().hex
    if not re.fullmatch(_TAG_PATTERN, tag):
        raise ValueError(
            f"a tag may hold only letters, digits, '_', '.' and '-': {tag!r}"
        )
    return tag


class _Commit(NamedTuple):
    number: int
    mode: str
    tag: str
    folder: str


class Table:
    """A table stored at `path`. Upserts require `key`. With a declared `schema`, an unwritten table reads as empty.

    Every write takes an optional `tag`, such as a run or batch ID, as an idempotency key. A write whose tag is
    already committed is skipped, so jobs can be retried and batches replayed safely.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        file_format: str = "parquet",
        schema: StructType | str | None = None,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self._format = file_format
        self._declared_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        self._options = (
            storage.PARQUET_COMPRESSION_OPTIONS if file_format == "parquet" else {}
        ) | dict(options or {})
        self._schemas: dict[int, StructType] = {}

    def exists(self) -> bool:
        return any(map(self._finished, self._writes()))

    def has(self, tag: str) -> bool:
        return any(
            self._finished(commit) for commit in self._writes() if commit.tag == tag
        )

    def is_compact(self) -> bool:
        return len(self._current_writes()) <= 1

    def generation(self) -> int:
        """Return the commit number of the latest overwrite, or 0 if there is none."""
        return next(
            (
                commit.number
                for commit in self._current_writes()
                if commit.mode == "overwrite"
            ),
            0,
        )

    def folder(self) -> str:
        """Return the table's single data folder, for external readers. Multiple commits must be compacted first."""
        if len(commits := self._current_writes()) != 1:
            raise ValueError(f"the table at {self.path} lies in {len(commits)} folders")
        return commits[0].folder

    def read(self) -> DataFrame:
        """Return the current snapshot of the table. Later writes don't affect the returned DataFrame."""
        commits = self._current_writes()
        if not commits and self._declared_schema:
            return self.spark.createDataFrame([], self._declared_schema).limit(0)
        if not commits:
            raise FileNotFoundError(f"no table at {self.path}")
        reader = self._reader().schema(self._schema_of(commits[0]))
        rows = reader.load([commit.folder for commit in commits])
        upsert_folders = [
            commit.folder for commit in commits[1:] if commit.mode == "upsert"
        ]
        return (
            self._without_replaced(rows, reader.load(upsert_folders))
            if upsert_folders
            else rows
        )

    def stream_appends(self) -> DataFrame:
        """Return committed appends as a streaming DataFrame. Requires a declared schema."""
        reader = self.spark.readStream.format(self._format).options(
            **self._options, **file_stream_options(self.spark)
        )
        return reader.schema(self._declared_schema).load(f"{self.path}/*-append-*")

    def overwrite(self, rows: DataFrame, tag: str | None = None) -> None:
        """Replace the table's contents. `rows` may be derived from the table itself."""
        self._write(rows, "overwrite", tag)

    def append(self, rows: DataFrame, tag: str | None = None) -> None:
        """Append rows. Raises `SchemaMismatchError` without writing if a column is unknown or has the wrong type."""
        self._write(rows, "append", tag)

    def upsert(self, rows: DataFrame, tag: str | None = None) -> None:
        """Upsert rows, replacing all existing rows with the same key. Null keys never match."""
        self._require_key()
        self._write(rows, "upsert", tag)
        if (
            sum(commit.mode == "upsert" for commit in self._current_writes())
            >= UPSERTS_BEFORE_COMPACTION
        ):
            self.compact()

    def compact(self) -> None:
        """Rewrite the table into a single folder, so that reads no longer have to merge upserts."""
        if not self.is_compact():
            self.overwrite(self.read())

    def superseded_folders(self) -> list[str]:
        """List folders no longer read. Their data files can be expired, but their markers track committed tags."""
        current = self._current_writes()
        return [
            commit.folder
            for commit in self._writes()
            if current and commit.number < current[0].number
        ]

    def _write(self, rows: DataFrame, mode: str, tag: str | None) -> None:
        tag = validate_or_generate_tag(tag)
        commits = self._writes()
        if any(self._finished(commit) for commit in commits if commit.tag == tag):
            return
        if self._declared_schema:
            rows = conform_to_schema(rows, self._declared_schema)
        elif mode != "overwrite" and (
            latest := next(filter(self._finished, reversed(commits)), None)
        ):
            rows = conform_to_schema(rows, self._schema_of(latest))
        commit_number = commits[-1].number + 1 if commits else 1
        writer = rows.write.format(self._format).options(
            **self._options, **storage.SUCCESS_MARKER_OPTIONS
        )
        folder = f"{self.path}/{commit_number:08d}-{mode}-{tag}"
        if mode == "append":
            # Streaming readers discover appends by folder name, so stage the write and rename it once complete.
            writer.save(staging_folder := f"{self.path}/_pending-{uuid.uuid4().hex}")
            storage.rename(self.spark, staging_folder, folder)
        else:
            writer.save(folder)
        self._schemas[commit_number] = rows.schema

    def _writes(self) -> list[_Commit]:
        """List all commits, including incomplete ones, oldest first."""
        matches = filter(
            None,
            map(
                _WRITE_FOLDER_PATTERN.fullmatch,
                storage.list_folder(self.spark, self.path),
            ),
        )
        return [
            _Commit(int(match[1]), match[2], match[3], f"{self.path}/{match[0]}")
            for match in matches
        ]

    def _finished(self, commit: _Commit) -> bool:
        return storage.has_success_marker(self.spark, commit.folder)

    def _current_writes(self) -> list[_Commit]:
        current = []
        for commit in filter(self._finished, reversed(self._writes())):
            current.append(commit)
            if commit.mode == "overwrite":
                break
        return current[::-1]

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format(self._format).options(**self._options)

    def _schema_of(self, commit: _Commit) -> StructType:
        if commit.number not in self._schemas:
            self._schemas[commit.number] = (
                self._declared_schema or self._reader().load(commit.folder).schema
            )
        return self._schemas[commit.number]

    def _require_key(self) -> None:
        if not self.key:
            raise ValueError(
                f"the table at {self.path} takes upserts, so it must be opened with its key"
            )

    def _without_replaced(self, rows: DataFrame, upserted_rows: DataFrame) -> DataFrame:
        self._require_key()
        relative_path = F.substring_index(F.col("_metadata.file_path"), "/", -2)
        commit_number = (
            F.substring_index(relative_path, "-", 1).cast("long").alias("_write_no")
        )
        # Rows with a null key bypass the join: they are never replaced, and would all shuffle to one skewed partition.
        has_null_key = reduce(operator.or_, [F.col(name).isNull() for name in self.key])
        old = rows.filter(~has_null_key).select("*", commit_number).alias("old")
        new = upserted_rows.select(*self.key, commit_number).alias("new")
        same_key = [F.col(f"old.{name}") == F.col(f"new.{name}") for name in self.key]
        is_newer = F.col("new._write_no") > F.col("old._write_no")
        return (
            old.join(new, [*same_key, is_newer], "left_anti")
            .drop("_write_no")
            .unionByName(rows.filter(has_null_key))
        )
