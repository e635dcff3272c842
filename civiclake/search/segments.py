"""Segment storage for a search index, whose tables must be updated atomically.

Each change writes all of its output to one new segment, which becomes visible once committed with a success marker::

    index/00000001-full-<tag>/{records,chunks,vectors,postings,terms,totals}
    index/00000002-replacing-<tag>/{..., replaced, differences}

The index consists of the latest full segment and all later ones. Only one writer at a time is supported.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.sources import storage
from civiclake.sources.tables import validate_or_generate_tag

FULL = "full"
ADDING = "adding"
REPLACING = "replacing"

_SEGMENT_FOLDER_PATTERN = re.compile(rf"([0-9]+)-({FULL}|{ADDING}|{REPLACING})-(.+)")


@dataclass(frozen=True)
class Segment:
    spark: SparkSession
    number: int
    kind: str
    tag: str
    folder: str
    _tables: dict[str, DataFrame] = field(default_factory=dict, compare=False)

    def write(
        self,
        name: str,
        df: DataFrame,
        options: Mapping[str, str] | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write one of the segment's tables and read it back."""
        writer = df.write.options(**storage.PARQUET_COMPRESSION_OPTIONS).options(
            **options or {}
        )
        writer.partitionBy(*partition_by).parquet(f"{self.folder}/{name}")
        self._tables[name] = self.spark.read.schema(df.schema).parquet(
            f"{self.folder}/{name}"
        )
        return self._tables[name]

    def read(self, name: str) -> DataFrame:
        return self._tables.get(name) or self.spark.read.parquet(
            f"{self.folder}/{name}"
        )


@dataclass(frozen=True)
class Snapshot:
    """A point-in-time view of an index."""

    segments: Sequence[Segment]

    def has(self, name: str) -> bool:
        """Return whether every segment has this table."""
        return all(
            storage.exists(segment.spark, f"{segment.folder}/{name}")
            for segment in self.segments
        )

    def read(self, name: str) -> DataFrame:
        """Read a table across all segments, excluding rows of documents replaced by a later segment."""
        if not self.segments:
            raise FileNotFoundError("the search index has not been built")
        df = _read_segments(self.segments, name)
        replacing_segments = [
            segment for segment in self.segments if segment.kind == REPLACING
        ]
        if not replacing_segments or "row_no" not in df.columns:
            return df
        segment_number = F.substring_index(
            F.substring_index("_metadata.file_path", "/", -3), "-", 1
        ).cast("bigint")
        tombstones = _read_segments(replacing_segments, "replaced").select(
            F.col("row_no").alias("_row_no"), segment_number.alias("_by")
        )
        is_replaced = (F.col("row_no") == F.col("_row_no")) & (
            F.col("_by") > F.col("_segment")
        )
        return (
            df.withColumn("_segment", segment_number)
            .join(tombstones, is_replaced, "left_anti")
            .drop("_segment")
        )


class SegmentStore:
    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path.rstrip("/")
        self._known: dict[str, Segment] = {}

    def snapshot(self) -> Snapshot:
        active_segments = []
        for segment in filter(self._finished, reversed(self._begun())):
            active_segments.insert(0, segment)
            if segment.kind == FULL:
                break
        return Snapshot(active_segments)

    def tagged(self, tag: str | None) -> Segment | None:
        """Return the committed segment with this tag, if any. A match means the change has already been applied."""
        return next(
            (
                segment
                for segment in self._begun()
                if segment.tag == tag and self._finished(segment)
            ),
            None,
        )

    @contextmanager
    def new(self, kind: str, tag: str | None = None) -> Iterator[Segment]:
        """Yield a new segment to write to, and commit it if the block exits without an error."""
        segment_number = (
            max((segment.number for segment in self._begun()), default=0) + 1
        )
        segment = self._segment(
            f"{segment_number:08d}-{kind}-{validate_or_generate_tag(tag)}"
        )
        yield segment
        storage.write_success_marker(self._spark, segment.folder)

    def _begun(self) -> list[Segment]:
        return list(
            map(
                self._segment,
                filter(
                    _SEGMENT_FOLDER_PATTERN.fullmatch,
                    storage.list_folder(self._spark, self._path),
                ),
            )
        )

    def _segment(self, name: str) -> Segment:
        segment_number, kind, tag = _SEGMENT_FOLDER_PATTERN.fullmatch(name).groups()
        return self._known.setdefault(
            name,
            Segment(
                self._spark, int(segment_number), kind, tag, f"{self._path}/{name}"
            ),
        )

    def _finished(self, segment: Segment) -> bool:
        return storage.has_success_marker(self._spark, segment.folder)


def _read_segments(segments: Sequence[Segment], name: str) -> DataFrame:
    reader = segments[0].spark.read.schema(segments[0].read(name).schema)
    return reader.parquet(*[f"{segment.folder}/{name}" for segment in segments])
