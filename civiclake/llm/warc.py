"""Write web pages as gzipped WARC 1.1 archives (ISO 28500), and read archives of any size in parallel."""

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from civiclake.llm.files import created_whole, open_input_file
from civiclake.llm.warc_members import GZIP_WBITS, Record, read_records_in_range
from civiclake.operators.skew import join_lookup
from civiclake.runtime import materialize
from civiclake.sources import storage

# Standard WARC profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BATCH_BYTES = 4 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "headers": pa.map_(pa.string(), pa.string()),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per row (``page_id``, ``url``, ``html``) to a new or empty `folder` and return the record count.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least `min_revisit_bytes` are
    deduplicated: the highest ``page_id`` is stored as a response and the rest as revisits that refer to it. Payloads
    are compared by SHA-256 because SHA-1 collisions can be crafted. Each record is a separate gzip member, and each
    task writes one file.

    Characters that are invalid in a URI are percent-encoded, and a missing URL becomes ``about:blank``. A row with a
    null id is written as a response and is never referenced. Duplicate rows are all written, with the same record type.
    Other columns are ignored, and empty input produces a folder with no archives.
    """
    spark = pages.sparkSession
    uri = storage.create_folder(spark, folder)
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    payloads_df = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        payload.alias("payload"),
    )
    payloads_df = payloads_df.withColumn("content", F.unhex(F.sha2("payload", 256)))

    hashes_df = materialize(
        payloads_df.where(F.length("payload") >= min_revisit_bytes).drop("payload")
    )
    original = F.max(F.struct("page_id", "url")).alias("original")
    groups_df = hashes_df.groupBy("content").agg(original, F.count("*").alias("copies"))
    duplicates_df = materialize(groups_df.where(F.col("copies") > 1).drop("copies"))
    records_df = join_lookup(
        payloads_df, duplicates_df, ["content"], "left", keys_from=hashes_df
    ).drop("content")

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    record_count = (
        records_df.mapInArrow(partial(_write_file, uri, date), "records bigint")
        .agg(F.sum("records"))
        .first()[0]
    )
    storage.write_success_marker(spark, folder)
    return record_count or 0


def read_archives(
    spark: SparkSession, path: str, split_bytes: int = 32 << 20
) -> DataFrame:
    """Read all records from the ``.warc.gz`` files at `path`, in parallel splits of `split_bytes`.

    Each record is read by the split in which it starts. Corrupt archives raise.

    Columns: ``file``, ``offset``, ``record_type``, ``url``, ``page_id`` and ``refers_to`` (both set by `write_archives`
    and null in other archives), ``payload_bytes``, ``payload_digest`` (base32 SHA-1), ``payload``, and ``headers``
    keyed by lowercase name. The payload of an HTTP message is its raw body. A revisit record has a null payload and
    reports the size and digest of the original payload.
    """
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    split_starts = F.sequence(
        F.lit(0).cast("bigint"), F.col("length") - 1, F.lit(split_bytes)
    )
    uri = F.col("_metadata.file_path").alias("path")
    splits_df = files_df.where(F.col("length") > 0).select(
        uri, F.explode(split_starts).alias("start")
    )
    total_bytes = files_df.agg(F.sum("length")).first()[0] or 0
    partitioned_df = splits_df.repartition(
        max(
            spark.sparkContext.defaultParallelism,
            total_bytes // max(split_bytes, 1 << 20),
        )
    )
    return partitioned_df.mapInArrow(
        partial(_read_splits, split_bytes), from_arrow_schema(_RECORD_SCHEMA)
    )


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None, digest: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}/{date}').urn}>"


def _target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _write_file(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (page.as_py() for batch in batches for page in batch.to_struct_array())
    if (first_page := next(pages, None)) is None:
        return
    with created_whole(
        f"{folder}/part-{TaskContext.get().partitionId():07}.warc.gz"
    ) as out:
        for count, page in enumerate(chain([first_page], pages), 1):
            out.write(zlib.compress(_serialize(date, **page), wbits=GZIP_WBITS))
    yield pa.record_batch({"records": [count]})


def _serialize(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
) -> bytes:
    digest = _digest(payload)
    is_revisit = (
        page_id is not None and original is not None and original["page_id"] != page_id
    )
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    block = http_headers if is_revisit else http_headers + payload
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
        "Page-ID": page_id,
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original["page_id"], digest, date),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"WARC/1.1\r\n{header_lines}\r\n".encode() + block + b"\r\n\r\n"


def _read_splits(
    split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_input_file(split["path"]) as file:
            for record in read_records_in_range(
                file, split["start"], split["start"] + split_bytes, split["path"]
            ):
                rows.append({"file": split["path"], **_record_to_row(record)})
                buffered_bytes += len(record.block) + record.end - record.offset
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(record: Record) -> dict:
    headers = record.headers
    http_headers, payload = record.http_message()
    if headers["warc-type"] == "revisit":
        digest = headers.get("warc-payload-digest", "").rpartition(":")[2] or None
        payload = None
        size = _parse_int(http_headers.get("content-length"))
    else:
        size, digest = len(payload), _digest(payload)
    return {
        "offset": record.offset,
        "record_type": headers["warc-type"],
        "url": headers.get("warc-target-uri"),
        "page_id": _parse_int(headers.get("page-id")),
        "refers_to": _parse_int(headers.get("refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
        "headers": headers,
    }


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None
