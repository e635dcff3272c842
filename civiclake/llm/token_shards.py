"""Store a corpus as grammar-compressed token ids, with random access to individual documents.

A folder contains ``part-*.repair`` files and a Parquet ``index`` with one row per shard. Each file is a sequence of
shards in ascending ``doc_id`` order. The shard layout (little-endian) is: header, document ids, document token offsets,
rule expansion lengths, rules, and the compressed sequence.
"""

import struct
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm.batches import to_binary_array, rebatch_by_bytes
from civiclake.llm.corpus import select_texts, with_global_start
from civiclake.llm.files import created_whole, open_input_file
from civiclake.llm.grammar import Grammar, compress
from civiclake.llm.tokens import ENCODING_CHUNK_BYTES, TokenEncoder
from civiclake.runtime import materialize
from civiclake.sources import storage

# Magic bytes, CRC-32 of the body, bytes per symbol, first rule symbol, and the document, rule and symbol counts.
_HEADER_FORMAT = "<8sII4Q"
_MAGIC = b"REPAIR01"

_INDEX_SCHEMA = (
    "part bigint, file string, offset bigint, size bigint, first_doc_id bigint, last_doc_id bigint, "
    "start bigint, n_tokens bigint"
)
_SHARDS_PER_TASK = 32


def write_shards(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    shard_bytes: int = ENCODING_CHUNK_BYTES,
    file_bytes: int = 96 << 20,
) -> None:
    """Tokenize each text, append `end_id`, and write the token ids to a new or empty `folder`.

    Each shard has its own grammar and contains whole documents totalling about `shard_bytes` of text; each file covers
    about `file_bytes`. The index is written last, so its presence marks the folder as complete. An empty or null text
    is stored as just the end id, and rows with duplicate ids are ordered by text. See `corpus` for other edge cases.
    """
    spark = docs.sparkSession
    texts_df = select_texts(docs)
    encoder = TokenEncoder(tokenizer, end_id)
    uri = storage.create_folder(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = rebatch_by_bytes(batches, limit=shard_bytes)
        if (first_chunk := next(chunks, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        file_name = f"part-{partition_id:07}.repair"
        index_entries = []
        token_offset = 0
        with created_whole(f"{uri}/{file_name}") as out:
            for chunk in chain([first_chunk], chunks):
                doc_ids = chunk["doc_id"].to_numpy()
                token_ids, offsets = encoder.encode(chunk["text"])
                shard = _serialize(
                    doc_ids, offsets, compress(token_ids, encoder.vocabulary_size)
                )
                location = {
                    "part": partition_id,
                    "file": file_name,
                    "offset": out.tell(),
                    "size": len(shard),
                }
                stats = {
                    "first_doc_id": doc_ids[0],
                    "last_doc_id": doc_ids[-1],
                    "start": token_offset,
                    "n_tokens": len(token_ids),
                }
                index_entries.append(location | stats)
                out.write(shard)
                token_offset += len(token_ids)
        yield pa.RecordBatch.from_pylist(index_entries)

    text_bytes = texts_df.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    partitioned_df = texts_df.repartitionByRange(
        _round_up_to_parallelism(spark, text_bytes // file_bytes), "doc_id"
    )
    index_df = materialize(
        partitioned_df.sortWithinPartitions("doc_id", "text").mapInArrow(
            write_partition, _INDEX_SCHEMA
        )
    )
    with_global_start(index_df).write.options(**storage.SUCCESS_MARKER_OPTIONS).parquet(
        f"{folder}/index"
    )


def read_shards(
    spark: SparkSession,
    folder: str,
    first_doc_id: int = -(1 << 63),
    last_doc_id: int = (1 << 63) - 1,
) -> DataFrame:
    """Return ``doc_id``, ``start`` (global token offset) and ``ids`` (little-endian 32-bit integers) per document.

    Only the shards and symbols needed for the requested document range are read and expanded. Corrupt shards raise.
    """
    if not storage.has_success_marker(spark, f"{folder}/index"):
        raise FileNotFoundError(f"{folder} holds no finished shards")
    uri = storage.qualify_path(spark, folder)

    def decode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_input_file(f"{uri}/{entry['file']}") as file:
                doc_ids, offsets, grammar = _deserialize(
                    file.read_at(entry["size"], entry["offset"])
                )
            start = np.searchsorted(doc_ids, first_doc_id)
            stop = np.searchsorted(doc_ids, last_doc_id, "right")
            offsets = offsets[start : stop + 1]
            token_ids = to_binary_array(
                grammar.expand(offsets[0], offsets[-1]), offsets - offsets[0]
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start:stop],
                    "start": entry["start"] + offsets[:-1],
                    "ids": token_ids,
                }
            )

    index_df = spark.read.parquet(f"{folder}/index")
    pruned_df = index_df.filter(
        (F.col("last_doc_id") >= first_doc_id) & (F.col("first_doc_id") <= last_doc_id)
    )
    partitioned_df = pruned_df.repartitionByRange(
        _round_up_to_parallelism(spark, pruned_df.count() // _SHARDS_PER_TASK), "start"
    )
    return partitioned_df.mapInArrow(
        decode_shards, "doc_id bigint, start bigint, ids binary"
    )


def _round_up_to_parallelism(spark: SparkSession, num_tasks: int) -> int:
    """Return the next multiple of the default parallelism above `num_tasks`, so the last wave uses every core."""
    parallelism = spark.sparkContext.defaultParallelism
    return (num_tasks // parallelism + 1) * parallelism


def _serialize(doc_ids: np.ndarray, offsets: np.ndarray, grammar: Grammar) -> bytes:
    sections = (
        doc_ids.astype("<i8"),
        offsets.astype("<i8"),
        grammar.lengths,
        grammar.rules,
        grammar.sequence,
    )
    body = b"".join(section.tobytes() for section in sections)
    counts = (len(doc_ids), len(grammar.rules), len(grammar.sequence))
    return (
        struct.pack(
            _HEADER_FORMAT,
            _MAGIC,
            zlib.crc32(body),
            grammar.sequence.itemsize,
            grammar.first_rule,
            *counts,
        )
        + body
    )


def _deserialize(shard: bytes) -> tuple[np.ndarray, np.ndarray, Grammar]:
    magic, checksum, symbol_width, first_rule, n_docs, n_rules, n_symbols = (
        struct.unpack_from(_HEADER_FORMAT, shard)
    )
    body = memoryview(shard)[struct.calcsize(_HEADER_FORMAT) :]
    if magic != _MAGIC or zlib.crc32(body) != checksum:
        raise ValueError("a token shard is damaged")
    sections, symbol_dtype = [], f"<u{symbol_width}"
    layout = (
        ("<i8", n_docs),
        ("<i8", n_docs + 1),
        ("<u4", n_rules),
        (symbol_dtype, 2 * n_rules),
        (symbol_dtype, n_symbols),
    )
    for dtype, count in layout:
        sections.append(np.frombuffer(body, dtype, count))
        body = body[sections[-1].nbytes :]
    doc_ids, offsets, lengths, rules, sequence = sections
    return (
        doc_ids,
        offsets,
        Grammar(first_rule, rules.reshape(-1, 2), lengths, sequence),
    )
