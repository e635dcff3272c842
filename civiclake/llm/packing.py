"""Packs documents into training sequences by concatenating their token ids and splitting at a fixed length."""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    rebatch_by_bytes,
    to_list_array,
    run_start_mask,
)
from civiclake.llm.corpus import select_texts, with_global_start
from civiclake.llm.tokens import ENCODING_CHUNK_BYTES, TokenEncoder
from civiclake.runtime import materialize

_ID_BYTES = 4
_TOKENS_PER_RUN = 1 << 17
_RUN_SCHEMA = "part bigint, start bigint, n_tokens bigint, doc_ids array<bigint>, doc_tokens array<bigint>, ids binary"
_SEQUENCE_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, ids binary, "
    "boundaries array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)


def pack(
    docs: DataFrame, tokenizer: str, end_id: int, length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return sequences of `length` ids: 0-based ``sequence_id``, unpadded ``n_tokens``, ``ids`` and ``boundaries``.

    ``ids`` are little-endian 32-bit integers. Each boundary record maps ``length`` tokens of document ``doc_id``,
    beginning at token ``start`` of its ``doc_tokens``, to ``offset`` in the sequence. Only the last sequence can be
    short. It is padded with `pad_id`, unless its length is a power of two.

    The first pass tokenizes each partition and materializes it with partition-local offsets. Prefix sums over the
    partition totals make those offsets global, and the second pass splits the tokens into sequences. Input order is
    preserved. Only sequences that span materialized runs are shuffled. Every document ends with `end_id`, so an empty
    or null text is that token alone, and a long document spans multiple sequences. See `corpus` for other edge cases.
    """
    encoder = TokenEncoder(tokenizer, end_id)
    stored_as = "<u2" if encoder.vocabulary_size <= 1 << 16 else "<u4"
    encoded = select_texts(docs).mapInArrow(
        partial(_encode, encoder, stored_as), _RUN_SCHEMA
    )
    runs = with_global_start(materialize(encoded))
    full_sequences = runs.mapInArrow(
        partial(_split_runs, length, stored_as, True), _SEQUENCE_SCHEMA
    )
    fragments = runs.mapInArrow(
        partial(_split_runs, length, stored_as, False), _SEQUENCE_SCHEMA
    )
    return full_sequences.unionByName(
        _pad_sequences(_joined(fragments), length, pad_id)
    )


def pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per boundary record, with its ``sequence_id`` and its slice of ``ids``."""
    records = sequences.select("sequence_id", "ids", F.inline("boundaries"))
    return records.withColumn(
        "ids",
        F.substring(
            "ids", F.col("offset") * _ID_BYTES + 1, F.col("length") * _ID_BYTES
        ),
    )


def _encode(
    encoder: TokenEncoder, stored_as: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize a partition into one row per run of documents. Runs are split independently, so any task can read them."""
    start = 0
    for chunk in rebatch_by_bytes(batches, limit=ENCODING_CHUNK_BYTES):
        ids, doc_offsets = encoder.encode(chunk["text"])
        run_offsets = np.append(
            np.flatnonzero(run_start_mask(doc_offsets[:-1] // _TOKENS_PER_RUN)),
            len(chunk),
        )
        yield pa.record_batch(
            {
                "part": np.full(len(run_offsets) - 1, TaskContext.get().partitionId()),
                "start": start + doc_offsets[run_offsets[:-1]],
                "n_tokens": np.diff(doc_offsets[run_offsets]),
                "doc_ids": to_list_array(chunk["doc_id"], run_offsets),
                "doc_tokens": to_list_array(np.diff(doc_offsets), run_offsets),
                "ids": to_binary_array(ids.astype(stored_as), doc_offsets[run_offsets]),
            }
        )
        start += len(ids)


def _split_runs(
    length: int, stored_as: str, whole: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each run's full sequences if `whole` is set, otherwise its leading and trailing fragments."""
    for run in chain.from_iterable(batch.to_struct_array() for batch in batches):
        run_start = run["start"].as_py()
        run_end = run_start + run["n_tokens"].as_py()
        aligned_start = min(run_start + -run_start % length, run_end)
        aligned_end = max(run_end - run_end % length, aligned_start)
        for start, end in (
            [(aligned_start, aligned_end)]
            if whole
            else [(run_start, aligned_start), (aligned_end, run_end)]
        ):
            if start < end:
                yield _slice_sequences(run, stored_as, start, end, length)


def _slice_sequences(
    run: pa.StructScalar, stored_as: str, start: int, end: int, length: int
) -> pa.RecordBatch:
    doc_starts = (
        run["start"].as_py()
        + sizes_to_offsets(run["doc_tokens"].values.to_numpy())[:-1]
    )
    ids = np.frombuffer(run["ids"].as_buffer(), stored_as)[
        start - doc_starts[0] : end - doc_starts[0]
    ]
    sequence_offsets = np.append(np.arange(start, end, length), end)
    split_points = np.union1d(
        sequence_offsets, doc_starts[(doc_starts > start) & (doc_starts < end)]
    )
    doc_indices = np.searchsorted(doc_starts, split_points[:-1], "right") - 1
    boundaries = {
        "doc_id": run["doc_ids"].values.take(doc_indices),
        "start": split_points[:-1] - doc_starts[doc_indices],
        "length": np.diff(split_points),
        "doc_tokens": run["doc_tokens"].values.take(doc_indices),
        "offset": split_points[:-1] % length,
    }
    return pa.record_batch(
        {
            "sequence_id": sequence_offsets[:-1] // length,
            "n_tokens": np.diff(sequence_offsets),
            "ids": to_binary_array(ids.astype("<u4"), sequence_offsets - start),
            "boundaries": to_list_array(
                boundaries, np.searchsorted(split_points, sequence_offsets)
            ),
        }
    )


def _joined(fragments: DataFrame) -> DataFrame:
    fragment = F.struct(F.col("boundaries")[0]["offset"], "ids", "boundaries")
    grouped = fragments.groupBy("sequence_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.array_sort(F.collect_list(fragment)).alias("fragments"),
    )
    ids = F.aggregate("fragments.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    boundaries = F.flatten("fragments.boundaries")
    return grouped.select(
        "sequence_id", "n_tokens", ids.alias("ids"), boundaries.alias("boundaries")
    )


def _pad_sequences(sequences: DataFrame, length: int, pad_id: int) -> DataFrame:
    padded = F.rpad(
        "ids", length * _ID_BYTES, F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    return sequences.withColumn(
        "ids", F.when(F.bit_count("n_tokens") == 1, F.col("ids")).otherwise(padded)
    )
