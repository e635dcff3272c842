"""Utilities for processing Arrow batches as flat NumPy arrays.

A list of lists is stored as flattened values plus `offsets`: list i is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 2 << 20
VECTOR_SLICE_SCHEMA = "first bigint, length bigint, packed binary"

_BYTES_PER_ROW = 64
_SLICE_LENGTH = 1 << 15
_TASKS_PER_PARTIAL_SUM = 1024


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of `limit` bytes, plus at most one row. `column` holds the data or its byte size."""
    pending, remaining_bytes = [], limit
    for batch in batches:
        sizes = (
            batch[column]
            if pa.types.is_integer(batch[column].type)
            else pc.binary_length(batch[column])
        )
        offsets = sizes_to_offsets(sizes.to_numpy() + _BYTES_PER_ROW)
        start = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                len(batch),
            )
            pending.append(batch.slice(start, stop - start))
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                release_arrow_memory()
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], limit
    if pending:
        yield pa.concat_batches(pending)


def release_arrow_memory() -> None:
    """Release unused memory from Arrow's pool, which otherwise retains freed memory that NumPy can't reuse."""
    pa.default_memory_pool().release_unused()


def sizes_to_offsets(sizes) -> np.ndarray:
    """Return the offsets of consecutive lists with the given sizes."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    positions = np.repeat(starts - offsets[:-1], sizes)
    positions += np.arange(offsets[-1])
    return positions


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row. The first row is always marked."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def find_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up each query in `sorted_values`, returning a membership mask and the indices of the matches."""
    indices = np.minimum(
        np.searchsorted(sorted_values, queries), len(sorted_values) - 1
    )
    return (
        sorted_values[indices] == queries
        if len(sorted_values)
        else np.zeros(len(queries), bool)
    ), indices


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column. The column must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array in which each element holds the raw bytes of one list."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values, offsets: np.ndarray) -> pa.Array:
    """Build a list array from values and offsets. If `values` is a dict of columns, the lists contain structs."""
    values = (
        pa.record_batch(values).to_struct_array()
        if isinstance(values, dict)
        else values
    )
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class Lexicon:
    """Assigns integer ids to byte strings in order of first appearance."""

    def __init__(self):
        self.entries = pa.array([], pa.binary())

    def number(self, strings: pa.Array) -> np.ndarray:
        """Return the id of each string, adding unseen strings to the lexicon.

        Entries are looked up in `strings`, not the reverse, so the hash table does not grow with the lexicon.
        """
        encoded = strings.dictionary_encode()
        dictionary_indices = pc.index_in(self.entries, encoded.dictionary)
        ids = np.full(len(encoded.dictionary), -1, np.int32)
        ids[dictionary_indices.drop_null().to_numpy()] = np.flatnonzero(
            dictionary_indices.is_valid()
        )
        new_indices = np.flatnonzero(ids < 0)
        ids[new_indices] = len(self.entries) + np.arange(len(new_indices))
        self.entries = pa.concat_arrays(
            [self.entries, encoded.dictionary.take(new_indices)]
        )
        release_arrow_memory()
        return ids.take(encoded.indices.to_numpy())


def to_vector_slices(vector: np.ndarray) -> pa.RecordBatch:
    """Split a task's vector into compressed slices for `sum_vectors`, as rows of `VECTOR_SLICE_SCHEMA`."""
    starts = range(0, len(vector), _SLICE_LENGTH)
    slices = [vector[start : start + _SLICE_LENGTH].astype("<f4") for start in starts]
    compressed = [
        pa.compress(values.tobytes(), "zstd", asbytes=True) for values in slices
    ]
    return pa.record_batch(
        {"first": list(starts), "length": list(map(len, slices)), "packed": compressed}
    )


def sum_vectors(slices: DataFrame, length: int) -> np.ndarray:
    """Sum per-task vectors by slice with a two-level tree aggregation, so the driver collects only one vector."""

    def sum_slices(batches):
        sums = {}
        for batch in batches:
            for start, size, compressed in zip(*batch.to_pydict().values()):
                sums[start] = _decompress_slice(size, compressed) + sums.get(
                    start, np.float64(0)
                )
        for start, values in sums.items():
            yield to_vector_slices(values).set_column(0, "first", pa.array([start]))

    repartitioned = slices.repartition(
        "first", F.floor(F.spark_partition_id() / _TASKS_PER_PARTIAL_SUM)
    )
    partial_sums = repartitioned.mapInArrow(sum_slices, VECTOR_SLICE_SCHEMA)
    total = np.zeros(length, np.float32)
    for start, size, compressed in (
        partial_sums.repartition("first")
        .mapInArrow(sum_slices, VECTOR_SLICE_SCHEMA)
        .collect()
    ):
        total[start : start + size] = _decompress_slice(size, compressed)
    return total


def _decompress_slice(length: int, compressed: bytes) -> np.ndarray:
    return np.frombuffer(pa.decompress(compressed, 4 * length, "zstd"), "<f4")
