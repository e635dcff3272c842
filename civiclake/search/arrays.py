"""Convert vectors between Spark columns, Arrow batches and NumPy matrices."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civiclake.runtime import materialize

BLOCK_BYTES = 16 << 20


def map_blocks(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Apply `func` to each partition in blocks that exceed `BLOCK_BYTES` by at most one Arrow batch."""

    def flush_buffer(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        block = pa.concat_batches(buffer)
        buffer.clear()
        return func(block)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in filter(len, batches):
            buffer.append(batch)
            if sum(buffered_batch.nbytes for buffered_batch in buffer) >= BLOCK_BYTES:
                yield flush_buffer(buffer)
                pa.default_memory_pool().release_unused()
        if buffer:
            yield flush_buffer(buffer)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def sort_within_blocks(df: DataFrame, column: str) -> DataFrame:
    """Sort each block of a partition independently. Unlike a full partition sort, this never spills to disk."""
    return map_blocks(df, lambda block: block.sort_by(column), df.schema)


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert equal-length vectors, stored as lists or `packed` bytes, to a matrix with one row per vector."""
    vectors = to_contiguous_array(vectors)
    if not len(vectors):
        return np.zeros((0, 0), dtype)
    if pa.types.is_list(vectors.type):
        values = vectors.flatten().to_numpy()
    else:
        concatenated = pc.binary_join(
            pa.ListArray.from_arrays([0, len(vectors)], vectors),
            pa.scalar(b"", vectors.type),
        )
        values = np.frombuffer(concatenated[0].as_buffer(), np.float32)
    return values.astype(dtype, copy=False).reshape(len(vectors), -1)


def packed(df: DataFrame, store: bool = True) -> DataFrame:
    """Serialize the ``embedding`` column to bytes. Set `store` to materialize the result for iterative algorithms.

    Binary values are copied in bulk rather than per element in file I/O, shuffles and transfers to Python.
    Rows with all-zero embeddings, from texts the model could not encode, are dropped because they have no direction.
    """

    @F.arrow_udf("binary")
    def to_bytes(embeddings: pa.Array) -> pa.Array:
        matrix = to_matrix(embeddings, np.float32)
        binary_vectors = pa.Array.from_buffers(
            pa.binary(matrix[0].nbytes),
            len(matrix),
            [None, pa.py_buffer(matrix.ravel())],
        )
        return pc.if_else(matrix.any(axis=1), binary_vectors.cast(pa.binary()), None)

    # Drop nulls with explode, since a filter would make Spark compute every embedding twice.
    packed_df = df.withColumn(
        "embedding", F.explode(F.array_compact(F.array(to_bytes("embedding"))))
    )
    return materialize(packed_df) if store else packed_df


def to_list_array(matrix: np.ndarray, dtype: type = np.float32) -> pa.ListArray:
    num_rows, dimensions = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * dimensions,
        matrix.astype(dtype).ravel(),
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    return matrix / np.where(norms > 0, norms, 1)


def sum_rows_by_group(
    matrix: np.ndarray, row_indices: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    """Add row ``row_indices[i]`` of `matrix` to group ``group_ids[i]``, one column at a time to limit memory use."""
    sums = np.zeros((num_groups, matrix.shape[1]))
    if len(group_ids):
        order = np.argsort(group_ids, kind="stable")
        row_indices, group_ids = row_indices[order].astype(np.intp), group_ids[order]
        offsets = np.flatnonzero(np.diff(group_ids, prepend=-1))
        columns = np.asfortranarray(matrix, np.float64).T
        sums[group_ids[offsets]] = np.stack(
            [np.add.reduceat(column.take(row_indices), offsets) for column in columns]
        ).T
    return sums


def sum_vectors(df: DataFrame, key_cols: Sequence[str], dimensions: int) -> DataFrame:
    """Compute the element-wise sum of the ``vector`` column, grouped by `key_cols`."""
    sum_exprs = ", ".join(f"sum(vector[{index}])" for index in range(dimensions))
    return df.groupBy(*key_cols).agg(F.expr(f"array({sum_exprs})").alias("vector"))
