"""Converts texts to sets of hashed word shingles, sorted in a global order that puts rare shingles first."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from civiclake.llm.batches import (
    VECTOR_SLICE_SCHEMA,
    sizes_to_offsets,
    rebatch_by_bytes,
    run_start_mask,
    concat_ranges,
    sum_vectors,
    to_vector_slices,
)
from civiclake.llm.words import WHITESPACE, TokenizedTexts, mix64

# A token stores the shingle's hash in its low HASH_BITS bits and its frequency level in the four bits above them.
HASH_BITS = 59
_MAX_LEVEL = 15


@dataclass
class ShingleOrder:
    """A global shingle order. `levels` holds, on a log scale, how far each hash bucket's count exceeds the median."""

    width: int
    levels: np.ndarray

    @classmethod
    def learn(cls, texts: DataFrame, width: int, n_buckets: int) -> "ShingleOrder":
        """Count all shingles into `n_buckets` hash buckets. Collisions can slow the join down but never lose a match."""

        def count_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(n_buckets, np.uint32)
            for chunk in rebatch_by_bytes(batches):
                np.add.at(
                    counts,
                    _shingle_hashes(chunk["text"], width)[0] % n_buckets,
                    np.uint32(1),
                )
            if counts.any():
                yield to_vector_slices(counts)

        counts = sum_vectors(
            texts.select("text").mapInArrow(count_shingles, VECTOR_SLICE_SCHEMA),
            n_buckets,
        )
        median_count = float(np.median(counts))
        scaled_excess = (counts - median_count) / (5 * median_count**0.5 + 4)
        levels = np.ceil(np.log2(np.maximum(scaled_excess, 1)) / 2)
        return cls(width, np.minimum(levels, _MAX_LEVEL).astype(np.uint8))

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct tokens in ascending order."""
        tokens, offsets = _shingle_hashes(texts, self.width)
        tokens |= (
            self.levels.take(tokens % len(self.levels)).astype(np.int64) << HASH_BITS
        )
        sorted_tokens = (
            np.sort(tokens[start:stop]) for start, stop in pairwise(offsets.tolist())
        )
        return [doc_tokens[run_start_mask(doc_tokens)] for doc_tokens in sorted_tokens]


def _shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all `width`-word shingles and per-text offsets. A shorter, non-empty text is one shingle."""
    words = TokenizedTexts(texts, WHITESPACE)
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], width - 1), 0)
    rolling_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        rolling_hashes *= 0x9E3779B97F4A7C15
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    hashes = mix64(
        rolling_hashes.take(
            concat_ranges(sizes_to_offsets(n_words + width - 1)[:-1], n_shingles)
        )
    )
    return (hashes >> (64 - HASH_BITS)).view(np.int64), sizes_to_offsets(n_shingles)
