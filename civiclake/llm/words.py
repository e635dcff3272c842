"""Vectorised word tokenisation and hashing for batches of texts."""

from hashlib import blake2b

import numpy as np
import pyarrow as pa

from civiclake.llm.batches import to_binary_array, sizes_to_offsets, flatten_bytes

# Word separators: either ASCII whitespace, or all non-alphanumeric ASCII characters.
WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_LONG_WORD_BYTES = 64
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to unsigned 64-bit values in place."""
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


class TokenizedTexts:
    """A batch of texts split into words, with ASCII letters lowercased.

    `starts` and `ends` are each word's byte offsets in the concatenated UTF-8 `data`. `bounds` holds each text's word
    offsets, and `text_bounds` its byte offsets.
    """

    def __init__(self, texts: pa.Array, separators: bytes):
        data, self.text_bounds = flatten_bytes(texts)
        self.data = data.tobytes().lower()
        self._inside = np.frombuffer(
            self.data.translate(bytes(byte not in separators for byte in range(256))),
            bool,
        )
        continues_word = np.zeros(len(data) + 1, bool)
        np.logical_and(self._inside[1:], self._inside[:-1], out=continues_word[1:-1])
        continues_word[self.text_bounds] = False
        self.starts = np.flatnonzero(self._inside > continues_word[:-1])
        self.ends = np.flatnonzero(self._inside > continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def spellings(self) -> pa.Array:
        return to_binary_array(
            np.frombuffer(self.data, np.uint8)[self._inside],
            sizes_to_offsets(self.ends - self.starts),
        )

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first `prefix_bytes` bytes if given."""
        lengths = self.ends - self.starts
        if prefix_bytes:
            np.minimum(lengths, prefix_bytes, out=lengths)
        uint64_view = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        hashes = lengths.view(np.uint64) * 0x9E3779B97F4A7C15
        hashes ^= uint64_view[self.starts] & _PREFIX_MASKS.take(lengths, mode="clip")
        mix64(hashes)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunk = uint64_view[self.starts[pending] + offset] & _PREFIX_MASKS.take(
                remaining, mode="clip"
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        for idx, start in zip(pending, self.starts[pending]):
            hashes[idx] = int.from_bytes(
                blake2b(self.data[start : start + lengths[idx]], digest_size=8).digest()
            )
        return hashes
