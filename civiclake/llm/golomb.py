"""Golomb-Rice coding (Golomb coding with a power-of-two divisor) of the gaps between sorted integers."""

import math
import struct

import numpy as np

# Header fields: first value, number of gaps, remainder width in bits.
_HEADER_FORMAT = "<qIB"


def encode(values: np.ndarray) -> bytes:
    """Encode one or more ascending, non-negative integers.

    The header is followed by the remainders of all gaps in binary, then their quotients in unary.
    """
    gaps = np.diff(values).astype("<i8")
    mean_gap = int(values[-1] - values[0]) / max(len(gaps), 1)
    bit_width = round(math.log2(max(mean_gap * math.log(2), 1)))
    remainders = np.unpackbits(
        gaps.view(np.uint8).reshape(-1, 8), axis=1, count=bit_width, bitorder="little"
    )
    unary_lengths = (gaps >> bit_width) + 1
    quotients = np.zeros(unary_lengths.sum(), np.uint8)
    quotients[np.cumsum(unary_lengths) - 1] = 1
    return (
        struct.pack(_HEADER_FORMAT, values[0], len(gaps), bit_width)
        + np.packbits(np.append(remainders, quotients)).tobytes()
    )


def decode(encoded: bytes) -> np.ndarray:
    first_value, n_gaps, bit_width = struct.unpack_from(_HEADER_FORMAT, encoded)
    bits = np.unpackbits(
        np.frombuffer(encoded, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    )
    packed = np.packbits(
        bits[: n_gaps * bit_width].reshape(n_gaps, bit_width), axis=1, bitorder="little"
    )
    remainders = np.zeros((n_gaps, 8), np.uint8)
    remainders[:, : packed.shape[1]] = packed
    quotients = np.diff(np.flatnonzero(bits[n_gaps * bit_width :]), prepend=-1) - 1
    return np.cumsum(
        np.append(first_value, quotients << bit_width | remainders.view("<i8")[:, 0])
    )
