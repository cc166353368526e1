"""Golomb-Rice coding of sorted integers, using about 2 + log2(mean gap) bits per value."""

import struct

import numpy as np

_HEADER_FORMAT = "<IB"


def encode(values: np.ndarray) -> bytes:
    """Encode sorted values as a header, each gap's low bits, then each gap's quotient in unary. Values may repeat."""
    gaps = np.diff(values, prepend=0)
    width = max(int(gaps.sum() // max(len(gaps), 1)).bit_length() - 1, 0)
    low_bits = np.unpackbits(
        gaps.astype("<u8").view(np.uint8).reshape(-1, 8),
        axis=1,
        count=width,
        bitorder="little",
    )
    unary_ends = np.cumsum((gaps >> width) + 1)
    unary = np.zeros(unary_ends.max(initial=0), np.uint8)
    unary[unary_ends - 1] = 1
    return (
        struct.pack(_HEADER_FORMAT, len(gaps), width)
        + np.packbits(np.concatenate([low_bits.ravel(), unary])).tobytes()
    )


def decode(encoded: bytes) -> np.ndarray:
    count, width = struct.unpack_from(_HEADER_FORMAT, encoded)
    bits = np.unpackbits(
        np.frombuffer(encoded, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    )
    gaps = (np.diff(np.flatnonzero(bits[count * width :]), prepend=-1) - 1) << width
    for bit_index in range(width):
        gaps |= bits[bit_index : count * width : width].astype(np.int64) << bit_index
    return np.cumsum(gaps)
