"""Elias-Fano encoding of a non-decreasing sequence, with random access.

Each value's low bits are stored verbatim. Its high bits, plus its index, give the position of a set
bit in a bit vector of two to three bits per value. So ``n`` values up to ``u`` take about
``2 + log2(u / n)`` bits each, and value ``i`` is found by *select*: locating the ``i``-th set bit.
"""

import struct

import numpy as np

# Header fields: value count, low bits per value, and number of blocks in the bit vector.
_HEADER_FORMAT = "<IBI"
_BLOCK_BYTES = 64
# Ensures that a value's low bits fit in one 8-byte read at any bit offset.
_MAX_LOW_BITS = 56

# Lookup table: [byte, k] is the position of the byte's k-th set bit.
_SELECT_IN_BYTE = np.argsort(
    ~(np.arange(256)[:, None] >> np.arange(8)) & 1, kind="stable"
)


def encode_sequence(values: np.ndarray) -> bytes:
    """Encode sorted uint64 values as a header, per-block ranks, a bit vector and the low bits."""
    values = np.ascontiguousarray(values, "<u8")
    if np.any(values[1:] < values[:-1]):
        raise ValueError("the values must not decrease")
    count = len(values)
    mean_gap = int(values[-1]) // count if count else 0
    low_bits = min(max(mean_gap.bit_length() - 1, 0), _MAX_LOW_BITS)

    positions = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
    n_blocks = positions.max(initial=-1) // (8 * _BLOCK_BYTES) + 1
    bit_vector = np.zeros((n_blocks, 8 * _BLOCK_BYTES), bool)
    bit_vector.reshape(-1)[positions] = True
    block_ranks = np.searchsorted(
        positions, 8 * _BLOCK_BYTES * np.arange(n_blocks)
    ).astype("<u4")
    low = np.unpackbits(values.view(np.uint8), bitorder="little").reshape(count, 64)[
        :, :low_bits
    ]
    packed = [
        np.packbits(bits, bitorder="little").tobytes() for bits in (bit_vector, low)
    ]
    return b"".join(
        [
            struct.pack(_HEADER_FORMAT, count, low_bits, n_blocks),
            block_ranks,
            *packed,
            bytes(8),
        ]
    )


class EliasFano:
    """Zero-copy reader for an Elias-Fano encoded sequence."""

    def __init__(self, encoded: bytes):
        self._count, self._low_bits, n_blocks = struct.unpack_from(
            _HEADER_FORMAT, encoded
        )
        body = np.frombuffer(encoded, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
        block_ranks, bit_vector, low = np.split(
            body, [4 * n_blocks, (4 + _BLOCK_BYTES) * n_blocks]
        )
        self._before = block_ranks.view("<u4")
        self._blocks = bit_vector.reshape(n_blocks, _BLOCK_BYTES)
        self._eight_low_bytes = np.ndarray(len(low) - 7, "<u8", low, strides=(1,))

    def __len__(self) -> int:
        return self._count

    def take(self, indexes: np.ndarray) -> np.ndarray:
        """Return the values at ``indexes`` without decoding the rest of the sequence."""
        indexes = np.asarray(indexes, np.int64)
        if np.any((indexes < 0) | (indexes >= self._count)):
            raise IndexError(f"the sequence has {self._count} values")
        high = (self._select(indexes) - indexes).astype(np.uint64)
        byte_offset, bit_offset = np.divmod(indexes * self._low_bits, 8)
        low = self._eight_low_bytes[byte_offset] >> bit_offset.astype(np.uint64)
        return high << np.uint64(self._low_bits) | low & np.uint64(
            2**self._low_bits - 1
        )

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the set bit at each rank, searching by block, byte, then bit."""
        block = np.searchsorted(self._before, ranks, "right") - 1
        ranks = ranks - self._before[block]
        popcounts = np.bitwise_count(self._blocks[block])
        is_preceding = popcounts.cumsum(axis=1, dtype=np.uint16) <= ranks[:, None]
        byte = is_preceding.sum(axis=1)
        ranks = ranks - (popcounts * is_preceding).sum(axis=1, dtype=np.int64)
        return (
            8 * (_BLOCK_BYTES * block + byte)
            + _SELECT_IN_BYTE[self._blocks[block, byte], ranks]
        )
