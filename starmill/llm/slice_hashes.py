"""Vectorized XXH64 hashing of buffer slices, avoiding a Python call for each short slice.

The steps of XXH64 depend only on the input length, so slices of the same length are hashed
together using NumPy operations.
"""

import numpy as np
from xxhash import xxh64_intdigest

from starmill.llm.arrays import find_runs

# The five primes of the XXH64 specification.
_PRIME_1 = 0x9E3779B185EBCA87
_PRIME_2 = 0xC2B2AE3D27D4EB4F
_PRIME_3 = 0x165667B19E3779F9
_PRIME_4 = 0x85EBCA77C2B2AE63
_PRIME_5 = 0x27D4EB2F165667C5

# XXH64 processes inputs of at least this length in stripes; those are delegated to xxhash.
_STRIPE_BYTES = 32


def hash_slices(
    data: bytes, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    """Return the unsigned XXH64 hash of ``data[start:end]`` for each start and end."""
    lengths = np.minimum(ends - starts, _STRIPE_BYTES).astype(np.uint8)
    length_order = np.argsort(lengths, kind="stable")
    hashes = np.empty(len(starts), "<u8")
    for run_start, count in zip(*find_runs(lengths[length_order])):
        indices = length_order[run_start : run_start + count]
        length = int(lengths[indices[0]])
        if length < _STRIPE_BYTES:
            hashes[indices] = _hash_short(data, starts[indices], length, seed)
        else:
            spans = zip(starts[indices].tolist(), ends[indices].tolist())
            digests = (xxh64_intdigest(data[start:end], seed) for start, end in spans)
            hashes[indices] = np.fromiter(digests, np.uint64, count)
    return hashes


def _hash_short(data: bytes, starts: np.ndarray, length: int, seed: int) -> np.ndarray:
    def read_uint(offset: int, width: int) -> np.ndarray:
        n_positions = len(data) - offset - width + 1
        strided_view = np.ndarray(n_positions, f"<u{width}", data, offset, strides=1)
        return strided_view[starts].astype(np.uint64, copy=False)

    state = np.full(len(starts), (seed + _PRIME_5 + length) % (1 << 64), np.uint64)
    for offset in range(0, length - 7, 8):
        state ^= _rotate_left(read_uint(offset, 8) * _PRIME_2, 31) * _PRIME_1
        state = _rotate_left(state, 27) * _PRIME_1 + _PRIME_4
    if length & 4:
        state ^= read_uint(length & ~7, 4) * _PRIME_1
        state = _rotate_left(state, 23) * _PRIME_2 + _PRIME_3
    for offset in range(length & ~3, length):
        state ^= read_uint(offset, 1) * _PRIME_5
        state = _rotate_left(state, 11) * _PRIME_1

    state = (state ^ state >> 33) * _PRIME_2
    state = (state ^ state >> 29) * _PRIME_3
    return state ^ state >> 32


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> (64 - bits)
