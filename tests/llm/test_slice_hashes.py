"""Tests for slice hashing against the xxhash library, using random bytes."""

from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from starmill.llm.slice_hashes import hash_slices


@pytest.mark.parametrize("seed", [0, 42, (1 << 64) - 1])
@pytest.mark.parametrize("size", [0, 1, 5, 8, 100])
def test_slice_hashes_match_xxhash(size, seed):
    data = Random(size).randbytes(size)
    starts, ends = np.triu_indices(size + 1)
    expected = [
        xxh64_intdigest(data[start:end], seed) for start, end in zip(starts, ends)
    ]
    assert hash_slices(data, starts, ends, seed).tolist() == expected


def test_empty_offsets_return_no_hashes():
    empty_offsets = np.zeros(0, np.int64)
    assert hash_slices(b"text", empty_offsets, empty_offsets, 42).tolist() == []
