"""Wu-Manber multi-pattern matching, with words as the alphabet.

The scan hashes the suffix block of a sliding window. A shift table gives the distance the window
can advance before that block could align with any pattern. On a zero shift, the block's hash
selects a bucket of patterns, which are filtered by prefix and then verified byte for byte.
Skipped words are never hashed.
"""

from collections.abc import Iterator

import numpy as np

from starmill.llm.arrays import pair_hashes
from starmill.llm.words import Words

# Words per scan lane. All lanes advance together in the same vectorized NumPy calls.
_LANE_WORDS = 128

_PREFIX_BITS = np.uint64(32)


class WuManberMatcher:
    """Matches patterns of ``lengths`` words at ``pattern_starts`` in single-spaced ``source``.

    The shortest pattern limits the maximum shift, so prefer separate matchers for patterns of
    very different lengths.
    """

    def __init__(self, source: Words, pattern_starts: np.ndarray, lengths: np.ndarray):
        self._data = source.data
        self._window = int(lengths.min())
        self._block = min(3, (self._window + 1) // 2)
        self._slots = 1 << max(16, (8 * len(pattern_starts)).bit_length())

        max_shift = self._window - self._block + 1
        self._shifts = np.full(self._slots, max_shift, np.min_scalar_type(max_shift))
        block_slots = self._slot(source, np.arange(len(source) - self._block + 1))
        for offset in range(max_shift):
            self._shifts[block_slots[pattern_starts + offset]] = max_shift - 1 - offset

        keys = self._bucket_keys(source, pattern_starts)
        self._patterns = np.argsort(keys, kind="stable").astype(np.int32)
        self._keys = keys[self._patterns]
        self._lengths = lengths.astype(np.int32)
        self._starts = source.starts[pattern_starts].astype(np.int32)
        self._ends = source.ends[pattern_starts + lengths - 1].astype(np.int32)

    def find(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, start word, length, pattern index) for each match within a text."""
        starts = self._unskippable(words)
        keys = self._bucket_keys(words, starts)
        low, high = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )
        text_indices = words.text_of(starts)
        max_lengths = words.bounds[text_indices + 1] - starts
        candidates = np.column_stack([text_indices, starts, max_lengths, low, high])[
            low < high
        ]
        for (
            text_idx,
            start,
            max_length,
            bucket_start,
            bucket_end,
        ) in candidates.tolist():
            for pattern_idx in self._patterns[bucket_start:bucket_end].tolist():
                length = int(self._lengths[pattern_idx])
                if length <= max_length and self._stands_at(
                    pattern_idx, words, start, length
                ):
                    yield text_idx, start, length, pattern_idx

    def _stands_at(
        self, pattern_idx: int, words: Words, start: int, length: int
    ) -> bool:
        candidate = words.data[words.starts[start] : words.ends[start + length - 1]]
        return (
            b" ".join(candidate.split())
            == self._data[self._starts[pattern_idx] : self._ends[pattern_idx]]
        )

    def _unskippable(self, words: Words) -> np.ndarray:
        """Return the start positions of candidate windows, whose suffix block has a zero shift."""
        n_windows = len(words) - self._window + 1
        starts = np.arange(0, n_windows, _LANE_WORDS)
        lane_ends = np.minimum(starts + _LANE_WORDS, n_windows)
        candidates = [starts[:0]]
        while len(starts):
            shifts = self._shifts[
                self._slot(words, starts + self._window - self._block)
            ]
            candidates.append(starts[shifts == 0])
            starts = starts + np.maximum(shifts, 1)
            is_active = starts < lane_ends
            starts = starts[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidates)

    def _bucket_keys(self, words: Words, starts: np.ndarray) -> np.ndarray:
        """Pack the suffix block's slot (high bits) and the prefix block's hash (low bits)."""
        suffix_slots = self._slot(words, starts + self._window - self._block).view(
            np.uint64
        )
        return (
            suffix_slots << _PREFIX_BITS
            | self._block_hashes(words, starts) >> _PREFIX_BITS
        )

    def _slot(self, words: Words, starts: np.ndarray) -> np.ndarray:
        return self._block_hashes(words, starts).view(np.int64) & (self._slots - 1)

    def _block_hashes(self, words: Words, starts: np.ndarray) -> np.ndarray:
        hashes = words.hashes(starts)
        for offset in range(1, self._block):
            hashes = pair_hashes(hashes, words.hashes(starts + offset))
        return hashes
