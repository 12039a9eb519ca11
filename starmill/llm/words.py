"""Vectorized word splitting, using offsets into a shared buffer instead of Python strings."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from starmill.llm.arrays import lengths_to_offsets, mix64, pair_hashes, concat_ranges

_SPACE = ord(" ")

# Translation tables that map every separator to a space. Non-ASCII bytes are word characters.
WHITESPACE_TABLE = bytes(
    _SPACE if bytes([byte]).isspace() else byte for byte in range(256)
)
LOWER_WHITESPACE_TABLE = WHITESPACE_TABLE.lower()
LOWER_ALPHANUMERIC_TABLE = bytes(
    byte if byte > 0x7F or bytes([byte]).isalnum() else _SPACE for byte in range(256)
).lower()

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` starts at word index ``bounds[t]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: Sequence[bytes], translation_table: bytes) -> "Words":
        """Split UTF-8 texts into words. Each text is preceded by one space in ``data``."""
        data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        is_word_byte = np.frombuffer(data, np.uint8) != _SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        text_offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start of each ``width``-word window within a text, and the count per text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), counts

    def heads(self, positions: np.ndarray) -> np.ndarray:
        """Return the first eight bytes of each word at ``positions`` as a little-endian uint64."""
        return self._load(self.starts[positions], self.ends[positions])

    def hashes(self, positions: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return a 64-bit hash of each whole word at ``positions`` (all words by default)."""
        starts = self.starts[positions]
        ends = self.ends[positions]
        lengths = ends - starts
        hash_sums = mix64(self._load(starts, ends))
        long_word_idx = np.flatnonzero(lengths > 8)
        if len(long_word_idx):
            extra_blocks = (lengths[long_word_idx] - 1) >> 3
            word_idx = np.repeat(long_word_idx, extra_blocks)
            byte_offsets = 8 * concat_ranges(np.ones_like(extra_blocks), extra_blocks)
            block_hashes = mix64(
                self._load(starts[word_idx] + byte_offsets, ends[word_idx])
            )
            positional_hashes = pair_hashes(block_hashes, byte_offsets.view(np.uint64))
            hash_sums[long_word_idx] += np.add.reduceat(
                positional_hashes, lengths_to_offsets(extra_blocks)[:-1]
            )
        return pair_hashes(hash_sums, lengths.view(np.uint64))

    def single_spaced(self) -> "Words":
        """Return a copy with one space after each word, so word spans compare as byte slices."""
        values = np.frombuffer(self.data, np.uint8)
        keep_mask = values != _SPACE
        keep_mask[self.ends] = True
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        return Words(
            values[keep_mask].tobytes() + b" " * 8,
            offsets[:-1],
            offsets[1:] - 1,
            self.bounds,
        )

    def _load(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        strided_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return strided_view[starts] & _LOW_BYTE_MASKS[np.minimum(ends - starts, 8)]
