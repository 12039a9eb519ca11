"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from starmill.llm.arrays import to_binary_array, parent_indices, concat_ranges
from starmill.llm.frames import flat_map_texts

_CHUNK_BYTES = 4 << 20

# Maximum number of distinct words whose token ids a worker caches, at about 40 bytes each.
_WORD_CACHE_SIZE = 600_000

_WORDS_PER_CALL = 1_000
_ID_LIST_TYPE = pa.list_(pa.uint32())

# Per-word encoding is enabled only if it yields the same ids as whole-text encoding on this text.
_PROBE_TEXT = (
    " Two  WORDS,\tit's 42.\r\n\x0b(Éa)\x0cé! a? b#c$d%e&f*g:h;i... 7 8 unfathomablest "
)

_PUNCTUATION_AFTER_LETTER = re.compile(rb"([!#$%&*,.:;?])(?<=[a-z].)")

# UTF-8 lead bytes of the combining accents, some of which compose only with a lowercase letter.
_ACCENT_BYTES = (b"\xcc", b"\xcd")


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, *, max_tokens: int, end_id: int
) -> DataFrame:
    """Return one row per document piece: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    ``tokenizer_path`` is a ``tokenizers`` JSON file, read on the driver and broadcast to the
    executors. Documents are encoded without special tokens and terminated with ``end_id``, so null
    or empty text yields one piece of length 1. Only documents longer than ``max_tokens`` are split,
    into full pieces and a remainder. ``piece`` is the zero-based index, ``start`` is its token
    offset, and ``ids`` holds little-endian uint32 values. Other columns are dropped.
    """
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def tokenize_batch(texts: list[bytes], doc_ids: pa.Array) -> tuple:
        ids, counts = _get_encoder(broadcast_definition.value).encode(texts)
        ids = np.insert(ids, np.cumsum(counts), end_id)
        counts = counts + 1
        # Release the lookup buffers, which Arrow would otherwise hold for the worker's lifetime.
        pa.default_memory_pool().release_unused()
        piece_counts = -(-counts // max_tokens)
        text_idx = parent_indices(piece_counts)
        piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        lengths = np.minimum(counts[text_idx] - piece_idx * max_tokens, max_tokens)
        return (
            doc_ids.take(text_idx),
            piece_idx,
            piece_idx * max_tokens,
            lengths,
            to_binary_array(ids, lengths),
        )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return flat_map_texts(
        docs,
        tokenize_batch,
        schema,
        col("doc_id").cast("bigint"),
        chunk_bytes=_CHUNK_BYTES,
    )


class Encoder:
    """Tokenizer wrapper that caches ids per word if the tokenizer ignores whitespace and case."""

    def __init__(self, definition: str, remembered_words: int = _WORD_CACHE_SIZE):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._delicate = [
            *_ACCENT_BYTES,
            *(token.content.encode().lower() for token in added_tokens),
        ]
        self._capacity = remembered_words
        self._words = pa.array([], pa.string())
        self._spellings = pa.array([], _ID_LIST_TYPE)
        self._uses = np.zeros(0, np.int64)
        self.goes_by_words = self._by_words([_PROBE_TEXT.encode()])[
            0
        ].tolist() == self._ids(_PROBE_TEXT)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self.goes_by_words:
            return self._by_words(texts)
        id_lists = pa.array(
            [self._ids(text.decode(errors="replace")) for text in texts], _ID_LIST_TYPE
        )
        return (
            id_lists.flatten().to_numpy(),
            id_lists.value_lengths().to_numpy().astype(np.int64),
        )

    def _by_words(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        decoded = (
            self._with_fewer_forms(text).decode(errors="replace") for text in texts
        )
        words = pc.ascii_split_whitespace(
            pa.array(decoded, pa.string(), size=len(texts))
        )
        id_lists = self._look_up(words.flatten())
        text_offsets = id_lists.offsets.to_numpy()[words.offsets.to_numpy()]
        return id_lists.flatten().to_numpy(), np.diff(text_offsets).astype(np.int64)

    def _with_fewer_forms(self, text: bytes) -> bytes:
        """Normalize text, preserving its ids, so ``Word,`` and ``word`` share a cache entry."""
        lowered = text.lower()
        if any(substring in lowered for substring in self._delicate):
            return text
        return _PUNCTUATION_AFTER_LETTER.sub(rb" \1", lowered)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        n_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        vocabulary = dict_encoded.dictionary
        word_idx = dict_encoded.indices[n_cached:]
        batch_starts = range(n_cached, len(vocabulary), _WORDS_PER_CALL)
        new_id_lists = [
            self._spell(vocabulary[start : start + _WORDS_PER_CALL])
            for start in batch_starts
        ]
        id_lists = pa.concat_arrays([self._spellings, *new_id_lists])

        frequencies = np.bincount(word_idx.to_numpy(), minlength=len(vocabulary))
        frequencies[:n_cached] += self._uses
        self._words, self._spellings, self._uses = vocabulary, id_lists, frequencies
        if len(vocabulary) > self._capacity:
            self._forget_rare_words()
        return id_lists.take(word_idx)

    def _forget_rare_words(self) -> None:
        retained_idx = np.sort(np.argsort(-self._uses)[: self._capacity * 3 // 4])
        self._words, self._spellings = self._words.take(
            retained_idx
        ), self._spellings.take(retained_idx)
        self._uses = self._uses[retained_idx]

    def _spell(self, words: pa.Array) -> pa.ListArray:
        """Encode uncached words. Pure a-z words go directly to the model, which is much faster."""
        texts = words.to_pylist()
        tokenize = self._tokenizer.model.tokenize
        fast_path_mask = pc.and_(
            pc.ascii_is_alpha(words), pc.ascii_is_lower(words)
        ).to_pylist()
        ids = [
            [t.id for t in tokenize(text)] if fast_path else []
            for text, fast_path in zip(texts, fast_path_mask)
        ]
        slow_path_idx = [
            i for i, fast_path in enumerate(fast_path_mask) if not fast_path
        ]
        encoding = self._tokenizer.encode(
            [texts[i] for i in slow_path_idx],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        for word_id, token_id in zip(encoding.word_ids, encoding.ids):
            ids[slow_path_idx[word_id]].append(token_id)
        return pa.array(ids, _ID_LIST_TYPE)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    """Return the worker process's shared encoder, so its word cache is reused across tasks."""
    return Encoder(definition)
