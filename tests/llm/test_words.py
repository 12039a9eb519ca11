"""Tests for batch tokenization and word hashing."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from starmill.llm.arrays import batch_slices, rolling_reduce
from starmill.llm.words import WHITESPACE_TABLE, LOWER_ALPHANUMERIC_TABLE, Words
from tests.llm import plain

batches = st.lists(
    st.text(st.sampled_from("aaaaB7é\x00\x0b\n .\xa0\U0001f600")), max_size=5
)
deterministic = settings(database=None, deadline=None, derandomize=True)


@deterministic
@given(batches)
def test_tokenization_matches_regex_reference(texts):
    rules = (WHITESPACE_TABLE, plain.blank_words), (
        LOWER_ALPHANUMERIC_TABLE,
        plain.alphanumeric_words,
    )
    for translation, reference_tokenizer in rules:
        tokenized = Words.split([text.encode() for text in texts], translation)
        for words in (tokenized, tokenized.single_spaced()):
            actual = [
                words.data[start:end].decode()
                for start, end in zip(words.starts, words.ends)
            ]
            assert actual == [
                word for text in texts for word in reference_tokenizer(text)
            ]
            assert list(words.counts) == [
                len(reference_tokenizer(text)) for text in texts
            ]


@deterministic
@given(batches, st.integers(1, 7))
def test_hashes_are_equal_iff_ngrams_are_equal(texts, width):
    words = Words.split([text.encode() for text in texts * 2], WHITESPACE_TABLE)
    hashes = rolling_reduce(words.hashes(), width)[words.windows(width)[0]]
    ngrams = [
        ngram
        for text in texts * 2
        for ngram in plain.windows(plain.blank_words(text), width)
    ]
    assert (
        len(set(hashes))
        == len(set(ngrams))
        == len(set(zip(hashes, ngrams, strict=True)))
    )


def test_batch_slices_cover_input_and_isolate_oversized_elements():
    slices = batch_slices(np.array([3, 2, 9, 0, 1, 5]), 5)
    assert [(batch.start, batch.stop) for batch in slices] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]
