"""Feature selection and term-count vectorization for binary text classification.

A term is a word or a word prefix; prefixes let unseen inflections match. A term is selected if it
is significantly more frequent in the positive class (Yang and Pedersen, "A comparative study on
feature selection in text categorization", 1997). Each word occurrence counts towards its most
discriminative term. Words with no selected term share a single background term, so a vector also
captures the density of discriminative words regardless of text length.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, log, when

from starmill.llm.arrays import factorize, mix64, parent_indices, find_runs
from starmill.llm.frames import flat_map_texts
from starmill.llm.neighbours import Vectors
from starmill.llm.words import LOWER_ALPHANUMERIC_TABLE, Words

_STEM_BYTES = (4, 5, 6, 7)

# Minimum ratio of a term's frequency in positive texts to its frequency in negative texts.
_MIN_LIFT = 5.0

# Cap on the occurrences of a term counted per text. One text alone can never get a term selected.
_MAX_WORDS_PER_TEXT = 3

_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class Vocabulary:
    """Hashes of the selected terms, most discriminative last. Term 0 is the background term."""

    hashes: pd.Index

    def __len__(self) -> int:
        return len(self.hashes) + 1

    def count(self, texts: list[bytes]) -> Vectors:
        """Return term counts per text, adding 1 to the background term to avoid zero vectors."""
        term_hashes, word_idx, text_idx = _extract_term_occurrences(texts)
        term_ids = (
            self.hashes.get_indexer(term_hashes.ravel()).reshape(term_hashes.shape) + 1
        )
        terms = np.append(
            term_ids.max(axis=0)[word_idx], np.zeros(len(texts), np.int64)
        )
        text_idx, terms, counts = _count_pairs(
            np.append(text_idx, np.arange(len(texts))), terms
        )
        return Vectors(np.bincount(text_idx, minlength=len(texts)), terms, counts)


def select_terms(examples: DataFrame, label_col: str) -> Vocabulary:
    """Select the ``text`` terms associated with label 1; the threshold grows with the row count."""

    def count_terms_by_label(texts: list[bytes], labels: pa.Array) -> list[np.ndarray]:
        term_hashes, word_idx, text_idx = _extract_term_occurrences(texts)
        text_idx, word_idx, _ = _count_pairs(text_idx, word_idx)
        term_ids, terms = pd.factorize(term_hashes.ravel())
        term_ids = term_ids.reshape(term_hashes.shape)[:, word_idx]
        is_valid = term_hashes[:, word_idx] != 0
        text_idx, term_ids, word_counts = _count_pairs(
            np.broadcast_to(text_idx, is_valid.shape)[is_valid], term_ids[is_valid]
        )
        bin_idx = 2 * term_ids + labels.to_numpy()[text_idx]
        contingency = np.bincount(
            bin_idx, np.minimum(word_counts, _MAX_WORDS_PER_TEXT), 2 * len(terms)
        )
        return [
            terms,
            contingency[0::2].astype(np.int32),
            contingency[1::2].astype(np.int32),
        ]

    class_sizes = examples.agg(
        *(count_if(col(label_col) == value) for value in (0, 1))
    ).first()
    if not all(class_sizes):
        return Vocabulary(pd.Index([], np.int64))
    schema = "term bigint, negative int, positive int"
    partial_counts = flat_map_texts(
        examples, count_terms_by_label, schema, label_col, chunk_bytes=_CHUNK_BYTES
    )
    negative = F.sum("negative")
    positive = F.sum("positive")
    pooled_rate = (negative + positive) / sum(class_sizes)
    log_likelihood_ratio = sum(
        when(observed > 0, observed * log(observed / (size * pooled_rate))).otherwise(0)
        for observed, size in zip((negative, positive), class_sizes)
    )
    has_min_lift = positive / class_sizes[1] >= _MIN_LIFT * negative / class_sizes[0]
    strength = when(
        has_min_lift & (positive > _MAX_WORDS_PER_TEXT), log_likelihood_ratio
    )
    scored = partial_counts.groupBy("term").agg(strength.alias("strength"))
    selected = scored.where(col("strength") >= math.log(sum(class_sizes))).toArrow()
    ordered = selected.sort_by([("strength", "ascending"), ("term", "ascending")])
    return Vocabulary(pd.Index(ordered["term"].to_numpy()))


def compute_idf(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each term over all documents."""

    def count_doc_frequencies(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(vocabulary.count(texts).terms, return_counts=True)

    frequencies = np.zeros(len(vocabulary))
    partial_counts = flat_map_texts(
        docs, count_doc_frequencies, "term bigint, documents bigint"
    )
    for term, doc_count in partial_counts.groupBy("term").sum("documents").collect():
        frequencies[term] = doc_count
    return 1 + np.log((1 + frequencies[0]) / (1 + frequencies))


def tf_idf(counts: Vectors, idf: np.ndarray) -> Vectors:
    """Return L2-normalized TF-IDF vectors, using square-root term frequencies."""
    rows = parent_indices(counts.lengths)
    weights = np.sqrt(counts.weights) * idf[counts.terms]
    return counts._replace(
        weights=weights / np.sqrt(np.bincount(rows, weights**2))[rows]
    )


def _extract_term_occurrences(
    texts: list[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a term hash matrix, plus the column index and text index of each word occurrence.

    The matrix has one column per distinct word, with 0 where the word is too short for a prefix.
    """
    words = Words.split(texts, LOWER_ALPHANUMERIC_TABLE)
    word_idx, first_idx = factorize(words.hashes())
    lengths = words.ends[first_idx] - words.starts[first_idx]
    prefixes = words.heads(first_idx)
    stems = [
        mix64(prefixes & np.uint64((1 << 8 * n) - 1)) * (lengths >= n)
        for n in _STEM_BYTES
    ]
    return (
        np.stack([words.hashes(first_idx), *stems]).view(np.int64),
        word_idx,
        parent_indices(words.counts),
    )


def _count_pairs(
    rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row, column) pairs in ascending order, with their counts."""
    pairs = np.sort(rows << 32 | columns)
    starts, counts = find_runs(pairs)
    return pairs[starts] >> 32, pairs[starts] & 0xFFFFFFFF, counts
