"""Score quality using regularised quadratic discriminant analysis of document statistics.

Each class is a Gaussian with its own covariance, shrunk towards the pooled covariance and towards
a diagonal (Friedman, "Regularized discriminant analysis", 1989). This suits quality scoring because
high-quality texts cluster tightly, while low-quality texts vary in many directions. Spark
aggregates the moments over all labelled rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, struct

from starmill.llm.arrays import to_list_array, parent_indices, find_runs, rolling_reduce
from starmill.llm.frames import (
    with_kernel_columns,
    add_package_to_workers,
    with_struct_fields,
)
from starmill.llm.words import LOWER_ALPHANUMERIC_TABLE, Words

STATISTICS = (
    "words",
    "word_length",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "line_breaks",
    "short_words",
    "repeated_words",
    "commonest_word",
    "doubled_words",
    "repeated_phrases",
)

_CHARACTER_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:'\"()-",
    b"!#$%&*+/<=>?@[\\]^_`{|}~",
    b"\n",
)

# Maps each byte to its 1-based character class index, or 0 if it belongs to no class.
_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHARACTER_CLASSES, 1)
            if byte in chars
        ),
        0,
    )
    for byte in range(256)
)

_SHORT_WORD_BYTES = 3
_PHRASE_WORDS = 3
_MIN_VARIANCE = 1e-6


@dataclass(frozen=True)
class Gaussian:
    """Class-conditional Gaussian with the inverse Cholesky factor of its covariance precomputed."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> "Gaussian":
        """Build a Gaussian using the Cholesky decomposition of ``covariance``."""
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(factor.diagonal()).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return ``log(prior * density)`` up to a constant, using the Mahalanobis distance."""
        whitened = (features - self.mean) @ self.whitening.T
        return self.log_weight - 0.5 * np.square(whitened).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    """Class-conditional Gaussians for label 0 (``bad``) and label 1 (``good``)."""

    bad: Gaussian
    good: Gaussian


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add ``statistics``, an array of the ``text`` features listed in ``STATISTICS``.

    Sizes are log-transformed and ratios are arcsine-square-root-transformed to bring both closer
    to a normal distribution. All features are 0 for null or empty text.
    """
    return with_kernel_columns(docs, _compute_statistics, "statistics array<double>")


def fit_quality(
    labelled: DataFrame, *, pooling: float = 0.3, shrinkage: float = 0.05
) -> QualityModel:
    """Fit a model on ``statistics`` and ``quality`` (0 or 1), ignoring rows where either is null.

    ``pooling`` shrinks each covariance towards the pooled covariance, and ``shrinkage`` towards its
    own diagonal. If either class is missing, every text is scored as the smoothed prior of label 1.
    """
    moments = _compute_moments(labelled)
    counts = moments[:, 0, 0]
    priors = (counts + 1) / (counts.sum() + 2)
    identity = np.eye(len(STATISTICS))
    if not counts.all():
        return QualityModel(
            *(Gaussian.of(0 * identity[0], identity, prior) for prior in priors)
        )

    means = moments[:, 0, 1:] / counts[:, None]
    covariances = (
        moments[:, 1:, 1:] / counts[:, None, None]
        - means[:, :, None] * means[:, None, :]
    )
    pooled = (1 - pooling) * covariances + pooling * np.average(
        covariances, axis=0, weights=counts
    )
    shrunk = (1 - shrinkage) * pooled + (shrinkage * pooled + _MIN_VARIANCE) * identity
    return QualityModel(*map(Gaussian.of, means, shrunk, priors))


def score_quality(df: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1 given ``statistics`` (all zeros if null)."""

    def score(statistics: pa.Array) -> pa.Array:
        features = _to_feature_matrix(statistics)
        log_odds = model.good.log_density(features) - model.bad.log_density(features)
        return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

    add_package_to_workers(df.sparkSession)
    statistics = coalesce("statistics", lit([0.0] * len(STATISTICS)))
    return with_struct_fields(
        df, struct(arrow_udf(score, "double")(statistics).alias("score"))
    )


def _compute_statistics(texts: list[bytes]) -> list[pa.Array]:
    n_classes = len(_CHARACTER_CLASSES) + 1
    byte_classes = (
        np.frombuffer(text.translate(_CLASS_OF_BYTE), np.uint8) for text in texts
    )
    char_counts = np.array(
        [np.bincount(row, minlength=n_classes) for row in byte_classes]
    )
    words = Words.split(texts, LOWER_ALPHANUMERIC_TABLE)
    text_ids = parent_indices(words.counts)
    lengths = words.ends - words.starts
    hashes = words.hashes()

    def sum_per_text(
        values: np.ndarray, indices: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        return np.bincount(text_ids[indices], values, len(texts))

    bigram_starts = words.windows(2)[0]
    phrase_starts = words.windows(_PHRASE_WORDS)[0]
    word_counts = [
        sum_per_text(lengths <= _SHORT_WORD_BYTES),
        *_count_repeats(hashes, text_ids, len(texts)),
        sum_per_text(hashes[bigram_starts] == hashes[bigram_starts + 1], bigram_starts),
        _count_repeats(
            rolling_reduce(hashes, _PHRASE_WORDS)[phrase_starts],
            text_ids[phrase_starts],
            len(texts),
        )[0],
    ]
    n_bytes = np.maximum(char_counts.sum(axis=1), 1)
    n_words = np.maximum(words.counts, 1)
    log_sizes = np.log1p([words.counts, sum_per_text(lengths) / n_words])
    ratios = np.vstack([char_counts.T[1:] / n_bytes, np.array(word_counts) / n_words])
    features = np.vstack([log_sizes, np.arcsin(np.sqrt(ratios))]).T
    return [to_list_array(features.ravel(), np.full(len(texts), len(STATISTICS)))]


def _count_repeats(
    hashes: np.ndarray, text_ids: np.ndarray, texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count duplicates per text, both in total and for the most frequent value.

    The first occurrence of a value is not counted.
    """
    keys = np.sort(text_ids << 40 | (hashes >> np.uint64(24)).view(np.int64))
    starts, lengths = find_runs(keys)
    max_repeats = np.zeros(texts, np.int64)
    np.maximum.at(max_repeats, keys[starts] >> 40, lengths - 1)
    return np.bincount(keys[starts] >> 40, lengths - 1, texts), max_repeats


def _compute_moments(labelled: DataFrame) -> np.ndarray:
    """Sum the outer products of the ``[1, *statistics]`` row vectors for each label."""
    shape = (2, len(STATISTICS) + 1, len(STATISTICS) + 1)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            features = np.insert(
                _to_feature_matrix(batch["statistics"]), 0, 1.0, axis=1
            )
            for label in (0, 1):
                class_features = features[batch["quality"].to_numpy() == label]
                sums[label] += class_features.T @ class_features
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    add_package_to_workers(labelled.sparkSession)
    non_null = labelled.select("statistics", "quality").dropna()
    totals = (
        non_null.mapInArrow(aggregate_partition, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
    )
    moments = np.zeros(shape)
    for flat_index, value in totals.collect():
        moments.flat[flat_index] = value
    return moments


def _to_feature_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))
