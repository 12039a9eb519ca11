"""Toxicity scoring by exact k-nearest-neighbour search with TF-IDF cosine similarity.

A few words can make a long text toxic, while similarity over the full vocabulary mostly reflects
topic or language. The vectors therefore use only terms that discriminate toxic from clean examples,
plus one background term. Labelled examples are indexed and broadcast to avoid shuffling documents.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, struct

from starmill.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    rolling_reduce,
)
from starmill.llm.corpus import balanced_sample
from starmill.llm.frames import with_kernel_columns
from starmill.llm.neighbours import BlockMaxIndex, Vectors
from starmill.llm.terms import Vocabulary, compute_idf, select_terms, tf_idf
from starmill.llm.words import LOWER_ALPHANUMERIC_TABLE, Words
from starmill.operators.latest import get_latest_records
from starmill.sources.files import materialize, temporary_scratch

# Shingle size in words. Texts with the same minimum shingle hash are treated as near-duplicates.
_DEDUP_KEY_WORDS = 5

# Added to the distance in inverse-distance weighting, so an exact match has a finite weight.
_DISTANCE_FLOOR = 0.05

# L2 penalty (Gaussian prior) that keeps the calibration weights finite when votes are separable.
_RIDGE = 0.01
_NEWTON_STEPS = 100

_RESULT_SCHEMA = (
    "score double, evidence array<struct<doc_id: bigint, toxic: int, cosine: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Indexed examples with their ids and labels, and weights that map votes to log odds."""

    vocabulary: Vocabulary
    idf: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    calibration: np.ndarray

    def vectors(self, texts: list[bytes]) -> Vectors:
        """Return the L2-normalized TF-IDF vector of each text."""
        return tf_idf(self.vocabulary.count(texts), self.idf)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    neighbours: int = 15,
    max_examples: int = 12_000,
) -> ToxicityModel:
    """Fit a model on the documents whose ``doc_id`` has ``toxic`` 0 or 1 in ``labels``.

    Samples at most ``max_examples`` labelled rows, balanced between the classes, to bound the size
    of the broadcast model. Near-duplicate examples are deduplicated. Null labels and ids are
    ignored, and an id with both labels is treated as toxic. Document frequencies are computed over
    all of ``docs``. Leave-one-out votes are used to calibrate the scores to the toxic rate in
    ``labels``.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic")
    )
    prior = valid_labels.agg(
        (count_if(col("toxic") == 1) + 0.5) / (count("*") + 2)
    ).first()[0]
    with temporary_scratch(docs.sparkSession):
        examples = _deduplicate_examples(
            docs, balanced_sample(valid_labels, "toxic", max_examples)
        )
        vocabulary = select_terms(examples, "toxic")
        counts, doc_ids, example_labels = _collect_examples(examples, vocabulary)

    idf = compute_idf(docs, vocabulary)
    vectors = tf_idf(counts, idf)
    index = BlockMaxIndex(vectors, len(vocabulary))
    neighbour_idx, cosines = index.search(vectors, neighbours + 1)
    is_self_match = neighbour_idx == np.arange(len(example_labels))[:, None]
    non_self_idx = np.argsort(is_self_match, axis=1, kind="stable")[:, :neighbours]
    leave_one_out = (
        np.take_along_axis(values, non_self_idx, axis=1)
        for values in (neighbour_idx, cosines)
    )
    calibration = _calibrate(
        _vote_features(*leave_one_out, example_labels), example_labels, prior
    )
    return ToxicityModel(
        vocabulary, idf, index, doc_ids, example_labels, neighbours, calibration
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that ``text`` is toxic, and the supporting ``evidence``.

    ``evidence`` lists the nearest examples with their labels and cosine similarities, nearest first
    with ties broken by id. Null or empty text scores like any text with no discriminative terms. A
    model with no examples returns empty evidence and the smoothed toxic rate of its labels.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: list[bytes]) -> tuple[np.ndarray, pa.Array]:
        local_model = broadcast_model.value
        neighbour_idx, cosines = local_model.index.search(
            local_model.vectors(texts), local_model.neighbours
        )
        scores = _sigmoid(
            _vote_features(neighbour_idx, cosines, local_model.labels)
            @ local_model.calibration
        )
        is_match = cosines > 0
        fields = [
            local_model.doc_ids[neighbour_idx[is_match]],
            local_model.labels[neighbour_idx[is_match]],
            cosines[is_match],
        ]
        evidence = pa.StructArray.from_arrays(fields, ["doc_id", "toxic", "cosine"])
        return scores, to_list_array(evidence, is_match.sum(axis=1))

    return with_kernel_columns(docs, score_batch, _RESULT_SCHEMA)


def _deduplicate_examples(docs: DataFrame, sampled_labels: DataFrame) -> DataFrame:
    """Drop near-duplicates per label, so rare words in heavily copied texts do not look toxic."""

    def compute_minhash(texts: list[bytes]) -> list[np.ndarray]:
        # Pad so that every text has a shingle. Only an empty text gets an all-padding shingle.
        words = Words.split(
            [text + b" 0" * _DEDUP_KEY_WORDS for text in texts],
            LOWER_ALPHANUMERIC_TABLE,
        )
        counts = np.maximum(words.counts - _DEDUP_KEY_WORDS, 1)
        shingles = rolling_reduce(words.hashes(), _DEDUP_KEY_WORDS)[
            concat_ranges(words.bounds[:-1], counts)
        ]
        return [
            np.minimum.reduceat(shingles, lengths_to_offsets(counts)[:-1]).view(
                np.int64
            )
        ]

    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    first_doc = F.min(struct("doc_id", "text")).alias("first")
    deduplicated = (
        with_kernel_columns(labelled_docs, compute_minhash, "family bigint")
        .groupBy("family", "toxic")
        .agg(first_doc)
    )
    return materialize(deduplicated.select("first.*", "family", "toxic"), "examples")


def _collect_examples(
    examples: DataFrame, vocabulary: Vocabulary
) -> tuple[Vectors, np.ndarray, np.ndarray]:
    """Collect the term counts, ids and labels of one example per ``doc_id``, sorted by id."""

    def count_terms(texts: list[bytes]) -> tuple[pa.Array, pa.Array]:
        term_counts = vocabulary.count(texts)
        return to_list_array(term_counts.terms, term_counts.lengths), to_list_array(
            term_counts.weights, term_counts.lengths
        )

    vectorized = with_kernel_columns(
        examples, count_terms, "terms array<bigint>, counts array<bigint>"
    )
    table = get_latest_records(
        vectorized, ["doc_id"], ["family"], ["toxic", "terms", "counts"]
    ).toArrow()
    table = table.sort_by("doc_id")
    terms = table["terms"].combine_chunks()
    counts = table["counts"].combine_chunks()
    arrays = terms.value_lengths(), terms.flatten(), counts.flatten()
    vectors = Vectors(*(array.to_numpy() for array in arrays))
    return vectors, table["doc_id"].to_numpy(), table["toxic"].to_numpy()


def _vote_features(
    neighbour_idx: np.ndarray, cosines: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return features per text: intercept, distance-weighted toxic vote share and mean distance."""
    is_match = cosines > 0
    distances = np.sqrt(np.maximum(2 - 2 * cosines, 0)) * is_match
    weights = is_match / (distances + _DISTANCE_FLOOR)
    is_toxic = np.zeros(is_match.shape)
    is_toxic[is_match] = labels[neighbour_idx[is_match]]
    toxic_shares = (weights * is_toxic).sum(axis=1) / np.maximum(
        weights.sum(axis=1), 1e-9
    )
    return np.column_stack(
        [np.ones(len(toxic_shares)), toxic_shares, distances.mean(axis=1)]
    )


def _calibrate(features: np.ndarray, labels: np.ndarray, prior: float) -> np.ndarray:
    """Fit a logistic regression on the vote features, reweighting classes to match ``prior``."""
    prior_coef = np.array([math.log(prior / (1 - prior)), 0, 0])
    target_counts = np.array([1 - prior, prior]) * len(labels)
    sample_weights = (target_counts / np.maximum(np.bincount(labels, minlength=2), 1))[
        labels
    ]
    coef = prior_coef.copy()
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(features @ coef)
        gradient = features.T @ (sample_weights * (probs - labels)) + _RIDGE * (
            coef - prior_coef
        )
        hessian = (
            features.T * (sample_weights * probs * (1 - probs))
        ) @ features + _RIDGE * np.eye(3)
        step = np.linalg.solve(hessian, gradient)
        coef -= step / max(1.0, np.abs(step).max())
    return coef


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
