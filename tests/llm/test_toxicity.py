"""Tests for nearest-neighbour toxicity scoring. The insults are synthetic."""

from random import Random

import numpy as np
import pytest

from starmill.llm.neighbours import BlockMaxIndex, Vectors
from starmill.llm.toxicity import fit_toxicity, score_toxicity
from tests.compare import records
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents_df,
    table,
    with_colliding_columns,
    words,
)

INSULTS = ["blorthead", "blortface", "blortish", "snerk", "gwump"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def text(doc_id):
    rng = Random(doc_id)
    tokens = words(30 + doc_id % 90, doc_id)
    if doc_id % 5 == 0:
        tokens += rng.sample(INSULTS, 2)
    return " ".join(rng.sample(tokens, len(tokens)))


def to_sparse(matrix):
    rows, terms = np.nonzero(matrix)
    return Vectors(np.count_nonzero(matrix, axis=1), terms, matrix[rows, terms])


def to_dense(vectors, n_terms):
    matrix = np.zeros((len(vectors.lengths), n_terms))
    matrix[np.repeat(range(len(matrix)), vectors.lengths), vectors.terms] = (
        vectors.weights
    )
    return matrix


def random_unit_vectors(count, seed):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(1, 3, (count, 40)) * (
        rng.random((count, 40)) < 0.6 / np.arange(1, 41)
    )
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_documents_df(
        spark, [*((n, text(n)) for n in range(400)), (400, None), (None, "snerk")] * 2
    )
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (0, 0),
        (400, 0),
        (None, 1),
        (301, None),
    ]
    return fit_toxicity(
        with_colliding_columns(docs_df, "toxic", "family"),
        table(spark, LABELS_SCHEMA, labels),
    )


@pytest.mark.parametrize(("count", "block_size"), [(0, 4), (3, 4), (700, 1), (700, 16)])
def test_index_neighbours_match_brute_force(count, block_size):
    examples = random_unit_vectors(count, 0)
    queries = random_unit_vectors(200, 1)
    neighbours, cosines = BlockMaxIndex(to_sparse(examples), 40, block_size).search(
        to_sparse(queries), 7
    )
    for actual_ids, similarities, exact in zip(
        neighbours, cosines, queries @ examples.T
    ):
        expected_ids = [
            n for n in np.argsort(-exact.round(9), kind="stable")[:7] if exact[n] > 0
        ]
        assert list(actual_ids[similarities > 0]) == expected_ids
        assert similarities[: len(expected_ids)] == pytest.approx(exact[expected_ids])


def test_block_max_pruning_skips_most_postings(monkeypatch):
    examples = random_unit_vectors(5000, 0)
    queries = random_unit_vectors(100, 1)
    posting_counts = []
    index = BlockMaxIndex(to_sparse(examples), 40)
    original_score = BlockMaxIndex._score

    def spy_score(self, parts, *args):
        posting_counts.append(self._part_length[parts].sum())
        return original_score(self, parts, *args)

    monkeypatch.setattr(BlockMaxIndex, "_score", spy_score)
    index.search(to_sparse(queries), 5)
    assert (
        sum(posting_counts) < 0.5 * ((queries > 0) @ (examples > 0).sum(axis=0)).sum()
    )


def test_unseen_texts_get_calibrated_scores(spark, model):
    rows = [*((n, text(n)) for n in range(1000, 1200)), (5, "ka blortling mi blorted")]
    scored_rows = records(score_toxicity(make_documents_df(spark, rows), model))
    errors = [row["score"] - (row["doc_id"] % 5 == 0) for row in scored_rows]
    assert np.abs(errors).max() < 0.5 and np.square(errors).mean() < 0.01


def test_term_counts_include_repeated_words(model):
    counts = model.vocabulary.count([b"snerk ka " * 7 + b"mi", b"", b"Snerk SNERK"])
    matrix = to_dense(counts, len(model.vocabulary))
    assert matrix[:, 0].tolist() == [9, 1, 1]
    assert matrix[:, 1:].sum(axis=1).tolist() == [7, 0, 2]


@pytest.mark.parametrize("length", [20_000, 200_000])
def test_model_trained_on_short_texts_classifies_long_texts(spark, model, length):
    clean_words = words(length, length)
    rng = Random(length)
    toxic_words = [
        rng.choice(INSULTS) if n % 60 == 0 else word
        for n, word in enumerate(clean_words)
    ]
    docs_df = make_documents_df(
        spark, enumerate(map(" ".join, [clean_words, toxic_words]))
    )
    scores = {
        row["doc_id"]: row["score"] for row in records(score_toxicity(docs_df, model))
    }
    assert scores[0] < 0.1 and scores[1] > 0.9


def test_evidence_lists_nearest_neighbours_by_exact_cosine_similarity(spark, model):
    (row,) = records(score_toxicity(make_documents_df(spark, [(1, text(1005))]), model))
    texts = [text(1005), *(text(n) if n < 400 else "" for n in model.doc_ids.tolist())]
    query, *examples = to_dense(
        model.vectors([doc.encode() for doc in texts]), len(model.idf)
    )
    exact_cosines = dict(zip(model.doc_ids, np.dot(examples, query)))
    cosines = [hit["cosine"] for hit in row["evidence"]]
    assert cosines == pytest.approx(sorted(exact_cosines.values(), reverse=True)[:15])
    assert cosines == pytest.approx(
        [exact_cosines[hit["doc_id"]] for hit in row["evidence"]]
    )
    assert all(hit["toxic"] == (hit["doc_id"] % 5 == 0) for hit in row["evidence"])


def test_edge_case_rows_score_as_non_toxic_and_preserve_columns(spark, model):
    docs_df = with_colliding_columns(
        make_documents_df(spark, [(None, doc) for doc in EDGE_CASE_TEXTS] * 2), "score"
    )
    scored_rows = records(score_toxicity(docs_df, model))
    assert len(scored_rows) == 2 * len(EDGE_CASE_TEXTS) and all(
        0 < row["score"] < 0.1 for row in scored_rows
    )
    assert_colliding_columns_preserved(scored_rows, "score")


def test_training_sample_is_capped_and_class_balanced(spark):
    docs_df = make_documents_df(spark, [(n, text(n)) for n in range(200)])
    labels_df = table(spark, LABELS_SCHEMA, [(n, int(n % 5 == 0)) for n in range(200)])
    assert np.bincount(
        fit_toxicity(docs_df, labels_df, max_examples=40).labels
    ).tolist() == [20, 20]


def test_scores_as_non_toxic_without_training_labels(spark):
    docs_df = make_documents_df(spark, [(1, "snerk")])
    (row,) = records(
        score_toxicity(docs_df, fit_toxicity(docs_df, table(spark, LABELS_SCHEMA, [])))
    )
    assert (row["score"], row["evidence"]) == (pytest.approx(0.25), [])
