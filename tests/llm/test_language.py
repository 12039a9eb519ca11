"""Tests for the GRU network and the language identifier built on it."""

import numpy as np
import pytest

from starmill.llm.corpus import balanced_sample
from starmill.llm.gru import Network
from starmill.llm.language import fit_languages, identify_languages, is_identified
from tests.compare import records, sorted_tuples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    assert_colliding_columns_preserved,
    make_documents_df,
    generate_text,
    table,
    with_colliding_columns,
)

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    doc_counts = {"north": 300, "south": 20, "east": 20}
    rows = [
        (lang, generate_text(40, n, lang))
        for lang, count in doc_counts.items()
        for n in range(count)
    ]
    rows += [(None, generate_text(40, 0)), ("silent", None), ("silent", "1 2 3")]
    return fit_languages(
        with_colliding_columns(table(spark, LABELLED_SCHEMA, rows)), steps=60
    )


@pytest.fixture
def network():
    return Network(
        *(
            param.astype(float)
            for param in Network.random(3, 2, np.random.default_rng(0))
        )
    )


def test_backpropagation_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    windows = rng.integers(0, 4, (7, 3))
    weights = rng.random((7, 3))
    classes = np.array([0, 1, 1])

    def loss(**overrides):
        true_class_probs = network._replace(**overrides).label(windows)[
            :, classes, range(3)
        ]
        return -(weights * np.log(true_class_probs)).sum()

    gradients = network.gradient(windows, classes, weights)
    for name, param, gradient in zip(Network._fields, network, gradients):
        step = 1e-6 * rng.standard_normal(param.shape)
        central_difference = (
            loss(**{name: param + step}) - loss(**{name: param - step})
        ) / 2
        assert (gradient * step).sum() == pytest.approx(
            central_difference, rel=1e-5
        ), name


def test_predictions_use_bidirectional_context(network):
    probs = network.label(np.array([[1, 2, 3], [9, 2, 3], [1, 2, 9]]).T)
    assert probs.sum(axis=1) == pytest.approx(np.ones((3, 3)))
    assert len(set(probs[1, 0])) == 3


def test_identifies_unseen_texts_including_rare_languages(spark, model):
    rows = [
        (lang, generate_text(15, n, lang))
        for lang in SYLLABLES
        for n in range(1000, 1050)
    ]
    identified_df = identify_languages(
        table(spark, LABELLED_SCHEMA, rows), model
    ).filter(is_identified(0.8))
    assert model.languages == ("east", "north", "south")
    assert sorted_tuples(identified_df, "lang_pred", "text") == sorted(rows)


def test_probabilities_use_full_text_and_are_independent_of_batch(model):
    mixed_text = (
        f"{generate_text(5_000, 0)} {generate_text(15_000, 0, 'south')}".encode()
    )
    (probs,) = model.probabilities([mixed_text])
    assert probs == pytest.approx([0, 0.22, 0.78], abs=0.05)
    assert model.probabilities([b"ka", mixed_text, b""])[1] == pytest.approx(
        probs, abs=1e-6
    )


def test_texts_without_letters_are_undetermined(spark, model):
    docs_df = with_colliding_columns(
        make_documents_df(
            spark, [(None, text) for text in [*EDGE_CASE_TEXTS, "€ …"]] * 2
        ),
        "score",
    )
    rows = records(identify_languages(docs_df, model))
    for row in rows:
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in SYLLABLES and 1 / 3 <= row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"]) == ("und", 0)
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS) + 2
    assert_colliding_columns_preserved(rows, "score")


def test_language_is_undetermined_without_training_labels(spark):
    docs_df = table(spark, LABELLED_SCHEMA, [(None, "ka")])
    assert sorted_tuples(identify_languages(docs_df, fit_languages(docs_df))) == [
        (None, "ka", "und", 0)
    ]


def test_balanced_sample_favours_rare_labels_and_is_independent_of_partitioning(spark):
    df = table(
        spark,
        LABELLED_SCHEMA,
        [("rare" if n < 3 else "common", str(n)) for n in range(500)] * 2,
    )
    sample = sorted_tuples(balanced_sample(df, "lang", 20))
    assert [lang for lang, _ in sample] == ["common"] * 17 + ["rare"] * 3
    assert sorted_tuples(balanced_sample(df.repartition(7), "lang", 20)) == sample
