"""Tests for text statistics and the quadratic discriminant. The low-quality texts are synthetic."""

import numpy as np
import pytest

from starmill.llm.quality import (
    STATISTICS,
    fit_quality,
    score_quality,
    with_text_statistics,
)
from tests.compare import records, sorted_tuples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents_df,
    table,
    with_colliding_columns,
    words,
)

GRADED_SCHEMA = "text string, quality int"
POINTS_SCHEMA = "number int, statistics array<double>, quality int"


def generate_graded_texts(seeds):
    for seed in seeds:
        tokens = words(40 + seed % 200, seed)
        low_quality = [
            "### ".join(tokens),
            " ".join(tokens).upper(),
            " ".join(tokens[:5] * 30),
        ]
        yield (
            (low_quality[seed % 3], 0)
            if seed % 4 == 0
            else (" ".join(tokens).capitalize() + ".", 1)
        )


def test_text_statistics_match_hand_computed_values(spark):
    rows = records(
        with_text_statistics(
            make_documents_df(spark, [(1, "Go go go go.\nAhead 42!"), (2, None)])
        )
    )
    text_stats, null_stats = (row["statistics"] for row in rows)
    assert np.expm1(text_stats[:2]) == pytest.approx([6, 15 / 6])
    assert np.sin(text_stats[2:7]) ** 2 * 22 == pytest.approx([2, 2, 1, 1, 1])
    assert np.sin(text_stats[7:]) ** 2 * 6 == pytest.approx([5, 3, 3, 3, 1])
    assert null_stats == [0] * len(STATISTICS)


def test_scores_match_regularized_gaussian_posterior(spark):
    rng = np.random.default_rng(0)
    labels = np.arange(300) % 3 // 2
    points = (
        rng.standard_normal((300, len(STATISTICS))) * (1 + 0.3 * labels[:, None]) + 5
    )
    points_df = table(
        spark, POINTS_SCHEMA, zip(range(300), points.tolist(), labels.tolist())
    )
    incomplete_df = table(
        spark, POINTS_SCHEMA, [(0, None, 1), (0, points[0].tolist(), None)]
    )
    model = fit_quality(points_df.union(incomplete_df), pooling=0.2, shrinkage=0.1)

    covariances = [np.cov(points[labels == label].T, bias=True) for label in (0, 1)]
    densities = []
    for label, prior in enumerate((201, 101)):
        pooled_cov = (
            0.8 * covariances[label] + 0.2 * (2 * covariances[0] + covariances[1]) / 3
        )
        shrunk_cov = 0.9 * pooled_cov + 0.1 * np.diag(pooled_cov.diagonal())
        deviations = points - points[labels == label].mean(axis=0)
        sq_distances = (deviations @ np.linalg.inv(shrunk_cov) * deviations).sum(axis=1)
        densities.append(
            prior * np.exp(-sq_distances / 2) / np.sqrt(np.linalg.det(shrunk_cov))
        )
    scores = [
        score
        for _, score in sorted_tuples(
            score_quality(points_df, model), "number", "score"
        )
    ]
    assert scores == pytest.approx(densities[1] / sum(densities), abs=1e-4)


def test_classifies_unseen_texts_and_scores_edge_cases(spark):
    model = fit_quality(
        with_text_statistics(
            table(spark, GRADED_SCHEMA, generate_graded_texts(range(300)))
        )
    )
    unseen_rows = [
        *generate_graded_texts(range(300, 500)),
        *[(text, None) for text in EDGE_CASE_TEXTS] * 2,
    ]
    docs_df = with_colliding_columns(
        table(spark, GRADED_SCHEMA, unseen_rows), "statistics", "score"
    )
    rows = records(score_quality(with_text_statistics(docs_df), model))
    assert len(rows) == len(unseen_rows) and all(0 <= row["score"] <= 1 for row in rows)
    assert sum((row["score"] >= 0.7) == row["quality"] for row in rows) >= 198
    assert_colliding_columns_preserved(rows, "statistics", "score")


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([1, 1], 0.75), ([0, 1, 1], 0.6)]
)
def test_uninformative_training_data_yields_smoothed_prior(spark, labels, score):
    model = fit_quality(
        table(
            spark,
            POINTS_SCHEMA,
            [(0, [0.0] * len(STATISTICS), label) for label in labels],
        )
    )
    scored_df = score_quality(table(spark, POINTS_SCHEMA, [(0, None, None)]), model)
    assert sorted_tuples(scored_df, "score") == [(pytest.approx(score),)]
