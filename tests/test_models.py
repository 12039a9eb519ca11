"""Tests for ML model accuracy on holdout data and for data leakage."""

import logging
import math
from datetime import timedelta

import numpy as np
import pytest

from starmill.plans.models import sql as models_sql
from starmill.plans.models.forks import fork_outliers
from starmill.plans.models.growth import forecast_stars
from starmill.plans.models.languages import predict_missing_language
from starmill.plans.models.segments import FEATURES, cluster_repos
from tests.compare import assert_matches, run_duckdb, records, sorted_tuples
from tests.rows import march, repo, update, utc, write_source

# Maps each model to its prediction column and the reference SQL for all other columns.
MODELS = {
    forecast_stars: ("predicted_stars", models_sql.FORECAST_TARGETS),
    predict_missing_language: ("predicted_language", models_sql.ROWS_TO_LABEL),
    cluster_repos: ("segment", models_sql.SEGMENT_FEATURES),
}


@pytest.mark.parametrize("tables", ["odd_source", "empty_source"])
@pytest.mark.parametrize("model", MODELS)
def test_model_returns_expected_rows_with_non_null_predictions(
    spark, request, model, tables
):
    source, (prediction_col, reference_sql) = (
        request.getfixturevalue(tables),
        MODELS[model],
    )
    result_df = model(spark, source)
    assert_matches(result_df.drop(prediction_col), run_duckdb(source, reference_sql))
    assert (None,) not in sorted_tuples(result_df, prediction_col)


def test_forecast_outperforms_last_value_baseline(spark, large_source, caplog):
    caplog.set_level(logging.INFO, "starmill")
    forecast_df = forecast_stars(spark, large_source)
    rows = sorted_tuples(forecast_df, "actual_stars", "known_stars", "predicted_stars")
    actual, baseline, predicted = np.array(rows).T
    errors = np.abs(predicted - actual).mean(), np.abs(baseline - actual).mean()
    assert errors[0] <= 0.7 * errors[1]
    assert caplog.records[-1].args == pytest.approx(errors)


def test_forecast_follows_trend_without_target_leakage(spark, tmp_path):
    def run_forecast(future_stars):
        observations = [(1, 1, 100), (1, 11, 200), (2, 1, 900), (2, 2, 5), (3, 5, 0)]
        observations += [(repo_id, 31, future_stars) for repo_id in (1, 2, 3)]
        updates = [
            update(
                n,
                repo_id,
                fetched_at=march(day),
                updated_at=march(day),
                stargazers_count=stars,
            )
            for n, (repo_id, day, stars) in enumerate(observations)
        ]
        source = write_source(tmp_path / str(future_stars), repo_updates=updates)
        return dict(
            sorted_tuples(forecast_stars(spark, source), "id", "predicted_stars")
        )

    assert (
        run_forecast(0)
        == run_forecast(10**9)
        == {1: pytest.approx(400, rel=0.1), 2: 0, 3: 0}
    )


def test_language_classifier_outperforms_majority_class_baseline(
    spark, large_source, caplog
):
    caplog.set_level(logging.INFO, "starmill")
    predictions = records(
        predict_missing_language(spark, large_source).filter("row_role = 'holdout'")
    )
    languages = [row["language"] for row in predictions]
    baseline_accuracy = max(map(languages.count, set(languages))) / len(predictions)
    accuracy = np.mean(
        [row["predicted_language"] == row["language"] for row in predictions]
    )
    assert accuracy >= baseline_accuracy + 0.3
    assert f"accuracy {accuracy:.3f} on {len(predictions)} held-out rows" in caplog.text


def test_classifier_learns_rarest_of_many_languages_from_one_example(spark, tmp_path):
    train_labels = [*range(1200), *range(1199)]
    repos = [
        repo(n, name=f"w{label}", language=f"L{label}")
        for n, label in enumerate(train_labels)
    ]
    repos += [
        repo(-1 - label, name=f"w{label}", language=None) for label in range(1200)
    ]
    predictions_df = predict_missing_language(
        spark, write_source(tmp_path, repos=repos)
    )
    expected = {-1 - label: f"L{label}" for label in range(1200)}
    assert dict(sorted_tuples(predictions_df, "id", "predicted_language")) == expected


def test_holdout_labels_are_excluded_from_training(spark, tmp_path):
    holdout_date = utc(2023, 1, 1)
    repos = [
        repo(1, name="WebKit", language="Alpha", created_at=None),
        repo(2, name="", description="kernel module", language="Beta"),
        repo(3, name="web", language="Unknown"),
        *(
            repo(n, name="kernel", language="Held", created_at=holdout_date)
            for n in range(4, 9)
        ),
    ]
    predictions_df = predict_missing_language(
        spark, write_source(tmp_path / "some", repos=repos)
    )
    assert sorted_tuples(predictions_df, "predicted_language") == [
        ("Alpha",),
        *[("Beta",)] * 5,
    ]

    untrained_df = predict_missing_language(
        spark, write_source(tmp_path / "none", repos=repos[2:])
    )
    assert sorted_tuples(untrained_df, "predicted_language") == [(None,)] * 6


def test_segments_are_compact_and_rows_are_assigned_to_nearest_centroid(
    spark, large_source, caplog
):
    caplog.set_level(logging.INFO, "starmill")
    rows = np.array(
        sorted_tuples(cluster_repos(spark, large_source), "segment", *FEATURES)
    )
    labels, segments = np.unique(rows[:, 0], return_inverse=True)
    points = rows[:, 1:] / rows[:, 1:].std(axis=0)
    centroids = np.array(
        [points[segments == index].mean(axis=0) for index in range(len(labels))]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)

    assert set(labels) <= set(range(8))
    assert [entry.args["repo_count"] for entry in caplog.records] == list(
        np.bincount(segments)
    )
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.2 * len(points) * len(
        FEATURES
    )


@pytest.mark.parametrize("ages", [[0], [0, 0, 0], [0, 0, 900, 900]])
def test_identical_rows_share_segment_with_constant_features(spark, tmp_path, ages):
    repos = [
        repo(n, created_at=march(1) - timedelta(days=age)) for n, age in enumerate(ages)
    ]
    segments_df = cluster_repos(spark, write_source(tmp_path, repos=repos))
    assert len(set(sorted_tuples(segments_df, "repo_age_days", "segment"))) == len(
        set(ages)
    )
    assert len(set(sorted_tuples(segments_df, "segment"))) == len(set(ages))


def test_fork_outliers_flags_only_deviations_from_language_regression(spark, tmp_path):
    repos = [
        *(repo(n, stargazers_count=n * n, forks_count=n * n) for n in range(40)),
        repo(40, stargazers_count=400, forks_count=10**6),
        *(
            repo(n, language="Exact", stargazers_count=n, forks_count=n)
            for n in range(41, 80)
        ),
    ]
    scored_df = fork_outliers(spark, write_source(tmp_path, repos=repos))
    assert sorted_tuples(scored_df.filter("is_outlier"), "id") == [(40,)]
    factors = sorted_tuples(scored_df.filter("language = 'Exact'"), "fork_factor")
    assert all(math.isclose(factor, 1) for (factor,) in factors)
