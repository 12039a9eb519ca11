"""Tests for easily misread business rules, using hand-computed expected values."""

from datetime import timedelta

from starmill.plans.history.lineage import name_lineage
from starmill.plans.history.versions import repo_history
from starmill.plans.layers.gold import language_stats, top_repos_by_language
from starmill.plans.layers.silver import silver_enrich
from starmill.plans.quality.checks import quality_gate
from starmill.plans.reports.breakdowns import report_language_breakdown
from starmill.plans.reports.leaders import report_most_forked
from tests.compare import sorted_tuples
from tests.rows import march, repo, update, write_source

ONE_MICROSECOND = timedelta(microseconds=1)


def test_null_language_is_grouped_with_unknown_in_gold_but_not_in_breakdown(
    spark, tmp_path
):
    repos = [repo(1, language=None, stargazers_count=1), repo(2, language="Unknown")]
    source = write_source(tmp_path, repos=repos)
    assert sorted_tuples(language_stats(spark, source)) == [("Unknown", 2, 6, 10, 0.55)]
    assert sorted_tuples(report_language_breakdown(spark, source)) == [
        (1, "Unknown", 1, 10, 10),
        (2, "Unknown", 1, 1, 1),
    ]


def test_fork_ratios_are_rounded_before_averaging(spark, tmp_path):
    repos = [
        repo(1, stargazers_count=2000),
        repo(2, forks_count=0),
        repo(3, stargazers_count=0),
    ]
    stats_df = language_stats(spark, write_source(tmp_path, repos=repos))
    assert sorted_tuples(stats_df, "avg_fork_ratio") == [(0.001,)]


def test_fork_ratio_rounds_half_up(spark, tmp_path):
    source = write_source(
        tmp_path, repos=[repo(1, stargazers_count=200, forks_count=201)]
    )
    assert sorted_tuples(report_most_forked(spark, source), "fork_ratio") == [(1.01,)]


def test_tier_lower_bounds_are_inclusive_and_ages_use_utc_dates(spark, tmp_path):
    repos = [
        repo(1, stargazers_count=None, created_at=None),
        repo(2, stargazers_count=10_000, created_at=march(32) - ONE_MICROSECOND),
        repo(3, stargazers_count=99_999, created_at=march(32)),
        repo(4, stargazers_count=100_000, created_at=march(34)),
    ]
    silver_df = silver_enrich(spark, write_source(tmp_path, repos=repos))
    assert sorted_tuples(silver_df, "id", "star_tier", "repo_age_days") == [
        (1, "under 10k", None),
        (2, "10k-50k", 1),
        (3, "50k-100k", 0),
        (4, "100k+", -2),
    ]


def test_top_repos_includes_ties_at_rank_three(spark, tmp_path):
    repos = [
        repo(n, stargazers_count=stars)
        for n, stars in enumerate([9, 9, -1, -1, -2, None])
    ]
    top_repos_df = top_repos_by_language(spark, write_source(tmp_path, repos=repos))
    assert sorted_tuples(top_repos_df, "rank_in_language") == [(1,), (1,), (3,), (3,)]


def test_freshness_cutoff_is_exactly_seven_days(spark, tmp_path):
    repos = [
        repo(1, updated_at=march(25)),
        repo(2, updated_at=march(25) - ONE_MICROSECOND),
    ]
    report_df = quality_gate(spark, write_source(tmp_path, repos=repos))
    assert ("repos", "data_freshness", 1, True) in sorted_tuples(
        report_df.drop("message")
    )


def test_reverting_to_earlier_values_creates_new_version(spark, tmp_path):
    stars_by_day = {2: 10, 3: 11, 4: 11, 5: 10}
    updates = [
        update(-day, 1, fetched_at=march(day), stargazers_count=stars)
        for day, stars in stars_by_day.items()
    ]
    history_df = repo_history(
        spark, write_source(tmp_path, repos=[repo(1)], repo_updates=updates)
    )
    assert sorted_tuples(
        history_df, "version_number", "stargazers_count", "valid_from", "valid_to"
    ) == [
        (1, 10, None, march(3)),
        (2, 11, march(3), march(5)),
        (3, 10, march(5), None),
    ]


def test_lineage_links_reused_names_transitively_and_ignores_empty_names(
    spark, tmp_path
):
    repos = [*map(repo, range(300)), repo(300, full_name=""), repo(301, full_name="")]
    renames = [update(n, n, full_name=f"SOMEONE/repo-{n - 1}") for n in range(1, 300)]
    lineage_df = name_lineage(
        spark, write_source(tmp_path, repos=repos, repo_updates=renames)
    )
    assert sorted_tuples(lineage_df) == [
        *((n, 0, 300) for n in range(300)),
        (300, 300, 1),
        (301, 301, 1),
    ]
