"""Tests comparing sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from starmill.plans.reports import estimates
from starmill.plans.reports import sql as reports_sql
from tests.compare import run_duckdb, records, sorted_tuples
from tests.rows import march, update, write_source


@pytest.fixture(params=["large_source", "odd_source", "empty_source"])
def source(request):
    return request.getfixturevalue(request.param)


def index_by(key, rows):
    return {row[key]: row for row in rows}


def test_percentiles_are_input_values_within_rank_tolerance(spark, source):
    estimated = index_by(
        "language", records(estimates.approx_star_percentiles(spark, source))
    )
    exact = index_by(
        "language", run_duckdb(source, reports_sql.SORTED_STARS).to_pylist()
    )
    assert estimated.keys() == exact.keys()
    for language, row in estimated.items():
        stars = exact[language]["stars"]
        assert row["value_count"] == len(stars)
        for name, quantile in estimates.QUANTILES.items():
            assert row[name] in (stars or [None])
            assert bisect_right(stars, row[name]) >= (quantile - 0.005) * len(stars) - 1
            assert bisect_left(stars, row[name]) <= (quantile + 0.005) * len(stars) + 1


def test_distinct_counts_are_within_five_percent(spark, source):
    estimated = index_by(
        "fetch_date", records(estimates.approx_distinct_repos(spark, source))
    )
    exact = index_by(
        "fetch_date", run_duckdb(source, reports_sql.DISTINCT_REPOS).to_pylist()
    )
    assert estimated.keys() == exact.keys()
    for day, row in estimated.items():
        assert row["delivered_rows"] == exact[day]["delivered_rows"]
        for name in ("day_repos", "week_repos", "total_repos"):
            assert row[name] == pytest.approx(exact[day][name], rel=0.05, abs=2)


def test_weekly_and_total_counts_use_persisted_sketches(spark, tmp_path, warehouse):
    for day, ids in {1: (1, 2), 7: (2, 3), 8: (4,)}.items():
        updates = [update(repo_id, repo_id, fetched_at=march(day)) for repo_id in ids]
        daily_source = write_source(tmp_path / str(day), repo_updates=updates)
        counts_df = estimates.approx_distinct_repos(spark, daily_source, warehouse)
    assert [row[2:] for row in sorted_tuples(counts_df)] == [
        (2, 2, 2),
        (2, 3, 3),
        (1, 3, 4),
    ]


def test_finds_all_heavy_hitters_and_excludes_infrequent_owners(spark, source):
    estimated = index_by(
        "owner", records(estimates.approx_busiest_owners(spark, source))
    )
    exact = {
        row["owner"]: row["rows"]
        for row in run_duckdb(source, reports_sql.OWNER_ROW_COUNTS).to_pylist()
    }
    total = sum(exact.values())
    assert estimated.keys() >= {
        owner for owner, count in exact.items() if count >= 0.01 * total
    }
    for owner, row in estimated.items():
        assert exact[owner] >= 0.005 * total
        assert row["approx_rows"] == pytest.approx(exact[owner], abs=0.005 * total)
        assert row["total_rows"] == total
