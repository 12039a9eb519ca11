"""Tests for the command-line interface."""

import pytest

from starmill import cli
from starmill.jobs import JOBS
from tests.compare import sorted_tuples
from tests.rows import repo, update, write_source


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name, settings: spark)


@pytest.fixture
def source(tmp_path):
    repos = [repo(repo_id, stargazers_count=repo_id) for repo_id in range(100)]
    return write_source(
        tmp_path, repos=repos, repo_updates=[update(1, 5, stargazers_count=500)]
    )


def test_exit_code_reflects_quality_check_results(source, caplog):
    base_args = ["quality_gate", "--source", source, "--as-of"]
    assert cli.main([*base_args, "2025-05-01", "--no-strict"]) == 0
    assert cli.main([*base_args, "2025-05-01"]) == 1
    error_message = caplog.messages[-1]
    assert "repos.data_freshness = 0: no recently updated repos" in error_message
    assert "repos_dump.row_count = 0: expected at least 100 rows" in error_message


def test_load_validate_and_report_end_to_end(spark, source, warehouse, tmp_path):
    output = str(tmp_path / "leaders")
    assert (
        cli.main(["stream_upsert_repos", "--source", source, "--warehouse", warehouse])
        == 0
    )
    assert (
        cli.main(["quality_gate", "--source", warehouse, "--as-of", "2025-04-01"]) == 0
    )
    assert (
        cli.main(
            ["verify_load", "--source", warehouse, "--limit", "2", "--output", output]
        )
        == 0
    )
    top_repos = sorted_tuples(spark.read.parquet(output), "place", "name", "total_rows")
    assert top_repos == [(1, "repo-5", 100), (2, "repo-99", 100)]
