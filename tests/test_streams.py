"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import logging
from contextlib import contextmanager
from datetime import timedelta
from shutil import copytree

import pytest
from pyspark.errors import StreamingQueryException
from starmill.plans.upkeep import read_table
from starmill.sources.files import Folder
from starmill.streaming import gold, ingest, monitors
from starmill.streaming.runner import TriggerConfig
from tests.compare import sorted_tuples
from tests.rows import (
    append_input_file,
    march,
    payload,
    raw_record,
    repo,
    update,
    write_source,
)

STREAMED_TABLES = {
    ingest.stream_upsert_repos: "repo_updates",
    ingest.stream_ingest_records: "raw_records",
    ingest.stream_page_records: "api_pages",
    ingest.stream_distinct_versions: "repo_updates",
    gold.stream_language_stats: "repo_updates",
    gold.stream_top_repos: "repo_updates",
    gold.stream_star_milestones: "repo_updates",
    monitors.stream_weekly_activity: "repo_updates",
    monitors.stream_quality_monitor: "raw_records",
}
ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


@contextmanager
def stopping_at_first_commit(is_published):
    """Fail a stream just before its first table commit, or just after if ``is_published``."""
    original_publish = Folder.publish_text

    def inject_failure(folder, name, text):
        if is_published:
            original_publish(folder, name, text)
        raise OSError("made-up failure")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "publish_text", inject_failure)
        with pytest.raises(StreamingQueryException, match="made-up failure"):
            yield


def test_ranking_updates_when_top_repos_lose_stars_or_change_language(
    spark, tmp_path, warehouse
):
    source = str(tmp_path)

    def update_ranking(*updates):
        append_input_file(source, "repo_updates", list(updates))
        ranking_df = gold.stream_top_repos(spark, source, warehouse).filter(
            "language = 'Alpha'"
        )
        return [
            repo_id
            for _, repo_id in sorted_tuples(ranking_df, "rank_in_language", "id")
        ]

    assert update_ranking(*(update(n, n, stargazers_count=n) for n in range(1, 7))) == [
        6,
        5,
        4,
    ]
    assert update_ranking(update(7, 1, stargazers_count=4)) == [6, 5, 1, 4]
    language_change = update(8, 6, language="Beta")
    star_decrease = update(9, 5, stargazers_count=0)
    assert update_ranking(language_change, star_decrease) == [1, 4, 3]


def test_language_stats_recomputes_max_and_drops_empty_groups(
    spark, tmp_path, warehouse
):
    source = str(tmp_path)

    def update_stats(*updates):
        append_input_file(source, "repo_updates", list(updates))
        return sorted_tuples(gold.stream_language_stats(spark, source, warehouse))

    first_batch = (
        update(1, 1, stargazers_count=1000),
        update(2, 2),
        update(3, 3, language="Beta"),
    )
    assert update_stats(*first_batch) == [
        ("Alpha", 2, 505, 1000, 0.051),
        ("Beta", 1, 10, 10, 0.1),
    ]
    second_batch = update(4, 1, stargazers_count=0), update(5, 3, stargazers_count=4)
    assert update_stats(*second_batch) == [("Alpha", 3, 5, 10, 0.175)]
    assert update_stats(update(0, 1, language="Late")) == [("Alpha", 3, 5, 10, 0.175)]


def test_milestones_use_baseline_snapshot_without_rereading_repos(
    spark, tmp_path, warehouse
):
    repos = [repo(1), repo(2, stargazers_count=None), repo(3, stargazers_count=100_000)]
    source = write_source(tmp_path, repos=repos)
    gold.stream_star_milestones(spark, source, warehouse)
    assert sorted_tuples(read_table(spark, warehouse, table="live/star_baseline")) == [
        (1, 10),
        (2, None),
    ]

    # This file is corrupt on purpose: reading the table again would fail.
    (tmp_path / "repos.parquet" / "broken.parquet").write_text("no Parquet")
    append_input_file(
        source,
        "repo_updates",
        [update(n, n, stargazers_count=10_000) for n in range(1, 5)],
    )
    milestones_df = gold.stream_star_milestones(spark, source, warehouse)
    assert sorted_tuples(milestones_df, "id", "milestone") == [(1, 10_000), (2, 10_000)]


def test_deduplication_distinguishes_microseconds_and_null_positions(spark, tmp_path):
    changes = [
        {},
        {"updated_at": march(30) + timedelta(microseconds=1)},
        {"description": "null"},
    ]
    changes += [{"description": ""}, {"description": "Alpha", "language": None}]
    updates = [
        update(update_id, 1, **fields) for update_id, fields in enumerate(changes * 2)
    ]
    source = write_source(tmp_path, repo_updates=updates)
    assert ingest.stream_distinct_versions(spark, source).count() == 5


def test_each_batch_logs_counts_for_new_records_only(
    spark, tmp_path, warehouse, caplog
):
    caplog.set_level(logging.INFO, "starmill")
    records = [
        raw_record(1, payload(1)),
        raw_record(2, payload(1)),
        raw_record(3, None),
    ]
    for batch in (records * 2, [*records, raw_record(4, "{}")]):
        append_input_file(tmp_path, "raw_records", batch)
        ingest.stream_ingest_records(spark, str(tmp_path), warehouse)
    assert caplog.messages == [
        "batch 0: 2 valid, 1 invalid",
        "batch 1: 0 valid, 1 invalid",
    ]


def test_stream_starts_with_empty_source_directory(spark, tmp_path, warehouse):
    (tmp_path / "repo_updates.parquet").mkdir()
    assert gold.stream_language_stats(spark, str(tmp_path), warehouse).isEmpty()
    append_input_file(tmp_path, "repo_updates", [update(1, 1)])
    assert gold.stream_language_stats(spark, str(tmp_path), warehouse).count() == 1


def test_stream_rejects_partially_copied_warehouse(spark, tmp_path, warehouse):
    source = write_source(tmp_path / "source", repo_updates=[update(1, 1)])
    ingest.stream_distinct_versions(spark, source, warehouse)
    for subdir in ("silver", "checkpoints"):
        copytree(f"{warehouse}/{subdir}", tmp_path / f"only-{subdir}" / subdir)
        with pytest.raises(RuntimeError, match="is not the checkpoint"):
            ingest.stream_distinct_versions(
                spark, source, str(tmp_path / f"only-{subdir}")
            )
