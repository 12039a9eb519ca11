"""Tests for nightly ingest outputs, logging and recovery from interruptions."""

import logging

import pytest

from starmill.plans.ingest.fetch import FetchError
from starmill.plans.ingest.nightly import full_refresh_ingest, nightly_ingest
from starmill.plans.quality.checks import QualityError
from starmill.plans.upkeep import read_table
from starmill.sources.database import Database, DatabaseTable
from starmill.sources.table import Table
from tests.compare import sorted_tuples
from tests.rows import (
    append_input_file,
    json_array,
    march,
    payload,
    repo,
    response,
    run,
    utc,
    write_source,
)

OLD_STATE = [("catalog", "2025-03-10"), ("retired", "junk"), ("top", "2030-01-01")]
CLOCK = "2025-04-01T00:00:00.000000Z"
NEW_STATE = [("catalog", CLOCK), ("retired", "junk"), ("top", CLOCK)]
LOADED = [(1, "at the watermark"), (2, "repo-2"), (3, "repo-3"), (4, "searched")]


def single_page_responses(run_id, body, **fields):
    """Build a run's API responses: one page of records followed by an empty page."""
    pages = enumerate([body, "[]"], start=1)
    return [
        response(10 * run_id + page, run_id, page, text, **fields)
        for page, text in pages
    ]


@pytest.fixture
def source(tmp_path):
    catalog_body = json_array(
        payload(1, name="at the watermark", updated_at=march(10)),
        payload(2, name="too old", updated_at=march(9)),
        payload(3, name=None),
    )
    search_body = json_array(payload(4, name="searched", updated_at=march(1)))
    return write_source(
        tmp_path,
        repos=[repo(1), repo(2), repo(3)],
        api_pages=[
            *single_page_responses(1, catalog_body),
            *single_page_responses(2, search_body),
        ],
        sync_runs=[run(1), run(2, "top", "/search/repositories")],
        sync_state=[
            {"feed": feed, "synced_to": watermark} for feed, watermark in OLD_STATE
        ],
    )


def read_stored_rows(spark, warehouse, table, *columns):
    return sorted_tuples(read_table(spark, warehouse, table=table), *columns)


def test_quality_error_is_raised_after_all_writes(spark, source, warehouse, caplog):
    caplog.set_level(logging.INFO, "starmill")
    with pytest.raises(QualityError, match="row_count = 4: expected at least 100 rows"):
        nightly_ingest(spark, source, warehouse, strict=True)

    assert read_stored_rows(spark, warehouse, "repos", "id", "name") == LOADED
    assert read_stored_rows(spark, warehouse, "sync_state") == NEW_STATE
    assert len(read_stored_rows(spark, warehouse, "bronze/page_records")) == 4
    quarantined = read_stored_rows(
        spark, warehouse, "quarantine/page_records", "repo_id", "bad_fields"
    )
    assert quarantined == [(3, "name")]
    assert "2 loaded, 3 valid, 1 invalid" in caplog.text
    assert caplog.text.count("passed repos.") == 5


def test_retry_is_idempotent_after_partial_or_complete_run(
    spark, source, warehouse, monkeypatch
):
    original_merge = Table.merge

    def interrupt():
        raise KeyboardInterrupt

    def interrupt_repos_merge(table, df, batch=None):
        return original_merge(
            table, df, batch, interrupt if table.key == ["id"] else None
        )

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "merge", interrupt_repos_merge)
        nightly_ingest(spark, source, warehouse)
    assert read_stored_rows(spark, warehouse, "repos", "name") == [
        ("repo-1",),
        ("repo-2",),
        ("repo-3",),
    ]
    assert read_stored_rows(spark, warehouse, "sync_state") == OLD_STATE

    for _ in range(2):
        assert (
            sorted_tuples(nightly_ingest(spark, source, warehouse), "id", "name")
            == LOADED
        )
        assert read_stored_rows(spark, warehouse, "sync_state") == NEW_STATE
        assert len(read_stored_rows(spark, warehouse, "quarantine/page_records")) == 1


def test_full_refresh_loads_old_records_without_deleting_rows(spark, source, warehouse):
    refreshed_df = full_refresh_ingest(spark, source, warehouse)
    assert dict(sorted_tuples(refreshed_df, "id", "name")) == dict(LOADED) | {
        2: "too old"
    }
    assert read_stored_rows(spark, warehouse, "sync_state") == NEW_STATE


def test_incremental_ingest_uses_only_new_runs_and_updated_watermarks(
    spark, source, warehouse
):
    nightly_ingest(spark, source, warehouse)
    body = json_array(
        payload(5, updated_at=march(31)), payload(6, updated_at=march(32.5))
    )
    append_input_file(source, "api_pages", single_page_responses(3, body))
    append_input_file(source, "sync_runs", [run(3)])

    repos_df = nightly_ingest(
        spark, source, warehouse, as_of=utc(2025, 4, 2), after_run=2
    )
    assert sorted_tuples(repos_df, "id", "name") == [*LOADED, (6, "repo-6")]
    state = dict(read_stored_rows(spark, warehouse, "sync_state"))
    assert state == dict(NEW_STATE) | {"catalog": "2025-04-02T00:00:00.000000Z"}


def test_ingest_without_new_pages_reads_no_runs_and_changes_no_rows(
    spark, medium_source, warehouse, caplog
):
    caplog.set_level(logging.INFO, "starmill")
    initial_rows = sorted_tuples(nightly_ingest(spark, medium_source, warehouse))
    assert "0 of 0 runs" not in caplog.text
    assert (
        sorted_tuples(
            nightly_ingest(spark, medium_source, warehouse, as_of=utc(2025, 4, 2))
        )
        == initial_rows
    )
    assert (
        "0 loaded, 0 valid, 0 invalid" in caplog.text and "0 of 0 runs" in caplog.text
    )


def test_late_arriving_pages_load_without_overwriting_newer_records(
    spark, tmp_path, warehouse
):
    def make_page(run_id, page_number, name, *repo_ids):
        body = json_array(*(payload(repo_id, name=name) for repo_id in repo_ids))
        return response(
            10 * run_id + page_number,
            run_id,
            page_number,
            body,
            fetched_at=march(run_id),
        )

    pages = [make_page(1, 1, "old search", 1), make_page(2, 2, "behind a gap", 3)]
    pages += single_page_responses(3, json_array(payload(1, name="newest")))
    runs = [run(1, "top", "/search"), run(2), run(3)]
    source = write_source(tmp_path, api_pages=pages, sync_runs=runs)

    def ingest_and_get_names(day):
        repos_df = nightly_ingest(spark, source, warehouse, as_of=utc(2025, 4, day))
        return dict(sorted_tuples(repos_df, "id", "name"))

    assert ingest_and_get_names(1) == ingest_and_get_names(2) == {1: "newest"}
    append_input_file(
        source,
        "api_pages",
        [make_page(1, 2, "late search", 1, 4), make_page(2, 1, "late", 1, 2)],
    )
    assert ingest_and_get_names(3) == {
        1: "newest",
        2: "late",
        3: "behind a gap",
        4: "late search",
    }


def test_feed_watermark_advances_unless_latest_run_is_incomplete(
    spark, tmp_path, warehouse, caplog
):
    caplog.set_level(logging.INFO, "starmill")
    pages = [
        *single_page_responses(1, json_array(*map(payload, range(100)))),
        *single_page_responses(3, "[{}]"),
    ]
    pages += [response(2, 2, 1, None, status=502), response(4, 4, 1, "[{}]")]
    runs = [run(1, "mended", started_at=march(16)), run(2, "mended")]
    runs += [run(3, "broken"), run(4, "broken"), run(5, "broken"), run(6, "silent")]
    state = [{"feed": "broken", "synced_to": "2025-03-01"}]
    source = write_source(tmp_path, api_pages=pages, sync_runs=runs, sync_state=state)

    for job in (nightly_ingest, full_refresh_ingest):
        with pytest.raises(FetchError, match="1 of 3 feeds"):
            job(spark, source, warehouse, strict=True)
        watermarks = dict(read_stored_rows(spark, warehouse, "sync_state"))
        assert watermarks == {"broken": "2025-03-01", "mended": CLOCK, "silent": CLOCK}
    assert caplog.text.count("2 of 4 runs stopped at a failed or missing page") == 2


def test_database_receives_only_rows_upserted_by_current_ingest(
    spark, source, warehouse
):
    database = DatabaseTable(spark, Database.embedded(spark))
    nightly_ingest(spark, source, warehouse, database=database)
    assert sorted_tuples(database.read(), "id", "name") == [
        (1, "at the watermark"),
        (4, "searched"),
    ]
