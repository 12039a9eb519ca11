"""Small test cases with hand-computed expected results, independent of the SQL."""

from datetime import date, timedelta

from starmill.plans.history import changes, replay
from starmill.plans.ingest import validation, watermarks
from starmill.plans.quality import dumps, feeds
from tests.compare import sorted_tuples
from tests.rows import (
    march,
    payload,
    raw_record,
    repo,
    response,
    run,
    update,
    write_source,
)

ONE_MICROSECOND = timedelta(microseconds=1)
WATERMARK = {"feed": "catalog", "synced_to": "2025-03-10T01:00+01:00"}


def test_rejection_reasons(spark, tmp_path):
    records = [
        *[raw_record(5, payload(1, id="x"), fetched_at=march(3))] * 2,
        raw_record(4, payload(1, id="x", name=None), fetched_at=march(9)),
        raw_record(6, None),
        raw_record(7, payload(1)),
    ]
    source = write_source(tmp_path, raw_records=records)
    assert sorted_tuples(validation.rejection_reasons(spark, source)) == [
        ("id", 2, 1, march(3), march(9), 4),
        ("name", 1, 0, march(9), march(9), 4),
        ("payload", 1, 1, march(15), march(15), 6),
    ]


def test_incremental_slice(spark, tmp_path):
    stale_ts = march(10) - ONE_MICROSECOND
    updates = [update(1, 1, updated_at=march(10))] * 2
    updates += [
        update(run_id + 1, 2, run_id=run_id, updated_at=stale_ts)
        for run_id in (1, 2, 3, 4)
    ]
    runs = [run(1), run(2, endpoint="/search"), run(3, "unsaved")]
    source = write_source(
        tmp_path, repo_updates=updates, sync_runs=runs, sync_state=[WATERMARK]
    )
    assert sorted_tuples(watermarks.incremental_slice(spark, source)) == [
        (1, 1, "catalog", march(10), march(10)),
        (3, 2, "catalog", stale_ts, None),
        (4, 2, "unsaved", stale_ts, None),
        (5, 2, None, stale_ts, None),
    ]


def test_changes_behind_watermarks(spark, tmp_path):
    source = write_source(
        tmp_path,
        repos=[repo(1, updated_at=march(2)), repo(2, updated_at=march(5))],
        repo_updates=[
            *(update(n, n, updated_at=march(5)) for n in (1, 2, 3, 4)),
            update(5, 3),
        ],
        sync_runs=[run(1)],
        sync_state=[WATERMARK],
    )
    assert sorted_tuples(watermarks.changes_behind_watermarks(spark, source)) == [
        (1, march(5), 1, "catalog", march(10), march(2)),
        (4, march(5), 4, "catalog", march(10), None),
    ]


def test_reconcile_stores(spark, tmp_path):
    timestamps = {"created_at": "2020-01-01", "updated_at": "2025-03-30T02:00+02:00"}
    dump = [
        repo(1, **timestamps),
        repo(2, language=None, **timestamps),
        repo(2, name="b", **timestamps),
    ]
    dump += [repo(4, **timestamps)] * 2
    source = write_source(tmp_path, repos=[repo(1), repo(2), repo(3)], repos_dump=dump)
    assert sorted_tuples(dumps.reconcile_stores(spark, source)) == [
        (2, "different", "name,language", 2),
        (3, "only_table", None, 0),
        (4, "only_dump", None, 2),
    ]


def test_fetch_health(spark, tmp_path):
    pages = [
        response(n, 1, 1, None, status=status)
        for n, status in enumerate([None, 429, 502])
    ]
    pages += [
        response(3, 1, 1, "[]", fetched_at=march(16)),
        *[response(4, 9, 1, "[]")] * 2,
    ]
    health_df = feeds.fetch_health(
        spark, write_source(tmp_path, api_pages=pages, sync_runs=[run(1)])
    )
    assert sorted_tuples(health_df) == [
        ("(unknown)", date(2025, 3, 15), 1, 1, 0, 0, 0, 0),
        ("catalog", date(2025, 3, 15), 3, 0, 1, 1, 1, 2),
        ("catalog", date(2025, 3, 16), 1, 1, 0, 0, 0, 1),
    ]


def test_raw_field_drift(spark, tmp_path):
    payloads = [
        '{"id": 1, "owner": {"id": "x"}}',
        '{"id": "1", "id": 2.5}',
        '{"id": null}',
        "[1]",
    ]
    records = [
        raw_record(day, text, fetched_at=march(day))
        for day, text in enumerate(payloads, 1)
    ]
    source = write_source(tmp_path, raw_records=records * 2)
    assert sorted_tuples(feeds.raw_field_drift(spark, source)) == [
        ("id", "null", 1, march(3), march(3), True),
        ("id", "number", 2, march(1), march(2), True),
        ("owner", "object", 1, march(1), march(1), False),
    ]


def test_top_repos_changes(spark, tmp_path):
    repos = [
        repo(repo_id, stargazers_count=50 - 10 * repo_id) for repo_id in (1, 2, 3, 4)
    ]
    source = write_source(
        tmp_path, repos=repos, repo_updates=[update(1, 2, language=None)]
    )
    assert sorted_tuples(changes.top_repos_changes(spark, source)) == [
        ("Alpha", 2, 2, None, "left"),
        ("Alpha", 3, 3, 2, "moved"),
        ("Alpha", 4, None, 3, "entered"),
        ("Unknown", 2, None, 1, "entered"),
    ]


def test_trending_repos(spark, tmp_path):
    observations = [
        (1, 24, 100),
        (1, 31, 105),
        (2, 25, 30),
        (2, 32, 999),
        (3, 30, 5),
        (4, 30, 50),
    ]
    updates = [
        update(update_id, repo_id, fetched_at=march(day), stargazers_count=stars)
        for update_id, (repo_id, day, stars) in enumerate(observations)
    ]
    source = write_source(
        tmp_path, repos=[repo(1), repo(2), repo(3)], repo_updates=updates
    )
    trending_df = changes.trending_repos(spark, source)
    assert sorted_tuples(trending_df, "id", "star_gain", "gain_rank") == [
        (1, 5, 2),
        (2, 20, 1),
    ]


def test_nightly_quality_history(spark, tmp_path):
    repos = [repo(repo_id, updated_at=march(1)) for repo_id in range(99)]
    updates = [
        update(
            day,
            99,
            fetched_at=march(day),
            updated_at=march(day),
            stargazers_count=stars,
        )
        for day, stars in ((3, -1), (5, 1))
    ]
    source = write_source(tmp_path, repos=repos, repo_updates=updates)
    assert [
        row[1:] for row in sorted_tuples(replay.nightly_quality_history(spark, source))
    ] == [
        *[(99, 0, 0, 99, False)] * 2,
        *[(100, 0, 1, 100, False)] * 2,
        *[(100, 0, 0, 100, True)] * 3,
        *[(100, 0, 0, 1, True)] * 4,
        *[(100, 0, 0, 0, False)] * 20,
    ]
