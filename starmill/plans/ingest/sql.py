"""DuckDB SQL reference queries for the ingest jobs."""

from starmill.plans.sql import (
    FIELDS,
    LATEST_ARRIVAL_ORDER,
    ALL_REPO_VERSIONS,
    LOADED_REPOS,
    RESPONSES,
    VALID_RECORDS,
    validate_records_sql,
    explode_responses_sql,
    latest_per_id,
    parse_timestamp_sql,
)

_READ_PAGES_CTE = f"""
decided AS (
    SELECT *, coalesce(json_array_length(records), 0) AS record_count
    FROM {RESPONSES} JOIN sync_runs USING (run_id)
    QUALIFY row_number() OVER (PARTITION BY run_id, page ORDER BY response_id DESC) = 1),
read_pages AS (
    SELECT * FROM decided
    WHERE record_count > 0 AND page >= 1 AND (page <= 10 OR NOT contains(endpoint, 'search'))
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY page) = page)"""

_SINCE = f"CASE WHEN NOT contains(endpoint, 'search') THEN {parse_timestamp_sql('synced_to')} END"


def _ingested_records_sql(condition: str) -> str:
    all_versions = "(SELECT * FROM taken UNION ALL BY NAME SELECT * FROM repos)"
    latest_first = "fetched_at DESC NULLS LAST, run_id DESC, page DESC, pos DESC"
    return f"""
    WITH {_READ_PAGES_CTE},
    landed AS (
        SELECT run_id, page, pos, fetched_at, payload, {_SINCE} AS since
        FROM {explode_responses_sql("read_pages")} LEFT JOIN sync_state USING (feed)),
    taken AS (SELECT * FROM {validate_records_sql("landed")} WHERE bad_fields = '' AND ({condition}))
    SELECT {FIELDS} FROM {latest_per_id(all_versions, latest_first)}"""


PAGE_RECORDS = f"""
WITH {_READ_PAGES_CTE}
SELECT run_id, page, pos, fetched_at, full_name, payload FROM {explode_responses_sql("read_pages")}"""

RUN_SUMMARY = f"""
WITH {_READ_PAGES_CTE},
totals AS (
    SELECT run_id, r.feed, r.endpoint, count(page) AS pages_read,
        coalesce(sum(record_count), 0)::BIGINT AS records_read
    FROM sync_runs r LEFT JOIN read_pages USING (run_id)
    WHERE run_id IN (SELECT run_id FROM api_pages) GROUP BY ALL)
SELECT t.run_id, t.feed, pages_read, records_read,
    CASE WHEN contains(t.endpoint, 'search') AND pages_read = 10 THEN 'page_cap'
        WHEN d.page IS NULL THEN 'missing'
        WHEN d.content IS NULL THEN 'failed' ELSE 'empty' END AS stop_reason
FROM totals t LEFT JOIN decided d ON d.run_id = t.run_id AND d.page = pages_read + 1"""

VALIDATED_RECORDS = f"SELECT record_id, {FIELDS} FROM {VALID_RECORDS}"

QUARANTINED_RECORDS = f"""
SELECT record_id, run_id, id AS repo_id, bad_fields, payload
FROM {validate_records_sql("raw_records")} WHERE bad_fields <> ''"""

VALIDATION_COUNTS = f"""
SELECT run_id, count(*) FILTER (bad_fields = '') AS valid_count,
    count(*) FILTER (bad_fields <> '') AS invalid_count
FROM {validate_records_sql("raw_records")} GROUP BY run_id"""

REJECTION_REASONS = f"""
SELECT field, count(*) AS record_count, count(*) FILTER (bad_fields = field) AS sole_cause_count,
    min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, min(record_id) AS example_record_id
FROM (SELECT *, unnest(string_split(bad_fields, ',')) AS field FROM {validate_records_sql("raw_records")})
WHERE field <> '' GROUP BY field"""

INCREMENTAL_UPDATES = f"""
SELECT * FROM (
    SELECT DISTINCT update_id, id, feed, updated_at, {_SINCE} AS since
    FROM repo_updates LEFT JOIN sync_runs USING (run_id) LEFT JOIN sync_state USING (feed))
WHERE since IS NULL OR updated_at >= since"""

CHANGES_BEHIND_WATERMARKS = f"""
WITH skipped AS (
    SELECT id, updated_at, update_id, feed, {_SINCE} AS since
    FROM repo_updates JOIN sync_runs USING (run_id) JOIN sync_state USING (feed)
    WHERE updated_at < since),
known AS (
    SELECT id, max(updated_at) AS known_updated_at
    FROM (({INCREMENTAL_UPDATES}) UNION ALL BY NAME SELECT * FROM repos) GROUP BY id)
SELECT * FROM {latest_per_id("skipped", "updated_at DESC, update_id DESC")} LEFT JOIN known USING (id)
WHERE coalesce(updated_at > known_updated_at, true)"""

ADVANCED_WATERMARKS = f"""
SELECT feed, old_watermark, greatest(old_watermark, newest) AS new_watermark
FROM (SELECT feed, {parse_timestamp_sql("synced_to")} AS old_watermark FROM sync_state)
FULL JOIN (
    SELECT feed, max(updated_at) AS newest
    FROM sync_runs LEFT JOIN repo_updates USING (run_id) GROUP BY feed) USING (feed)"""

UPSERTED_REPOS = f"SELECT {FIELDS} FROM {LOADED_REPOS}"

LATEST_REPOS = f"""
SELECT {FIELDS} FROM {latest_per_id(ALL_REPO_VERSIONS, "updated_at DESC NULLS LAST, " + LATEST_ARRIVAL_ORDER)}"""

STOPPED_AND_RESUMED_REPOS = f"""
WITH first_batch AS (
    SELECT * FROM {ALL_REPO_VERSIONS}
    WHERE fetched_at IS NULL OR fetched_at < TIMESTAMPTZ '2025-03-11 00:00:00+00')
SELECT 'stopped' AS stage, {FIELDS} FROM {latest_per_id("first_batch")}
UNION ALL SELECT 'resumed', {FIELDS} FROM {LOADED_REPOS}"""

LOAD_COUNTS = f"""
SELECT run_id, count(*) AS loaded, count(*) FILTER (arrival = 1) AS inserted,
    count(*) FILTER (arrival > 1) AS updated, count(DISTINCT id) AS distinct_ids,
    (count(*) + 199) // 200 AS batches
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY id ORDER BY fetched_at NULLS FIRST, update_id) AS arrival
    FROM {ALL_REPO_VERSIONS})
WHERE run_id IS NOT NULL GROUP BY run_id"""

INCREMENTALLY_INGESTED_REPOS = _ingested_records_sql(
    "since IS NULL OR updated_at >= since"
)

FULLY_INGESTED_REPOS = _ingested_records_sql("true")
