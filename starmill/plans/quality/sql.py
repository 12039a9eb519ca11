"""DuckDB reference queries for the data quality jobs."""

from starmill.plans.sql import (
    FIELD_NAMES,
    FIELDS,
    FRESHNESS_CUTOFF,
    LOADED_REPOS,
    latest_per_id,
    parse_timestamp_sql,
    utc_date,
)

_TYPED_DUMP = f"""(
    SELECT * REPLACE ({parse_timestamp_sql("created_at")} AS created_at,
        {parse_timestamp_sql("updated_at")} AS updated_at)
    FROM repos_dump)"""


def _checks_sql(table_name: str, relation: str) -> str:
    return f"""
    SELECT '{table_name}' AS table_name, * FROM (
        SELECT 'row_count' AS check_name, count(*) AS value, count(*) >= 100 AS passed,
            'expected at least 100 rows' AS message FROM {relation}
        UNION ALL SELECT 'no_null_names', count(*), count(*) = 0, 'name must never be null'
            FROM {relation} WHERE name IS NULL
        UNION ALL SELECT 'no_null_stars', count(*), count(*) = 0,
            'stargazers_count must never be null' FROM {relation} WHERE stargazers_count IS NULL
        UNION ALL SELECT 'no_negative_stars', count(*), count(*) = 0,
            'star counts cannot be negative' FROM {relation} WHERE stargazers_count < 0
        UNION ALL SELECT 'no_duplicate_ids', count(*), count(*) = 0, 'duplicate repo IDs found'
            FROM (SELECT id FROM {relation} GROUP BY id HAVING count(*) > 1)
        UNION ALL SELECT 'data_freshness', count(*), count(*) > 0,
            'no recently updated repos — data may be stale'
            FROM {relation} WHERE updated_at >= {FRESHNESS_CUTOFF})"""


def _profile_sql(name: str) -> str:
    is_numeric = name in ("id", "stargazers_count", "forks_count")
    number, text = (name, "NULL::VARCHAR") if is_numeric else ("NULL::BIGINT", name)
    return f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
        count(DISTINCT {name}) AS distinct_count, min({number}) AS min_value,
        max({number}) AS max_value, max(length({text})) AS max_length
    FROM repos_dump"""


QUALITY_REPORT = f"""
WITH dump AS {_TYPED_DUMP}
{_checks_sql("repos", "repos")} UNION ALL {_checks_sql("repos_dump", "dump")}"""

COLUMN_PROFILE = " UNION ALL ".join(map(_profile_sql, FIELD_NAMES))

DUPLICATE_IDS = f"""
SELECT id, count(*) AS row_count, count(DISTINCT row({FIELDS})) AS distinct_rows
FROM repos_dump GROUP BY id HAVING count(*) > 1"""

_DEDUP_ORDER = ", ".join(
    f"{name} DESC NULLS LAST" for name in ["updated_at", *FIELD_NAMES]
)

RESTORED_REPOS = f"""
WITH accepted AS (
    SELECT * FROM {_TYPED_DUMP}
    WHERE length(name) <= 255 AND length(full_name) <= 512
        AND coalesce(length(language), 0) <= 100 AND coalesce(length(html_url), 0) <= 512)
SELECT * FROM {latest_per_id("accepted", _DEDUP_ORDER)}"""

_DIFFERING_FIELDS = ", ".join(
    f"if(bool_or(t.{name} IS DISTINCT FROM d.{name}), '{name}', NULL)"
    for name in FIELD_NAMES
)

STORE_DIFFERENCES = f"""
SELECT id, CASE WHEN dump_rows = 0 THEN 'only_table' WHEN table_rows = 0 THEN 'only_dump'
    ELSE 'different' END AS finding,
    if(dump_rows > 0 AND table_rows > 0, fields, NULL) AS differing_fields, dump_rows
FROM (
    SELECT coalesce(t.id, d.id) AS id, count(t.id) AS table_rows, count(d.id) AS dump_rows,
        concat_ws(',', {_DIFFERING_FIELDS}) AS fields
    FROM repos t FULL JOIN {_TYPED_DUMP} d ON t.id = d.id GROUP BY 1)
WHERE fields <> ''"""

FIELD_DRIFT = f"""
SELECT field, CASE WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind) END AS json_type,
    count(DISTINCT record_id) AS record_count, min(fetched_at) AS first_seen,
    max(fetched_at) AS last_seen, list_contains({FIELD_NAMES}, field) AS in_schema
FROM (
    SELECT record_id, fetched_at, unnest(json_keys(payload)) AS field,
        unnest(json_type(payload, '$.*')) AS kind
    FROM raw_records WHERE json_valid(payload))
GROUP BY 1, 2"""

FETCH_HEALTH = f"""
SELECT coalesce(feed, '(unknown)') AS feed, {utc_date("fetched_at")} AS fetch_date,
    count(*) AS responses, count(*) FILTER (status = 200) AS succeeded,
    count(*) FILTER (status = 429) AS rate_limited, count(*) FILTER (status IS NULL) AS timeouts,
    count(*) FILTER (status NOT IN (200, 429)) AS other_errors,
    count(*) FILTER (attempt > 1) AS retries
FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, page ORDER BY response_id) AS attempt
    FROM (SELECT DISTINCT * FROM api_pages))
LEFT JOIN sync_runs USING (run_id) GROUP BY 1, 2"""

FEED_FRESHNESS = f"""
SELECT feed, count(DISTINCT run_id) AS runs,
    count(DISTINCT run_id) FILTER (try_number > 1) AS retried_runs,
    31 - count(DISTINCT night) FILTER (night BETWEEN '2025-03-01' AND '2025-03-31')
        AS missed_nights,
    max(updated_at) AS newest_updated_at,
    coalesce(max(updated_at) >= {FRESHNESS_CUTOFF}, false) AS is_fresh
FROM (SELECT *, {utc_date("started_at")} AS night FROM sync_runs)
FULL JOIN sync_state USING (feed) LEFT JOIN repo_updates USING (run_id) GROUP BY feed"""

UNSEEN_REPOS = f"""
SELECT id, full_name, fetched_at AS last_fetched_at FROM {LOADED_REPOS}
WHERE id NOT IN (SELECT id FROM repo_updates WHERE fetched_at >= {FRESHNESS_CUTOFF})"""
