"""DuckDB reference queries for each stream's expected output once all input is processed."""

from starmill.plans.sql import (
    FIELDS,
    LANGUAGE,
    LANGUAGE_AGGREGATES,
    LOADED_REPOS,
    RESPONSES,
    STAR_RANK,
    VALID_RECORDS,
    validate_records_sql,
    explode_responses_sql,
    latest_per_id,
    utc_date,
)

UPSERTED_REPOS = f"SELECT {FIELDS}, update_id AS last_update_id FROM {LOADED_REPOS}"

INGESTED_REPOS = f"""
WITH together AS (SELECT * FROM {VALID_RECORDS} UNION ALL BY NAME SELECT * FROM repos)
SELECT {FIELDS}, record_id AS last_record_id
FROM {latest_per_id("together", "fetched_at DESC NULLS LAST, record_id DESC")}"""

RESPONSE_RECORDS = f"""
SELECT response_id, pos, run_id, page, feed, full_name, payload
FROM {explode_responses_sql(RESPONSES)} LEFT JOIN sync_runs USING (run_id)"""

DISTINCT_VERSIONS = f"SELECT DISTINCT {FIELDS} FROM repo_updates"

LANGUAGE_STATS = (
    f"SELECT {LANGUAGE_AGGREGATES} FROM {latest_per_id('repo_updates')} GROUP BY 1"
)

TOP_REPOS = f"""
SELECT {LANGUAGE} AS language, id, name, stargazers_count, {STAR_RANK} AS rank_in_language
FROM {latest_per_id("repo_updates")} QUALIFY rank_in_language <= 3"""

STAR_MILESTONES = """
SELECT id, milestone, u.updated_at AS reached_at, u.stargazers_count
FROM (SELECT *, unnest([10000, 50000, 100000])::BIGINT AS milestone FROM repo_updates) u
JOIN repos r USING (id)
WHERE u.stargazers_count >= milestone AND coalesce(r.stargazers_count < milestone, true)
QUALIFY row_number() OVER (PARTITION BY id, milestone ORDER BY u.updated_at, update_id) = 1"""

WEEKLY_ACTIVITY = f"""
SELECT timezone('UTC', first_day::TIMESTAMP) AS window_start,
    timezone('UTC', (first_day + 7)::TIMESTAMP) AS window_end, {LANGUAGE} AS language,
    count(DISTINCT update_id) AS update_count, count(DISTINCT id) AS repo_count
FROM (SELECT *, {utc_date("updated_at")} - unnest(range(7))::INT AS first_day FROM repo_updates)
GROUP BY 1, 2, 3"""

HOURLY_QUALITY = f"""
SELECT coalesce(feed, '(unknown)') AS feed,
    timezone('UTC', date_trunc('hour', timezone('UTC', fetched_at))) AS hour_start,
    count(*) AS record_count, count(*) FILTER (bad_fields <> '') AS invalid_count,
    invalid_count / record_count AS invalid_share,
    count(*) FILTER (bad_fields = '' AND stargazers_count < 0) AS negative_stars,
    count(*) FILTER (bad_fields = '' AND updated_at >= fetched_at - INTERVAL 168 HOUR)
        AS fresh_count
FROM {validate_records_sql("raw_records")} LEFT JOIN sync_runs USING (run_id) GROUP BY 1, 2"""
