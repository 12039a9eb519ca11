"""DuckDB reference queries for the history jobs."""

from string import ascii_lowercase, ascii_uppercase

from starmill.plans.sql import (
    FIELD_NAMES,
    FIELDS,
    LANGUAGE,
    LANGUAGE_AGGREGATES,
    LATEST_ARRIVAL_ORDER,
    ALL_REPO_VERSIONS,
    LOADED_REPOS,
    STAR_RANK,
    STAR_TIER,
    latest_per_id,
    utc_date,
)

_BY_ARRIVAL = "PARTITION BY id ORDER BY fetched_at NULLS FIRST, update_id"

_DAILY_TABLES = f"""
days AS (SELECT DATE '2025-03-01' + range::INT AS load_date FROM range(31)),
daily AS (
    SELECT * FROM days JOIN {ALL_REPO_VERSIONS} ON coalesce({utc_date("fetched_at")} <= load_date, true)
    QUALIFY row_number() OVER (PARTITION BY load_date, id ORDER BY {LATEST_ARRIVAL_ORDER}) = 1)"""

_CHANGED = ", ".join(
    f"if(l.{name} IS DISTINCT FROM r.{name}, '{name}', NULL)" for name in FIELD_NAMES
)


def _snapshot_sql(cutoff_date: str) -> str:
    predicate = (
        f"fetched_at IS NULL OR fetched_at < TIMESTAMPTZ '{cutoff_date} 00:00:00+00'"
    )
    return latest_per_id(f"(SELECT * FROM {ALL_REPO_VERSIONS} WHERE {predicate})")


def _top_three_sql(relation: str, rank_col: str) -> str:
    return f"""(
    SELECT {LANGUAGE} AS language, id, {STAR_RANK} AS {rank_col} FROM {relation} QUALIFY {rank_col} <= 3)"""


REPO_HISTORY = f"""
SELECT {FIELDS}, row_number() OVER ({_BY_ARRIVAL}) AS version_number, fetched_at AS valid_from,
    lead(fetched_at) OVER ({_BY_ARRIVAL}) AS valid_to
FROM (
    SELECT * FROM {ALL_REPO_VERSIONS}
    QUALIFY row({FIELDS}) IS DISTINCT FROM lag(row({FIELDS})) OVER ({_BY_ARRIVAL}))"""

STALE_OVERWRITES = f"""
SELECT update_id, id, updated_at,
    max(updated_at) OVER ({_BY_ARRIVAL} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        AS newest_known_at,
    row_number() OVER (PARTITION BY id ORDER BY {LATEST_ARRIVAL_ORDER}) = 1 AS is_last
FROM {ALL_REPO_VERSIONS} QUALIFY updated_at < newest_known_at"""

CHANGE_FEED = f"""
SELECT if(r.id IS NULL, 'insert', 'update') AS change_type,
    if(r.id IS NULL, NULL, concat_ws(',', {_CHANGED})) AS changed_fields, l.*
FROM (SELECT {FIELDS} FROM {LOADED_REPOS} EXCEPT SELECT * FROM repos) l
LEFT JOIN repos r ON l.id = r.id"""

STAR_TIER_TRANSITIONS = f"""
SELECT coalesce(earlier, 'new') AS tier_before, tier_after, count(*) AS repo_count
FROM (SELECT id, {STAR_TIER} AS tier_after FROM {LOADED_REPOS})
LEFT JOIN (SELECT id, {STAR_TIER} AS earlier FROM repos) USING (id) GROUP BY 1, 2"""

TOP_REPOS_CHANGES = f"""
SELECT language, id, rank_before, rank_after, CASE WHEN rank_before IS NULL THEN 'entered'
    WHEN rank_after IS NULL THEN 'left' ELSE 'moved' END AS movement
FROM {_top_three_sql("repos", "rank_before")}
FULL JOIN {_top_three_sql(LOADED_REPOS, "rank_after")} USING (language, id)
WHERE rank_before IS DISTINCT FROM rank_after"""

TRENDING_REPOS = f"""
SELECT *, rank() OVER (PARTITION BY language ORDER BY star_gain DESC)::INT AS gain_rank
FROM (
    SELECT {LANGUAGE} AS language, id, full_name, stargazers_count,
        stargazers_count - earlier AS star_gain
    FROM {_snapshot_sql("2025-04-01")}
    JOIN (SELECT id, stargazers_count AS earlier FROM {_snapshot_sql("2025-03-25")}) USING (id)
    WHERE earlier >= 0 AND stargazers_count > earlier)
QUALIFY gain_rank <= 3"""

DAILY_QUALITY = f"""
WITH {_DAILY_TABLES}
SELECT *, row_count >= 100 AND null_stars = 0 AND negative_stars = 0 AND fresh_rows > 0 AS passed
FROM (
    SELECT load_date, count(id) AS row_count, count(id) - count(stargazers_count) AS null_stars,
        count(*) FILTER (stargazers_count < 0) AS negative_stars,
        count(*) FILTER (timezone('UTC', updated_at) >= load_date + 1 - 7) AS fresh_rows
    FROM days LEFT JOIN daily USING (load_date) GROUP BY load_date)"""

DAILY_LANGUAGE_STATS = f"""
WITH {_DAILY_TABLES} SELECT load_date, {LANGUAGE_AGGREGATES} FROM daily GROUP BY 1, 2"""

ROLLBACK_CORRECTIONS = f"""
WITH sound AS (
    SELECT * FROM {ALL_REPO_VERSIONS}
    ANTI JOIN (SELECT run_id FROM sync_runs WHERE feed = 'catalog') USING (run_id))
SELECT 'restore' AS action, *
FROM (SELECT {FIELDS} FROM {latest_per_id("sound")} EXCEPT SELECT {FIELDS} FROM {LOADED_REPOS})
UNION ALL BY NAME
SELECT 'delete' AS action, id FROM {LOADED_REPOS} ANTI JOIN sound USING (id)"""

NAME_LINEAGES = f"""
WITH RECURSIVE holders AS (
    SELECT DISTINCT id, translate(full_name, '{ascii_uppercase}', '{ascii_lowercase}') AS name
    FROM {ALL_REPO_VERSIONS}),
links AS (
    SELECT DISTINCT a.id AS a, b.id AS b FROM holders a JOIN holders b USING (name)
    WHERE name <> '' AND a.id <> b.id),
reached(id, other) AS (
    SELECT id, id FROM holders UNION SELECT id, b FROM reached JOIN links ON a = other)
SELECT id, min(other) AS lineage_id, count(*) AS lineage_size FROM reached GROUP BY id"""
