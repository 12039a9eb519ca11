"""DuckDB reference queries that define the expected output of each report."""

from string import ascii_lowercase, ascii_uppercase

from starmill.plans.sql import (
    AGE_DAYS,
    LANGUAGE,
    STAR_TIER,
    mean,
    rounded_quotient,
    utc_date,
)

OWNER = f"translate(split_part(full_name, '/', 1), '{ascii_uppercase}', '{ascii_lowercase}')"


def _row_number_sql(sort_column: str) -> str:
    return f"row_number() OVER (ORDER BY {sort_column} DESC NULLS LAST, id)"


MOST_STARRED = f"""
SELECT {_row_number_sql("stargazers_count")}::INT AS place, name, stargazers_count, language, updated_at,
    count(*) OVER () AS total_rows
FROM repos QUALIFY place <= 10"""

MOST_FORKED = f"""
SELECT {_row_number_sql("forks_count")}::INT AS place, name, language, stargazers_count, forks_count,
    {rounded_quotient("forks_count::HUGEINT * 100", "stargazers_count")}::DOUBLE / 100 AS fork_ratio
FROM repos QUALIFY place <= 10"""

RECENTLY_UPDATED = f"""
SELECT {_row_number_sql("updated_at")}::INT AS place, name, stargazers_count, updated_at
FROM repos QUALIFY place <= 10"""

POPULAR_BY_UPDATE = f"""
SELECT *, (place + 99) // 100 AS page FROM (
    SELECT id, full_name, stargazers_count, updated_at, {_row_number_sql("updated_at")} AS place
    FROM repos WHERE stargazers_count > 10000)"""

LANGUAGE_BREAKDOWN = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, repos.language NULLS LAST)::INT AS place,
    {LANGUAGE} AS language, count(*) AS repo_count, {mean("stargazers_count")} AS avg_stars,
    max(stargazers_count) AS top_stars
FROM repos GROUP BY repos.language QUALIFY place <= 15"""

STAR_TIER_COUNTS = (
    f"SELECT {STAR_TIER} AS star_tier, count(*) AS repo_count FROM repos GROUP BY 1"
)

LANGUAGE_AVERAGE_AGE = f"""
SELECT {LANGUAGE} AS language, {mean(AGE_DAYS)} AS avg_age_days FROM repos GROUP BY 1"""

LANGUAGE_TIER_CUBE = f"""
WITH placed AS (
    SELECT {LANGUAGE} AS language, {STAR_TIER} AS star_tier, stargazers_count FROM repos)
SELECT grain, language, star_tier, count(*) AS repo_count,
    {mean("stargazers_count")} AS avg_stars, max(stargazers_count) AS max_stars
FROM (
    SELECT 'language_tier' AS grain, * FROM placed
    UNION ALL SELECT 'language', language, 'All', stargazers_count FROM placed
    UNION ALL SELECT 'tier', 'All', star_tier, stargazers_count FROM placed
    UNION ALL SELECT 'total', 'All', 'All', stargazers_count FROM placed)
GROUP BY 1, 2, 3"""

LANGUAGE_SHARE_BY_YEAR = f"""
SELECT *, repo_count / sum(repo_count) OVER (PARTITION BY created_year) AS year_share,
    sum(repo_count) OVER (PARTITION BY language ORDER BY created_year)::BIGINT AS repos_so_far
FROM (
    SELECT year({utc_date("created_at")})::INT AS created_year, {LANGUAGE} AS language,
        count(*) AS repo_count
    FROM repos WHERE created_at IS NOT NULL GROUP BY 1, 2)"""

OWNER_STATS = f"""
SELECT {OWNER} AS owner, count(*) AS repo_count, count(DISTINCT {LANGUAGE}) AS language_count,
    sum(stargazers_count)::BIGINT AS total_stars, sum(forks_count)::BIGINT AS total_forks,
    first(id ORDER BY stargazers_count DESC NULLS LAST, id) AS top_repo_id
FROM repos GROUP BY 1"""

CSV_ROUND_TRIP_REPOS = """
SELECT * REPLACE (nullif(name, '') AS name, nullif(full_name, '') AS full_name,
    nullif(description, '') AS description, nullif(language, '') AS language,
    nullif(html_url, '') AS html_url)
FROM repos"""

# Exact baselines for the sketch-based estimates.

SORTED_STARS = f"""
SELECT {LANGUAGE} AS language,
    coalesce(list_sort(list(stargazers_count) FILTER (stargazers_count IS NOT NULL)), []) AS stars
FROM repos GROUP BY 1"""

DISTINCT_REPOS = f"""
WITH dated AS (SELECT id, {utc_date("fetched_at")} AS seen FROM repo_updates)
SELECT fetch_date, count(*) FILTER (seen = fetch_date) AS delivered_rows,
    count(DISTINCT id) FILTER (seen = fetch_date) AS day_repos,
    count(DISTINCT id) FILTER (seen > fetch_date - 7) AS week_repos,
    count(DISTINCT id) AS total_repos
FROM (SELECT DISTINCT seen AS fetch_date FROM dated) JOIN dated ON seen <= fetch_date GROUP BY 1"""

OWNER_ROW_COUNTS = (
    f"SELECT {OWNER} AS owner, count(*) AS rows FROM repo_updates GROUP BY 1"
)
