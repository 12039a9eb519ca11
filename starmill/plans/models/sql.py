"""DuckDB reference queries for the model outputs, excluding columns with no closed form."""

from starmill.plans.sql import AGE_DAYS, LANGUAGE, latest_per_id

FORK_OUTLIERS = f"""
WITH points AS (
    SELECT id, {LANGUAGE} AS language, ln(1 + stargazers_count::DOUBLE) AS x,
        ln(1 + forks_count::DOUBLE) AS y
    FROM repos WHERE stargazers_count >= 0 AND forks_count >= 0),
lines AS (
    SELECT language, if(min(x) = max(x), 0, regr_slope(y, x)) AS slope,
        if(min(x) = max(x), avg(y), regr_intercept(y, x)) AS intercept
    FROM points GROUP BY language),
residuals AS (
    SELECT id, language, y - intercept - slope * x AS r FROM points JOIN lines USING (language))
SELECT id, language, exp(r) AS fork_factor,
    abs(r) > 0.000001 AND abs(r) > 3 * sqrt(avg(r * r) OVER (PARTITION BY language)) AS is_outlier
FROM residuals"""

SEGMENT_FEATURES = f"""
SELECT id, ln(1 + stargazers_count::DOUBLE) AS log_stars, ln(1 + forks_count::DOUBLE) AS log_forks,
    {AGE_DAYS} AS repo_age_days
FROM repos WHERE created_at IS NOT NULL AND stargazers_count >= 0 AND forks_count >= 0"""

ROWS_TO_LABEL = f"""
SELECT id, if({LANGUAGE} IN ('', 'Unknown'), 'missing', 'holdout') AS row_role, language
FROM repos WHERE row_role = 'missing' OR created_at >= TIMESTAMPTZ '2023-01-01 00:00:00+00'"""

FORECAST_TARGETS = f"""
WITH usable AS (SELECT * FROM repo_updates WHERE stargazers_count >= 0),
earlier AS (SELECT * FROM usable WHERE fetched_at < TIMESTAMPTZ '2025-03-22 00:00:00+00'),
later AS (SELECT * FROM usable EXCEPT SELECT * FROM earlier)
SELECT id, e.stargazers_count AS known_stars, l.updated_at AS target_at,
    l.stargazers_count AS actual_stars
FROM {latest_per_id("earlier")} e JOIN {latest_per_id("later")} l USING (id)"""
