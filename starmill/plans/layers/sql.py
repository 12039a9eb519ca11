"""DuckDB SQL reference queries for the silver and gold jobs."""

from starmill.plans.sql import (
    AGE_DAYS,
    LANGUAGE,
    LANGUAGE_AGGREGATES,
    LOADED_REPOS,
    RATIO_THOUSANDTHS,
    STAR_RANK,
    STAR_TIER,
    VALID_RECORDS,
    latest_per_id,
)

SILVER_REPOS = f"""
SELECT * REPLACE ({LANGUAGE} AS language), {RATIO_THOUSANDTHS}::DOUBLE / 1000 AS fork_ratio,
    {STAR_TIER} AS star_tier, {AGE_DAYS} AS repo_age_days
FROM repos"""

LANGUAGE_STATS = f"SELECT {LANGUAGE_AGGREGATES} FROM repos GROUP BY 1"

LOADED_LANGUAGE_STATS = f"SELECT {LANGUAGE_AGGREGATES} FROM {LOADED_REPOS} GROUP BY 1"

RANKS_IN_LANGUAGE = f"""
SELECT id, {LANGUAGE} AS language, stargazers_count, {STAR_RANK} AS rank_in_language FROM repos"""

TOP_REPOS = f"""
SELECT {LANGUAGE} AS language, name, stargazers_count, {STAR_RANK} AS rank_in_language
FROM repos QUALIFY rank_in_language <= 3"""

GOLD_FROM_RAW_RECORDS = f"""
WITH stored AS {latest_per_id(VALID_RECORDS, "fetched_at DESC, record_id DESC")}
SELECT * FROM (
    SELECT {LANGUAGE} AS language, id, name, stargazers_count, {STAR_RANK} AS rank_in_language
    FROM stored QUALIFY rank_in_language <= 3)
JOIN (SELECT {LANGUAGE_AGGREGATES} FROM stored GROUP BY 1) USING (language)"""
