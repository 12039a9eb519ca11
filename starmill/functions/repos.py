"""Attributes derived from the columns of a repository."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, datediff, lit, substring_index, when

from starmill.clock import to_utc_date
from starmill.functions.numbers import scaled_ratio, scaled_to_double
from starmill.functions.text import fold_case
from starmill.functions.times import utc_date

UNKNOWN_LANGUAGE = "Unknown"

# Minimum star count for each tier. All other repositories are in the base tier.
STAR_TIERS = {"100k+": 100_000, "50k-100k": 50_000, "10k-50k": 10_000}
BASE_TIER = "under 10k"

# The source's search treats repositories above this star count as popular.
POPULAR_STARS = 10_000

FORK_RATIO_DIGITS = 3


def language_or_unknown(column: str = "language") -> Column:
    """Return the language, or ``Unknown`` if null. Empty and padded names are left unchanged."""
    return coalesce(col(column), lit(UNKNOWN_LANGUAGE)).alias("language")


def star_tier(column: str = "stargazers_count") -> Column:
    """Return the highest tier whose threshold the star count meets."""
    tier_cases = (
        when(col(column) >= min_stars, tier) for tier, min_stars in STAR_TIERS.items()
    )
    return coalesce(*tier_cases, lit(BASE_TIER)).alias("star_tier")


def scaled_fork_ratio(digits: int = FORK_RATIO_DIGITS) -> Column:
    """Return the rounded fork ratio as an integer scaled by ``10 ** digits``, so sums are exact."""
    return scaled_ratio(col("forks_count"), col("stargazers_count"), digits)


def fork_ratio(digits: int = FORK_RATIO_DIGITS) -> Column:
    """Return forks per star, rounded to ``digits`` decimal places; null if there are no stars."""
    return scaled_to_double(scaled_fork_ratio(digits), digits).alias("fork_ratio")


def age_days(as_of: datetime) -> Column:
    """Return the repository's age in UTC calendar days; negative if created after ``as_of``."""
    as_of_date = lit(to_utc_date(as_of))
    return datediff(as_of_date, utc_date(col("created_at"))).alias("repo_age_days")


def owner() -> Column:
    """Return the lowercased owner, which is the part of ``full_name`` before the first slash."""
    return fold_case(substring_index("full_name", "/", 1)).alias("owner")
