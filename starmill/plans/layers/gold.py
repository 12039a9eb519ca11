"""The gold layer: statistics and top repositories per language.

Statistics are built in two steps. Totals are exact sums and counts that can be added and subtracted
incrementally; the published means are derived from them and rounded only in the final step.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from starmill.functions.numbers import (
    rounded_quotient,
    sum_columns,
    scaled_to_double,
    wide_sum,
)
from starmill.functions.repos import (
    FORK_RATIO_DIGITS,
    language_or_unknown,
    scaled_fork_ratio,
)
from starmill.operators.ranking import with_rank, filter_top_ranked
from starmill.sources.database import DatabaseTable
from starmill.sources.files import materialize, temporary_scratch
from starmill.sources.inputs import Source, read_input
from starmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STATS_FOLDER = "gold/lang_stats"
TOP_FOLDER = "gold/top_repos_by_language"

# The rows of ``TOP_FOLDER`` with their ids, for joining them to other layers.
LEADERS_FOLDER = "gold/language_leaders"

TOP_N = 3

STATS_COLUMNS = ("language", "repo_count", "avg_stars", "max_stars", "avg_fork_ratio")

# Totals that are merged by summing. Only ``max_stars`` is non-additive.
ADDITIVE_TOTALS = ("repo_count", "star_sum", "star_count", "ratio_sum", "ratio_count")


def aggregate_language_totals(repos: DataFrame, *group_columns: str) -> DataFrame:
    """Aggregate totals by language and any additional ``group_columns``."""
    return (
        repos.select(
            *group_columns,
            language_or_unknown(),
            "stargazers_count",
            scaled_fork_ratio().alias("ratio")
        )
        .groupBy(*group_columns, "language")
        .agg(
            count("*").alias("repo_count"),
            wide_sum(col("stargazers_count")).alias("star_sum"),
            count("stargazers_count").alias("star_count"),
            F.sum("ratio").alias("ratio_sum"),
            count("ratio").alias("ratio_count"),
            F.max("stargazers_count").alias("max_stars"),
        )
    )


def totals_merge_exprs() -> list[Column]:
    """Return the aggregate expressions that merge partial totals."""
    return [*sum_columns(ADDITIVE_TOTALS), F.max("max_stars").alias("max_stars")]


def with_means(totals: DataFrame) -> DataFrame:
    """Add the rounded means computed from the totals."""
    avg_stars = rounded_quotient(col("star_sum"), col("star_count"))
    avg_ratio = rounded_quotient(col("ratio_sum"), col("ratio_count"))
    return totals.withColumns(
        {
            "avg_stars": avg_stars.cast("double"),
            "avg_fork_ratio": scaled_to_double(avg_ratio, FORK_RATIO_DIGITS),
        }
    )


def compute_language_stats(repos: DataFrame) -> DataFrame:
    """Compute per-language statistics for a repository table."""
    return with_means(aggregate_language_totals(repos)).select(*STATS_COLUMNS)


def get_top_repos(repos: DataFrame, top: int = TOP_N) -> DataFrame:
    """Return the repositories with a ``rank_in_language`` of at most ``top``, including ties."""
    candidates = repos.select(language_or_unknown(), "id", "name", "stargazers_count")
    return filter_top_ranked(
        candidates, ["language"], "stargazers_count", "rank_in_language", top
    )


def sort_language_stats(stats: DataFrame) -> DataFrame:
    """Sort language statistics by descending repository count."""
    return stats.orderBy(desc("repo_count"), "language")


def format_top_repos(top_repos: DataFrame) -> DataFrame:
    """Sort the output of ``get_top_repos`` and drop the ids for publishing."""
    # A sort samples its input first. Shuffling before it avoids a second scan of the table.
    return (
        top_repos.hint("rebalance")
        .orderBy("language", "rank_in_language", "id")
        .drop("id")
    )


def language_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Report each language's repository count, mean and maximum stars, and mean fork ratio."""
    return sort_language_stats(
        compute_language_stats(read_input(spark, source, "repos"))
    )


def top_repos_by_language(
    spark: SparkSession, source: Source, *, top: int = TOP_N
) -> DataFrame:
    """Report each language's most-starred repositories, including ties."""
    return format_top_repos(get_top_repos(read_input(spark, source, "repos"), top))


def rank_in_language(spark: SparkSession, source: Source) -> DataFrame:
    """Rank every repository by stars within its language, regardless of group size."""
    repos = read_input(spark, source, "repos").select(
        "id", language_or_unknown(), "stargazers_count"
    )
    return with_rank(repos, ["language"], "stargazers_count", "rank_in_language")


def build_gold_tables(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Rebuild both gold tables as plain Parquet, and return the stored statistics."""
    store = Warehouse(spark, warehouse)
    repos = read_input(spark, source, "repos")
    with temporary_scratch(spark):
        if isinstance(source, DatabaseTable):
            # Scan once to reduce database load and build both tables from the same snapshot.
            projected = repos.select(
                "id", "name", "language", "stargazers_count", "forks_count"
            )
            repos = materialize(projected, "repos")
        stats = store.overwrite(
            STATS_FOLDER, sort_language_stats(compute_language_stats(repos))
        )
        store.overwrite(TOP_FOLDER, format_top_repos(get_top_repos(repos)))
    log.info(
        "gold tables built from %d rows", stats.agg(F.sum("repo_count")).first()[0] or 0
    )
    return stats
