"""Repository rankings. Nulls sort last, and ties are broken by ascending id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, ceil, col, count, desc_nulls_last, unix_micros

from starmill.functions.numbers import descending_sort_keys
from starmill.functions.repos import POPULAR_STARS, fork_ratio
from starmill.operators.ranking import get_top_n, with_row_number
from starmill.sources.inputs import Source, read_input


def verify_load(spark: SparkSession, source: Source, *, limit: int = 10) -> DataFrame:
    """Spot-check a load by listing the most-starred repositories with the table's row count."""
    repos = read_input(spark, source, "repos")
    total_rows = repos.agg(count("*")).scalar().alias("total_rows")
    return _top_n_by(repos, "stargazers_count", limit).select(
        "place", "name", "stargazers_count", "language", "updated_at", total_rows
    )


def report_most_forked(
    spark: SparkSession, source: Source, *, limit: int = 10
) -> DataFrame:
    """Report the most-forked repositories, with their fork ratio rounded to two decimals."""
    return _top_n_by(read_input(spark, source, "repos"), "forks_count", limit).select(
        "place",
        "name",
        "language",
        "stargazers_count",
        "forks_count",
        fork_ratio(digits=2),
    )


def report_recently_updated(
    spark: SparkSession, source: Source, *, limit: int = 10
) -> DataFrame:
    """Report the most recently updated repositories."""
    recently_updated = _top_n_by(
        read_input(spark, source, "repos"), "updated_at", limit
    )
    return recently_updated.select("place", "name", "stargazers_count", "updated_at")


def popular_repos_by_update(
    spark: SparkSession,
    source: Source,
    *,
    above_stars: int = POPULAR_STARS,
    page_size: int = 100
) -> DataFrame:
    """Reproduce the source API's search from the ``repos`` table, without its pagination limit.

    Repositories above ``above_stars`` are ranked and paginated, most recently updated first.
    """
    popular = read_input(spark, source, "repos").filter(
        col("stargazers_count") > above_stars
    )
    results = popular.select("id", "full_name", "stargazers_count", "updated_at")
    ranked = with_row_number(
        results, [*descending_sort_keys(unix_micros("updated_at")), col("id")]
    )
    return ranked.withColumn("page", ceil(col("place") / page_size))


def _top_n_by(repos: DataFrame, column: str, limit: int) -> DataFrame:
    return get_top_n(repos, [desc_nulls_last(column), asc("id")], limit)
