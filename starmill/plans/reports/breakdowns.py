"""Aggregate reports on the ``repos`` table by language, star tier, year and owner."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    grouping_id,
    isnotnull,
    lit,
    struct,
    year,
)

from starmill.clock import DEFAULT_AS_OF
from starmill.functions.numbers import (
    descending_sort_keys,
    rounded_mean,
    rounded_quotient,
    wide_sum,
)
from starmill.functions.repos import age_days, language_or_unknown, owner, star_tier
from starmill.functions.times import utc_date
from starmill.operators.ranking import get_top_n
from starmill.sources.inputs import Source, read_input

# Cube grain labels, indexed by Spark's grouping_id().
_GRAINS = ["language_tier", "language", "tier", "total"]


def report_language_breakdown(
    spark: SparkSession, source: Source, *, limit: int = 15
) -> DataFrame:
    """Report the most common languages with their mean and maximum star counts.

    Unlike the gold statistics, this groups null languages separately from the literal ``Unknown``,
    although both are displayed as ``Unknown``.
    """
    language_stats = (
        read_input(spark, source, "repos")
        .groupBy("language")
        .agg(
            count("*").alias("repo_count"),
            rounded_mean(col("stargazers_count")).alias("avg_stars"),
            F.max("stargazers_count").alias("top_stars"),
        )
    )
    top_n = get_top_n(
        language_stats, [desc("repo_count"), asc_nulls_last("language")], limit
    )
    return top_n.select(
        "place", language_or_unknown(), "repo_count", "avg_stars", "top_stars"
    )


def report_star_tiers(spark: SparkSession, source: Source) -> DataFrame:
    """Report the repository count per star tier, sorted by count descending."""
    tiers = read_input(spark, source, "repos").groupBy(star_tier())
    return tiers.agg(count("*").alias("repo_count")).orderBy(
        desc("repo_count"), "star_tier"
    )


def language_average_age(
    spark: SparkSession, source: Source, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report each language's mean repository age in days, oldest first."""
    return (
        read_input(spark, source, "repos")
        .groupBy(language_or_unknown())
        .agg(rounded_mean(age_days(as_of)).alias("avg_age_days"))
        .orderBy(desc_nulls_last("avg_age_days"), "language")
    )


def language_tier_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Build a cube over language and star tier, labelling subtotals and the grand total ``All``."""
    # Pre-aggregate because the cube expands each input row into four.
    aggregated = (
        read_input(spark, source, "repos")
        .groupBy(language_or_unknown(), star_tier())
        .agg(
            count("*").alias("repos"),
            wide_sum(col("stargazers_count")).alias("star_sum"),
            count("stargazers_count").alias("star_count"),
            F.max("stargazers_count").alias("most_stars"),
        )
    )
    cube = aggregated.cube("language", "star_tier").agg(
        lit(_GRAINS)[grouping_id()].alias("grain"),
        F.sum("repos").alias("repo_count"),
        rounded_quotient(F.sum("star_sum"), F.sum("star_count"))
        .cast("double")
        .alias("avg_stars"),
        F.max("most_stars").alias("max_stars"),
    )
    return cube.fillna("All", ["language", "star_tier"]).select(
        "grain", "language", "star_tier", "repo_count", "avg_stars", "max_stars"
    )


def language_share_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Report each language's share of the repositories created in a year, and its running total."""
    counts = (
        read_input(spark, source, "repos")
        .filter(isnotnull("created_at"))
        .groupBy(
            year(utc_date(col("created_at"))).alias("created_year"),
            language_or_unknown(),
        )
        .agg(count("*").alias("repo_count"))
    )
    year_total = F.sum("repo_count").over(Window.partitionBy("created_year"))
    running_total = F.sum("repo_count").over(
        Window.partitionBy("language").orderBy("created_year")
    )
    return counts.withColumns(
        {"year_share": col("repo_count") / year_total, "repos_so_far": running_total}
    )


def owner_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Report each owner's repository, language, star and fork counts, and most-starred repo."""
    sort_key = struct(*descending_sort_keys(col("stargazers_count")), "id")
    return (
        read_input(spark, source, "repos")
        .groupBy(owner())
        .agg(
            count("*").alias("repo_count"),
            count_distinct(language_or_unknown()).alias("language_count"),
            F.sum("stargazers_count").alias("total_stars"),
            F.sum("forks_count").alias("total_forks"),
            F.min(sort_key)["id"].alias("top_repo_id"),
        )
    )
