"""Metrics for end-of-day snapshots of the table over a period.

The table is not rebuilt for every day. Each repository version is valid for one date range;
versions are aggregated by range, and only those aggregates are exploded to the days they cover.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    date_sub,
    explode,
    greatest,
    isnull,
    lead,
    least,
    lit,
    sequence,
    unix_date,
    when,
)

from starmill.clock import DEFAULT_AS_OF, FRESHNESS_WINDOW, Period
from starmill.functions.times import utc_date, utc_midnight
from starmill.operators.latest import get_latest_records
from starmill.plans.history.versions import read_all_versions
from starmill.plans.layers import gold
from starmill.plans.quality.checks import CHECKS
from starmill.schemas import UPDATE_ARRIVAL_ORDER
from starmill.sources.warehouse import Warehouse

DAILY_STATS_FOLDER = "gold/lang_stats_by_date"

_SPAN_COLUMNS = ("first_date", "last_date")


def version_spans(
    versions_df: DataFrame, period: Period, columns: Sequence[str]
) -> DataFrame:
    """Return each end-of-day version with its validity range, ``first_date`` to ``last_date``."""
    period_end = utc_midnight(date_add(lit(period.last), 1))
    known_df = versions_df.filter(
        isnull("fetched_at") | (col("fetched_at") < period_end)
    )
    first_date = greatest(utc_date(col("fetched_at")), lit(period.first))
    dated_df = known_df.withColumn("first_date", first_date)
    # Deduplicate to one row per id and day, which bounds the window partitions below.
    daily_df = get_latest_records(
        dated_df, ["id", "first_date"], UPDATE_ARRIVAL_ORDER, columns
    )
    next_date = lead("first_date").over(Window.partitionBy("id").orderBy("first_date"))
    return daily_df.withColumn(
        "last_date", coalesce(date_sub(next_date, 1), lit(period.last))
    )


def nightly_quality_history(
    spark: SparkSession, source: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Replay the month before ``as_of`` and return the end-of-day quality check results."""
    period = Period.month_before(as_of)
    versions_df = version_spans(
        read_all_versions(spark, source), period, ["stargazers_count", "updated_at"]
    )

    # The last date in a row's validity range on which it is still fresh at end of day.
    last_fresh_date = date_add(utc_date(col("updated_at")), FRESHNESS_WINDOW.days - 1)
    fresh_until = when(
        last_fresh_date >= col("first_date"), least(last_fresh_date, "last_date")
    )
    spans_df = versions_df.groupBy(
        *_SPAN_COLUMNS, fresh_until.alias("fresh_until")
    ).agg(
        count("*").alias("row_count"),
        count_if(isnull("stargazers_count")).alias("null_stars"),
        count_if(col("stargazers_count") < 0).alias("negative_stars"),
    )

    # A placeholder range covering the whole period preserves days on which the table was empty.
    placeholder_df = spark.range(1).select(
        *(lit(day).alias(name) for name, day in zip(_SPAN_COLUMNS, period))
    )
    is_fresh = col("load_date") <= col("fresh_until")
    metrics_df = (
        _explode_days(spans_df.unionByName(placeholder_df, allowMissingColumns=True))
        .groupBy("load_date")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("row_count", "null_stars", "negative_stars")
            ),
            F.sum(when(is_fresh, col("row_count"))).alias("fresh_rows"),
        )
        .fillna(0)
    )
    passed = (
        CHECKS["row_count"].passes(col("row_count"))
        & CHECKS["no_null_stars"].passes(col("null_stars"))
        & CHECKS["no_negative_stars"].passes(col("negative_stars"))
        & CHECKS["data_freshness"].passes(col("fresh_rows"))
    )
    return metrics_df.withColumn("passed", passed)


def backfill_language_stats(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Backfill end-of-day language statistics and return the full table.

    The date range defaults to the month before ``as_of``. Other date partitions are left unchanged.
    """
    default_period = Period.month_before(as_of)
    period = Period(
        first_date or default_period.first, last_date or default_period.last
    )
    if period.days < 1:
        raise ValueError(f"{period.first} is after {period.last}")
    columns = ["language", "stargazers_count", "forks_count"]
    spans_df = gold.aggregate_language_totals(
        version_spans(read_all_versions(spark, source), period, columns), *_SPAN_COLUMNS
    )
    totals_df = (
        _explode_days(spans_df)
        .groupBy("load_date", "language")
        .agg(*gold.totals_merge_exprs())
    )
    stats_df = gold.with_means(totals_df).select("load_date", *gold.STATS_COLUMNS)

    path = Warehouse(spark, warehouse).path(DAILY_STATS_FOLDER)
    writer = stats_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, partitionBy="load_date")
    return spark.read.schema(stats_df.schema).parquet(path).select(stats_df.columns)


def _explode_days(spans_df: DataFrame) -> DataFrame:
    daily_df = spans_df.withColumn(
        "day", explode(sequence(*map(unix_date, _SPAN_COLUMNS)))
    )
    return daily_df.withColumn("load_date", date_from_unix_date("day"))
