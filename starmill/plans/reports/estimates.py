"""Approximate aggregations using mergeable sketches, whose size does not grow with the data."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    unix_date,
    when,
)

from starmill.functions.repos import language_or_unknown, owner
from starmill.functions.times import utc_date
from starmill.sources.inputs import Source, read_input
from starmill.sources.warehouse import Warehouse

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A KLL sketch of this size has a normalized rank error below 0.15%.
_QUANTILE_SKETCH_SIZE = 2048

# 2**15 HyperLogLog registers have a standard error of 0.6%.
_DISTINCT_SKETCH_BITS = 15

# A frequent-items sketch of this size has a count error below 0.1% of the total rows.
_MAX_TRACKED_OWNERS = 4096

# Midpoint between the 1% row share that must be reported and the 0.5% below which none may be.
_HEAVY_HITTER_SHARE = 0.0075

# Partial sketches are first merged in this many groups to avoid a single-task bottleneck.
_MERGE_GROUPS = 64


def approx_star_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate median and tail star counts per language, since skew makes the mean misleading."""
    sketches = (
        read_input(spark, source, "repos")
        .select(language_or_unknown(), "stargazers_count", _merge_group())
        .groupBy("language", "merge_group")
        .agg(
            count("stargazers_count").alias("value_count"),
            kll_sketch_agg_bigint("stargazers_count", _QUANTILE_SKETCH_SIZE).alias(
                "sketch"
            ),
        )
        .groupBy("language")
        .agg(
            F.sum("value_count").alias("value_count"),
            kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    has_values = col("value_count") > 0
    quantiles = {
        name: when(has_values, kll_sketch_get_quantile_bigint("sketch", lit(rank)))
        for name, rank in QUANTILES.items()
    }
    return sketches.withColumns(quantiles).drop("sketch")


def approx_distinct_repos(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Estimate daily, rolling seven-day and cumulative distinct counts of fetched repositories.

    Upserts one sketch per date, replacing any existing one. Rolling and cumulative counts use only
    the stored sketches, so the source only needs to contain the new dates.
    """
    daily_sketches = (
        read_input(spark, source, "repo_updates")
        .select(utc_date(col("fetched_at")).alias("fetch_date"), "id", _merge_group())
        .groupBy("fetch_date", "merge_group")
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("id", _DISTINCT_SKETCH_BITS).alias("sketch"),
        )
        .groupBy("fetch_date")
        .agg(
            F.sum("rows").alias("delivered_rows"),
            hll_union_agg("sketch").alias("sketch"),
        )
    )
    sketch_table = Warehouse(spark, warehouse).table("gold/daily_repo_sketches")
    sketch_table.merge(daily_sketches)

    # An unpartitioned window is safe here: there is only one small row per date.
    date_window = Window.orderBy(unix_date("fetch_date"))

    def estimate_distinct(start_offset_days: int) -> Column:
        window = date_window.rangeBetween(start_offset_days, Window.currentRow)
        return hll_sketch_estimate(hll_union_agg("sketch").over(window))

    return sketch_table.read().select(
        "fetch_date",
        "delivered_rows",
        hll_sketch_estimate("sketch").alias("day_repos"),
        estimate_distinct(-6).alias("week_repos"),
        estimate_distinct(Window.unboundedPreceding).alias("total_repos"),
    )


def approx_busiest_owners(spark: SparkSession, source: str) -> DataFrame:
    """Find owners that account for at least 1% of fetched updates, and therefore of the API quota.

    Owners between 0.5% and 1% may be listed too. Only sketches and their entries are shuffled.
    """
    max_tracked = lit(_MAX_TRACKED_OWNERS)
    sketch = call_function("approx_top_k_accumulate", col("owner"), max_tracked)
    updates = read_input(spark, source, "repo_updates")
    owner_counts = (
        updates.select(owner(), _merge_group())
        .groupBy("merge_group")
        .agg(
            call_function("approx_top_k_estimate", sketch, max_tracked).alias(
                "frequent"
            )
        )
        .select(inline("frequent").alias("owner", "rows"))
        .groupBy("owner")
        .agg(F.sum("rows").alias("approx_rows"))
        .withColumn("total_rows", updates.agg(count("*")).scalar())
    )
    return owner_counts.filter(
        col("approx_rows") >= col("total_rows") * _HEAVY_HITTER_SHARE
    )


def _merge_group() -> Column:
    return (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
