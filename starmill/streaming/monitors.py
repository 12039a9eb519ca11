"""Streaming activity and data quality metrics.

Spark does not support exact distinct counts on streams. Instead, each stream is deduplicated to
emit only first occurrences, and each batch's counts are added to the stored totals.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    date_from_unix_date,
    explode,
    lit,
    sequence,
    struct,
    unix_date,
    unix_micros,
    when,
)

from starmill.clock import FRESHNESS_WINDOW
from starmill.functions.numbers import conditional_counts, sum_columns
from starmill.functions.repos import language_or_unknown
from starmill.functions.times import utc_date, utc_hour, utc_midnight
from starmill.plans.ingest.validation import check_records, is_valid
from starmill.plans.quality.feeds import with_feed
from starmill.sources.commits import Batch
from starmill.sources.inputs import read_input, stream_input, with_origin
from starmill.sources.table import Table
from starmill.sources.warehouse import Warehouse
from starmill.streaming.repeats import deduplicate_by_key, limit_rows_per_key
from starmill.streaming.runner import TriggerConfig, run_stream

WINDOW_DAYS = 7


def add_stored_counts(counts: DataFrame, table: Table) -> DataFrame:
    """Add the table's stored totals to a batch's counts, which must have one row per key."""
    if not table.exists():
        return counts
    count_columns = [name for name in counts.columns if name not in table.key]
    stored_counts = table.read().select(
        *table.key, struct(*count_columns).alias("stored")
    )
    totals = {
        name: col(name) + coalesce(f"stored.{name}", lit(0)) for name in count_columns
    }
    return (
        counts.join(stored_counts, table.key, "left").withColumns(totals).drop("stored")
    )


def stream_weekly_activity(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Count updates and repositories per language in sliding seven-day event-time windows."""
    store = Warehouse(spark, warehouse)
    target = store.table("live/weekly_activity")

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        target.merge(add_stored_counts(_count_by_window(batch_df), target), batch)

    updates = with_origin(
        stream_input(spark, source, "repo_updates", pace.files_per_batch)
    )
    run_stream(
        _get_first_occurrences(updates),
        "weekly_activity",
        store,
        pace,
        target,
        write_batch,
    )
    return target.read()


def stream_quality_monitor(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Count total, invalid, negative-star and fresh raw records per feed and hour."""
    store = Warehouse(spark, warehouse)
    target = store.table("live/hourly_quality")

    age_micros = unix_micros("fetched_at") - unix_micros("updated_at")
    conditions = {
        "record_count": lit(True),
        "invalid_count": ~is_valid(),
        "negative_stars": is_valid() & (col("stargazers_count") < 0),
        "fresh_count": is_valid()
        & (age_micros <= FRESHNESS_WINDOW // FRESHNESS_WINDOW.resolution),
    }
    metrics = (
        "record_count",
        "invalid_count",
        "invalid_share",
        "negative_stars",
        "fresh_count",
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        flags = {name: col(name) for name in conditions}
        by_run = batch_df.groupBy("run_id", "hour_start").agg(
            *conditional_counts(flags)
        )
        by_feed = with_feed(by_run, read_input(spark, source, "sync_runs")).groupBy(
            *target.key
        )
        counts = add_stored_counts(by_feed.agg(*sum_columns(conditions)), target)
        share = col("invalid_count") / col("record_count")
        target.merge(
            counts.withColumn("invalid_share", share).select(*target.key, *metrics),
            batch,
        )

    records = with_origin(
        stream_input(spark, source, "raw_records", pace.files_per_batch)
    )
    flagged_records = check_records(records).select(
        "record_id",
        "origin",
        "run_id",
        utc_hour(col("fetched_at")).alias("hour_start"),
        *(condition.alias(name) for name, condition in conditions.items()),
    )
    deduplicated = deduplicate_by_key(flagged_records, "record_id")
    run_stream(deduplicated, "quality_monitor", store, pace, target, write_batch)
    return target.read()


def _get_first_occurrences(updates: DataFrame) -> DataFrame:
    """Return the first occurrence per window of each update and each repository (``is_repo``).

    Each row counts toward the windows starting on days ``first_start`` to ``last_start``. An update
    is deduplicated once for all seven of its windows. A repository is deduplicated per window,
    since its updates from different days can fall in the same window.
    """
    is_repo, day = col("is_repo"), col("day")
    entities = updates.withColumn("is_repo", explode(lit([False, True]))).select(
        "origin",
        is_repo,
        when(is_repo, col("id")).otherwise(col("update_id")).alias("subject"),
        language_or_unknown(),
        unix_date(utc_date(col("updated_at"))).alias("day"),
    )
    entity_key = ["is_repo", "subject", "language"]
    earliest_start = day - (WINDOW_DAYS - 1)
    start_days = sequence(earliest_start, when(is_repo, day).otherwise(earliest_start))
    windows = limit_rows_per_key(entities, *entity_key, "day").withColumn(
        "first_start", explode(start_days)
    )
    deduplicated = windows.dropDuplicates([*entity_key, "first_start"])
    return deduplicated.withColumn(
        "last_start", when(is_repo, col("first_start")).otherwise(day)
    )


def _count_by_window(occurrences: DataFrame) -> DataFrame:
    first_day = date_from_unix_date("start")
    window_start = utc_midnight(first_day).alias("window_start")
    window_end = utc_midnight(date_add(first_day, WINDOW_DAYS)).alias("window_end")
    return (
        occurrences.withColumn("start", explode(sequence("first_start", "last_start")))
        .groupBy(window_start, window_end, "language")
        .agg(
            count_if(~col("is_repo")).alias("update_count"),
            count_if("is_repo").alias("repo_count"),
        )
    )
