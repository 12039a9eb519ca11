"""Source feed monitoring: schema drift, fetch errors and freshness."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    map_entries,
    min_by,
    transform_values,
    when,
)

from starmill.clock import DEFAULT_AS_OF, FRESHNESS_WINDOW, Period
from starmill.functions import json
from starmill.functions.numbers import conditional_counts, sum_columns
from starmill.functions.times import utc_date
from starmill.operators.sizing import repartition_if_small
from starmill.plans.history.versions import read_all_versions
from starmill.plans.ingest.extraction import STATUS_OK
from starmill.plans.ingest.loading import last_arrivals
from starmill.plans.ingest.watermarks import get_latest_update_by_feed
from starmill.schemas import REPO_FIELDS
from starmill.sources.inputs import read_input, read_optional_input

STATUS_RATE_LIMITED = 429

UNKNOWN_FEED = "(unknown)"


def with_feed(run_metrics: DataFrame, runs: DataFrame) -> DataFrame:
    """Add ``feed`` to metrics that are pre-aggregated by run to avoid skew on the join key."""
    joined = run_metrics.join(runs.select("run_id", "feed"), "run_id", "left")
    return joined.fillna({"feed": UNKNOWN_FEED})


def raw_field_drift(spark: SparkSession, source: str) -> DataFrame:
    """Report the raw records' top-level fields and JSON types, with first and last seen times.

    Validation silently drops the fields for which ``in_schema`` is false.
    """
    records = repartition_if_small(read_input(spark, source, "raw_records"))
    parsed = json.with_parsed_json(records, col("payload"))
    fields = json.get_json_value("map<string, variant>")
    schema = map_entries(
        transform_values(fields, lambda name, value: json.json_type_name(value))
    )
    # There are few distinct schemas, so aggregate by schema before exploding into fields.
    schema_stats = (
        parsed.select("record_id", "fetched_at", schema.alias("shape"))
        .distinct()
        .groupBy("shape")
        .agg(
            count("*").alias("records"),
            F.min("fetched_at").alias("first"),
            F.max("fetched_at").alias("last"),
        )
    )
    return (
        schema_stats.select("*", inline("shape").alias("field", "json_type"))
        .groupBy("field", "json_type")
        .agg(
            F.sum("records").alias("record_count"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
        .withColumn("in_schema", col("field").isin(*REPO_FIELDS))
    )


def fetch_health(spark: SparkSession, source: str) -> DataFrame:
    """Count response outcomes and retries per feed and UTC day."""
    pages = read_input(spark, source, "api_pages")
    dated_pages = pages.withColumn("fetch_date", utc_date(col("fetched_at")))
    responses = dated_pages.select(
        "response_id", "run_id", "fetch_date", "status"
    ).distinct()
    status = col("status")
    outcomes = {
        "responses": lit(True),
        "succeeded": status == STATUS_OK,
        "rate_limited": status == STATUS_RATE_LIMITED,
        "timeouts": status.isNull(),
        "other_errors": ~status.isin(STATUS_OK, STATUS_RATE_LIMITED),
    }
    counts = responses.groupBy("run_id", "fetch_date").agg(
        *conditional_counts(outcomes)
    )
    # Within a run, every response after the first for the same page counts as a retry.
    first_attempts = (
        dated_pages.groupBy("run_id", "page")
        .agg(min_by("fetch_date", "response_id").alias("fetch_date"))
        .groupBy("run_id", "fetch_date")
        .agg(count("*").alias("first_tries"))
    )
    run_metrics = counts.join(
        first_attempts, ["run_id", "fetch_date"], "left"
    ).withColumn("retries", col("responses") - coalesce("first_tries", lit(0)))
    return (
        with_feed(run_metrics, read_input(spark, source, "sync_runs"))
        .groupBy("feed", "fetch_date")
        .agg(*sum_columns([*outcomes, "retries"]))
    )


def feed_freshness(
    spark: SparkSession, source: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Check freshness and the nightly schedule per feed, since an active feed can mask stale ones.

    ``missed_nights`` counts the days of the month before ``as_of`` on which no run started.
    """
    period = Period.month_before(as_of)
    runs = read_input(spark, source, "sync_runs")
    sync_state_feeds = read_optional_input(spark, source, "sync_state").select("feed")
    run_date = utc_date(col("started_at"))
    days_with_runs = count_distinct(
        when(run_date.between(period.first, period.last), run_date)
    )
    run_stats = (
        runs.unionByName(sync_state_feeds, allowMissingColumns=True)
        .groupBy("feed")
        .agg(
            count("run_id").alias("runs"),
            count_if(col("try_number") > 1).alias("retried_runs"),
            (period.days - days_with_runs).alias("missed_nights"),
        )
    )
    latest_updates = get_latest_update_by_feed(
        read_input(spark, source, "repo_updates"), runs
    )
    is_fresh = coalesce(
        col("newest_updated_at") >= as_of - FRESHNESS_WINDOW, lit(False)
    )
    return run_stats.join(latest_updates, "feed", "left").withColumn(
        "is_fresh", is_fresh
    )


def unseen_repos(
    spark: SparkSession, source: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List repositories not fetched in the last seven days; the upsert never deletes them."""
    latest = last_arrivals(
        read_all_versions(spark, source), ["full_name", "fetched_at"]
    )
    stale = latest.filter(
        isnull("fetched_at") | (col("fetched_at") < as_of - FRESHNESS_WINDOW)
    )
    return stale.withColumnRenamed("fetched_at", "last_fetched_at")
