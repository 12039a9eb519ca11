"""Streaming ingestion of API pages, raw records and typed updates."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnotnull,
    max_by,
    sha2,
    struct,
    to_json,
    unhex,
    unix_micros,
)

from starmill.operators.joins import join_dimension
from starmill.operators.sizing import fits_broadcast
from starmill.plans.ingest.extraction import STATUS_OK, explode_records
from starmill.plans.ingest.loading import last_arrivals
from starmill.plans.ingest.validation import (
    check_records,
    is_valid,
    get_quarantine_records,
)
from starmill.schemas import RECORD_ARRIVAL_ORDER, REPO_FIELDS, TIME_FIELDS
from starmill.sources.commits import Batch
from starmill.sources.files import RowCounter, materialize
from starmill.sources.inputs import read_input, stream_input, with_origin
from starmill.sources.warehouse import Warehouse
from starmill.streaming.repeats import deduplicate_by_key
from starmill.streaming.runner import TriggerConfig, run_stream

log = logging.getLogger(__name__)


def stream_upsert_repos(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Upsert the stream of typed updates into the ``repos`` table.

    Streaming state holds the latest update per id by arrival order, so an out-of-order row cannot
    overwrite a newer one, and each batch is written without reading the table.
    """
    store = Warehouse(spark, warehouse)
    repos = store.stored_copy(source, "repos")
    updates = stream_input(spark, source, "repo_updates", pace.files_per_batch)
    latest_updates = last_arrivals(updates, [*REPO_FIELDS, "update_id"])
    upserts = latest_updates.withColumnRenamed("update_id", "last_update_id")
    run_stream(upserts, "upsert_repos", store, pace, repos)
    return repos.read().select(upserts.columns)


def stream_ingest_records(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Validate the stream of raw records, quarantine the invalid ones and upsert the rest.

    State holds only the record ids seen so far and the latest arrival per repository. The trade-off
    is that each batch is validated twice, once per stateful branch.
    """
    store = Warehouse(spark, warehouse)
    repos = store.stored_copy(source, "repos")
    quarantine = store.table("quarantine/raw_records")

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        counter = RowCounter()
        is_record = isnotnull("record_id")
        conditions = {"valid": is_record & is_valid(), "invalid": ~is_valid()}
        materialized = materialize(counter.watch(batch_df, **conditions), "batch")
        quarantine.merge(get_quarantine_records(materialized), batch)
        new_records = materialized.filter(is_record).withColumn(
            "last_record_id", col("record_id")
        )
        upserts = new_records.join(
            materialized.select("last_record_id"), "last_record_id", "left_semi"
        )
        repos.merge(upserts.select(*REPO_FIELDS, "last_record_id"), batch)
        log.info(
            "batch %d: %d valid, %d invalid",
            batch.number,
            counter["valid"],
            counter["invalid"],
        )

    records = with_origin(
        stream_input(spark, source, "raw_records", pace.files_per_batch)
    )
    last_record_id = max_by("record_id", struct(*RECORD_ARRIVAL_ORDER)).alias(
        "last_record_id"
    )
    latest_per_repo = (
        check_records(records).filter(is_valid()).groupBy("id").agg(last_record_id)
    )
    deduplicated = check_records(deduplicate_by_key(records, "record_id"))
    combined = deduplicated.unionByName(latest_per_repo, allowMissingColumns=True)
    run_stream(combined, "ingest_records", store, pace, repos, write_batch)
    return repos.read().select(*REPO_FIELDS, "last_record_id")


def stream_page_records(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Append the records of each successful response to bronze, enriched with their feed."""
    store = Warehouse(spark, warehouse)
    bronze = store.table("bronze/response_records")

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        # Re-read for each batch, since a stream-static join would miss runs that are logged later.
        runs = read_input(spark, source, "sync_runs").select("run_id", "feed")
        if not fits_broadcast(runs):
            # Without a broadcast, the join reads the batch twice to detect skewed run ids.
            batch_df = materialize(batch_df, "batch")
        enriched = join_dimension(
            batch_df, runs, ["run_id"], "left", spread_by=["response_id"]
        )
        columns = "response_id", "pos", "run_id", "page", "feed", "full_name", "payload"
        bronze.append(explode_records(enriched).select(*columns), batch)

    pages = with_origin(stream_input(spark, source, "api_pages", pace.files_per_batch))
    responses = deduplicate_by_key(
        pages.filter(col("status") == STATUS_OK), "response_id"
    )
    run_stream(responses, "page_records", store, pace, bronze, write_batch)
    return bronze.read()


def stream_distinct_versions(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Append each distinct repository version once, deduplicating across pages and runs."""
    store = Warehouse(spark, warehouse)
    versions = store.table("silver/repo_versions")
    updates = with_origin(
        stream_input(spark, source, "repo_updates", pace.files_per_batch)
    )
    hashed = updates.select(*REPO_FIELDS, "origin", _version_digest().alias("digest"))
    new_versions = deduplicate_by_key(hashed, "digest").drop("digest")
    run_stream(new_versions, "distinct_versions", store, pace, versions)
    return versions.read()


def _version_digest() -> Column:
    """Return a SHA-256 hash of ``REPO_FIELDS``.

    JSON distinguishes null from any string but truncates timestamps, so those are converted to
    microseconds first.
    """
    values = (
        unix_micros(name) if name in TIME_FIELDS else col(name) for name in REPO_FIELDS
    )
    return unhex(sha2(to_json(struct(*values)), 256))
