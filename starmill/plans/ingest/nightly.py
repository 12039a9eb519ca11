"""Nightly ingest: load API pages into the repository table and run data quality checks.

The warehouse tracks which responses each run had when it was loaded, and the last record applied to
each repository. An ingest therefore reads only runs with new responses, and loads late-arriving
pages without overwriting newer records with older ones.

Every step is a merge by key, progress is saved after the rows that it describes, and an ingest
always filters by the watermarks from before its own ``as_of``. Retries are therefore idempotent:
they produce the same table wherever the first attempt stopped.
"""

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from starmill.clock import DEFAULT_AS_OF, to_epoch_micros
from starmill.functions.times import format_time
from starmill.operators.joins import key_filter
from starmill.operators.latest import get_latest_records
from starmill.plans.ingest.extraction import extract, is_truncated
from starmill.plans.ingest.fetch import FetchError, fetch_feeds
from starmill.plans.ingest.validation import (
    check_records,
    is_valid,
    get_quarantine_records,
)
from starmill.plans.ingest.watermarks import is_new, with_since
from starmill.plans.quality.checks import raise_on_failures, run_checks
from starmill.schemas import PAGE_RECORD_ARRIVAL_ORDER, PAGE_RECORD_KEY, REPO_FIELDS
from starmill.sources.api import ApiConfig
from starmill.sources.commits import Batch
from starmill.sources.database import DatabaseTable
from starmill.sources.files import RowCounter, materialize, temporary_scratch
from starmill.sources.inputs import read_input
from starmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class NightlyIngest:
    """A single nightly ingest. Missing warehouse tables are initialized from the source."""

    def __init__(
        self,
        source: str,
        warehouse: Warehouse,
        as_of: datetime,
        full_refresh: bool = False,
        database: DatabaseTable | None = None,
    ):
        self._warehouse = warehouse
        self._as_of = as_of
        self._full_refresh = full_refresh
        self._database = database
        self._night = Batch("ingest", to_epoch_micros(as_of))
        self._repos = warehouse.stored_copy(source, "repos")
        self._state = warehouse.stored_copy(source, "sync_state")
        self._loaded_runs = warehouse.table("ingest/runs")
        self._arrivals = warehouse.table("ingest/arrivals")

    def run(self, pages: DataFrame, runs: DataFrame, strict: bool) -> DataFrame:
        """Load the pages, save the watermarks, run all checks, and return the stored table."""
        with temporary_scratch(self._warehouse.spark):
            pending_runs = materialize(self._due_runs(pages, runs), "due-runs")
            records, run_summaries = extract(
                pages.filter(key_filter(pending_runs, "run_id")), pending_runs
            )
            self._load(records)
            counter = RowCounter()
            self._loaded_runs.merge(
                counter.watch(run_summaries, cut_short=is_truncated())
            )
            run_counts = counter["cut_short"], counter["rows"]
            log.info(
                "ingest: %d of %d runs stopped at a failed or missing page", *run_counts
            )
            fetch_error = self._save_watermarks(runs)

        repos = self._repos.read().select(*REPO_FIELDS)
        check_results = run_checks({"repos": repos}, self._as_of)
        if strict:
            raise_on_failures(check_results)
            if fetch_error:
                raise fetch_error
        return repos

    def _due_runs(self, pages: DataFrame, runs: DataFrame) -> DataFrame:
        """Return pending runs with ``since`` and a hash of their latest ``responses`` per page.

        A reprocessed run keeps its original ``since``; a newer one would filter out its late pages.
        """
        latest_responses = pages.groupBy("run_id", "page").agg(
            F.max("response_id").alias("response_id")
        )
        response_hash = bit_xor(xxhash64("page", "response_id")).alias("responses")
        run_hashes = latest_responses.groupBy("run_id").agg(response_hash)
        watermarks = self._state.read(self._state.version_before(self._night))
        runs_with_since = with_since(
            runs.select("run_id", "feed", "endpoint"), watermarks, ["run_id"]
        )
        candidates = runs_with_since.join(run_hashes, "run_id")
        if not self._loaded_runs.exists():
            return candidates

        previous_load = struct("responses", "since").alias("earlier")
        joined = candidates.join(
            self._loaded_runs.read().select("run_id", previous_load), "run_id", "left"
        )
        if not self._full_refresh:
            joined = joined.filter(
                ~col("responses").eqNullSafe(col("earlier.responses"))
            )
        since = when(isnull("earlier"), col("since")).otherwise(col("earlier.since"))
        return joined.withColumn("since", since).drop("earlier")

    def _load(self, records: DataFrame) -> None:
        """Merge the records into bronze, quarantine the invalid ones and upsert the new ones."""
        self._warehouse.table("bronze/page_records").merge(
            records.drop("since", "responses")
        )
        counter = RowCounter()
        should_load = is_valid() if self._full_refresh else is_valid() & is_new()
        observed = counter.watch(
            check_records(records), valid=is_valid(), loaded=should_load
        )
        validated = materialize(observed, "checked-records")
        self._warehouse.table("quarantine/page_records").merge(
            get_quarantine_records(validated, PAGE_RECORD_KEY)
        )

        updates = validated.filter(should_load).withColumn(
            "arrival", struct(*PAGE_RECORD_ARRIVAL_ORDER)
        )
        self._upsert(
            get_latest_records(updates, ["id"], ["arrival"], [*REPO_FIELDS, "arrival"])
        )
        counts = counter["loaded"], counter["valid"], counter["rows"] - counter["valid"]
        log.info("ingest: %d loaded, %d valid, %d invalid", *counts)

    def _upsert(self, updates: DataFrame) -> None:
        if self._arrivals.exists() and not self._full_refresh:
            stored_arrivals = self._arrivals.read().withColumnRenamed(
                "arrival", "known"
            )
            is_newer = isnull("known") | (col("arrival") > col("known"))
            updates = (
                updates.join(stored_arrivals, "id", "left")
                .filter(is_newer)
                .drop("known")
            )
        updates = materialize(updates, "winners")
        self._repos.merge(updates.drop("arrival"))
        if self._database:
            self._database.create_if_absent()
            self._database.upsert(updates)
        self._arrivals.merge(updates.select("id", "arrival"))

    def _save_watermarks(self, runs: DataFrame) -> FetchError | None:
        """Set each feed's watermark to ``as_of``, unless its last run was truncated."""
        stop_reasons = self._loaded_runs.read().select("run_id", "stop_reason")
        run_order = when(isnotnull("stop_reason"), struct("started_at", "run_id"))
        truncated = (
            max_by(is_truncated(), run_order).eqNullSafe(True).alias("cut_short")
        )
        counter = RowCounter()
        feeds = runs.join(stop_reasons, "run_id", "left").groupBy("feed").agg(truncated)
        completed_feeds = counter.watch(feeds, cut_short=col("cut_short")).filter(
            ~col("cut_short")
        )
        watermarks = completed_feeds.select(
            "feed", format_time(lit(self._as_of)).alias("synced_to")
        )
        # Merge again on retry, since it may have completed feeds that the first attempt did not.
        self._state.merge(
            watermarks, None if self._state.includes(self._night) else self._night
        )
        if not counter["cut_short"]:
            return None
        fetch_error = FetchError(
            f"{counter['cut_short']} of {counter['rows']} feeds were cut short"
        )
        log.warning("%s and keep their watermarks", fetch_error)
        return fetch_error


def nightly_ingest(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    after_run: int | None = None,
    full_refresh: bool = False,
    database: DatabaseTable | None = None,
    strict: bool = False,
) -> DataFrame:
    """Incrementally load the landed pages, save the watermarks, and return the checked table.

    A feed whose last run stopped at a failed or missing page keeps its watermark. Truncated feeds
    and failed quality checks cause no rollback; with ``strict`` they raise ``FetchError`` or
    ``QualityError`` at the end. ``after_run`` skips runs up to and including that id, so their
    files are not scanned for late pages. If given, ``database`` receives the same upserts as the
    warehouse before any watermark advances.
    """
    run_filter = lit(True) if after_run is None else col("run_id") > after_run
    pages = read_input(spark, source, "api_pages").filter(run_filter)
    runs = read_input(spark, source, "sync_runs").filter(run_filter)
    ingest = NightlyIngest(
        source, Warehouse(spark, warehouse), as_of, full_refresh, database
    )
    return ingest.run(pages, runs, strict)


def full_refresh_ingest(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    strict: bool = False,
) -> DataFrame:
    """Reload every landed page, ignoring watermarks. No rows are deleted."""
    return nightly_ingest(
        spark, source, warehouse, as_of=as_of, full_refresh=True, strict=strict
    )


def sync_from_api(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    api: ApiConfig,
    feeds: Mapping[str, str] | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    full_refresh: bool = False,
    database: DatabaseTable | None = None,
    strict: bool = False,
) -> DataFrame:
    """Fetch every feed from the live API and ingest only the fetched pages, in a single job.

    A truncated feed keeps its watermark, so the next run requests the missed changes again. With
    ``strict``, truncation raises ``FetchError`` after the fetched data is loaded and checked.
    """
    store = Warehouse(spark, warehouse)
    ingest = NightlyIngest(source, store, as_of, full_refresh, database)
    return ingest.run(
        *fetch_feeds(source, store, api, feeds or {}, as_of, full_refresh), strict
    )
