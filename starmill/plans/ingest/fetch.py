"""Fetch each feed's pages from the live API into the warehouse's landing folder."""

import logging
from collections.abc import Iterator, Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    isnotnull,
    lit,
    sequence,
    when,
    xxhash64,
)

from starmill.clock import DEFAULT_AS_OF, to_utc_date
from starmill.functions.repos import POPULAR_STARS
from starmill.functions.text import literal_string_map
from starmill.functions.times import format_time, utc_date
from starmill.operators.latest import get_latest_records
from starmill.operators.ranking import with_row_number
from starmill.plans.ingest.extraction import SEARCH_PAGE_CAP, is_search
from starmill.plans.ingest.watermarks import with_since
from starmill.schemas import SCHEMAS
from starmill.sources.api import ApiConfig, request_pages
from starmill.sources.files import materialize
from starmill.sources.inputs import input_path, read_optional_input
from starmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LANDING_FOLDER = "landing"

# Query parameters for search endpoints.
SEARCH_PARAMETERS = {"q": f"stars:>{POPULAR_STARS}", "sort": "updated"}

# A feed's page count is unknown in advance, so pages are requested in batches of increasing size.
_BATCH_GROWTH_FACTOR = 32
_MAX_BATCH_PAGES = 32_768


class FetchError(Exception):
    """Raised when one or more feeds could not be fetched completely."""


class FetchResult(NamedTuple):
    """The rows that one fetch appended to ``api_pages`` and ``sync_runs``."""

    pages: DataFrame
    runs: DataFrame


def fetch_feeds(
    source: str,
    warehouse: Warehouse,
    api: ApiConfig,
    feeds: Mapping[str, str],
    as_of: datetime,
    full_refresh: bool,
) -> FetchResult:
    """Start a new run for each feed, and land the runs and all responses, including failures."""
    spark = warehouse.spark
    landing_path = warehouse.path(LANDING_FOLDER)

    def read_landing(table: str) -> DataFrame:
        return read_optional_input(spark, landing_path, table)

    def read_combined(table: str) -> DataFrame:
        return read_optional_input(spark, source, table).union(read_landing(table))

    last_run_id = read_combined("sync_runs").agg(F.max("run_id")).first()[0] or 0
    last_response_id = (
        read_combined("api_pages").agg(F.max("response_id")).first()[0] or 0
    )

    state = warehouse.stored_copy(source, "sync_state").read()
    runs = _create_next_runs(read_combined("sync_runs"), feeds, last_run_id, as_of)
    runs = with_since(runs, state.limit(0) if full_refresh else state, ["run_id"])
    runs = materialize(runs.withColumn("parameters", _query_parameters()), "runs")
    _append_to_landing(runs, landing_path, "sync_runs")

    # Derive ids from page, run and reply number, so they are unique and a retry gets a higher id.
    request_index = (
        (col("page").cast("bigint") - 1) * runs.count()
        + col("run_id")
        - (last_run_id + 1)
    )
    response_id = (
        last_response_id + 1 + request_index * api.most_replies + col("reply_number")
    )
    for responses in _fetch_batches(runs, api):
        _append_to_landing(
            responses.withColumn("response_id", response_id), landing_path, "api_pages"
        )

    is_new = col("run_id") > last_run_id
    return FetchResult(
        read_landing("api_pages").filter(is_new),
        read_landing("sync_runs").filter(is_new),
    )


def fetch_api_pages(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    api: ApiConfig,
    feeds: Mapping[str, str] | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    full_refresh: bool = False,
) -> DataFrame:
    """Fetch each feed's pages from the live API, and return the landed responses.

    Each feed requests the changes since its watermark from the endpoint of its last run. ``feeds``
    adds feeds or overrides their endpoints. Runs and responses are appended to the warehouse's
    ``landing`` folder, which can serve as a source for the ingest and the feed reports.
    """
    store = Warehouse(spark, warehouse)
    return fetch_feeds(source, store, api, feeds or {}, as_of, full_refresh).pages


def _create_next_runs(
    runs: DataFrame, feeds: Mapping[str, str], last_run_id: int, as_of: datetime
) -> DataFrame:
    latest_runs = get_latest_records(
        runs, ["feed"], ["started_at", "run_id"], runs.columns
    )
    overrides = runs.sparkSession.range(1).select(
        explode(literal_string_map(feeds)).alias("feed", "named")
    )
    is_retry = utc_date(col("started_at")) == to_utc_date(as_of)
    return with_row_number(
        latest_runs.join(overrides, "feed", "full"), [xxhash64("feed")]
    ).select(
        (col("place") + last_run_id).alias("run_id"),
        "feed",
        coalesce("named", "endpoint").alias("endpoint"),
        lit(as_of).alias("started_at"),
        when(is_retry, col("try_number") + 1).otherwise(1).alias("try_number"),
    )


def _query_parameters() -> Column:
    since_params = create_map(lit("since"), format_time(col("since")))
    search_params = when(is_search(), literal_string_map(SEARCH_PARAMETERS))
    return search_params.when(isnotnull("since"), since_params).otherwise(
        literal_string_map({})
    )


def _fetch_batches(runs: DataFrame, api: ApiConfig) -> Iterator[DataFrame]:
    """Yield batches of responses until every run has reached a page without records.

    Each batch is materialized before use, so losing an executor repeats only its current requests.
    """
    active_runs = runs
    first_page = 1
    batch_size = _BATCH_GROWTH_FACTOR
    while not active_runs.isEmpty():
        last_page = first_page + batch_size - 1
        log.info("fetching pages %d to %d", first_page, last_page)
        responses = materialize(
            request_pages(_build_requests(active_runs, first_page, last_page), api),
            "replies",
        )
        yield responses
        pages_read = responses.filter("has_records").groupBy("run_id").count()
        active_runs = runs.join(
            pages_read.filter(col("count") == batch_size), "run_id", "left_semi"
        )
        first_page = last_page + 1
        batch_size = min(batch_size * _BATCH_GROWTH_FACTOR, _MAX_BATCH_PAGES)


def _build_requests(runs: DataFrame, first_page: int, last_page: int) -> DataFrame:
    pages = runs.withColumn("page", explode(sequence(lit(first_page), lit(last_page))))
    allowed_pages = pages.filter(~is_search() | (col("page") <= SEARCH_PAGE_CAP))
    return allowed_pages.select("run_id", "endpoint", "parameters", "page")


def _append_to_landing(df: DataFrame, landing_path: str, table: str) -> None:
    df.select(SCHEMAS[table].names).write.mode("append").parquet(
        input_path(landing_path, table)
    )
