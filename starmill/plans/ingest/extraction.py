"""Extract raw records from landed API responses.

A run reads its pages in order from page 1 and stops before the first missing, failed or empty
page. If a page has multiple responses, the latest one is used.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    forall,
    from_json,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    to_json,
    transform,
    try_add,
    when,
    zip_with,
)

from starmill.functions import json
from starmill.operators.joins import join_dimension
from starmill.operators.latest import get_latest_records
from starmill.operators.sizing import fits_broadcast, repartition_if_small
from starmill.schemas import PAGE_RECORD_KEY
from starmill.session import get_shuffle_partitions
from starmill.sources.files import materialize, temporary_scratch
from starmill.sources.inputs import read_input
from starmill.sources.warehouse import Warehouse

STATUS_OK = 200

# Search endpoints serve at most this many pages.
SEARCH_PAGE_CAP = 10

_PAGE_KEY = ["run_id", "page"]
_PAGES_PER_BLOCK = 10_000


class Extraction(NamedTuple):
    """The records extracted from a set of runs, and each run's ``pages_read`` and ``stop_reason``."""

    records: DataFrame
    stops: DataFrame


def is_search() -> Column:
    """Check whether ``endpoint`` is a search endpoint, which has a page cap and ignores watermarks."""
    return col("endpoint").contains("search")


def is_truncated() -> Column:
    """Check whether ``stop_reason`` indicates that a run ended before its last page."""
    return col("stop_reason").isin("missing", "failed")


def explode_records(responses_df: DataFrame) -> DataFrame:
    """Explode successful responses to one row per record, with ``pos``, ``full_name`` and ``payload``.

    All input columns except ``status`` and ``body`` are preserved.
    """
    return _explode_page_records(_parse_responses(responses_df))


def parse_pages(pages_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return each page of the given runs with its run's columns, ``outcome`` and ``records``.

    Response bodies are scanned and shuffled once, by run and page, so long runs do not cause skew.
    Only the latest response for each page is parsed.
    """
    if fits_broadcast(runs_df):
        pages_df = pages_df.join(broadcast(runs_df), "run_id", "left_semi")
    run_pages_df = pages_df.select(_PAGE_KEY).distinct().join(runs_df, "run_id")
    latest_df = get_latest_records(
        pages_df, _PAGE_KEY, ["response_id"], pages_df.columns
    )
    is_in_range = (col("page") >= 1) & ~(is_search() & (col("page") > SEARCH_PAGE_CAP))
    joined_df = latest_df.join(run_pages_df.hint("merge"), _PAGE_KEY)
    return _parse_responses(
        joined_df.withColumn("body", when(is_in_range, col("body")))
    )


def extract(pages_df: DataFrame, runs_df: DataFrame) -> Extraction:
    """Extract records and stop reasons for runs with responses. Both retain their run's columns."""
    parsed_df = materialize(parse_pages(pages_df, runs_df), "pages")
    stops_df = materialize(
        _find_run_stops(_page_outcomes(parsed_df), runs_df), "run-stops"
    )
    # Few runs have records past their stop page, so this join rarely has to shuffle the pages.
    overrun_df = stops_df.filter(col("last_with_records") > col("pages_read"))
    page_limits_df = materialize(
        overrun_df.select("run_id", "pages_read"), "run-limits"
    )
    joined_df = join_dimension(
        parsed_df, page_limits_df, ["run_id"], "left", spread_by=["page"]
    )
    within_limit_df = joined_df.filter(
        isnull("pages_read") | (col("page") <= col("pages_read"))
    )
    return Extraction(
        _explode_page_records(within_limit_df.drop("pages_read")),
        stops_df.drop("last_with_records"),
    )


def summarize_runs(pages_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return the page count, record count and stop reason for each known run with responses."""
    parsed_df = json.with_parsed_json(
        repartition_if_small(pages_df), _successful_body()
    )
    # Read the records as booleans to count them without copying their contents.
    outcomes_df = _page_outcomes(_with_outcome(parsed_df, _records_array("boolean")))
    stops_df = _find_run_stops(
        outcomes_df, runs_df.select("run_id", "feed", "endpoint")
    )
    # Include the first unread page so that runs that read no pages are not dropped.
    run_pages_df = _explode_pages(stops_df, col("pages_read") + 1)
    records_read = when(
        col("page") <= col("pages_read"), col("record_count")
    ).otherwise(0)
    return (
        outcomes_df.join(run_pages_df, _PAGE_KEY)
        .groupBy("run_id", "feed", "pages_read", "stop_reason")
        .agg(F.sum(records_read).alias("records_read"))
        .select("run_id", "feed", "pages_read", "records_read", "stop_reason")
    )


def extract_page_records(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Extract the landed pages into the bronze table: one row per record, valid or not."""
    pages_df = read_input(spark, source, "api_pages")
    runs_df = read_input(spark, source, "sync_runs")
    bronze_table = Warehouse(spark, warehouse).table("bronze/page_records")
    with temporary_scratch(spark):
        records_df = bronze_table.merge(
            extract(pages_df, runs_df.select("run_id", "feed", "endpoint")).records
        )
    return records_df.select(*PAGE_RECORD_KEY, "fetched_at", "full_name", "payload")


def extract_run_summary(spark: SparkSession, source: str) -> DataFrame:
    """Report how much each extraction run read and why it stopped.

    ``stop_reason`` is ``empty`` for a run that reached the end, ``page_cap`` for a search that hit
    its limit, and ``missing`` or ``failed`` for a truncated run.
    """
    pages_df = read_input(spark, source, "api_pages")
    return summarize_runs(pages_df, read_input(spark, source, "sync_runs"))


def _successful_body() -> Column:
    return when(col("status") == STATUS_OK, col("body"))


def _parse_responses(responses_df: DataFrame) -> DataFrame:
    """Replace ``status`` and ``body`` with ``outcome``, ``record_count`` and ``records``."""
    passthrough_columns = [
        name for name in responses_df.columns if name not in ("status", "body")
    ]
    wrapped_df = json.with_columns_no_pushdown(
        responses_df, text=json.wrap_numbers(_successful_body())
    )
    pages_df = json.with_parsed_json(wrapped_df, col("text")).withColumns(
        {
            "objects": _records_array("struct<full_name: variant>"),
            "copied": _raw_record_texts(col("text")),
        }
    )
    # Copying raw text is much faster than serializing variants, but it unquotes bare strings.
    can_use_raw_text = isnull("copied.error") & forall("objects", isnotnull)
    payloads = coalesce(
        when(can_use_raw_text, coalesce("copied.items", "copied.data")),
        transform(_records_array("variant"), lambda record: to_json(record)),
    )

    def build_record(fields: Column, payload: Column) -> Column:
        full_name = json.as_string(fields["full_name"]).alias("full_name")
        return struct(full_name, json.unwrap_numbers(payload).alias("payload"))

    records = zip_with("objects", payloads, build_record).alias("records")
    return _with_outcome(pages_df, col("objects")).select(
        *passthrough_columns, "outcome", "record_count", records
    )


def _explode_page_records(pages_df: DataFrame) -> DataFrame:
    passthrough_columns = [
        name
        for name in pages_df.columns
        if name not in ("outcome", "record_count", "records")
    ]
    exploded_df = pages_df.select(
        *passthrough_columns, posexplode("records").alias("pos", "record")
    )
    return exploded_df.select(*passthrough_columns, "pos", "record.*")


def _with_outcome(pages_df: DataFrame, records: Column) -> DataFrame:
    outcome = when(isnull("document"), "failed").when(col("record_count") > 0, "read")
    counted_df = pages_df.withColumn("record_count", array_size(records))
    return counted_df.withColumn("outcome", outcome.otherwise("empty"))


def _records_array(element_type: str) -> Column:
    """Return the document's top-level array, else ``items`` if that field exists, else ``data``."""
    array_type = f"array<{element_type}>"
    data_array = when(
        json.get_json_value("variant", "items").isNull(),
        json.get_json_value(array_type, "data"),
    )
    return coalesce(
        json.get_json_value(array_type),
        json.get_json_value(array_type, "items"),
        data_array,
    )


def _raw_record_texts(body: Column) -> Column:
    """Extract the raw JSON text of each record in the body's ``items`` and ``data`` arrays."""
    wrapped_body = when(body.startswith("["), concat(lit('{"items":'), body, lit("}")))
    return from_json(
        wrapped_body.otherwise(body),
        "items array<string>, data array<string>, error string",
        {"columnNameOfCorruptRecord": "error"},
    )


def _page_outcomes(responses_df: DataFrame) -> DataFrame:
    """Return the ``outcome`` and ``record_count`` of every page at which a run could stop.

    Each response also emits placeholders for page 1 and the next page. A placeholder that no real
    response supersedes marks a missing page, which detects gaps without sorting a run.
    """
    columns = ("page", "response_id", "outcome", "record_count")

    def build_placeholder(page: Column) -> Column:
        values = (page, lit(None), lit("missing"), lit(0))
        return struct(*(value.alias(name) for name, value in zip(columns, values)))

    next_page = try_add("page", lit(1))
    entries = array(
        struct(*columns), build_placeholder(lit(1)), build_placeholder(next_page)
    )
    candidates_df = responses_df.select("run_id", inline(entries)).filter(
        col("page") >= 1
    )
    return get_latest_records(
        candidates_df, _PAGE_KEY, ["response_id"], ["outcome", "record_count"]
    )


def _find_run_stops(outcomes_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    is_read = col("outcome") == "read"
    stops_df = outcomes_df.groupBy("run_id").agg(
        F.min(when(~is_read, struct("page", "outcome"))).alias("stop"),
        F.max(when(is_read, col("page"))).alias("last_with_records"),
    )
    is_capped = is_search() & (col("stop.page") > SEARCH_PAGE_CAP)
    pages_read = when(is_capped, SEARCH_PAGE_CAP).otherwise(col("stop.page") - 1)
    return stops_df.join(runs_df, "run_id").select(
        *runs_df.columns,
        pages_read.cast("bigint").alias("pages_read"),
        when(is_capped, "page_cap").otherwise(col("stop.outcome")).alias("stop_reason"),
        "last_with_records",
    )


def _explode_pages(stops_df: DataFrame, last_page: Column) -> DataFrame:
    """Explode each run into pages 1 to ``last_page``, in blocks to avoid skew from long runs."""
    block_starts = sequence(lit(1), last_page, lit(_PAGES_PER_BLOCK))
    blocks_df = stops_df.withColumn("first", explode(block_starts))
    repartitioned_df = blocks_df.repartition(
        get_shuffle_partitions(stops_df.sparkSession), "run_id", "first"
    )
    page_numbers = sequence(
        "first", least(col("first") + (_PAGES_PER_BLOCK - 1), last_page)
    )
    # The planner does not account for the rows added by explode and might broadcast the result.
    return repartitioned_df.withColumn(
        "page", explode(page_numbers.cast("array<int>"))
    ).hint("merge")
