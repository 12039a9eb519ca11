"""Build all layers in one run: bronze, the validated table, silver and gold."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starmill.clock import DEFAULT_AS_OF
from starmill.operators.joins import join_dimension
from starmill.operators.latest import get_latest_records
from starmill.operators.sizing import repartition_if_small
from starmill.plans.ingest.validation import (
    check_records,
    is_valid,
    get_quarantine_records,
)
from starmill.plans.layers import gold
from starmill.plans.layers.silver import enrich
from starmill.plans.quality.checks import raise_on_failures, run_checks
from starmill.schemas import RECORD_ARRIVAL_ORDER, REPO_FIELDS
from starmill.sources.files import RowCounter, materialize, temporary_scratch
from starmill.sources.inputs import read_input
from starmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def medallion_refresh(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    strict: bool = False,
) -> DataFrame:
    """Build every layer from raw records, and return the top repositories with language statistics.

    With ``strict``, a failed quality check stops the run before silver and gold are replaced.
    """
    store = Warehouse(spark, warehouse)
    repos = _load_raw_records(read_input(spark, source, "raw_records"), store)
    check_results = run_checks({"repos": repos}, as_of)
    if strict:
        raise_on_failures(check_results)

    silver = store.table("silver/repos")
    silver.replace(enrich(repos, as_of))
    enriched = silver.read()
    stats = store.overwrite(gold.STATS_FOLDER, gold.compute_language_stats(enriched))
    top_repos = store.overwrite(gold.LEADERS_FOLDER, gold.get_top_repos(enriched))
    store.overwrite(gold.TOP_FOLDER, gold.format_top_repos(top_repos))
    return join_dimension(top_repos, stats, ["language"], spread_by=["id"])


def _load_raw_records(records: DataFrame, store: Warehouse) -> DataFrame:
    """Write raw records to bronze, quarantine or upsert each, and return the repository table."""
    bronze = store.table("bronze/raw_records")
    repos = store.table("repos")
    counter = RowCounter()
    bronze.replace(repartition_if_small(records))
    observed = counter.watch(
        check_records(bronze.read()), valid=is_valid(), invalid=~is_valid()
    )
    with temporary_scratch(store.spark):
        validated = materialize(observed, "checked-records")
        store.table("quarantine/raw_records").merge(
            get_quarantine_records(validated).distinct()
        )
        repos.merge(
            get_latest_records(
                validated.filter(is_valid()), ["id"], RECORD_ARRIVAL_ORDER, REPO_FIELDS
            )
        )
    log.info(
        "delivered records: %d valid, %d invalid", counter["valid"], counter["invalid"]
    )
    return repos.read()
