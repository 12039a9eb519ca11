"""The silver layer: the repository table enriched with the attributes that reports group by."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starmill.clock import DEFAULT_AS_OF
from starmill.functions.repos import (
    age_days,
    language_or_unknown,
    fork_ratio,
    star_tier,
)
from starmill.schemas import REPO_FIELDS
from starmill.sources.inputs import Source, read_input
from starmill.sources.warehouse import Warehouse


def enrich(repos: DataFrame, as_of: datetime) -> DataFrame:
    """Fill in missing languages, and add ``fork_ratio``, ``star_tier`` and ``repo_age_days``."""
    fields = (
        language_or_unknown() if name == "language" else name for name in REPO_FIELDS
    )
    return repos.select(*fields, fork_ratio(), star_tier(), age_days(as_of))


def silver_enrich(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Rebuild the silver table from the repository table, and return it."""
    table = Warehouse(spark, warehouse).table("silver/repos")
    table.replace(enrich(read_input(spark, source, "repos"), as_of))
    return table.read()
