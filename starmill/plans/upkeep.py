"""Maintenance jobs for inspecting, importing and compacting warehouse tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from starmill.sources.inputs import Source, read_input
from starmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def read_table(
    spark: SparkSession,
    warehouse: str,
    *,
    table: str = "repos",
    version: int | None = None
) -> DataFrame:
    """Read any warehouse table, such as a quarantine table, at the latest or a given version."""
    return Warehouse(spark, warehouse).table(table).read(version)


def import_repos(spark: SparkSession, source: Source, warehouse: str) -> DataFrame:
    """Overwrite the warehouse's repository table from a source, such as a database."""
    repos_table = Warehouse(spark, warehouse).table("repos")
    repos_table.replace(read_input(spark, source, "repos"))
    return repos_table.read()


def compact_table(
    spark: SparkSession,
    warehouse: str,
    *,
    table: str = "repos",
    keep_versions: int = 10
) -> DataFrame:
    """Compact a table's pending changes into its base files, so reads need only a plain scan.

    Nothing is deleted. Directories not needed by the last ``keep_versions`` versions are logged.
    """
    target_table = Warehouse(spark, warehouse).table(table)
    target_table.compact()
    for path in target_table.unused_paths(keep_versions):
        log.info("no longer needed: %s", path)
    return target_table.read()
