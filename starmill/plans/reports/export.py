"""CSV export of the ``repos`` table for spreadsheets and other tools."""

import logging

from pyspark.sql import DataFrame, SparkSession

from starmill.sources.csv import read_csv, write_csv
from starmill.sources.inputs import Source, read_input
from starmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

EXPORT_FOLDER = "exports/repos_csv"


def export_csv(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Overwrite the CSV export of the ``repos`` table, then read it back as a DataFrame."""
    repos = read_input(spark, source, "repos")
    path = Warehouse(spark, warehouse).path(EXPORT_FOLDER)
    row_count = write_csv(repos, path)
    log.info("exported %d rows to %s", row_count, path)
    return read_csv(spark, path, repos.schema)
