"""The six data quality checks that gate a load."""

import logging
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, inline, isnull, lit, struct

from starmill.clock import DEFAULT_AS_OF, FRESHNESS_WINDOW
from starmill.functions.numbers import conditional_counts, sum_columns
from starmill.plans.quality.dumps import with_parsed_times
from starmill.sources.files import materialize
from starmill.sources.inputs import Source, has_input, read_input

log = logging.getLogger(__name__)

MIN_ROWS = 100


class Check(NamedTuple):
    """A predicate that a count must satisfy, and its failure message."""

    passes: Callable[[Column], Column]
    message: str


def _expect_zero(message: str) -> Check:
    return Check(lambda count: count == 0, message)


def _expect_at_least(min_count: int, message: str) -> Check:
    return Check(lambda count: count >= min_count, message)


# Checks keyed by name. The messages appear in reports and alerts.
CHECKS = {
    "row_count": _expect_at_least(MIN_ROWS, f"expected at least {MIN_ROWS} rows"),
    "no_null_names": _expect_zero("name must never be null"),
    "no_null_stars": _expect_zero("stargazers_count must never be null"),
    "no_negative_stars": _expect_zero("star counts cannot be negative"),
    "no_duplicate_ids": _expect_zero("duplicate repo IDs found"),
    "data_freshness": _expect_at_least(
        1, "no recently updated repos — data may be stale"
    ),
}


class CheckResult(NamedTuple):
    """One row of the quality report."""

    table_name: str
    check_name: str
    value: int
    passed: bool
    message: str

    def __str__(self) -> str:
        return f"{self.table_name}.{self.check_name} = {self.value}: {self.message}"


class QualityError(Exception):
    """Raised when one or more data quality checks fail."""

    def __init__(self, failures: list[CheckResult]):
        super().__init__("failed checks: " + "; ".join(map(str, failures)))
        self.failures = failures


def build_quality_report(tables: Mapping[str, DataFrame], as_of: datetime) -> DataFrame:
    """Build a report with one row per table and check, scanning each table only once."""
    return reduce(
        DataFrame.union,
        (_build_table_report(name, df, as_of) for name, df in tables.items()),
    )


def run_checks(tables: Mapping[str, DataFrame], as_of: datetime) -> list[CheckResult]:
    """Run and log all checks."""
    return _collect_and_log_results(build_quality_report(tables, as_of))


def raise_on_failures(results: Iterable[CheckResult]) -> None:
    """Raise a single ``QualityError`` listing all failed checks, if there are any."""
    if failures := [result for result in results if not result.passed]:
        raise QualityError(failures)


def quality_gate(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    strict: bool = False,
) -> DataFrame:
    """Run all checks on the ``repos`` table, and on the dump if the source has one.

    With ``strict``, failures raise ``QualityError`` once every check has run.
    """
    tables = {"repos": read_input(spark, source, "repos")}
    if has_input(spark, source, "repos_dump"):
        tables["repos_dump"] = with_parsed_times(
            read_input(spark, source, "repos_dump")
        )
    report = build_quality_report(tables, as_of)
    if strict:
        report = materialize(report, "quality-report")
        raise_on_failures(_collect_and_log_results(report))
    return report


def _build_table_report(
    table_name: str, repos: DataFrame, as_of: datetime
) -> DataFrame:
    stars = col("stargazers_count")
    conditions = {
        "row_count": lit(True),
        "no_null_names": isnull("name"),
        "no_null_stars": stars.isNull(),
        "no_negative_stars": stars < 0,
        "data_freshness": col("updated_at") >= as_of - FRESHNESS_WINDOW,
    }
    by_id = repos.groupBy("id").agg(*conditional_counts(conditions))
    duplicate_id_count = count_if(col("row_count") > 1).alias("no_duplicate_ids")
    metrics = by_id.agg(*sum_columns(conditions), duplicate_id_count).fillna(0)
    result_structs = (
        struct(
            lit(name).alias("check_name"),
            col(name).alias("value"),
            check.passes(col(name)).alias("passed"),
            lit(check.message).alias("message"),
        )
        for name, check in CHECKS.items()
    )
    return metrics.select(
        lit(table_name).alias("table_name"), inline(array(*result_structs))
    )


def _collect_and_log_results(report: DataFrame) -> list[CheckResult]:
    results = [CheckResult(*row) for row in report.collect()]
    for result in results:
        if result.passed:
            log.info(
                "passed %s.%s = %d", result.table_name, result.check_name, result.value
            )
        else:
            log.warning("FAILED %s", result)
    return results
