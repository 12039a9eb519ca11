"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from starmill.operators import windows
from starmill.plans.history import versions
from starmill.plans.ingest import extraction, validation, watermarks
from starmill.plans.layers import gold
from starmill.plans.quality import checks, dumps, feeds
from starmill.plans.reports import breakdowns, leaders
from starmill.sources import buckets
from starmill.sources.inputs import read_input
from starmill.sources.table import Table
from tests.compare import records


@pytest.fixture
def plan_of(spark, small_source, capsys):
    def explain(job):
        job(spark, small_source).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}", plan, re.MULTILINE))


def get_scanned_columns(plan):
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return {name for schema in read_schemas for name in re.findall(r"(\w+):", schema)}


@pytest.mark.parametrize(
    "job",
    [
        validation.validate_records,
        extraction.extract_run_summary,
        watermarks.incremental_slice,
        leaders.verify_load,
        checks.quality_gate,
        dumps.reconcile_stores,
        feeds.raw_field_drift,
        versions.stale_overwrites,
    ],
)
def test_plan_has_no_python_udfs_or_cartesian_joins(plan_of, job):
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan_of(job))


def test_validation_parses_each_record_once(plan_of):
    plan = plan_of(validation.validate_records)
    assert plan.count("parseJson") == 1
    assert count_plan_nodes(plan, "Exchange") == 1


def test_page_bodies_are_scanned_parsed_and_shuffled_once(plan_of, without_broadcasts):
    def parse(*job_args):
        return extraction.parse_pages(
            *(read_input(*job_args, t) for t in ("api_pages", "sync_runs"))
        )

    plan = plan_of(parse)
    assert len(re.findall(r"ReadSchema: .*body", plan)) == plan.count("parseJson") == 1
    assert len(re.findall(r"\) Exchange\nInput .*(?:body|valueWith)", plan)) == 1


def test_language_stats_uses_column_pruning_and_partial_aggregation(plan_of):
    plan = plan_of(gold.language_stats)
    assert get_scanned_columns(plan) == {"language", "stargazers_count", "forks_count"}
    assert "partial_sum" in plan


def test_top_n_report_avoids_global_sort(plan_of):
    plan = plan_of(leaders.report_most_forked)
    assert count_plan_nodes(plan, "TakeOrderedAndProject") == 1
    assert count_plan_nodes(plan, "Exchange") == 0


def test_star_filter_is_pushed_down(plan_of):
    assert "GreaterThan(stargazers_count,10000)" in plan_of(
        leaders.popular_repos_by_update
    )


def test_quality_gate_prunes_unused_columns(plan_of):
    plan = plan_of(checks.quality_gate)
    assert get_scanned_columns(plan) == {"id", "name", "stargazers_count", "updated_at"}


def test_column_profile_scans_dump_once(plan_of):
    assert count_plan_nodes(plan_of(dumps.column_profile), "Scan parquet") == 1


@pytest.mark.parametrize(
    ("job", "order"),
    [
        (
            gold.top_repos_by_language,
            lambda row: (row["language"], row["rank_in_language"]),
        ),
        (breakdowns.report_star_tiers, lambda row: -row["repo_count"]),
        (breakdowns.language_average_age, lambda row: -row["avg_age_days"]),
        (leaders.verify_load, lambda row: row["place"]),
    ],
)
def test_reports_are_sorted(spark, odd_source, job, order):
    rows = records(job(spark, odd_source))
    assert rows == sorted(rows, key=order)
