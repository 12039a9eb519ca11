"""Tests for ``DatabaseTable`` against a Derby database embedded in the Spark JVM."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from py4j.protocol import Py4JJavaError

from starmill.plans.layers import sql as layers_sql
from starmill.plans.layers.gold import TOP_FOLDER, build_gold_tables
from starmill.plans.quality.checks import quality_gate
from starmill.plans.upkeep import import_repos
from starmill.sources import database as database_module
from starmill.sources.database import Database, DatabaseTable
from starmill.sources.inputs import read_input
from starmill.sources.warehouse import Warehouse
from tests.compare import assert_matches, run_duckdb, sorted_tuples
from tests.rows import make_input_df, repo, utc


@pytest.fixture(scope="module")
def database(spark):
    return Database.embedded(spark)


@pytest.fixture
def table(spark, database, request):
    db_table = DatabaseTable(spark, database, request.node.name)
    db_table.create_if_absent()
    return db_table


def execute(spark, database, *statements):
    connection = spark._jvm.java.sql.DriverManager.getConnection(database.url)
    for statement in statements:
        connection.createStatement().execute(statement)
    connection.close()


def test_upsert_preserves_values_and_replaces_entire_row(spark, table):
    initial_rows = [
        repo(
            -(2**63), name="", description=" \0'\";\r\n\U0001f600 " * 9000, language=" "
        ),
        repo(
            2**63 - 1, created_at=utc(1, 1, 1), updated_at=utc(2025, 3, 9, 2, 30, 0, 1)
        ),
        repo(3, description="soon gone"),
    ]
    updates = [repo(3, stargazers_count=None, updated_at=None), repo(4)]
    table.upsert(make_input_df(spark, "repos", initial_rows), batch_size=1)
    table.create_if_absent()
    table.upsert(make_input_df(spark, "repos", updates))
    table.upsert(make_input_df(spark, "repos", updates))
    assert sorted_tuples(table.read()) == sorted_tuples(
        make_input_df(spark, "repos", [*initial_rows[:2], *updates])
    )


def test_upsert_deduplicates_rows_staged_by_task_retries(spark, table):
    table.upsert(make_input_df(spark, "repos", [repo(1), repo(2)] * 2).coalesce(1))
    assert sorted_tuples(table.read(), "id") == [(1,), (2,)]


def test_failed_batch_is_fully_rolled_back(spark, database, table):
    table.upsert(
        make_input_df(
            spark, "repos", [repo(repo_id, forks_count=0) for repo_id in range(4)]
        )
    )
    execute(spark, database, f'ALTER TABLE {table.name} ADD CHECK ("forks_count" < 4)')

    updates_df = make_input_df(
        spark, "repos", [repo(repo_id, forks_count=repo_id + 1) for repo_id in range(4)]
    )
    with pytest.raises(Py4JJavaError):
        table.upsert(updates_df.coalesce(1), batch_size=2)
    assert sorted_tuples(table.read(), "id", "forks_count") == [
        (0, 1),
        (1, 2),
        (2, 0),
        (3, 0),
    ]


def test_multiple_writers_process_all_batches(spark, table, monkeypatch):
    # Run the writers sequentially to avoid lock contention in Derby.
    monkeypatch.setattr(Database, "writers", 3)
    monkeypatch.setattr(
        database_module, "ThreadPoolExecutor", lambda max_workers: ThreadPoolExecutor(1)
    )
    table.upsert(
        make_input_df(spark, "repos", [repo(repo_id) for repo_id in range(50)]),
        batch_size=4,
    )
    assert sorted_tuples(table.read(), "id") == [(repo_id,) for repo_id in range(50)]


def test_both_gold_tables_are_built_from_single_scan(
    spark, database, table, warehouse, monkeypatch
):
    table.upsert(make_input_df(spark, "repos", [repo(1), repo(2)]))
    original_overwrite = Warehouse.overwrite

    def clear_source_then_overwrite(*args):
        execute(spark, database, f"DELETE FROM {table.name}")
        return original_overwrite(*args)

    monkeypatch.setattr(Warehouse, "overwrite", clear_source_then_overwrite)
    assert sorted_tuples(build_gold_tables(spark, table, warehouse), "repo_count") == [
        (2,)
    ]
    assert spark.read.parquet(f"{warehouse}/{TOP_FOLDER}").count() == 2


def test_read_partitions_are_balanced_with_skewed_ids(spark, table):
    ids = [-(2**63), *range(8000), 2**63 - 1]
    table.upsert(make_input_df(spark, "repos", [repo(repo_id) for repo_id in ids]))
    repos_df = table.read()
    partition_counts_df = (
        repos_df.selectExpr("spark_partition_id() AS reader").groupBy("reader").count()
    )
    assert sorted_tuples(partition_counts_df, "count") == [
        (2000,),
        (2000,),
        (2000,),
        (2002,),
    ]
    assert sorted_tuples(repos_df, "id") == [(repo_id,) for repo_id in ids]


def test_jobs_accept_database_source(spark, table, odd_source, warehouse):
    repos_df = read_input(spark, odd_source, "repos")
    table.upsert(repos_df)
    assert_matches(
        build_gold_tables(spark, table),
        run_duckdb(odd_source, layers_sql.LANGUAGE_STATS),
    )
    assert quality_gate(spark, table).count() == 6
    assert sorted_tuples(import_repos(spark, table, warehouse)) == sorted_tuples(
        repos_df
    )


def test_externally_created_table_is_read_with_expected_types(spark, database):
    execute(
        spark,
        database,
        """CREATE TABLE older ("id" INT PRIMARY KEY, "name" VARCHAR(9), "full_name" VARCHAR(20),
            "description" CLOB, "stargazers_count" INT, "forks_count" INT, "language" VARCHAR(9),
            "created_at" TIMESTAMP, "updated_at" VARCHAR(30), "html_url" VARCHAR(30))""",
        """INSERT INTO older VALUES (1, 'repo-1', 'someone/repo-1', NULL, 10, 1, 'Alpha',
            '2020-01-01 00:00:00', '2025-03-30 00:00:00.000000', 'https://forge.example/1')""",
    )
    actual_df = DatabaseTable(spark, database, "older").read()
    expected_df = make_input_df(spark, "repos", [repo(1)])
    assert actual_df.dtypes == expected_df.dtypes
    assert sorted_tuples(actual_df) == sorted_tuples(expected_df)


def test_credentials_are_not_leaked_in_errors_or_repr(spark):
    # This is a dummy password.
    unreachable_db = Database(
        "jdbc:nowhere://host/db?password=opensesame", {"password": "opensesame"}
    )
    with pytest.raises(Py4JJavaError) as exc_info:
        DatabaseTable(spark, unreachable_db).read()
    assert "opensesame" not in f"{exc_info.value} {unreachable_db}"


def test_rejects_sql_injection_in_table_name(spark, database):
    with pytest.raises(ValueError):
        DatabaseTable(spark, database, "repos; DROP TABLE repos")
