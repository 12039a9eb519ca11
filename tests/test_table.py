"""Tests for table storage and scratch directories."""

from pathlib import Path
from random import Random
from urllib.parse import urlsplit

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, isnull, lit, raise_error, when

from starmill.sources import files as files_module
from starmill.sources import table as table_module
from starmill.sources.commits import Batch
from starmill.sources.files import CHECKPOINT_SETTING, materialize, temporary_scratch
from starmill.sources.table import (
    DELETED,
    FOLDERS_PER_COMPACTION,
    Table,
    select_folders_to_compact,
)
from tests.compare import sorted_tuples


@pytest.fixture
def table(spark, warehouse):
    return Table(spark, warehouse, ["id"])


@pytest.fixture
def rows(spark):
    """Return a factory that builds a DataFrame from ``{id: value}``; None marks a deletion."""

    def make_df(values):
        columns = {"id": [*values], "value": pa.array(values.values(), pa.string())}
        return spark.createDataFrame(pa.table(columns)).withColumn(
            DELETED, isnull("value")
        )

    return make_df


def get_data_folder(df):
    return Path(urlsplit(df.inputFiles()[0]).path).parent


def test_reading_missing_table_raises(table):
    with pytest.raises(FileNotFoundError):
        table.read()


@pytest.mark.parametrize("base_size", [3, 20_000])
def test_repeated_merges_apply_upserts_and_deletes_and_trigger_compaction(
    table, rows, base_size
):
    rng, expected = Random(5), {key: f"base {key}" for key in range(base_size)}
    table.merge(rows(expected))
    for step in range(FOLDERS_PER_COMPACTION + 1):
        changes = {
            rng.randrange(-5, 15): rng.choice([None, f"step {step}"]) for _ in range(4)
        }
        table.merge(rows(changes).coalesce(1))
        expected |= changes

    assert dict(sorted_tuples(table.read())) == {
        key: value for key, value in expected.items() if value
    }
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3


def test_compaction_bounds_write_amplification_for_small_loads():
    folder_sizes = {"base": 10**9}
    rewritten_size = 0
    num_loads = 50_000
    for load in range(num_loads):
        folder_sizes[f"load {load}"] = 1
        if to_compact := select_folders_to_compact(folder_sizes):
            folder_sizes[f"combined {load}"] = sum(
                folder_sizes.pop(name) for name in to_compact
            )
            rewritten_size += folder_sizes[f"combined {load}"]
        assert len(folder_sizes) < 25
    assert "base" in folder_sizes and rewritten_size < 12 * num_loads


def test_merge_preserves_existing_files_and_snapshots(table, rows):
    table.merge(rows({1: "a", 2: "b"}))
    snapshot_df = table.read()
    table.merge(rows({1: "c", 2: None}))

    assert set(snapshot_df.inputFiles()) < set(table.read().inputFiles())
    assert (
        sorted_tuples(snapshot_df)
        == sorted_tuples(table.read(version=1))
        == [(1, "a"), (2, "b")]
    )
    assert sorted_tuples(table.read()) == [(1, "c")]


def test_failed_write_leaves_table_unchanged(spark, table, rows):
    table.merge(rows({1: "a"}))
    failing_expr = when(col("id") < 99, "b").otherwise(raise_error("made-up failure"))
    for write in (table.merge, table.replace):
        with pytest.raises(PySparkException):
            write(spark.range(100).withColumn("value", failing_expr))
    assert sorted_tuples(table.read()) == [(1, "a")]


def test_concurrent_write_conflict_fails_without_overwriting(table, rows):
    table.merge(rows({1: "a"}))
    with pytest.raises(FileExistsError):
        table.merge(
            rows({1: "slow"}), before_commit=lambda: table.merge(rows({2: "quick"}))
        )
    assert sorted_tuples(table.read()) == [(1, "a"), (2, "quick")]


def test_append_is_idempotent_per_writer_and_batch(spark, warehouse, monkeypatch):
    monkeypatch.setattr(table_module, "FOLDERS_PER_COMPACTION", 3)
    log_table = Table(spark, warehouse)
    batches = [
        ("a", 0),
        ("a", 0),
        ("b", 0),
        ("a", 1),
        ("a", 0),
        ("a", 2),
        ("b", 1),
        ("a", 2),
    ]
    for index, batch in enumerate(batches):
        log_table.append(spark.range(index, index + 1), Batch(*batch))
    assert sorted_tuples(log_table.read()) == [(0,), (2,), (3,), (5,), (6,)]


def test_schema_evolution_leaves_new_columns_null_in_existing_rows(table, rows):
    table.merge(rows({1: "a"}))
    table.merge(rows({2: "b"}).withColumn("extra", lit(5)))
    assert sorted_tuples(table.read()) == [(1, "a", None), (2, "b", 5)]


def test_unused_columns_are_pruned_from_all_scans(table, rows, capsys):
    for value in "abc":
        table.merge(rows({1: value}).withColumn("extra", lit(5)))
    table.read().select("value").explain("formatted")
    assert "extra" not in capsys.readouterr().out


def test_changes_are_tracked_across_compaction_but_not_replace(table, rows):
    table.merge(rows({1: "a", 2: "b", 3: "c"}))
    table.merge(rows({1: "d", 2: "e"}))
    table.compact()
    table.merge(rows({2: None}))
    changes = table.changes_between(1, table.version())
    assert sorted_tuples(changes.keys.distinct()) == [(1,), (2,)]
    assert sorted_tuples(changes.rows) == [(1, "d")]

    table.replace(table.read())
    assert table.changes_between(1, table.version()) is None
    unused_paths = table.unused_paths(keep_versions=1)
    assert len(unused_paths) == 4 and get_data_folder(
        table.read()
    ).name not in " ".join(unused_paths)


def test_large_base_is_bucketed_and_not_shuffled_on_read(
    spark, table, rows, without_broadcasts, monkeypatch, capsys
):
    monkeypatch.setattr(table_module, "bucket_count", lambda size: 8)
    expected = {key: "base" for key in range(500)}
    table.merge(rows(expected))
    for changes in ({3: "new", 4: None, 500: "added"}, {3: None, 4: "back"}):
        table.compact()
        table.merge(rows(changes))
        expected |= changes
        assert dict(sorted_tuples(table.read())) == {
            key: value for key, value in expected.items() if value
        }

    table.read().explain()
    plan = capsys.readouterr().out
    assert "Bucketed: true" in plan and plan.count("Exchange") == 1
    assert spark.catalog.listTables() == []


def test_base_is_bucketed_immediately_when_written_size_is_large(
    table, rows, without_broadcasts, monkeypatch, capsys
):
    monkeypatch.setattr(table_module, "bucket_count", lambda size: 4 if size else 1)
    for write_base in (table.merge, table.replace):
        write_base(rows({1: "a", 2: "b"}))
        table.merge(rows({1: "c"}))
        table.read().explain()
        assert "Bucketed: true" in capsys.readouterr().out
        assert sorted_tuples(table.read()) == [(1, "c"), (2, "b")]


def test_scratch_tables_use_checkpoint_dir_and_cleanup_is_scoped(spark):
    outer_dir = get_data_folder(materialize(spark.range(3), "kept"))
    with temporary_scratch(spark):
        temp_dir = get_data_folder(materialize(spark.range(3), "passing"))
        assert temp_dir.exists()

    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert outer_dir.is_relative_to(urlsplit(checkpoint_dir).path)
    assert outer_dir.exists() and not temp_dir.exists()


def test_materialize_requires_shared_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(files_module, "CHECKPOINT_SETTING", "starmill.test.unset")
    monkeypatch.setattr(files_module, "is_local", lambda session: False)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="all executors share"):
        materialize(spark.range(3), "nowhere")
