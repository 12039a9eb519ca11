"""Versioned Parquet tables with atomic commits.

Every write goes to a new folder, which a commit file then adds to the table. Readers open only the
folders listed in a commit, so they never see a partial write, and a DataFrame stays pinned to the
snapshot it was created from. Concurrent writers are not supported.

Upserts are merge-on-read: a merge writes only the changed rows, and readers apply them to the base
(oldest) folder with an anti-join. A folder is compacted only once newer folders add up to at least
its size, so the amortized cost of a load scales with the load rather than the table. A large base
is bucketed by key so that the anti-join does not shuffle it.
"""

import dataclasses
import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, substring_index
from pyspark.sql.types import BooleanType, StructField, StructType

from starmill.sources.buckets import bucket_count, read_bucketed, write_bucketed
from starmill.sources.commits import (
    Batch,
    Commit,
    find_latest_version,
    publish_commit,
    read_commit,
)
from starmill.sources.files import Folder

# Optional boolean tombstone column in the input to ``merge``; true deletes the row's key.
DELETED = "_deleted"

# Compact once this many folders are eligible, to keep reads cheap.
FOLDERS_PER_COMPACTION = 9


class Changes(NamedTuple):
    """The merged keys, possibly with duplicates, and the current rows for those keys."""

    keys: DataFrame
    rows: DataFrame


class Table:
    """A versioned table that is either upserted on a non-null ``key`` or append-only.

    Writes that pass a ``batch`` are idempotent: an already committed batch is skipped.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] = ()):
        self.spark = spark
        self.key = list(key)
        self._root = Folder(spark, path)

    def version(self) -> int:
        """Return the latest version, or 0 if the table does not exist."""
        return find_latest_version(self._root)

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.version() > 0

    def includes(self, batch: Batch) -> bool:
        """Return whether ``batch`` is already committed."""
        return read_commit(self._root).includes(batch)

    def last_batch(self, writer: str) -> int | None:
        """Return the ID of the last batch committed by ``writer``, if any."""
        return read_commit(self._root).progress.get(writer)

    def version_before(self, batch: Batch) -> int:
        """Return the latest version that does not include ``batch``."""
        commit = read_commit(self._root)
        while commit.includes(batch):
            commit = read_commit(self._root, commit.version - 1)
        return commit.version

    def read(
        self, version: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read a version (the latest by default), optionally filtered to the given keys."""
        commit = read_commit(self._root, version)
        if not commit.version:
            raise FileNotFoundError(f"no table at {self._root.path}")
        return reduce(DataFrame.union, self._parts(commit, keys))

    def changes_between(self, old: int, new: int) -> Changes | None:
        """Return the changes merged after version ``old``, up to and including ``new``.

        Returns None if ``old`` is 0 or the table was replaced in that range.
        """
        commits = [
            read_commit(self._root, version) for version in range(old + 1, new + 1)
        ]
        if not old or any(commit.operation == "replace" for commit in commits):
            return None
        added_folders = [
            list(commit.folders)[-1] for commit in commits if commit.operation == "add"
        ]
        return self._changes(read_commit(self._root, new).schema, added_folders)

    def replace(
        self, rows: DataFrame, batch: Batch | None = None, expected_bytes: int = 0
    ) -> None:
        """Overwrite the table with ``rows``.

        Pass ``expected_bytes`` to bucket a large table on write instead of in a second pass.
        """
        commit = read_commit(self._root)
        if commit.includes(batch):
            return
        buckets = bucket_count(expected_bytes) if self.key else 1
        columns = _merge_schema_columns(rows.schema)
        folders = self._write(commit, [rows], buckets)
        self._publish(
            commit, "replace", batch, columns=columns, folders=folders, buckets=buckets
        )
        if buckets == 1:
            self.compact()

    def append(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Append ``rows`` to a table without a key, creating the table if needed."""
        commit = read_commit(self._root)
        if not commit.includes(batch):
            self._add(commit, self._write(commit, [rows]), rows.schema, batch)

    def merge(
        self,
        rows: DataFrame,
        batch: Batch | None = None,
        before_commit: Callable[[], None] | None = None,
    ) -> DataFrame | None:
        """Upsert ``rows``, which must be unique by key, creating the table if needed.

        New columns are added to the schema and are null in existing rows. ``before_commit`` runs
        once the files are written but not yet visible; if it raises, the table is unchanged.
        Returns the upserted rows as stored, or None if the batch was already committed.
        """
        commit = read_commit(self._root)
        if commit.includes(batch):
            return None
        new_folders = self._write(
            commit, [rows if commit.version else _drop_tombstones(rows)]
        )
        if before_commit:
            before_commit()
        self._add(commit, new_folders, rows.schema, batch)
        return _drop_tombstones(self._scan(rows.schema, list(new_folders)))

    def compact(self) -> None:
        """Compact the table into a single folder so that reads are a plain scan."""
        commit = read_commit(self._root)
        buckets = bucket_count(sum(commit.folders.values())) if self.key else 1
        if len(commit.folders) > 1 or buckets > commit.buckets:
            folders = self._write(commit, self._parts(commit), buckets)
            self._publish(commit, "compact", folders=folders, buckets=buckets)

    def unused_paths(self, keep_versions: int) -> list[str]:
        """Return the data folders not referenced by the latest ``keep_versions`` versions.

        The table never deletes anything, since it cannot know which versions are still being read.
        These folders are safe to remove while no job is writing.
        """
        retained = range(self.version(), 0, -1)[: max(keep_versions, 1)]
        referenced = {
            name
            for version in retained
            for name in read_commit(self._root, version).folders
        }
        return [
            self._root / name
            for name in self._root.matching("data-*")
            if name not in referenced
        ]

    def _add(
        self,
        parent: Commit,
        new_folders: dict[str, int],
        schema: StructType,
        batch: Batch | None,
    ) -> None:
        columns = _merge_schema_columns(parent.schema, schema)
        folders = parent.folders | new_folders
        commit = self._publish(parent, "add", batch, columns=columns, folders=folders)
        to_compact = select_folders_to_compact(folders)
        retained = {
            name: size for name, size in folders.items() if name not in to_compact
        }
        if not retained or not parent.version:
            self.compact()
        elif to_compact:
            read_folders = self._last_changes if self.key else self._scan
            compacted = self._write(commit, [read_folders(commit.schema, to_compact)])
            self._publish(commit, "compact", folders=retained | compacted)

    def _write(
        self, parent: Commit, parts: list[DataFrame], buckets: int = 1
    ) -> dict[str, int]:
        name = f"data-{parent.version + 1}-{uuid.uuid4().hex}"
        if buckets > 1:
            write_bucketed(parts, self._root / name, self.key, buckets)
        else:
            reduce(DataFrame.union, parts).write.parquet(self._root / name)
        return {name: self._root.size(name)}

    def _publish(
        self,
        parent: Commit,
        operation: str,
        batch: Batch | None = None,
        **overrides: object,
    ) -> Commit:
        progress = parent.progress | ({batch.writer: batch.number} if batch else {})
        commit = dataclasses.replace(
            parent,
            version=parent.version + 1,
            operation=operation,
            progress=progress,
            **overrides,
        )
        publish_commit(self._root, commit)
        return commit

    def _parts(self, commit: Commit, keys: DataFrame | None = None) -> list[DataFrame]:
        """Return DataFrames for a version's unchanged rows and, if any, its changed rows."""
        schema, (base, *deltas) = commit.schema, commit.folders
        if not self.key:
            return [self._scan(schema, [base, *deltas])]
        if commit.buckets > 1:
            base_df = read_bucketed(
                self.spark, schema, self._root / base, self.key, commit.buckets
            )
        else:
            base_df = self._scan(schema, [base])
        parts = [self._having(base_df, keys)]
        if deltas:
            changes = self._changes(schema, deltas, keys)
            parts = [parts[0].join(changes.keys, self.key, "left_anti"), changes.rows]
        return [part.select(schema.names) for part in parts]

    def _changes(
        self, schema: StructType, folders: Sequence[str], keys: DataFrame | None = None
    ) -> Changes:
        upserts = _drop_tombstones(self._last_changes(schema, folders, keys))
        return Changes(self._scan(schema, folders, keys).select(self.key), upserts)

    def _last_changes(
        self, schema: StructType, folders: Sequence[str], keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest upsert or tombstone for each key."""
        schema = StructType([*schema, StructField(DELETED, BooleanType())])
        df = self._scan(schema, folders, keys)
        if len(folders) <= 1:
            return df
        relative_path = substring_index("_metadata.file_path", "/", -2)
        version = substring_index(substring_index(relative_path, "-", 2), "-", -1).cast(
            "bigint"
        )
        # One aggregate per column, so that a reader's unused columns are pruned from the scan.
        value_columns = (name for name in schema.names if name not in self.key)
        latest_values = (max_by(name, "_version").alias(name) for name in value_columns)
        return df.withColumn("_version", version).groupBy(self.key).agg(*latest_values)

    def _scan(
        self, schema: StructType, folders: Sequence[str], keys: DataFrame | None = None
    ) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(
            *(self._root / name for name in folders)
        )
        return self._having(df, keys)

    def _having(self, rows: DataFrame, keys: DataFrame | None) -> DataFrame:
        return rows if keys is None else rows.join(keys, self.key, "left_semi")


def select_folders_to_compact(folders: dict[str, int]) -> list[str]:
    """Return the oldest folder no larger than all newer folders combined, plus those newer folders.

    Returns an empty list if that is fewer than ``FOLDERS_PER_COMPACTION`` folders.
    """
    names = list(folders)
    newer_bytes = sum(folders.values())
    for start, size in enumerate(folders.values()):
        newer_bytes -= size
        if size <= newer_bytes and len(names) - start >= FOLDERS_PER_COMPACTION:
            return names[start:]
    return []


def _merge_schema_columns(*schemas: StructType) -> list[dict]:
    fields = {field.name: field for schema in schemas for field in schema.toNullable()}
    return [field.jsonValue() for name, field in fields.items() if name != DELETED]


def _drop_tombstones(changes: DataFrame) -> DataFrame:
    if DELETED not in changes.columns:
        return changes
    return changes.filter(~col(DELETED).eqNullSafe(True)).drop(DELETED)
