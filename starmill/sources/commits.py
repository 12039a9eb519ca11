"""Commit log: small numbered files that list the Parquet directories in each table version."""

import json
from bisect import bisect_left
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql.types import StructField, StructType

from starmill.sources.files import Folder


class Batch(NamedTuple):
    """A writer ID and increasing batch number, used to commit each batch to a table only once."""

    writer: str
    number: int


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version. Version 0 means the table does not exist yet."""

    version: int = 0
    operation: str = ""
    columns: list[dict] = field(default_factory=list)
    # Size in bytes of each data directory, oldest first.
    folders: dict[str, int] = field(default_factory=dict)
    # Number of buckets in the oldest directory.
    buckets: int = 1
    # Last committed batch number per writer.
    progress: dict[str, int] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        """The table schema at this version."""
        return StructType([StructField.fromJson(column) for column in self.columns])

    def includes(self, batch: Batch | None) -> bool:
        """Return whether ``batch`` is already committed as of this version."""
        if batch is None or batch.writer not in self.progress:
            return False
        return batch.number <= self.progress[batch.writer]


def find_latest_version(table_dir: Folder) -> int:
    """Find the latest version by exponential search.

    Versions are contiguous, so there is no need to list a long commit history.
    """

    def is_missing(version: int) -> bool:
        return not table_dir.exists(_file_name(version))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )


def read_commit(table_dir: Folder, version: int | None = None) -> Commit:
    """Read the commit for ``version``, defaulting to the latest."""
    version = find_latest_version(table_dir) if version is None else version
    return (
        Commit(**json.loads(table_dir.read_text(_file_name(version))))
        if version
        else Commit()
    )


def publish_commit(table_dir: Folder, commit: Commit) -> None:
    """Publish a commit. Raises ``FileExistsError`` if another writer committed that version."""
    table_dir.publish_text(_file_name(commit.version), json.dumps(asdict(commit)))


def _file_name(version: int) -> str:
    return f"commit-{version:010d}.json"
