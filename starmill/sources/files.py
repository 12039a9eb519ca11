"""Utilities for Hadoop-compatible file systems and the cluster's shared scratch space."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit

from starmill.functions.numbers import conditional_counts
from starmill.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_materialized: ContextVar[list[str]] = ContextVar("materialized")


class Folder:
    """A directory that may not exist yet. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        jvm_path = self._path_class(str(path))
        self._files = jvm_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self._files.makeQualified(jvm_path).toString().rstrip("/")

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether a file or directory exists."""
        return self._files.exists(self._locate(name))

    def matching(self, pattern: str) -> list[str]:
        """List the names of the entries that match a glob pattern."""
        statuses = self._files.globStatus(self._locate(pattern)) or []
        return [status.getPath().getName() for status in statuses]

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._files.getContentSummary(self._locate(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._locate(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create or overwrite a small UTF-8 file."""
        stream = self._files.create(self._locate(name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        self.write_text(temp_name, text)
        if self.exists(name) or not self._files.rename(
            self._locate(temp_name), self._locate(name)
        ):
            raise FileExistsError(self / name)

    def _locate(self, name: str) -> JavaObject:
        return self._path_class(self / name)

    def _remove(self) -> None:
        self._files.delete(self._path_class(self.path), True)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that all executors can access and survives executor loss."""
    return f"{_scratch_root(spark).rstrip('/')}/starmill/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` as Parquet in the scratch space and read it back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, it also preserves
    column pruning and gives the planner accurate size statistics. The files are kept because the
    result may be read later; to clean up, run a job and use its result in ``temporary_scratch``.
    """
    path = scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    _materialized.get([]).append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the directories that ``materialize`` created within this context."""
    created_paths: list[str] = []
    token = _materialized.set(created_paths)
    try:
        yield
    finally:
        _materialized.reset(token)
        for path in created_paths:
            Folder(spark, path)._remove()


class RowCounter:
    """Collects row counts as observed metrics during a write, avoiding a second pass."""

    def __init__(self) -> None:
        self._observation = Observation()

    def watch(self, rows: DataFrame, **conditions: Column) -> DataFrame:
        """Observe the total row count as ``rows`` and each condition's count under its name."""
        return rows.observe(
            self._observation, *conditional_counts({"rows": lit(True), **conditions})
        )

    def __getitem__(self, name: str) -> int:
        """Return a count after the write. Spark reports no metrics for a plan known to be empty."""
        return self._observation.get.get(name, 0)


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starmill-"))
    return sc.getCheckpointDir()
