"""JDBC access to the repository table in a relational database.

Spark's JDBC writer cannot upsert, so the executors append rows to a staging table in parallel.
The database then merges them into the target table, one transaction per batch.
"""

import logging
import re
import uuid
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise
from urllib.parse import urlsplit

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    monotonically_increasing_id,
    reflect,
    xxhash64,
)

from starmill.functions.times import format_time, parse_time
from starmill.schemas import NUMBER_FIELDS, REPO_FIELDS, TIME, TIME_FIELDS
from starmill.session import is_local
from starmill.sources.dialects import DIALECTS, Dialect
from starmill.sources.files import scratch_path

log = logging.getLogger(__name__)

DEFAULT_BATCH_SIZE = 10_000

_MIN_ROWS_PER_READER = 2_000

# Derby would otherwise write a log into the working directory, and cache only a few megabytes.
_EMBEDDED_SETTINGS = {
    "derby.stream.error.method": "java.io.OutputStream.nullOutputStream",
    "derby.storage.pageCacheSize": "4000",
}


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. The repr omits URL and properties, which may hold credentials."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Configure a new embedded Derby database in the driver JVM. Requires local mode."""
        location = urlsplit(scratch_path(spark, "database"))
        if not is_local(spark) or location.scheme not in ("", "file"):
            raise ValueError(
                "an embedded database needs local mode; name a database server"
            )
        system_properties = spark._jvm.System.getProperties()
        for key, value in _EMBEDDED_SETTINGS.items():
            system_properties.putIfAbsent(key, value)
        return cls(f"jdbc:derby:{location.path};create=true")

    @property
    def writers(self) -> int:
        """Maximum number of concurrent write transactions per table."""
        return self.connections if self.dialect.has_concurrent_upserts else 1

    @property
    def dialect(self) -> Dialect:
        """The SQL dialect inferred from the JDBC URL."""
        for name, dialect in DIALECTS.items():
            if self.url.startswith(f"jdbc:{name}:"):
                return dialect
        raise ValueError(f"expected a JDBC URL for one of: {', '.join(DIALECTS)}")


class DatabaseTable:
    """A database table with the ten repository fields and the primary key ``id``."""

    def __init__(self, spark: SparkSession, database: Database, name: str = "repos"):
        if not re.fullmatch(r"[A-Za-z_]\w*", name, re.ASCII):
            raise ValueError(f"not a plain table name: {name!r}")
        self.spark = spark
        self.database = database
        self.name = name

    def create_if_absent(self) -> None:
        """Create the table if it does not exist."""
        with self._connect() as conn:
            if not conn.has_table(self.name):
                conn.run(self.database.dialect.create_table(self.name))

    def upsert(self, repos: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE) -> None:
        """Upsert ``repos`` in atomic batches. The input must be unique by id."""
        staging_table = f"stage_{uuid.uuid4().hex}"
        with self._connect() as conn:
            try:
                self._stage(repos, staging_table, batch_size)
                conn.run(
                    f'CREATE INDEX {staging_table}_order ON {staging_table} ("batch", "id", "copy")'
                )
                with ThreadPoolExecutor(self.database.writers) as pool:
                    list(
                        pool.map(
                            partial(self._move_batches, staging_table),
                            range(self.database.writers),
                        )
                    )
            finally:
                if conn.has_table(staging_table):
                    conn.run(f"DROP TABLE {staging_table}")
        log.info("upserted into database table %s", self.name)

    def read(self) -> DataFrame:
        """Read the full table in parallel, partitioned into key ranges with equal row counts.

        Tables created by other tools may use narrower numeric types and naive UTC timestamps.
        """
        predicates = [
            _key_range_predicate(*bounds)
            for bounds in pairwise([None, *self._key_cuts(), None])
        ]
        options = {
            "fetchsize": str(DEFAULT_BATCH_SIZE),
            "preferTimestampNTZ": "true",
            "customSchema": ", ".join(f"{name} bigint" for name in NUMBER_FIELDS),
            **self.database.properties,
        }
        df = self.spark.read.jdbc(
            self.database.url, self.name, predicates=predicates, properties=options
        )
        ntz_cols = [name for name in TIME_FIELDS if df.schema[name].dataType != TIME]
        return df.withColumns(
            {name: parse_time(col(name).cast("string")) for name in ntz_cols}
        )

    def _stage(self, repos: DataFrame, staging_table: str, batch_size: int) -> None:
        # A task retried after committing stages its rows twice. The random ``copy`` column
        # distinguishes the duplicates; Spark's own random functions would repeat values on retry.
        staged_df = repos.select(*REPO_FIELDS).withColumns(
            {
                **{name: format_time(col(name)) for name in TIME_FIELDS},
                "batch": call_function(
                    "div", monotonically_increasing_id(), lit(batch_size)
                ),
                "copy": xxhash64(reflect(lit("java.util.UUID"), lit("randomUUID"))),
            }
        )
        options = {
            **self.database.properties,
            "numPartitions": str(self.database.connections),
        }
        staged_df.write.jdbc(
            self.database.url, staging_table, mode="append", properties=options
        )

    def _move_batches(self, staging_table: str, writer_index: int) -> None:
        """Upsert the staged batches assigned to one writer. No two batches share an id."""
        statements = self.database.dialect.upsert_batch(self.name, staging_table)
        next_batch_sql = f'SELECT MIN("batch") FROM {staging_table} WHERE "batch" > ?'
        with self._connect() as conn:
            batch_id = -1
            while (batch_id := conn.number(next_batch_sql, batch_id)) is not None:
                if batch_id % self.database.writers == writer_index:
                    conn.run(*statements, parameter=batch_id)

    def _key_cuts(self) -> list[int]:
        with self._connect() as conn:
            row_count = conn.number(f"SELECT COUNT(*) FROM {self.name}")
            num_readers = max(
                1, min(self.database.connections, row_count // _MIN_ROWS_PER_READER)
            )
            next_bound_sql = self.database.dialect.id_after(
                self.name, row_count // num_readers
            )
            bounds = [-(2**63)]
            while (
                len(bounds) < num_readers
                and (bound := conn.number(next_bound_sql, bounds[-1])) is not None
            ):
                bounds.append(bound)
        return bounds[1:]

    @contextmanager
    def _connect(self) -> Iterator["_Link"]:
        java = self.spark._jvm.java
        url = self.database.url
        properties = java.util.Properties()
        properties.update(self.database.properties)
        # ``getConnection`` would leak the URL, including the password, in its error message.
        connection = java.sql.DriverManager.getDriver(url).connect(url, properties)
        try:
            yield _Link(connection)
        finally:
            connection.close()


class _Link:
    """A JDBC connection wrapper for executing SQL statements, not for transferring table data."""

    def __init__(self, connection: JavaObject):
        self._connection = connection

    def run(self, *statements: str, parameter: int | None = None) -> None:
        """Execute statements in a single transaction."""
        self._connection.setAutoCommit(False)
        try:
            for sql in statements:
                with self._prepared(sql, parameter) as statement:
                    statement.executeUpdate()
            self._connection.commit()
        finally:
            self._connection.rollback()
            self._connection.setAutoCommit(True)

    def number(self, sql: str, parameter: int | None = None) -> int | None:
        """Execute a scalar query and return its value, or None if there is no result."""
        with self._prepared(sql, parameter) as statement:
            result_set = statement.executeQuery()
            return result_set.getObject(1) if result_set.next() else None

    def has_table(self, name: str) -> bool:
        metadata = self._connection.getMetaData()
        normalized_name = (
            name.upper() if metadata.storesUpperCaseIdentifiers() else name.lower()
        )
        matches = metadata.getTables(
            None, self._connection.getSchema(), normalized_name, None
        )
        try:
            # ``getTables`` treats underscores as wildcards, so compare the returned names.
            while matches.next():
                if matches.getString("TABLE_NAME").lower() == name.lower():
                    return True
            return False
        finally:
            matches.close()

    @contextmanager
    def _prepared(self, sql: str, parameter: int | None) -> Iterator[JavaObject]:
        statement = self._connection.prepareStatement(sql)
        try:
            if parameter is not None:
                statement.setLong(1, parameter)
            yield statement
        finally:
            statement.close()


def _key_range_predicate(lower_bound: int | None, upper_bound: int | None) -> str:
    bounds = {">=": lower_bound, "<": upper_bound}
    conditions = [
        f'"id" {op} {bound}' for op, bound in bounds.items() if bound is not None
    ]
    return " AND ".join(conditions) or "1 = 1"
