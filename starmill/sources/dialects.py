"""Dialect-specific SQL for maintaining the repository table in each supported database."""

from typing import NamedTuple

from starmill.schemas import (
    BIGINT,
    NOT_NULL_FIELDS,
    REPO_FIELDS,
    REPO_TYPES,
    TEXT,
    TIME,
    TIME_FIELDS,
    VALUE_FIELDS,
)


class Dialect(NamedTuple):
    """Database-specific column types and SQL syntax."""

    text: str
    time: str
    has_on_conflict: bool = True
    has_concurrent_upserts: bool = False
    one_row_after: str = "OFFSET {} ROWS FETCH FIRST 1 ROW ONLY"

    def create_table(self, table: str) -> str:
        """Build the DDL for a table with the ten repository fields and the primary key ``id``."""
        sql_types = {BIGINT: "BIGINT", TEXT: self.text, TIME: self.time}
        column_defs = ", ".join(
            f'"{name}" {sql_types[data_type]}'
            + (" NOT NULL" if name in NOT_NULL_FIELDS else "")
            for name, data_type in REPO_TYPES.items()
        )
        return f'CREATE TABLE {table} ({column_defs}, PRIMARY KEY ("id"))'

    def upsert_batch(self, table: str, staging_table: str) -> list[str]:
        """Build statements that upsert staged batch ``?``, keeping the lowest ``copy`` per id."""
        columns = ", ".join(f'"{name}"' for name in REPO_FIELDS)
        values = ", ".join(
            f'CAST(s."{name}" AS {self.time})' if name in TIME_FIELDS else f's."{name}"'
            for name in REPO_FIELDS
        )
        insert_sql = (
            f"INSERT INTO {table} ({columns}) SELECT {values} FROM {staging_table} s"
            f' WHERE s."batch" = ? AND s."copy" = (SELECT MIN(twin."copy") FROM {staging_table} twin'
            ' WHERE twin."batch" = s."batch" AND twin."id" = s."id")'
        )
        if self.has_on_conflict:
            assignments = ", ".join(
                f'"{name}" = excluded."{name}"' for name in VALUE_FIELDS
            )
            return [f'{insert_sql} ON CONFLICT ("id") DO UPDATE SET {assignments}']
        staged_ids_sql = f'SELECT "id" FROM {staging_table} WHERE "batch" = ?'
        return [f'DELETE FROM {table} WHERE "id" IN ({staged_ids_sql})', insert_sql]

    def id_after(self, table: str, offset: int) -> str:
        """Build a query for the id that is ``offset`` rows after id ``?`` in key order."""
        offset_clause = self.one_row_after.format(offset)
        return f'SELECT "id" FROM {table} WHERE "id" >= ? ORDER BY "id" {offset_clause}'


# Keyed by JDBC subprotocol. Databases without a timezone-aware type store timestamps as ISO 8601
# text. JDBC would otherwise convert them via the JVM time zone, which is lossy at DST transitions.
DIALECTS = {
    "postgresql": Dialect(
        "TEXT", "TIMESTAMP WITH TIME ZONE", has_concurrent_upserts=True
    ),
    "sqlite": Dialect("TEXT", "TEXT", one_row_after="LIMIT 1 OFFSET {}"),
    "derby": Dialect("CLOB", "VARCHAR(32)", has_on_conflict=False),
}
