"""Tests for the SQL dialects whose JDBC drivers are not bundled with Spark.

Statements run in-process: SQLite's on SQLite, and PostgreSQL's on DuckDB, which shares its syntax.
"""

import sqlite3
from contextlib import closing

import duckdb
import pytest

from starmill.schemas import NUMBER_FIELDS, REPO_FIELDS
from starmill.sources.dialects import DIALECTS
from tests.rows import repo, utc

TIME_TEXT = "2025-03-04T05:06:07.000001Z"


@pytest.mark.parametrize(
    ("name", "connect", "stored_time"),
    [
        ("sqlite", sqlite3.connect, TIME_TEXT),
        ("postgresql", duckdb.connect, utc(2025, 3, 4, 5, 6, 7, 1)),
    ],
    ids=["sqlite", "postgresql"],
)
def test_staged_batch_upsert_is_idempotent(name, connect, stored_time):
    dialect = DIALECTS[name]
    text_columns = set(REPO_FIELDS) - set(NUMBER_FIELDS)
    columns = [*REPO_FIELDS, "batch", "copy"]
    columns_ddl = ", ".join(
        f'"{column}" {"TEXT" if column in text_columns else "BIGINT"}'
        for column in columns
    )
    staged = [
        (1, "old", 0, 5),
        (2, "kept", 0, 6),
        (1, None, 1, 7),
        (1, None, 1, 8),
        (3, "", 2, 9),
    ]

    with closing(connect(":memory:")) as connection:
        connection.execute(dialect.create_table("repos"))
        connection.execute(f"CREATE TABLE stage ({columns_ddl})")
        for repo_id, description, batch, copy in staged:
            row = repo(
                repo_id, description=description, created_at=None, updated_at=TIME_TEXT
            )
            placeholders = ", ".join("?" * len(columns))
            connection.execute(
                f"INSERT INTO stage VALUES ({placeholders})",
                [*row.values(), batch, copy],
            )
        for batch in (0, 1, 1):
            for statement in dialect.upsert_batch("repos", "stage"):
                connection.execute(statement, [batch])

        cursor = connection.execute(
            "SELECT id, description, updated_at FROM repos ORDER BY id"
        )
        assert cursor.fetchall() == [(1, None, stored_time), (2, "kept", stored_time)]
        assert connection.execute(dialect.id_after("repos", 1), [1]).fetchall() == [
            (2,)
        ]
