"""Comparing results with DuckDB's and with each other."""

import json
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from starmill.schemas import SCHEMAS

# Results of logarithms and regressions, which engines compute in different orders.
_APPROXIMATE_COLUMNS = {"fork_factor", "log_stars", "log_forks"}


def run_duckdb(source: str, statement: str) -> pa.Table:
    """The result of a statement over the tables of a source folder."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(source, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def records(rows: DataFrame) -> list[dict]:
    """The rows as dictionaries, with times as instants in UTC."""
    return _cast_to_utc(rows.toArrow()).to_pylist()


def sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """The rows, or some of their columns, in ascending order with nulls first."""
    return sort_rows(
        tuple(row.values()) for row in records(rows.select(*columns or "*"))
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_matches(actual: DataFrame, expected: pa.Table) -> None:
    """The same columns, types and rows, in any row order."""
    table = actual.toArrow()
    assert _schema_signature(table) == _schema_signature(expected)
    assert table.num_rows == expected.num_rows
    for got, wanted in zip(_normalize_rows(table), _normalize_rows(expected)):
        for name, one, other in zip(table.column_names, got, wanted):
            is_close = name in _APPROXIMATE_COLUMNS and math.isclose(
                one, other, rel_tol=1e-9
            )
            assert is_close or one == other, f"{name} differs in {got} and {wanted}"


def _cast_to_utc(table: pa.Table) -> pa.Table:
    fields = [
        (
            field.with_type(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [(column.name, str(column.type).split("[")[0]) for column in table.schema]


def _normalize_rows(table: pa.Table) -> list[tuple]:
    # The payload of a record from a page is JSON of equal value, in any formatting.
    has_page_records = "pos" in table.column_names

    def plain(name: str, value: object) -> object:
        if name == "payload" and has_page_records:
            return json.dumps(
                json.loads(value, parse_float=_parse_number), sort_keys=True
            )
        return value

    rows = _cast_to_utc(table).to_pylist()
    return sort_rows(tuple(plain(*cell) for cell in row.items()) for row in rows)


def _parse_number(text: str) -> float:
    return int(float(text)) if float(text).is_integer() else float(text)
