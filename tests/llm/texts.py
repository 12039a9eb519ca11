"""Helpers for building small test corpora. All texts are synthetic, some deliberately malformed."""

from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmill.llm.corpus import SCHEMAS

SYLLABLES = {
    "north": "ka tu mi ro sen lo pa vi der an".split(),
    "south": "zé qui bou ça gna è eux cho il fa".split(),
    "east": "ко ша ни ду жи ла ве ты".split(),
}

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " \t\r\n\x0b\x0c",
        "a",
        "A b",
        "!!! 123 ...",
        "\x00\x1f\x7f nul\x00inside",
    ),
    *("İstanbul K ÉCOLE ΟΔΟΣ", "no\xa0break　wide\x85next", "\U0001f600 é ́"),
    *("x" * 70_000, "same " * 300, "it's <|endoftext|> 'll"),
]

# Column names that collide with the operators' internal columns.
COLLIDING_COLUMNS = (
    "row",
    "key",
    "hash",
    "item",
    "group",
    "utf8",
    "_salt",
    "dotted.name",
    "tick`ed",
)


def words(count: int, seed: object, language: str = "north") -> list[str]:
    rng = Random(repr(seed))
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_text(count: int, seed: object, language: str = "north") -> str:
    return " ".join(words(count, seed, language))


def arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, "doc_id bigint, text string", rows)


def with_colliding_columns(rows: DataFrame, *output_columns: str) -> DataFrame:
    """Add sentinel columns named after internal columns and the uppercased ``output_columns``."""
    names = [*COLLIDING_COLUMNS, *(name.upper() for name in output_columns)]
    return rows.select("*", *(lit("mine").alias(name) for name in names))


def assert_colliding_columns_preserved(rows: list[dict], *output_columns: str) -> None:
    assert all(row[name] == "mine" for row in rows for name in COLLIDING_COLUMNS)
    assert not {name.upper() for name in output_columns} & set(rows[0])


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    """Write the corpus tables as Parquet and return the folder path. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)
