"""DataFrame helpers for adding result columns and running NumPy kernels on batches of texts."""

import os
import uuid
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmill.llm.arrays import batch_slices
from starmill.session import is_local

# A task processes this much text at a time (or one longer text), regardless of Spark's batch size.
CHUNK_BYTES = 2 << 20

# Takes a list of UTF-8 texts plus any extra Arrow columns, and returns the output schema's columns.
TextKernel = Callable[..., Sequence]


def with_struct_fields(rows: DataFrame, fields: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any existing columns with the same names."""
    temp_column = _temp_column_name()
    return _flatten_struct(rows.withColumn(temp_column, fields), temp_column)


def nest_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns``."""
    aliased = [column.alias(name) for name, column in columns.items()]
    return rows.select(struct("*").alias("row"), *aliased)


def unnest_columns(rows: DataFrame, *results: str | Column) -> DataFrame:
    """Undo ``nest_columns``, and add ``results`` as ``with_struct_fields`` does."""
    temp_column = _temp_column_name()
    return _flatten_struct(
        rows.select("row.*", struct(*results).alias(temp_column)), temp_column
    )


def row_key() -> Column:
    """Return a hash key that distinguishes documents even when ids are null or duplicated."""
    return xxhash64("doc_id", "text")


def with_kernel_columns(
    rows: DataFrame,
    kernel: TextKernel,
    schema: str,
    *extra_columns: str | Column,
    text: str = "text",
) -> DataFrame:
    """Add the columns of ``schema`` by running ``kernel``, which must return one row per text.

    Only the text and ``extra_columns`` are serialized to the Python workers.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_kernel(inputs: pa.Array) -> pa.Array:
        batches = _apply_in_chunks(kernel, inputs.flatten(), arrow_schema, CHUNK_BYTES)
        return (
            pa.Table.from_batches(batches, arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    add_package_to_workers(rows.sparkSession)
    # Nondeterministic, or the optimizer would copy the UDF into filters on its result and rerun it.
    kernel_udf = arrow_udf(apply_kernel, spark_schema).asNondeterministic()
    return with_struct_fields(rows, kernel_udf(struct(_to_utf8(text), *extra_columns)))


def flat_map_texts(
    rows: DataFrame,
    kernel: TextKernel,
    schema: str,
    *extra_columns: str | Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Flat-map batches of texts through ``kernel``, which may return any number of rows."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _apply_in_chunks(
                kernel, batch.columns, arrow_schema, chunk_bytes
            )

    add_package_to_workers(rows.sparkSession)
    return rows.select(_to_utf8("text"), *extra_columns).mapInArrow(
        apply_kernel, spark_schema
    )


def add_package_to_workers(spark: SparkSession) -> None:
    """Add this package to the ``PYTHONPATH`` of local workers. Clusters use ``--py-files``."""
    environment = spark.sparkContext.environment
    root = str(Path(__file__).parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if is_local(spark) and root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([root, *paths])


def _apply_in_chunks(
    kernel: TextKernel, columns: Sequence[pa.Array], schema: pa.Schema, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    texts, *extra_columns = columns
    for chunk in batch_slices(pc.binary_length(texts).to_numpy(), chunk_bytes):
        outputs = kernel(
            texts[chunk].to_pylist(), *(column[chunk] for column in extra_columns)
        )
        yield pa.record_batch(list(outputs), schema=schema)


def _to_utf8(text: str) -> Column:
    return coalesce(col(text), lit("")).cast("binary").alias("utf8")


def _temp_column_name() -> str:
    return f"result_{uuid.uuid4().hex}"


def _flatten_struct(rows: DataFrame, struct_name: str) -> DataFrame:
    return (
        rows.drop(*rows.schema[struct_name].dataType.names)
        .select("*", f"{struct_name}.*")
        .drop(struct_name)
    )
