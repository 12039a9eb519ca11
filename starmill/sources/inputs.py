"""Read input tables with their declared schemas.

A source is one of:

- a directory containing ``<name>.parquet`` for each table, as a single file or a directory;
- a warehouse containing ``repos`` and ``sync_state``, so that reports can run on loaded data;
- a database table, which provides ``repos``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructType

from starmill.operators.sizing import estimated_bytes
from starmill.schemas import SCHEMAS, TABLE_KEYS
from starmill.sources.database import DatabaseTable
from starmill.sources.files import Folder
from starmill.sources.table import Table

Source = str | DatabaseTable


def input_path(source: Source, name: str) -> str:
    """Return the path of an input table's Parquet files."""
    if isinstance(source, DatabaseTable):
        raise ValueError(f"this job reads {name}, but a database holds only repos")
    return f"{source}/{name}.parquet"


def has_input(spark: SparkSession, source: Source, name: str) -> bool:
    """Return whether the table exists in the source."""
    if _find_stored_table(spark, source, name):
        return True
    return not isinstance(source, DatabaseTable) and Folder(spark, source).exists(
        f"{name}.parquet"
    )


def read_input(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    schema = SCHEMAS[name]
    if stored_table := _find_stored_table(spark, source, name):
        return stored_table.read().select(schema.names)
    return spark.read.schema(schema).parquet(input_path(source, name))


def read_optional_input(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read an input table, or return an empty DataFrame if it is missing (e.g. on a first run)."""
    if has_input(spark, source, name):
        return read_input(spark, source, name)
    return empty_dataframe(spark, SCHEMAS[name])


def input_bytes(spark: SparkSession, source: Source, name: str) -> int:
    """Estimate an input table's size in bytes; return 0 if it is missing or in a database."""
    if isinstance(source, DatabaseTable):
        return 0
    return estimated_bytes(read_optional_input(spark, source, name))


def stream_input(
    spark: SparkSession, source: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a file stream, including files that arrive later."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source rejects a path to a single file, but accepts a glob that matches one.
    return reader.parquet(input_path(source, "{" + name + "}"))


def with_origin(df: DataFrame) -> DataFrame:
    """Add ``origin``, a hash of file name and row index, to a DataFrame read directly from files.

    It distinguishes duplicate rows and, unlike a random number, is stable across task retries.
    """
    return df.withColumn(
        "origin", xxhash64("_metadata.file_name", "_metadata.row_index")
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the query planner knows is empty."""
    return spark.read.schema(schema).parquet()


def _find_stored_table(
    spark: SparkSession, source: Source, name: str
) -> Table | DatabaseTable | None:
    if isinstance(source, DatabaseTable):
        return source if name == "repos" else None
    if name not in TABLE_KEYS:
        return None
    table = Table(spark, f"{source}/{name}", TABLE_KEYS[name])
    return table if table.exists() else None
