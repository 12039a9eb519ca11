"""Parquet directories bucketed by a key to avoid shuffling them in joins on that key.

Spark supports bucketing only through its catalog. Each directory is registered as an external table
just long enough to write or open it; dropping the table leaves the files in place.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BYTES_PER_BUCKET = 512 << 20

# Spark's default limit is 100,000.
_MAX_BUCKETS = 1 << 16


def bucket_count(size_bytes: int) -> int:
    """Return the bucket count for a data size. A power of two rarely changes as a table grows."""
    return min(1 << (size_bytes // BYTES_PER_BUCKET).bit_length(), _MAX_BUCKETS)


def write_bucketed(
    dfs: Sequence[DataFrame], path: str, keys: Sequence[str], num_buckets: int
) -> None:
    """Write the union of ``dfs`` as bucketed Parquet. Inputs bucketed this way are not shuffled."""
    union_df = reduce(
        DataFrame.union, (df.repartition(num_buckets, *keys) for df in dfs)
    )
    with _temp_catalog_table(union_df.sparkSession) as table:
        union_df.write.bucketBy(num_buckets, *keys).sortBy(*keys).saveAsTable(
            table, "parquet", path=path
        )


def read_bucketed(
    spark: SparkSession,
    schema: StructType,
    path: str,
    keys: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read a Parquet directory written by ``write_bucketed``."""
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_catalog_table(spark) as table:
        spark.sql(
            f"CREATE TABLE {table} ({schema.toDDL()}) USING parquet"
            f" CLUSTERED BY ({', '.join(keys)}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table)


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    table = f"starmill_{uuid.uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
