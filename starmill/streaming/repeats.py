"""Streaming deduplication that uses salting to handle skewed keys.

A plain streaming ``dropDuplicates`` sends all duplicates of a row to the same task.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod

_NUM_SALTS = 256


def limit_rows_per_key(df: DataFrame, *key_columns: str) -> DataFrame:
    """Keep at most 256 rows per key by deduplicating on the key plus a salt.

    The salt spreads a hot key across tasks. It is derived from ``origin``, which is then dropped.
    """
    salted = df.withColumn("origin", pmod("origin", lit(_NUM_SALTS)))
    return salted.dropDuplicates([*key_columns, "origin"]).drop("origin")


def deduplicate_by_key(df: DataFrame, *key_columns: str) -> DataFrame:
    """Keep the first row per key, holding only keys in state. Requires an ``origin`` column."""
    return limit_rows_per_key(df, *key_columns).dropDuplicates(list(key_columns))
