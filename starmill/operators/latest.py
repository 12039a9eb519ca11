"""Deduplication that keeps the latest record per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, struct


def get_latest_records(
    df: DataFrame,
    key_columns: Sequence[str],
    order_by: Sequence[str | Column],
    columns: Sequence[str],
) -> DataFrame:
    """Return each key with the ``columns`` of its last row by ``order_by``; nulls sort first.

    Uses an aggregate rather than a window, so each task shuffles only one row per key, regardless
    of how many rows or duplicates the key has.
    """
    values = struct(*(name for name in columns if name not in key_columns))
    latest_df = df.groupBy(*key_columns).agg(
        max_by(values, struct(*order_by)).alias("_winner")
    )
    return latest_df.select(*key_columns, "_winner.*")
