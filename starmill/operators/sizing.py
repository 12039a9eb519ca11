"""Size-based heuristics for broadcasting and repartitioning."""

from pyspark.sql import DataFrame

MAX_BROADCAST_ROWS = 1_000_000

# In practice, files this small hold far fewer distinct keys than the limit, so the count is skipped.
_TINY_BYTES = 32 << 10

# Processing this much compressed text outweighs the overhead of launching a task.
_BYTES_PER_TASK = 128 << 10

# Larger tables already have enough input splits.
_SMALL_BYTES = 32 << 20


def estimated_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate, which for a plain scan is the total file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a table with one row per key is within ``spark.sql.autoBroadcastJoinThreshold``.

    The estimate is of compressed bytes, so the rows of a table that passes are counted as well.
    """
    size_bytes = estimated_bytes(df)
    if size_bytes > df.sparkSession._jconf.autoBroadcastJoinThreshold():
        return False
    return size_bytes <= _TINY_BYTES or df.count() <= MAX_BROADCAST_ROWS


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table to parallelize expensive per-row work, such as parsing JSON."""
    size_bytes = estimated_bytes(df)
    num_partitions = min(
        size_bytes // _BYTES_PER_TASK, df.sparkSession.sparkContext.defaultParallelism
    )
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < _SMALL_BYTES
        else df
    )
