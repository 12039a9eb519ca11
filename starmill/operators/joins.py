"""A skew-resistant many-to-one join, and a pushdown filter that prunes a join's scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from starmill.operators.sizing import fits_broadcast
from starmill.session import get_shuffle_partitions
from starmill.sources.files import materialize

# A join key with more rows than this is salted across several tasks.
ROWS_PER_SALT = 20_000

# Caps the broadcast list of hot keys. Any key beyond the cap holds under 0.01% of the rows and is
# joined without salting.
MAX_HOT_KEYS = 10_000

# Maximum number of keys in an IN-list filter. More would touch nearly every bucket anyway.
MAX_IN_LIST_KEYS = 1_000


def join_dimension(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Inner- or left-join ``fact_df`` to ``dimension_df``, which must have one row per join key.

    The join is null-safe. A dimension that passes ``fits_broadcast`` is broadcast.
    Otherwise hot keys are detected first, and their rows are salted across several tasks by the
    hash of ``spread_by``. This scans the join keys of ``fact_df`` twice.
    """
    if fits_broadcast(dimension_df):
        return _null_safe_join(fact_df, broadcast(dimension_df), on, how)

    hot_keys_df = _find_hot_keys(fact_df, on, rows_per_salt)
    num_salts = coalesce("_salts", lit(1))

    def with_salt_count(df: DataFrame) -> DataFrame:
        hashed_df = df.withColumn("_key_hash", xxhash64(*on))
        return hashed_df.join(broadcast(hot_keys_df), "_key_hash", "left").drop(
            "_key_hash"
        )

    salted_df = with_salt_count(fact_df).withColumn(
        "_salt", pmod(xxhash64(*spread_by), num_salts) + 1
    )
    replicated_df = with_salt_count(dimension_df).withColumn(
        "_salt", explode(sequence(lit(1), num_salts))
    )
    return _null_safe_join(
        salted_df.drop("_salts"), replicated_df.drop("_salts"), [*on, "_salt"], how
    ).drop("_salt")


def key_filter(keys_df: DataFrame, column: str) -> Column:
    """Build a pushdown predicate that matches every value of ``column`` in ``keys_df``.

    Small key sets use an IN list, which prunes buckets and row groups; large ones use a min/max
    range. Other values may also match, so the filter precedes a join and does not replace it.
    """
    key_values = [row[0] for row in keys_df.select(column).take(MAX_IN_LIST_KEYS + 1)]
    if len(key_values) <= MAX_IN_LIST_KEYS:
        return col(column).isin(key_values)
    return col(column).between(*keys_df.agg(F.min(column), F.max(column)).first())


def _find_hot_keys(df: DataFrame, on: Sequence[str], rows_per_salt: int) -> DataFrame:
    max_salts = 8 * get_shuffle_partitions(df.sparkSession)
    num_salts = least(ceil(col("count") / rows_per_salt), lit(max_salts))
    key_counts_df = df.groupBy(xxhash64(*on).alias("_key_hash")).count()
    hot_keys_df = key_counts_df.filter(col("count") > rows_per_salt).orderBy(
        desc("count")
    )
    salt_counts_df = hot_keys_df.limit(MAX_HOT_KEYS).select(
        "_key_hash", num_salts.alias("_salts")
    )
    return materialize(salt_counts_df, "hot-keys")


def _null_safe_join(
    fact_df: DataFrame, dimension_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {name: f"_dimension_{name}" for name in on}
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    return fact_df.join(
        dimension_df.withColumnsRenamed(key_aliases), conditions, how
    ).drop(*key_aliases.values())
