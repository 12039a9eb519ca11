"""Corpus table readers, fold assignment and training data sampling."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    crc32,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from starmill.operators.joins import join_dimension
from starmill.operators.sizing import repartition_if_small
from starmill.sources.files import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

# Extra rows to sample, so that random variation does not leave a small sample below its target.
_OVERSAMPLE_ROWS = 100


def read_corpus(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read a corpus table from ``<source>/<table_name>.parquet``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{source}/{table_name}.parquet"
    )


def read_texts(spark: SparkSession, source: str) -> DataFrame:
    """Read ``doc_id`` and ``text`` for all documents, in enough partitions to use every core."""
    return repartition_if_small(read_corpus(spark, source, "documents")).select(
        "doc_id", "text"
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of the ``doc_id`` string, modulo ``num_folds``, equals ``fold``.

    A null id is in every fold, so it is always held out.
    """
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == fold, lit(True))


def balanced_sample(df: DataFrame, label_col: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows, round-robin across the values of ``label_col``.

    Rows are sampled by a hash of all their columns, so the result does not depend on partitioning.
    Each label is downsampled to about twice ``max_rows`` before any shuffle.
    """
    sample_key = shiftrightunsigned(xxhash64(*df.columns), 11) / float(1 << 53)
    keyed_df = df.withColumn("ticket", sample_key)
    fraction = (2 * max_rows + _OVERSAMPLE_ROWS) / approx_count_distinct("ticket")
    fractions_df = materialize(
        keyed_df.groupBy(label_col).agg(fraction.alias("share")), "label-shares"
    )
    joined_df = join_dimension(
        keyed_df, fractions_df, [label_col], spread_by=["ticket"]
    )
    sampled_df = joined_df.filter(col("ticket") < col("share")).distinct()
    rank_in_label = row_number().over(Window.partitionBy(label_col).orderBy("ticket"))
    interleaved_df = sampled_df.withColumn("turn", rank_in_label).orderBy(
        "turn", "ticket"
    )
    return interleaved_df.limit(max_rows).select(df.columns)
