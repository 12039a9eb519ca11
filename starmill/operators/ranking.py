"""Ranking and row numbering without sorting a whole group in one task.

A row's rank is 1 plus the number of rows in its group with a higher score, so ties share a rank
and leave gaps; null scores rank last. Since rank depends only on the row count per score, ranks
are computed from those counts and joined back, and the input rows are never sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, lit, row_number

from starmill.functions.numbers import descending_sort_keys
from starmill.operators.joins import join_dimension
from starmill.operators.windows import SLICE, SlicedWindow, sum_before
from starmill.sources.files import materialize


def with_rank(
    df: DataFrame,
    group_by: Sequence[str],
    score_col: str,
    rank_col: str,
    id_col: str = "id",
) -> DataFrame:
    """Add ``rank_col``, each row's rank within its group by the bigint ``score_col``, descending."""
    score_counts_df = materialize(
        df.groupBy(*group_by, score_col).count(), "score-counts"
    )
    score_window = SlicedWindow(
        score_counts_df, group_by, descending_sort_keys(col(score_col))
    )
    ranks_df = score_window.scan(
        score_counts_df, ahead=sum_before(col("count"))
    ).select(*group_by, score_col, (col("ahead") + 1).cast("int").alias(rank_col))
    return _join_ranks(df, ranks_df, [*group_by, score_col], id_col)


def filter_top_ranked(
    df: DataFrame,
    group_by: Sequence[str],
    score_col: str,
    rank_col: str,
    max_rank: int,
    id_col: str = "id",
) -> DataFrame:
    """Return the rows whose rank within their group is at most ``max_rank``, including all ties."""
    score_window = Window.partitionBy(*group_by).orderBy(desc_nulls_last(score_col))
    score_counts_df = df.groupBy(*group_by, score_col).count()
    # Catalyst applies this limit in every task before the shuffle by group.
    top_scores_df = score_counts_df.withColumn(
        "level", row_number().over(score_window)
    ).filter(col("level") <= max_rank)
    preceding_count = F.sum("count").over(score_window) - col("count")
    qualifying_df = top_scores_df.withColumn("ahead", preceding_count).filter(
        col("ahead") < max_rank
    )
    ranks_df = qualifying_df.select(
        *group_by, score_col, (col("ahead") + 1).cast("int").alias(rank_col)
    )
    return _join_ranks(df, ranks_df, [*group_by, score_col], id_col)


def with_row_number(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add a 1-based row number as ``place``. ``order_by`` must be bigint expressions with no ties."""
    numbered_df = SlicedWindow(df, [], order_by).scan(df, place=sum_before(lit(1)))
    return numbered_df.withColumn("place", col("place") + 1).drop(SLICE)


def get_top_n(df: DataFrame, order_by: Sequence[Column], limit: int) -> DataFrame:
    """Return the first ``limit`` rows with a 1-based ``place``. Each task keeps only that many."""
    top_df = df.orderBy(*order_by).limit(limit)
    return top_df.withColumn("place", row_number().over(Window.orderBy(*order_by)))


def _join_ranks(
    df: DataFrame, ranks_df: DataFrame, on: Sequence[str], id_col: str
) -> DataFrame:
    # Materialize the ranks first so that the join strategy is based on their actual size.
    return join_dimension(df, materialize(ranks_df, "ranks"), on, spread_by=[id_col])
