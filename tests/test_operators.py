"""Tests comparing skew-resistant operators with reference implementations on data with hot keys."""

from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc_nulls_last,
    isnotnull,
    lit,
    sort_array,
    spark_partition_id,
    when,
    xxhash64,
)

from starmill.operators.components import connected_components
from starmill.operators.joins import join_dimension
from starmill.operators.latest import get_latest_records
from starmill.operators.ranking import with_row_number, with_rank, filter_top_ranked
from starmill.operators.sizing import MAX_BROADCAST_ROWS, fits_broadcast
from starmill.operators.windows import (
    SLICE,
    SlicedWindow,
    lead,
    max_before,
    lag,
    sum_before,
)
from tests.compare import sorted_tuples


def make_skewed_df(spark, num_rows):
    """Build rows with tied and null scores, a third each in the null and ``hot`` groups."""
    groups = array(lit(None), lit("hot"), (col("id") % 97).cast("string"))
    score = when(col("id") % 50 != 0, xxhash64("id") % num_rows)
    return spark.range(num_rows).withColumns(
        {"group": groups[col("id") % 3], "score": score}
    )


def largest_share(df):
    partition_sizes = [
        size for _, size in sorted_tuples(df.groupBy(spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_get_latest_records_selects_whole_row_and_ranks_nulls_lowest(spark):
    arrow_table = pa.table(
        {"key": [1, 1, 1, 2], "at": [None, 2, 1, None], "value": ["a", None, "c", "d"]}
    )
    latest_df = get_latest_records(
        spark.createDataFrame(arrow_table), ["key"], ["at"], ["value"]
    )
    assert sorted_tuples(latest_df) == [(1, None), (2, "d")]


def test_sliced_window_matches_native_window_and_bounds_slice_size(spark):
    df = make_skewed_df(spark, 6000)
    order_by = [col("score"), col("id")]
    window = Window.partitionBy("group").orderBy(*order_by)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.withColumns(
        {
            "total": coalesce(F.sum("score").over(preceding_window), lit(0)),
            "top": F.max("id").over(preceding_window),
            "before": F.lag("id").over(window),
            "after": F.lead("id").over(window),
        }
    )
    sliced_df = SlicedWindow(df, ["group"], order_by).scan(
        df,
        total=sum_before(col("score")),
        top=max_before(col("id")),
        before=lag(col("id")),
        after=lead(col("id")),
    )
    assert sorted_tuples(sliced_df.drop(SLICE)) == sorted_tuples(expected_df)
    assert max(sorted_tuples(sliced_df.groupBy("group", SLICE).count(), "count")) < (
        500,
    )


def test_second_scan_propagates_values_across_empty_slices(spark):
    df = make_skewed_df(spark, 6000)
    order_by = [col("id")]
    window = SlicedWindow(df, ["group"], order_by)
    filtered_df = window.scan(df, place=sum_before(lit(1))).filter(
        col("place") % 700 == 0
    )
    native_lead = F.lead("id").over(Window.partitionBy("group").orderBy("id"))
    sliced_df = window.scan(filtered_df, after=lead(col("id")))
    assert sorted_tuples(sliced_df, "id", "after") == sorted_tuples(
        filtered_df.withColumn("after", native_lead), "id", "after"
    )


def test_balanced_groups_are_not_sliced(spark):
    df = spark.range(6000).withColumn("group", col("id") % 20)
    result_df = SlicedWindow(df, ["group"], [col("id")]).scan(
        df, place=sum_before(lit(1))
    )
    assert SLICE not in result_df.columns


def test_rank_and_row_number_match_native_windows(spark):
    df = make_skewed_df(spark, 150_000)
    rank = F.rank().over(Window.partitionBy("group").orderBy(desc_nulls_last("score")))
    row_number = F.row_number().over(Window.orderBy("score", "id"))
    ranked_df = with_rank(df, ["group"], "score", "rank")
    numbered_df = with_row_number(df, [col("score"), col("id")])
    assert sorted_tuples(ranked_df, "id", "rank") == sorted_tuples(
        df.select("id", rank)
    )
    assert sorted_tuples(numbered_df) == sorted_tuples(
        df.withColumn("place", row_number)
    )


def test_filter_top_ranked_includes_ties(spark):
    tied_score = when(col("group") == "hot", 5).when(
        isnotnull("group"), col("score") % 4
    )
    df = make_skewed_df(spark, 3000).withColumn("score", tied_score)
    rank = F.rank().over(Window.partitionBy("group").orderBy(desc_nulls_last("score")))
    expected_df = df.withColumn("rank", rank).filter(col("rank") <= 3)
    assert sorted_tuples(
        filter_top_ranked(df, ["group"], "score", "rank", 3)
    ) == sorted_tuples(expected_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_dimension_salts_hot_keys_when_broadcast_is_disabled(
    spark, set_conf, without_broadcasts, how
):
    set_conf("spark.sql.shuffle.partitions", 16)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = make_skewed_df(spark, 9000)
    labels = {None: "no group", "hot": "large", "5": "small", "absent": "unused"}
    dimension_df = spark.createDataFrame(
        pa.table({"group": [*labels], "label": [*labels.values()]})
    )

    joined_df = join_dimension(
        df, dimension_df, ["group"], how, spread_by=["id"], rows_per_salt=50
    )
    expected = [(*row, labels.get(row[1])) for row in sorted_tuples(df)]
    assert sorted_tuples(joined_df) == [
        row for row in expected if how == "left" or row[-1]
    ]
    assert largest_share(joined_df) < 0.15


def test_fits_broadcast_enforces_row_and_byte_limits(spark, set_conf):
    assert fits_broadcast(spark.range(MAX_BROADCAST_ROWS))
    assert not fits_broadcast(spark.range(MAX_BROADCAST_ROWS + 1))
    set_conf("spark.sql.autoBroadcastJoinThreshold", "1k")
    assert not fits_broadcast(spark.range(1000))


def test_connected_components_match_set_union_reference(spark):
    rng = Random(3)
    chain_edges = [(node, node + 1) for node in range(-100, 100)]
    star_edges = [(2**63 - 1, node) for node in range(1000, 1100)]
    random_edges = [
        (rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)
    ]
    edges = [*chain_edges, *star_edges, *star_edges, *random_edges, (5000, 5000)]
    groups = []
    for endpoints in (set(edge) for edge in edges if edge[0] != edge[1]):
        overlapping = [group for group in groups if group & endpoints]
        groups = [group for group in groups if not group & endpoints] + [
            endpoints.union(*overlapping)
        ]

    edge_table = pa.table(dict(zip("ab", zip(*edges))))
    components_df = connected_components(spark.createDataFrame(edge_table))
    members_df = components_df.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert [nodes for (nodes,) in sorted_tuples(members_df, "nodes")] == sorted(
        map(sorted, groups)
    )
