"""Compare each repository's state at two points in time, usually before and after a load."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from starmill.clock import DEFAULT_AS_OF, FRESHNESS_WINDOW
from starmill.functions.repos import language_or_unknown, star_tier
from starmill.functions.text import concat_matching_names
from starmill.operators.ranking import filter_top_ranked
from starmill.plans.history.versions import read_all_versions
from starmill.plans.ingest.loading import last_arrivals
from starmill.plans.layers.gold import TOP_N
from starmill.schemas import REPO_FIELDS, UPDATE_ARRIVAL_ORDER, VALUE_FIELDS
from starmill.sources.files import materialize
from starmill.sources.inputs import read_input


def upsert_change_feed(spark: SparkSession, source: str) -> DataFrame:
    """Return a load's inserts, and its updates with their changed fields, excluding no-op updates."""
    existing_df = read_input(spark, source, "repos").select(
        "id", struct(*VALUE_FIELDS).alias("old")
    )
    joined_df = last_arrivals(read_input(spark, source, "repo_updates")).join(
        existing_df, "id", "left"
    )
    old_values = col("old")
    changed_fields = concat_matching_names(
        {name: ~col(name).eqNullSafe(old_values[name]) for name in VALUE_FIELDS}
    )
    return joined_df.filter(~struct(*VALUE_FIELDS).eqNullSafe(old_values)).select(
        when(old_values.isNull(), "insert").otherwise("update").alias("change_type"),
        when(old_values.isNotNull(), changed_fields).alias("changed_fields"),
        *REPO_FIELDS,
    )


def star_tier_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Count repositories by star tier before and after a load; inserted ones start as ``new``."""
    states_df = _get_before_after_load(spark, source, ["stargazers_count"])
    tier_before = when(isnull("before"), "new").otherwise(
        star_tier("before.stargazers_count")
    )
    return states_df.groupBy(
        tier_before.alias("tier_before"),
        star_tier("after.stargazers_count").alias("tier_after"),
    ).agg(count("*").alias("repo_count"))


def top_repos_changes(
    spark: SparkSession, source: str, *, top: int = TOP_N
) -> DataFrame:
    """Return repositories that entered, left or moved within each language's top ranks in a load."""
    states_df = _get_before_after_load(spark, source, ["language", "stargazers_count"])
    snapshots_df = (
        materialize(states_df, "load-states")
        .unpivot("id", ["before", "after"], "moment", "state")
        .filter(isnotnull("state"))
        .select(
            "id",
            "moment",
            language_or_unknown("state.language"),
            "state.stargazers_count",
        )
    )
    top_ranked_df = filter_top_ranked(
        snapshots_df, ["moment", "language"], "stargazers_count", "rank", top
    )

    def get_rank_at(snapshot: str) -> Column:
        return F.max(when(col("moment") == snapshot, col("rank"))).alias(
            f"rank_{snapshot}"
        )

    ranks_df = top_ranked_df.groupBy("language", "id").agg(
        get_rank_at("before"), get_rank_at("after")
    )
    rank_before = col("rank_before")
    rank_after = col("rank_after")
    movement = (
        when(rank_before.isNull(), "entered")
        .when(rank_after.isNull(), "left")
        .otherwise("moved")
    )
    return ranks_df.filter(~rank_before.eqNullSafe(rank_after)).withColumn(
        "movement", movement
    )


def trending_repos(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    top: int = TOP_N,
) -> DataFrame:
    """Find each language's repositories that gained the most stars in the last seven days."""

    def is_known_at(cutoff: datetime) -> Column:
        return isnull("fetched_at") | (col("fetched_at") < cutoff)

    before = _state(["stargazers_count"], is_known_at(as_of - FRESHNESS_WINDOW))
    after = _state(["language", "full_name", "stargazers_count"], is_known_at(as_of))
    states_df = (
        read_all_versions(spark, source)
        .groupBy("id")
        .agg(before.alias("before"), after.alias("after"))
    )
    stars_before = col("before.stargazers_count")
    stars_after = col("after.stargazers_count")
    gains_df = states_df.filter(
        (stars_before >= 0) & (stars_after > stars_before)
    ).select(
        language_or_unknown("after.language"),
        "id",
        "after.full_name",
        "after.stargazers_count",
        (stars_after - stars_before).alias("star_gain"),
    )
    return filter_top_ranked(
        materialize(gains_df, "star-gains"), ["language"], "star_gain", "gain_rank", top
    )


def _get_before_after_load(
    spark: SparkSession, source: str, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` per id as structs ``before`` (null for a new id) and ``after`` the load."""
    before = _state(columns, isnull("update_id"))
    after = _state(columns, lit(True))
    return (
        read_all_versions(spark, source)
        .groupBy("id")
        .agg(before.alias("before"), after.alias("after"))
    )


def _state(columns: Sequence[str], condition: Column) -> Column:
    """Aggregate to the ``columns`` of the last-arriving row matching ``condition``; null if none."""
    return max_by(struct(*columns), when(condition, struct(*UPDATE_ARRIVAL_ORDER)))
