"""Per-feed watermarks: the timestamp up to which a feed's changes are known to be loaded."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from starmill.functions.times import format_time, parse_time
from starmill.operators.joins import join_dimension
from starmill.plans.ingest.extraction import is_search
from starmill.sources.inputs import read_input, read_optional_input, with_origin
from starmill.sources.warehouse import Warehouse


def parse_watermarks(state: DataFrame, output_column: str) -> DataFrame:
    """Return each ``feed`` with its watermark in ``output_column``, null if it cannot be parsed."""
    return state.select("feed", parse_time(col("synced_to")).alias(output_column))


def with_since(df: DataFrame, state: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Add the ``since`` watermark to rows with a feed and endpoint. Null means no lower bound."""
    joined = join_dimension(
        df, parse_watermarks(state, "since"), ["feed"], "left", spread_by=id_columns
    )
    return joined.withColumn("since", when(~is_search(), col("since")))


def is_new() -> Column:
    """Return a predicate for records updated at or after ``since``, or without a watermark.

    The bound is inclusive: loading a row twice is harmless, while a late-arriving row with the
    same timestamp as the watermark would otherwise be lost.
    """
    return isnull("since") | (col("updated_at") >= col("since"))


def get_latest_update_by_feed(updates: DataFrame, runs: DataFrame) -> DataFrame:
    """Return ``newest_updated_at`` for each ``feed`` that has updates."""
    latest_by_run = (
        updates.groupBy("run_id")
        .agg(F.max("updated_at").alias("newest"))
        .join(runs, "run_id")
    )
    return latest_by_run.groupBy("feed").agg(F.max("newest").alias("newest_updated_at"))


def incremental_slice(spark: SparkSession, source: str) -> DataFrame:
    """Select the updates that an incremental run loads, given each feed's watermark."""
    new_updates = _read_updates_with_since(spark, source).filter(is_new())
    return new_updates.select(
        "update_id", "id", "feed", "updated_at", "since"
    ).distinct()


def changes_behind_watermarks(spark: SparkSession, source: str) -> DataFrame:
    """List late-arriving changes older than their watermark, which only a full refresh would load.

    A repository is listed if a skipped update is newer than ``known_updated_at``, the latest
    ``updated_at`` across its stored row and the updates that an incremental run loads.
    """
    skipped_update = when(~is_new(), struct("updated_at", "update_id", "feed", "since"))
    known_updated_at = col("known_updated_at")
    return (
        _read_updates_with_since(spark, source)
        .unionByName(read_input(spark, source, "repos"), allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.max(skipped_update).alias("skipped"),
            F.max(when(is_new(), col("updated_at"))).alias("known_updated_at"),
        )
        .filter(
            isnotnull("skipped")
            & (
                known_updated_at.isNull()
                | (col("skipped.updated_at") > known_updated_at)
            )
        )
        .select("id", "skipped.*", known_updated_at)
    )


def advance_watermarks(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Advance each feed's watermark to its latest update. Watermarks never move backwards.

    Returns every feed's old and new watermark. Entries that do not advance are left untouched.
    """
    runs = read_input(spark, source, "sync_runs")
    state = Warehouse(spark, warehouse).stored_copy(source, "sync_state")
    old_watermarks = parse_watermarks(state.read(), "old_watermark")

    newest_updated_at = col("newest_updated_at")
    latest_updates = get_latest_update_by_feed(
        read_input(spark, source, "repo_updates"), runs
    )
    advanced_feeds = latest_updates.join(old_watermarks, "feed", "left").filter(
        isnull("old_watermark") | (newest_updated_at > col("old_watermark"))
    )
    state.merge(
        advanced_feeds.select("feed", format_time(newest_updated_at).alias("synced_to"))
    )

    watermarks = old_watermarks.join(
        parse_watermarks(state.read(), "new_watermark"), "feed", "right"
    )
    return watermarks.join(runs.select("feed").distinct(), "feed", "full")


def _read_updates_with_since(spark: SparkSession, source: str) -> DataFrame:
    updates = with_origin(read_input(spark, source, "repo_updates"))
    runs = read_input(spark, source, "sync_runs").select("run_id", "feed", "endpoint")
    updates_with_feed = join_dimension(
        updates, runs, ["run_id"], "left", spread_by=["origin"]
    )
    return with_since(
        updates_with_feed, read_optional_input(spark, source, "sync_state"), ["origin"]
    )
