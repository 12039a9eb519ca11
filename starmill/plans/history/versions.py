"""Version history of each repository in arrival order, starting with its existing row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct, unix_micros

from starmill.operators.windows import SlicedWindow, lead, max_before, lag, sum_before
from starmill.schemas import REPO_FIELDS, VALUE_FIELDS
from starmill.sources.inputs import read_input, with_origin
from starmill.sources.warehouse import Warehouse


def read_all_versions(spark: SparkSession, source: str) -> DataFrame:
    """Union the updates with the existing rows, which have no arrival time and so sort first."""
    updates_df = with_origin(read_input(spark, source, "repo_updates"))
    return updates_df.unionByName(
        read_input(spark, source, "repos"), allowMissingColumns=True
    )


def repo_history(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history table that preserves the versions the upsert overwrites.

    A row starts a new version only if it differs from the previous row, so duplicates are ignored.
    ``valid_from`` is null for the existing row, and ``valid_to`` is null for the current version.
    """
    all_versions_df = read_all_versions(spark, source)
    window = _arrival_window(all_versions_df)
    values = struct(*VALUE_FIELDS)
    lagged_df = window.scan(all_versions_df, before=lag(values))
    changed_df = lagged_df.filter(~values.eqNullSafe(col("before"))).drop("before")
    versions_df = window.scan(
        window.ready_to_scan(changed_df),
        earlier=sum_before(lit(1)),
        valid_to=lead(col("fetched_at")),
    )
    history_df = versions_df.select(
        *REPO_FIELDS,
        (col("earlier") + 1).alias("version_number"),
        col("fetched_at").alias("valid_from"),
        "valid_to",
    )
    history_table = Warehouse(spark, warehouse).table("silver/repo_history")
    history_table.replace(history_df)
    return history_table.read()


def stale_overwrites(spark: SparkSession, source: str) -> DataFrame:
    """Find late-arriving updates that would overwrite a newer version of a repository.

    ``is_last`` marks those that a plain upsert would keep.
    """
    versions_df = read_all_versions(spark, source)
    scanned_df = _arrival_window(versions_df).scan(
        versions_df,
        newest_known_at=max_before(col("updated_at")),
        next_update=lead(col("update_id")),
    )
    is_last_occurrence = ~col("next_update").eqNullSafe(col("update_id"))
    return scanned_df.filter(
        is_last_occurrence & (col("updated_at") < col("newest_known_at"))
    ).select(
        "update_id",
        "id",
        "updated_at",
        "newest_known_at",
        isnull("next_update").alias("is_last"),
    )


def _arrival_window(versions_df: DataFrame) -> SlicedWindow:
    """Order each id's rows by arrival. Duplicates are adjacent; ``origin`` lets them span slices."""
    order_by = [unix_micros("fetched_at"), col("update_id"), col("origin")]
    return SlicedWindow(versions_df, ["id"], order_by)
