"""Lineage of repositories linked by shared current or former names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from starmill.functions.text import fold_case
from starmill.operators.components import connected_components
from starmill.operators.joins import join_dimension
from starmill.plans.history.versions import read_all_versions
from starmill.sources.files import materialize


def name_lineage(spark: SparkSession, source: str) -> DataFrame:
    """Group the repositories that ever shared a full name, through renames and name reuse.

    Each id gets its connected component's lowest id as ``lineage_id`` and size as ``lineage_size``.
    """
    versions_df = read_all_versions(spark, source)
    components_df = connected_components(
        _shared_name_edges(versions_df)
    ).withColumnRenamed("node", "id")
    lineages_df = components_df.groupBy("component").agg(
        F.min("id").alias("lineage_id"), count("*").alias("lineage_size")
    )
    repo_lineages_df = join_dimension(
        components_df, lineages_df, ["component"], spread_by=["id"]
    )
    ids_df = versions_df.select("id").distinct()
    return ids_df.join(repo_lineages_df, "id", "left").select(
        "id",
        coalesce("lineage_id", "id").alias("lineage_id"),
        coalesce("lineage_size", lit(1)).alias("lineage_size"),
    )


def _shared_name_edges(versions_df: DataFrame) -> DataFrame:
    """Build edges (a, b) from each id sharing a name to the lowest such id, not between all pairs."""
    named_df = versions_df.filter(col("full_name") != "").withColumn(
        "name", fold_case(col("full_name"))
    )
    id_ranges_df = named_df.groupBy("name").agg(
        F.min("id").alias("b"), F.max("id").alias("highest")
    )
    shared_names_df = materialize(
        id_ranges_df.filter(col("b") < col("highest")).drop("highest"), "shared-names"
    )
    joined_df = join_dimension(
        named_df, shared_names_df, ["name"], spread_by=["id", "origin"]
    )
    return joined_df.select(col("id").alias("a"), "b")
