"""Roll back the updates loaded from a faulty feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, max_by, struct, when

from starmill.operators.joins import join_dimension
from starmill.plans.ingest.loading import last_arrivals
from starmill.schemas import REPO_FIELDS, UPDATE_ARRIVAL_ORDER, VALUE_FIELDS
from starmill.sources.inputs import read_input, with_origin
from starmill.sources.table import DELETED
from starmill.sources.warehouse import Warehouse


def compute_rollback_corrections(
    repos_df: DataFrame, updates_df: DataFrame, faulty_runs_df: DataFrame
) -> DataFrame:
    """Compute the changes that revert the effects of the faulty runs on the loaded table.

    ``repos_df`` is the pre-load snapshot. The ``action`` is ``restore``, with the row from the
    remaining updates or from ``repos_df``, or ``delete`` for an id found only in the faulty runs.
    """
    run_flags_df = faulty_runs_df.select("run_id", lit(True).alias("is_faulty"))
    flagged_df = join_dimension(
        with_origin(updates_df), run_flags_df, ["run_id"], "left", spread_by=["origin"]
    )

    values = struct(*VALUE_FIELDS)
    arrival_order = struct(*UPDATE_ARRIVAL_ORDER)
    states_df = (
        flagged_df.unionByName(repos_df, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            max_by(values, arrival_order).alias("loaded"),
            max_by(values, when(isnull("is_faulty"), arrival_order)).alias("corrected"),
        )
    )
    action = when(isnull("corrected"), "delete").otherwise("restore")
    changed_df = states_df.filter(~col("loaded").eqNullSafe(col("corrected")))
    return changed_df.select(action.alias("action"), "id", "corrected.*")


def roll_back_feed(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    feed: str = "catalog"
) -> DataFrame:
    """Load the updates, then roll back those from ``feed`` in one commit and return the corrections.

    The corrections are also written to the ``audit/rollback`` table.
    """
    store = Warehouse(spark, warehouse)
    updates_df = read_input(spark, source, "repo_updates")
    repos_table = store.stored_copy(source, "repos")
    repos_table.merge(last_arrivals(updates_df))

    faulty_runs_df = read_input(spark, source, "sync_runs").filter(col("feed") == feed)
    audit_table = store.table("audit/rollback")
    audit_table.replace(
        compute_rollback_corrections(
            read_input(spark, source, "repos"), updates_df, faulty_runs_df
        )
    )
    corrections_df = audit_table.read()
    repos_table.merge(
        corrections_df.select(*REPO_FIELDS, (col("action") == "delete").alias(DELETED))
    )
    return corrections_df
