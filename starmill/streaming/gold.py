"""Gold tables maintained incrementally from the stream of typed updates."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnull, lit, struct

from starmill.functions.repos import STAR_TIERS
from starmill.operators.joins import key_filter
from starmill.operators.sizing import estimated_bytes
from starmill.plans.ingest.loading import last_arrivals
from starmill.plans.layers.gold import STATS_COLUMNS
from starmill.plans.layers.incremental import refresh_top_repos, refresh_totals
from starmill.sources.commits import Batch
from starmill.sources.files import materialize
from starmill.sources.inputs import read_input, stream_input
from starmill.sources.table import Table
from starmill.sources.warehouse import Warehouse
from starmill.streaming.runner import TriggerConfig, run_stream

MILESTONES = sorted(STAR_TIERS.values())


def stream_language_stats(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain language statistics over the latest version of every streamed repository."""
    store = Warehouse(spark, warehouse)
    columns = ["language", "stargazers_count", "forks_count"]
    totals = _run_live_table_stream(
        source, store, pace, "language_stats", columns, refresh_totals
    )
    return totals.select(*STATS_COLUMNS)


def stream_top_repos(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the top three repositories per language as star counts and languages change."""
    store = Warehouse(spark, warehouse)
    columns = ["language", "name", "stargazers_count"]
    return _run_live_table_stream(
        source, store, pace, "top_repos", columns, refresh_top_repos
    )


def stream_star_milestones(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Record when an existing repository first reaches each star tier above its baseline.

    Updates are ordered by event time, so a late update can move ``reached_at`` earlier. The
    baseline is a snapshot of star counts taken when the stream first starts. It is stored in a
    narrow table keyed by id, so each batch scans only the parts that may contain its repositories.
    """
    store = Warehouse(spark, warehouse)
    milestones = store.table("live/star_milestones")
    baseline = _read_baseline_stars(source, store)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        # Join after the aggregation, when even a hot id has only one row per milestone.
        was_below = isnull("had") | (col("had") < col("milestone"))
        batch_df = materialize(batch_df, "batch")
        reached = batch_df.join(
            baseline.filter(key_filter(batch_df, "id")), "id"
        ).filter(was_below)
        reached_at = col("first.updated_at").alias("reached_at")
        upserts = reached.select(
            "id", "milestone", reached_at, "first.stargazers_count"
        )
        milestones.merge(upserts, batch)

    earliest_updates = (
        stream_input(spark, source, "repo_updates", pace.files_per_batch)
        .withColumn("milestone", explode(lit(MILESTONES).cast("array<bigint>")))
        .filter(col("stargazers_count") >= col("milestone"))
        .groupBy("id", "milestone")
        .agg(
            F.min(struct("updated_at", "update_id", "stargazers_count")).alias("first")
        )
    )
    run_stream(
        earliest_updates, "star_milestones", store, pace, milestones, write_batch
    )
    return milestones.read()


def _read_baseline_stars(source: str, store: Warehouse) -> DataFrame:
    """Read baseline star counts (``had``) for repositories with a milestone left to reach.

    The baseline table is created on first use.
    """
    table = store.table("live/star_baseline")
    if not table.exists():
        stars = col("stargazers_count")
        repos = read_input(store.spark, source, "repos")
        eligible_repos = repos.filter(stars.isNull() | (stars < MILESTONES[-1]))
        baseline = eligible_repos.select("id", stars.alias("had"))
        table.replace(baseline, expected_bytes=estimated_bytes(baseline))
    return table.read()


def _run_live_table_stream(
    source: str,
    store: Warehouse,
    pace: TriggerConfig,
    name: str,
    columns: Sequence[str],
    refresh: Callable[[Table, Table], None],
) -> DataFrame:
    """Upsert the last-arriving update per id and refresh the live table in every micro-batch."""
    repos = store.table(f"live/{name}_input")
    target = store.table(f"live/{name}")

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        repos.merge(batch_df, batch)
        refresh(repos, target)

    updates = stream_input(store.spark, source, "repo_updates", pace.files_per_batch)
    run_stream(last_arrivals(updates, columns), name, store, pace, repos, write_batch)
    return target.read()
