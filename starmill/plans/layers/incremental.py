"""Incrementally refresh gold tables from the changes to a repository table.

Each gold table records the repository table version it reflects, and a refresh applies the changes
merged since that version. A refresh can therefore be safely repeated, skipped or interrupted.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct, when

from starmill.clock import DEFAULT_AS_OF
from starmill.functions.repos import language_or_unknown
from starmill.operators.joins import key_filter, join_dimension
from starmill.plans.ingest.loading import last_arrivals
from starmill.plans.layers import gold
from starmill.plans.layers.silver import enrich
from starmill.sources.commits import Batch
from starmill.sources.files import RowCounter, materialize
from starmill.sources.inputs import input_bytes, read_input
from starmill.sources.table import DELETED, Changes, Table
from starmill.sources.warehouse import Warehouse

_WRITER = "repository table version"


def refresh_totals(repos: Table, totals: Table) -> None:
    """Refresh the language totals by subtracting replaced rows and adding their new versions.

    The maximum is non-additive, so it is recomputed, but only for languages that lost their top row.
    """
    batch = Batch(_WRITER, repos.version())
    last_version = totals.last_batch(_WRITER) or 0
    if last_version == batch.number:
        return
    changes = repos.changes_between(last_version, batch.number)
    if changes is None:
        totals.replace(
            gold.with_means(gold.aggregate_language_totals(repos.read(batch.number))),
            batch,
        )
        return

    counter = RowCounter()
    replaced_rows = repos.read(last_version, changes.keys).filter(
        key_filter(changes.keys, "id")
    )
    new_totals = _update_totals(totals.read(), replaced_rows, changes.rows)
    new_totals = materialize(
        counter.watch(new_totals, lost_top=col("lost_top")), "totals"
    )
    if counter["lost_top"]:
        affected_repos = _filter_by_languages(
            repos.read(batch.number), new_totals.filter("lost_top")
        )
        maxima = affected_repos.groupBy("language").agg(
            F.max("stargazers_count").alias("found")
        )
        max_stars = when(col("lost_top"), col("found")).otherwise(col("max_stars"))
        new_totals = new_totals.join(maxima, "language", "left").withColumn(
            "max_stars", max_stars
        )
    refreshed = gold.with_means(new_totals.drop("lost_top", "found"))
    totals.merge(refreshed.withColumn(DELETED, col("repo_count") == 0), batch)


def refresh_top_repos(repos: Table, ranking: Table, top: int = gold.TOP_N) -> None:
    """Refresh the ranking from its existing rows and the changed rows.

    A language is rescanned only if its top repositories lost stars or left without being replaced.
    """
    batch = Batch(_WRITER, repos.version())
    last_version = ranking.last_batch(_WRITER) or 0
    if last_version == batch.number:
        return
    changes = repos.changes_between(last_version, batch.number)
    if changes is None:
        ranking.replace(gold.get_top_repos(repos.read(batch.number), top), batch)
        return

    top_repos, languages_to_rescan = _update_leaders(ranking.read(), changes, top)
    if not languages_to_rescan.isEmpty():
        recomputed = gold.get_top_repos(
            _filter_by_languages(repos.read(batch.number), languages_to_rescan), top
        )
        top_repos = top_repos.join(
            languages_to_rescan, "language", "left_anti"
        ).unionByName(recomputed)
    ranking.replace(top_repos, batch)


def incremental_gold_refresh(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Merge the updates into silver and refresh the gold statistics of the affected languages.

    The first run initializes both layers from the source's repository table before merging. Rows
    without an update keep the ``repo_age_days`` of the run that wrote them.
    """
    store = Warehouse(spark, warehouse)
    silver = store.table("silver/repos")
    totals = store.table("gold/language_totals")
    if not silver.exists():
        size_bytes = input_bytes(spark, source, "repos")
        silver.replace(
            enrich(read_input(spark, source, "repos"), as_of), expected_bytes=size_bytes
        )
        refresh_totals(silver, totals)

    silver.merge(
        enrich(last_arrivals(read_input(spark, source, "repo_updates")), as_of)
    )
    refresh_totals(silver, totals)
    return totals.read().select(*gold.STATS_COLUMNS)


def _filter_by_languages(repos: DataFrame, languages: DataFrame) -> DataFrame:
    """Return the repositories in ``languages``, filling in missing language values."""
    candidates = repos.filter(key_filter(languages, "language") | isnull("language"))
    filled = candidates.withColumn("language", language_or_unknown())
    return join_dimension(
        filled, languages.select("language"), ["language"], spread_by=["id"]
    )


def _update_totals(
    stored_totals: DataFrame, removed_rows: DataFrame, added_rows: DataFrame
) -> DataFrame:
    """Return new totals for affected languages. If ``lost_top``, the maximum may be too high."""
    decrements = gold.aggregate_language_totals(removed_rows).select(
        "language",
        *((-col(name)).alias(name) for name in gold.ADDITIVE_TOTALS),
        col("max_stars").alias("removed_max"),
    )
    increments = gold.aggregate_language_totals(added_rows).withColumn(
        "added_max", col("max_stars")
    )
    deltas = increments.unionByName(decrements, allowMissingColumns=True).withColumn(
        "moved", lit(True)
    )

    max_stars = F.max("max_stars")
    is_max_removed = (F.max("removed_max") == max_stars) & ~F.max(
        "added_max"
    ).eqNullSafe(max_stars)
    return (
        stored_totals.unionByName(deltas, allowMissingColumns=True)
        .groupBy("language")
        .agg(
            *gold.totals_merge_exprs(),
            is_max_removed.alias("lost_top"),
            F.max("moved").alias("moved"),
        )
        .filter("moved")
        .drop("moved")
    )


def _update_leaders(
    top_repos: DataFrame, changes: Changes, top: int
) -> tuple[DataFrame, DataFrame]:
    """Rerank the top and changed rows, and return the ranking and the languages to rescan.

    All other rows have fewer stars than their language's previous cutoff. They cannot qualify as
    long as the new ranking has at least ``top`` rows and its cutoff has not decreased.
    """
    columns = ["language", "id", "name", "stargazers_count"]
    unchanged = top_repos.join(changes.keys, "id", "left_anti").select(columns)
    candidates = unchanged.unionByName(changes.rows.select(columns))
    ranking = materialize(gold.get_top_repos(candidates, top), "ranking")

    def get_cutoffs(ranked: DataFrame, output_column: str) -> DataFrame:
        # Wrap in a struct so that min treats null star counts as lowest instead of skipping them.
        cutoff = F.min(struct("stargazers_count")).alias(output_column)
        per_language = ranked.groupBy("language").agg(
            cutoff, count("*").alias("leaders")
        )
        return per_language.filter(col("leaders") >= top).drop("leaders")

    cutoffs = get_cutoffs(top_repos, "old").join(
        get_cutoffs(ranking, "new"), "language", "left"
    )
    languages_to_rescan = cutoffs.filter(isnull("new") | (col("new") < col("old")))
    return ranking, materialize(
        languages_to_rescan.select("language"), "unsure-languages"
    )
