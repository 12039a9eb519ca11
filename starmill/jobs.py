"""Registry of all jobs, keyed by CLI command name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from starmill.plans import upkeep
from starmill.plans.history import changes, lineage, replay, rollback, versions
from starmill.plans.ingest import (
    extraction,
    fetch,
    loading,
    nightly,
    validation,
    watermarks,
)
from starmill.plans.layers import gold, incremental, medallion, silver
from starmill.plans.models import forks, growth, languages, segments
from starmill.plans.quality import checks, dumps, feeds
from starmill.plans.reports import breakdowns, estimates, export, leaders
from starmill.streaming import gold as live_gold
from starmill.streaming import ingest as live_ingest
from starmill.streaming import monitors

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        nightly.sync_from_api,
        fetch.fetch_api_pages,
        extraction.extract_page_records,
        extraction.extract_run_summary,
        validation.validate_records,
        validation.quarantine_records,
        validation.validation_counts,
        validation.rejection_reasons,
        watermarks.incremental_slice,
        watermarks.changes_behind_watermarks,
        watermarks.advance_watermarks,
        loading.upsert_repos,
        loading.upsert_newest_wins,
        loading.resume_interrupted_load,
        loading.database_upsert_and_scan,
        loading.load_counts_by_run,
        nightly.nightly_ingest,
        nightly.full_refresh_ingest,
        silver.silver_enrich,
        gold.language_stats,
        gold.top_repos_by_language,
        gold.rank_in_language,
        gold.build_gold_tables,
        incremental.incremental_gold_refresh,
        medallion.medallion_refresh,
        leaders.verify_load,
        leaders.report_most_forked,
        leaders.report_recently_updated,
        leaders.popular_repos_by_update,
        breakdowns.report_language_breakdown,
        breakdowns.report_star_tiers,
        breakdowns.language_average_age,
        breakdowns.language_tier_cube,
        breakdowns.language_share_by_year,
        breakdowns.owner_stats,
        export.export_csv,
        estimates.approx_star_percentiles,
        estimates.approx_distinct_repos,
        estimates.approx_busiest_owners,
        checks.quality_gate,
        dumps.column_profile,
        dumps.duplicate_ids,
        dumps.restore_from_dump,
        dumps.reconcile_stores,
        feeds.raw_field_drift,
        feeds.fetch_health,
        feeds.feed_freshness,
        feeds.unseen_repos,
        versions.repo_history,
        versions.stale_overwrites,
        changes.upsert_change_feed,
        changes.star_tier_transitions,
        changes.top_repos_changes,
        changes.trending_repos,
        replay.nightly_quality_history,
        replay.backfill_language_stats,
        rollback.roll_back_feed,
        lineage.name_lineage,
        forks.fork_outliers,
        segments.cluster_repos,
        languages.predict_missing_language,
        growth.forecast_stars,
        live_ingest.stream_upsert_repos,
        live_ingest.stream_ingest_records,
        live_ingest.stream_page_records,
        live_ingest.stream_distinct_versions,
        live_gold.stream_language_stats,
        live_gold.stream_top_repos,
        live_gold.stream_star_milestones,
        monitors.stream_weekly_activity,
        monitors.stream_quality_monitor,
        upkeep.read_table,
        upkeep.import_repos,
        upkeep.compact_table,
    )
}
