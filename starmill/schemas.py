"""Schemas and constraints of the catalogue's tables."""

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
TIME = TimestampType()

# The ten repository fields, in column order.
REPO_TYPES: dict[str, DataType] = {
    "id": BIGINT,
    "name": TEXT,
    "full_name": TEXT,
    "description": TEXT,
    "stargazers_count": BIGINT,
    "forks_count": BIGINT,
    "language": TEXT,
    "created_at": TIME,
    "updated_at": TIME,
    "html_url": TEXT,
}
REPO_FIELDS = tuple(REPO_TYPES)
VALUE_FIELDS = tuple(name for name in REPO_FIELDS if name != "id")
NUMBER_FIELDS = tuple(name for name in REPO_FIELDS if REPO_TYPES[name] == BIGINT)
TIME_FIELDS = tuple(name for name in REPO_FIELDS if REPO_TYPES[name] == TIME)

# Constraints of the stored table. Lengths are in code points.
NOT_NULL_FIELDS = ("id", "name", "full_name")
MAX_LENGTHS = {"name": 255, "full_name": 512, "language": 100, "html_url": 512}

# Sort keys that define arrival order for each of a run's three landing formats.
UPDATE_ARRIVAL_ORDER = ("fetched_at", "update_id")
RECORD_ARRIVAL_ORDER = ("fetched_at", "record_id")
PAGE_RECORD_ARRIVAL_ORDER = ("fetched_at", "run_id", "page", "pos")

PAGE_RECORD_KEY = ("run_id", "page", "pos")

# Primary keys of the incrementally updated warehouse tables. Tables without a key are only
# appended to or fully overwritten.
TABLE_KEYS: dict[str, tuple[str, ...]] = {
    "repos": ("id",),
    "sync_state": ("feed",),
    "ingest/runs": ("run_id",),
    "ingest/arrivals": ("id",),
    "bronze/page_records": PAGE_RECORD_KEY,
    "bronze/raw_records": (),
    "bronze/response_records": (),
    "quarantine/page_records": PAGE_RECORD_KEY,
    "quarantine/raw_records": ("record_id",),
    "quarantine/dump_rows": (),
    "silver/repos": ("id",),
    "silver/repo_history": ("id", "version_number"),
    "silver/repo_versions": (),
    "gold/language_totals": ("language",),
    "gold/daily_repo_sketches": ("fetch_date",),
    "audit/rollback": ("id",),
    "live/language_stats": ("language",),
    "live/language_stats_input": ("id",),
    "live/top_repos": ("id",),
    "live/top_repos_input": ("id",),
    "live/star_baseline": ("id",),
    "live/star_milestones": ("id", "milestone"),
    "live/weekly_activity": ("window_start", "window_end", "language"),
    "live/hourly_quality": ("feed", "hour_start"),
}


def _schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


SCHEMAS: dict[str, StructType] = {
    "repos": _schema(**REPO_TYPES),
    "repos_dump": _schema(**(REPO_TYPES | dict.fromkeys(TIME_FIELDS, TEXT))),
    "repo_updates": _schema(
        update_id=BIGINT, run_id=BIGINT, fetched_at=TIME, **REPO_TYPES
    ),
    "raw_records": _schema(
        record_id=BIGINT, run_id=BIGINT, fetched_at=TIME, payload=TEXT
    ),
    "api_pages": _schema(
        response_id=BIGINT,
        run_id=BIGINT,
        page=INT,
        fetched_at=TIME,
        status=INT,
        body=TEXT,
    ),
    "sync_runs": _schema(
        run_id=BIGINT, feed=TEXT, endpoint=TEXT, started_at=TIME, try_number=INT
    ),
    "sync_state": _schema(feed=TEXT, synced_to=TEXT),
}
