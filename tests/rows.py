"""Helpers for building small input tables. All names, URLs and text are synthetic."""

import json
import uuid
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from starmill.schemas import SCHEMAS


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def march(day: float) -> datetime:
    """Return a UTC timestamp in March 2025, where ``day=1`` is March 1 at 00:00."""
    return utc(2025, 3, 1) + timedelta(days=day - 1)


def repo(repo_id: int, **fields: object) -> dict:
    return {
        "id": repo_id,
        "name": f"repo-{repo_id}",
        "full_name": f"someone/repo-{repo_id}",
        "description": None,
        "stargazers_count": 10,
        "forks_count": 1,
        "language": "Alpha",
        "created_at": utc(2020, 1, 1),
        "updated_at": march(30),
        "html_url": f"https://forge.example/{repo_id}",
        **fields,
    }


def update(update_id: int, repo_id: int, **fields: object) -> dict:
    ingest_metadata = {"update_id": update_id, "run_id": 1, "fetched_at": march(15)}
    return {**ingest_metadata, **repo(repo_id), **fields}


def payload(repo_id: int, **fields: object) -> str:
    return json.dumps(repo(repo_id, **fields), default=datetime.isoformat)


def raw_record(record_id: int, text: str | None, **fields: object) -> dict:
    return {
        "record_id": record_id,
        "run_id": 1,
        "fetched_at": march(15),
        "payload": text,
        **fields,
    }


def json_array(*payloads: str) -> str:
    return f"[{', '.join(payloads)}]"


def response(
    response_id: int, run_id: int, page: int, body: str | None, **fields: object
) -> dict:
    request = {"response_id": response_id, "run_id": run_id, "page": page}
    return {**request, "fetched_at": march(15), "status": 200, "body": body, **fields}


def run(
    run_id: int, feed: str = "catalog", endpoint: str = "/repos", **fields: object
) -> dict:
    defaults = {"started_at": march(15), "try_number": 1}
    return {"run_id": run_id, "feed": feed, "endpoint": endpoint, **defaults, **fields}


def make_input_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from rows using the named input table's schema."""
    return spark.createDataFrame(_to_arrow(table_name, rows), SCHEMAS[table_name])


def append_input_file(source: str | Path, table_name: str, rows: list[dict]) -> None:
    """Append rows to an input table as a new Parquet file."""
    folder = Path(source, f"{table_name}.parquet")
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow(table_name, rows), folder / f"{uuid.uuid4().hex}.parquet")


def write_source(folder: Path, **tables: list[dict]) -> str:
    """Write the input tables as Parquet and return the source path. Omitted tables are empty."""
    for table_name in SCHEMAS:
        append_input_file(folder, table_name, tables.get(table_name, []))
    return str(folder)


def _to_arrow(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name]))
