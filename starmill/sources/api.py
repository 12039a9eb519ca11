"""Client for the source's paginated JSON API. Requests run on the executors."""

import json
import sys
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone
from http import HTTPStatus
from http.client import HTTPException
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

# Pickle this module by value so the executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RESPONSE_SCHEMA = pa.schema(
    {
        "run_id": pa.int64(),
        "page": pa.int32(),
        "reply_number": pa.int32(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "status": pa.int32(),
        "body": pa.string(),
        "has_records": pa.bool_(),
    }
)


class ApiResponse(NamedTuple):
    """An HTTP response. All fields are None after a timeout or a connection failure."""

    status: int | None = None
    body: str | None = None
    retry_after: str | None = None

    def record_count(self) -> int | None:
        """Return the number of records in the page, or None if the request needs a retry."""
        if self.status != HTTPStatus.OK:
            return None
        try:
            payload = json.loads(self.body or "")
        except ValueError:
            return None
        if isinstance(payload, dict):
            payload = payload["items"] if "items" in payload else payload.get("data")
        return len(payload) if isinstance(payload, list) else 0


def http_get(url: str, headers: Mapping[str, str], timeout: float) -> ApiResponse:
    """Send a single GET request. ``headers`` are not forwarded on redirects."""
    request = Request(url, headers={"Accept": "application/json"})
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    try:
        try:
            response = urlopen(request, timeout=timeout)
        except HTTPError as error:
            response = error
        with response:
            body = response.read().decode(errors="replace")
            return ApiResponse(
                response.status, body, response.headers.get("Retry-After")
            )
    except (OSError, HTTPException):
        return ApiResponse()


@dataclass(frozen=True)
class ApiConfig:
    """Connection, retry and rate-limit settings for the API. Durations are in seconds."""

    base_url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 4
    page_size: int = 100
    page_delay: float = 0.5
    timeout: float = 30
    attempts: int = 3
    first_backoff: float = 2
    longest_backoff: float = 30
    rate_limit_wait: float = 60
    get: Callable[[str, Mapping[str, str], float], ApiResponse] = http_get
    sleep: Callable[[float], None] = time.sleep

    @property
    def most_replies(self) -> int:
        """Maximum requests per page: ``attempts`` plus an equal number of rate-limit retries."""
        return 2 * self.attempts

    def page_url(
        self, endpoint: str, query_params: Mapping[str, str], page: int
    ) -> str:
        """Build the URL for one page of an endpoint."""
        query = urlencode({**query_params, "per_page": self.page_size, "page": page})
        separator = "&" if "?" in endpoint else "?"
        return f"{self.base_url.rstrip('/')}/{endpoint.lstrip('/')}{separator}{query}"

    def replies(self, url: str) -> Iterator[tuple[ApiResponse, int | None]]:
        """Yield each response and its record count until one is valid or retries are exhausted."""
        backoffs = [
            min(self.first_backoff * 2**attempt, self.longest_backoff)
            for attempt in range(self.attempts - 1)
        ]
        rate_limit_retries_left = self.attempts
        while True:
            response = self.get(url, self.headers, self.timeout)
            record_count = response.record_count()
            yield response, record_count
            if (
                response.status == HTTPStatus.TOO_MANY_REQUESTS
                and rate_limit_retries_left
            ):
                rate_limit_retries_left -= 1
                retry_after = response.retry_after or ""
                self.sleep(
                    int(retry_after)
                    if retry_after.isdecimal()
                    else self.rate_limit_wait
                )
            elif record_count is None and backoffs:
                self.sleep(backoffs.pop(0))
            else:
                return


def request_pages(requests_df: DataFrame, api: ApiConfig) -> DataFrame:
    """Fetch the pages in ``requests_df`` (run_id, endpoint, parameters, page).

    Returns one row per response. Each run's pages are distributed across ``api.connections`` tasks.
    A task skips the rest of a run after the first page without records, so requesting too many
    pages costs one extra request per connection.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finished_run_id = None
        for request in (row for batch in batches for row in batch.to_pylist()):
            run_id, page = request["run_id"], request["page"]
            if run_id == finished_run_id:
                continue
            url = api.page_url(request["endpoint"], dict(request["parameters"]), page)
            rows = [
                {
                    "run_id": run_id,
                    "page": page,
                    "reply_number": attempt,
                    "fetched_at": datetime.now(timezone.utc),
                    "status": response.status,
                    "body": response.body,
                    "has_records": bool(record_count),
                }
                for attempt, (response, record_count) in enumerate(api.replies(url))
            ]
            yield pa.RecordBatch.from_pylist(rows, _RESPONSE_SCHEMA)
            if not rows[-1]["has_records"]:
                finished_run_id = run_id
            api.sleep(api.page_delay)

    partitioned_df = requests_df.repartition(api.connections, "run_id", "page")
    sorted_df = partitioned_df.sortWithinPartitions("run_id", "page")
    return sorted_df.mapInArrow(fetch_partition, from_arrow_schema(_RESPONSE_SCHEMA))
