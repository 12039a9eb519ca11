"""Tests for fetching API pages. HTTP calls are stubbed and all responses are synthetic."""

import io
import json
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qsl, urlsplit

import pytest

from starmill.plans.ingest.extraction import extract_run_summary
from starmill.plans.ingest.fetch import LANDING_FOLDER, FetchError, fetch_api_pages
from starmill.plans.ingest.nightly import sync_from_api
from starmill.sources import api as api_module
from starmill.sources.api import ApiConfig, ApiResponse, http_get
from starmill.sources.inputs import read_input
from tests.compare import sorted_tuples
from tests.rows import json_array, march, payload, run, write_source

BASE_URL = "https://api.forge.example"
PAGE = ApiResponse(200, "[{}]")


def get_retry_delays(*responses, **settings):
    """Return the retry delays for a page request that receives exactly these responses."""
    pending, delays = list(responses), []
    api = ApiConfig(
        BASE_URL, get=lambda *args: pending.pop(0), sleep=delays.append, **settings
    )
    assert [response for response, _ in api.replies(BASE_URL)] == list(responses)
    return delays


def make_fake_api(bodies_by_endpoint):
    """Build a fake API serving the given page bodies for each endpoint.

    A ``None`` body returns HTTP 503. ``QUERY`` is replaced with the query parameters as JSON.
    """

    def get(url, headers, timeout):
        parsed_url = urlsplit(url)
        query = dict(parse_qsl(parsed_url.query))
        body = dict(enumerate(bodies_by_endpoint[parsed_url.path], start=1)).get(
            int(query["page"]), "[]"
        )
        return (
            ApiResponse(200, body.replace("QUERY", json.dumps(query)))
            if body
            else ApiResponse(503, "")
        )

    return ApiConfig(BASE_URL, get=get, sleep=lambda seconds: None)


def test_failed_requests_get_three_attempts_with_exponential_backoff():
    assert get_retry_delays(PAGE) == []
    assert get_retry_delays(ApiResponse(), ApiResponse(200, "<html>"), PAGE) == [2, 4]
    assert get_retry_delays(*[ApiResponse(502, "[{}]")] * 3) == [2, 4]
    assert get_retry_delays(*[ApiResponse()] * 7, attempts=7) == [2, 4, 8, 16, 30, 30]


def test_rate_limit_waits_do_not_consume_retry_attempts():
    assert get_retry_delays(
        ApiResponse(429, "", "7"), ApiResponse(429), ApiResponse(), ApiResponse(), PAGE
    ) == [7, 60, 2, 4]
    assert get_retry_delays(*[ApiResponse(429, "", "1")] * 6) == [1, 1, 1, 2, 4]


@pytest.mark.parametrize(
    ("error", "reply"),
    [
        (
            HTTPError(BASE_URL, 429, "", {"Retry-After": "3"}, io.BytesIO()),
            ApiResponse(429, "", "3"),
        ),
        (URLError("no route"), ApiResponse()),
        (TimeoutError(), ApiResponse()),
    ],
)
def test_network_errors_are_converted_to_responses(monkeypatch, error, reply):
    def raise_error(request, timeout):
        raise error

    monkeypatch.setattr(api_module, "urlopen", raise_error)
    assert http_get(BASE_URL, {}, 1) == reply


def test_feeds_paginate_to_end_or_page_cap_with_expected_params(
    spark, tmp_path, warehouse
):
    runs = [run(1, "long", "/old"), run(2, "long", "/long"), run(3, "top", "/search")]
    state = [
        {"feed": feed, "synced_to": "2025-03-10T02:00+02:00"}
        for feed in ("long", "top")
    ]
    source = write_source(tmp_path, sync_runs=runs, sync_state=state)
    api = make_fake_api(
        {"/long": ["[QUERY]"] * 70, "/search": ["[QUERY]"] * 70, "/new": [None]}
    )
    pages_df = fetch_api_pages(spark, source, warehouse, api=api, feeds={"new": "/new"})

    summary_df = extract_run_summary(spark, f"{warehouse}/{LANDING_FOLDER}")
    assert sorted_tuples(summary_df, "run_id") == [(4,), (5,), (6,)]
    assert sorted_tuples(summary_df, "feed", "pages_read", "stop_reason") == [
        ("long", 70, "empty"),
        ("new", 0, "failed"),
        ("top", 10, "page_cap"),
    ]
    first_pages = sorted_tuples(pages_df.filter("page = 1 AND status = 200"), "body")
    assert [json.loads(body) for (body,) in first_pages] == [
        [{"q": "stars:>10000", "sort": "updated", "per_page": "100", "page": "1"}],
        [{"since": "2025-03-10T00:00:00.000000Z", "per_page": "100", "page": "1"}],
    ]
    assert pages_df.select("response_id").distinct().count() == pages_df.count()


def test_incomplete_feed_does_not_advance_watermark_until_retry_succeeds(
    spark, warehouse
):
    full_page = json_array(*map(payload, range(100)))
    feeds = {"whole": "/whole", "flaky": "/flaky"}

    def sync(second_page):
        api = make_fake_api(
            {"/whole": [full_page], "/flaky": [json_array(payload(100)), second_page]}
        )
        return sync_from_api(
            spark,
            warehouse,
            warehouse,
            api=api,
            feeds=feeds,
            as_of=march(31),
            strict=True,
        )

    with pytest.raises(FetchError, match="1 of 2"):
        sync(None)
    assert read_input(spark, warehouse, "repos").count() == 101
    assert sorted_tuples(read_input(spark, warehouse, "sync_state"), "feed") == [
        ("whole",)
    ]

    assert sync(json_array(payload(101))).count() == 102
    assert sorted_tuples(read_input(spark, warehouse, "sync_state"), "feed") == [
        ("flaky",),
        ("whole",),
    ]
    runs_df = read_input(spark, f"{warehouse}/{LANDING_FOLDER}", "sync_runs")
    assert sorted_tuples(runs_df, "run_id", "try_number") == [
        (1, 1),
        (2, 1),
        (3, 2),
        (4, 2),
    ]
