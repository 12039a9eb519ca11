"""Tests for extracting records from API pages. The malformed response bodies are synthetic."""

import json
from decimal import Decimal

from starmill.plans.ingest.extraction import explode_records, extract, summarize_runs
from tests.compare import sorted_tuples
from tests.rows import make_input_df, response, run

# Maps each response body to its expected records as a JSON array.
BODIES = {
    '[{"a": 1}, {"a": 2}]': '[{"a": 1}, {"a": 2}]',
    '\n[{"a": "\\u00e9\\n"}]': '[{"a": "é\\n"}]',
    '{"data": [{"a": 1}]}': '[{"a": 1}]',
    '{"data": [{"a": 1}], "items": [{"b": 2}]}': '[{"b": 2}]',
    '{"data": 5, "error": "none", "items": [{"b": 2}]}': '[{"b": 2}]',
    '{"items": [{"a": 1}], "items": [{"b": 2}, {}]}': '[{"b": 2}, {}]',
    '{"items": 5, "items": [{"b": 2}], "data": [{"a": 1}]}': '[{"b": 2}]',
    '[null, "{}", 7, true, [1], {}]': '[null, "{}", 7, true, [1], {}]',
    '[{"id": 9007199254740993.0}]': '[{"id": 9007199254740993}]',
    '[{"score": 0.12345678901234567890123}]': '[{"score": 0.12345678901234567890123}]',
    '[{"a": 1e999, "b": [-1E-400 ]}]': '[{"a": 1e999, "b": [-1e-400]}]',
    '{"data": [{"id": 9007199254740993e0}, 2e2]}': '[{"id": 9007199254740993}, 200]',
    f'[{{"a": {10**44 + 1}}}, null]': f'[{{"a": {10**44 + 1}}}, null]',
    '[{"1e5,": "\\" 1e999]", "b": 1e999}]': '[{"1e5,": "\\" 1e999]", "b": 1e999}]',
    "[01e5]": "[]",
    "[{1e5, 2}]": "[]",
    '{"items": null, "data": [{}]}': "[]",
    '{"items": {"a": 1}, "data": [{}]}': "[]",
    '{"Items": [{}], "nested": {"items": [{}]}}': "[]",
    '{"items": "[{}]"}': "[]",
    '[{"a": 1}] trailing': "[]",
    '[{"a": 1}, {"a"': "[]",
    "[{'a': 1}]": "[]",
}


def parse_exact_json(text):
    return json.loads(text, parse_float=Decimal)


def test_explode_records_preserves_values_for_each_envelope_format(spark):
    pages = [
        response(response_id, 1, 1, body) for response_id, body in enumerate(BODIES)
    ]
    exploded_df = explode_records(make_input_df(spark, "api_pages", pages))
    rows = sorted_tuples(exploded_df, "response_id", "pos", "payload")
    for index, (body, expected) in enumerate(BODIES.items()):
        assert [
            parse_exact_json(text)
            for response_id, _, text in rows
            if response_id == index
        ] == parse_exact_json(expected), body


def test_full_name_is_the_last_top_level_string(spark):
    body = """[{"full_name": "old", "full_name": " A/b "}, {"full_name": 7},
        {"owner": {"full_name": "x"}}, "full_name", null]"""
    exploded_df = explode_records(
        make_input_df(spark, "api_pages", [response(1, 1, 1, body)])
    )
    assert [name for _, name in sorted_tuples(exploded_df, "pos", "full_name")] == [
        " A/b ",
        *[None] * 4,
    ]


def test_runs_stop_at_first_unreadable_page(spark):
    valid_body = "[{}, {}]"
    requests = [
        *((1, page, valid_body, 200) for page in range(1, 13)),
        *((2, page, valid_body, 200) for page in range(1, 13)),
        *[(3, 1, valid_body, 200), (3, 2, "[]", 200), (3, 3, valid_body, 200)],
        *[
            (4, 1, None, None),
            (4, 1, valid_body, 200),
            (4, 2, valid_body, 200),
            (4, 2, valid_body, 502),
        ],
        (5, 2, valid_body, 200),
        (6, 1, "<html>", 200),
        (99, 1, valid_body, 200),
    ]
    responses = [
        response(response_id, run_id, page, body, status=status)
        for response_id, (run_id, page, body, status) in enumerate(requests)
    ]
    pages_df = make_input_df(spark, "api_pages", responses * 2)
    runs_df = make_input_df(
        spark, "sync_runs", [run(1, endpoint="/research"), *map(run, range(2, 8))]
    )

    assert sorted_tuples(summarize_runs(pages_df, runs_df).drop("feed")) == [
        (1, 10, 20, "page_cap"),
        (2, 12, 24, "missing"),
        (3, 1, 2, "empty"),
        (4, 1, 2, "failed"),
        (5, 0, 0, "missing"),
        (6, 0, 0, "failed"),
    ]
    records_df, stops_df = extract(pages_df, runs_df)
    assert sorted_tuples(records_df.groupBy("run_id").count()) == [
        (1, 20),
        (2, 24),
        (3, 2),
        (4, 2),
    ]
    columns = "run_id", "pages_read", "stop_reason"
    assert sorted_tuples(stops_df, *columns) == sorted_tuples(
        summarize_runs(pages_df, runs_df), *columns
    )


def test_long_run_is_read_up_to_first_missing_page(spark):
    page_numbers = [*range(1, 25_001), 25_002, 2**31 - 1]
    pages_df = make_input_df(
        spark, "api_pages", [response(page, 1, page, "[{}]") for page in page_numbers]
    )
    assert (
        extract(pages_df, make_input_df(spark, "sync_runs", [run(1)])).records.count()
        == 25_000
    )


def test_record_exceeding_parser_depth_limit_marks_page_as_failed(spark):
    pages_df = make_input_df(
        spark, "api_pages", [response(1, 1, 1, "[" * 1_100 + "]" * 1_100)]
    )
    stops_df = extract(pages_df, make_input_df(spark, "sync_runs", [run(1)])).stops
    assert sorted_tuples(stops_df, "pages_read", "stop_reason") == [(0, "failed")]
