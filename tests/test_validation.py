"""Tests for raw record validation rules. The malformed payloads are synthetic."""

import json
from random import Random

import pytest

from starmill.plans.ingest.validation import check_records
from starmill.schemas import REPO_FIELDS
from tests import plain_validation
from tests.compare import records, sorted_tuples
from tests.rows import make_input_df, payload, raw_record, repo, utc

INVALID = object()

# (field name, raw JSON value, expected normalized value or INVALID)
FIELD_CASES = [
    ("id", "-7", -7),
    ("id", "7.0", 7),
    ("id", "7e1", 70),
    ("id", "-0.0", 0),
    ("id", "true", 1),
    ("id", "false", 0),
    ("id", "9223372036854775807", 2**63 - 1),
    ("id", "-9223372036854775808", -(2**63)),
    ("id", "9007199254740993.0", 2**53 + 1),
    ("id", "9007199254740993e0", 9007199254740993),
    ("id", "9.223372036854775807e18", 9223372036854775807),
    ("id", "-92233720368547758080E-1", -9223372036854775808),
    ("id", "0.007e+3", 7),
    ("id", "-0e99999999999999999999", 0),
    ("id", "7." + "0" * 60, 7),
    ("id", '"007"', 7),
    ("id", '"\\u00a0+7.00\\n"', 7),
    ("id", "9223372036854775808", INVALID),
    ("id", "9.223372036854775808e18", INVALID),
    ("id", '"9223372036854775808"', INVALID),
    ("id", "1e400", INVALID),
    ("id", "1e-30", INVALID),
    ("id", "1e-400", INVALID),
    ("id", "1e2147483647", INVALID),
    ("id", "-9223372036854775809e0", INVALID),
    ("id", "7.00000000000000000001e0", INVALID),
    ("id", "7." + "0" * 60 + "1", INVALID),
    ("stargazers_count", "7.5", INVALID),
    ("stargazers_count", '"7.5"', INVALID),
    ("stargazers_count", '"7e1"', INVALID),
    ("stargazers_count", '"true"', INVALID),
    ("stargazers_count", '"1_000"', INVALID),
    ("stargazers_count", '"٧"', INVALID),
    ("forks_count", '""', INVALID),
    ("forks_count", "null", INVALID),
    ("forks_count", "[7]", INVALID),
    ("name", '"\\u3000 a b\\u001f"', "a b"),
    ("name", '"  "', ""),
    ("name", json.dumps(" " + "\U0001f600" * 255), "\U0001f600" * 255),
    ("name", json.dumps("n" * 256), INVALID),
    ("name", "7", INVALID),
    ("name", "null", INVALID),
    ("full_name", json.dumps("f" * 513), INVALID),
    ("full_name", '{"a": 1, "a": 2}', INVALID),
    ("description", "null", None),
    ("description", '" "', ""),
    ("description", json.dumps(" " * 600 + "d" * 499 + " tail"), "d" * 499 + " "),
    ("description", "false", INVALID),
    ("description", '[{"a`.b":' * 490 + "1" + "}]" * 490, INVALID),
    ("language", '" padded "', " padded "),
    ("language", json.dumps("l" * 101), INVALID),
    ("language", "[]", INVALID),
    ("html_url", '" "', " "),
    ("html_url", json.dumps("u" * 513), INVALID),
    ("created_at", "0", utc(1970, 1, 1)),
    ("created_at", "-1.5", utc(1969, 12, 31, 23, 59, 58, 500_000)),
    ("created_at", "1.7e9", utc(2023, 11, 14, 22, 13, 20)),
    ("created_at", "1700000000.1234569", utc(2023, 11, 14, 22, 13, 20, 123_456)),
    ("created_at", "20000000000", utc(2603, 10, 11, 11, 33, 20)),
    ("created_at", "20000000001", utc(1970, 8, 20, 11, 33, 20, 1000)),
    ("created_at", "-20000000001", utc(1969, 5, 14, 12, 26, 39, 999_000)),
    ("updated_at", '"2025-03-04T05:06+01:00"', utc(2025, 3, 4, 4, 6)),
    ("updated_at", "253402300800000", INVALID),
    ("updated_at", "1e30", INVALID),
    ("updated_at", '"1700000000"', INVALID),
    ("updated_at", '"2025-02-30"', INVALID),
    ("updated_at", "true", INVALID),
]

VALID_PAYLOAD = payload(1)
REQUIRED_FIELDS = (
    "id,name,full_name,stargazers_count,forks_count,created_at,updated_at,html_url"
)

# (raw payload, expected bad_fields)
PAYLOAD_CASES = [
    (f" \n{VALID_PAYLOAD}\t", None),
    (payload(1, owner={"id": "x", "name": 5}, ID=None), None),
    (VALID_PAYLOAD.replace('"name"', '"\\u006eame"'), None),
    (VALID_PAYLOAD.replace('"description": null, ', ""), None),
    (VALID_PAYLOAD.replace('"name"', '"Name"'), "name"),
    (payload(1, html_url=None, id=1.5), "id,html_url"),
    ("{}", REQUIRED_FIELDS),
    *(
        (text, "payload")
        for text in (
            None,
            "",
            "null",
            "7",
            '"text"',
            f"[{VALID_PAYLOAD}]",
            VALID_PAYLOAD[:-1],
        )
    ),
    *(
        (VALID_PAYLOAD + suffix, "payload")
        for suffix in ("x", "}", "]", ",", ", 5", ", 5]", VALID_PAYLOAD)
    ),
    (VALID_PAYLOAD.replace('"', "'"), "payload"),
    (VALID_PAYLOAD.replace("null", "NaN"), "payload"),
    (VALID_PAYLOAD.replace("Alpha", "raw\ttab"), "payload"),
    (VALID_PAYLOAD.replace(": 10", ": 010"), "payload"),
    ("[" * 100_000, "payload"),
]


def payload_with_duplicate_key(field: str, json_value: str) -> str:
    """Append a field to the valid payload. For duplicate keys, the last value must be used."""
    return f'{VALID_PAYLOAD[:-1]}, "{field}": {json_value}}}'


@pytest.fixture(scope="module")
def checked(spark):
    """Validate all test payloads in one Spark job and return the results keyed by payload."""
    payloads = [
        payload_with_duplicate_key(field, text) for field, text, _ in FIELD_CASES
    ]
    payloads += [text for text, _ in PAYLOAD_CASES]
    raw_df = make_input_df(
        spark, "raw_records", [raw_record(*entry) for entry in enumerate(payloads)]
    )
    return {payloads[row["record_id"]]: row for row in records(check_records(raw_df))}


@pytest.mark.parametrize(
    ("field", "text", "value"), FIELD_CASES, ids=range(len(FIELD_CASES))
)
def test_field_is_normalized_or_rejected(checked, field, text, value):
    row = checked[payload_with_duplicate_key(field, text)]
    if value is INVALID:
        assert row["bad_fields"] == field
    else:
        assert row["bad_fields"] is None
        assert {name: row[name] for name in REPO_FIELDS} == repo(1, **{field: value})


@pytest.mark.parametrize(
    ("text", "bad_fields"), PAYLOAD_CASES, ids=range(len(PAYLOAD_CASES))
)
def test_payload_is_validated_and_retained_only_if_invalid(checked, text, bad_fields):
    assert checked[text]["bad_fields"] == bad_fields
    assert checked[text]["payload"] == (text if bad_fields else None)


def test_validation_matches_python_reference_on_fuzzed_payloads(spark):
    rng = Random(1)
    seed_payloads = [
        VALID_PAYLOAD,
        payload(2, id=" 2 ", description=" text ", created_at=1_700_000_000),
    ]
    tokens = [
        *'{}[]",:.-+e0159TZ \\\n',
        "",
        "",
        "\xa0",
        "null",
        "true",
        ".0",
        "\\u0041",
    ]

    def mutate(text):
        offset = rng.randrange(len(text) + 1)
        return text[:offset] + rng.choice(tokens) + text[offset + rng.randrange(3) :]

    payloads = [mutate(rng.choice(seed_payloads)) for _ in range(5000)]
    raw_df = make_input_df(
        spark, "raw_records", [raw_record(*entry) for entry in enumerate(payloads)]
    )
    for row in records(check_records(raw_df)):
        text, normalized = payloads[row["record_id"]], {
            name: row[name] for name in REPO_FIELDS
        }
        assert (row["bad_fields"] or normalized) == plain_validation.validate_payload(
            text
        ), text


def test_records_exceeding_parser_limits_are_quarantined_with_full_payload(spark):
    def generate_boundary_fields(excess):
        depth = 998 + excess
        yield "description", json.dumps("d" * 20_000_000 + "d" * excess)
        yield "deep", "[" * depth + "]" * depth
        yield "long", "9" * (1_000 + excess)
        yield "n" * (50_000 + excess), "0"

    payloads = [
        payload_with_duplicate_key(*field)
        for excess in (0, 1)
        for field in generate_boundary_fields(excess)
    ]
    raw_df = make_input_df(
        spark, "raw_records", [raw_record(*entry) for entry in enumerate(payloads)]
    )
    validated_df = check_records(raw_df).selectExpr(
        "record_id", "bad_fields", "length(payload)"
    )
    expected = [(None, None)] * 4 + [("payload", len(text)) for text in payloads[4:]]
    assert [row[1:] for row in sorted_tuples(validated_df)] == expected
