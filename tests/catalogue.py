"""A small synthetic dataset in which nearly every row is an edge case.

Values are sampled from short lists of boundary cases, so ties, duplicates and reverted values are
common. The malformed JSON and invalid timestamps are intentional.
"""

import json
from datetime import datetime, timedelta
from random import Random

from starmill.schemas import TIME_FIELDS, VALUE_FIELDS
from tests.rows import json_array, march, raw_record, response, run, utc

_ONE_MICROSECOND = timedelta(microseconds=1)
_IDS = [-5, 0, *range(1, 150), 2**62]
_HOT_ID = 7
_RUN_IDS = range(1, 40)

_COUNTS = [
    -8,
    -1,
    0,
    1,
    3,
    8,
    200,
    201,
    2000,
    9_999,
    10_000,
    10_001,
    50_000,
    100_000,
    10**11,
]
_TEXTS = [
    "",
    " padded ",
    "null",
    'say "hi", \\',
    "two\r\nlines\n",
    "\U0001f600",
    "\uffee",
]
_PLAIN_NAMES = [f"o{number % 9}/{number}" for number in range(600)]
_FIELD_CHOICES = {
    "name": [*_TEXTS, "n" * 255],
    "full_name": ["", "solo", "/x", "Ana/x", "ana/X", "Äna/x", *_PLAIN_NAMES],
    "description": [None, *_TEXTS],
    "stargazers_count": _COUNTS,
    "forks_count": _COUNTS,
    "language": [
        None,
        None,
        "Unknown",
        "",
        "All",
        "Alpha",
        "alpha",
        " Alpha",
        *"BCDEFGHIJKLM",
    ],
    "created_at": [
        utc(1969, 12, 31, 23),
        utc(2020, 1, 1),
        utc(2020, 1, 1) - _ONE_MICROSECOND,
        march(40),
    ],
    "updated_at": [
        utc(1969, 12, 30),
        *map(march, (3.5, 10, 25, 45)),
        march(25) - _ONE_MICROSECOND,
    ],
    "html_url": ["", "https://forge.example/a"],
}
_FETCH_TIMES = [
    *(march(day) for day in (-3, 1, 4.1, 9.5, 11, 21, 22, 25, 28.9, 32, 35)),
    *(march(day) - _ONE_MICROSECOND for day in (11, 25, 32)),
]
_TIME_TEXTS = [
    *(
        None,
        "",
        "junk",
        "2025-02-30",
        "2025-03",
        "2025-03-25",
        "2025-03-25 00:00:00.000000",
    ),
    *(
        "2025-03-25T01:00+01:01",
        "2025-03-24T23:59:59.9999999Z",
        "2025-03-10T00:00:00-00:30",
    ),
]
_JSON_VALUES = [
    None,
    True,
    7.0,
    1.5,
    " 12 ",
    "x" * 600,
    1_741_000_000,
    [],
    {"id": 1},
    "2025-03-10",
]
_NON_RECORD_JSON = ["null", "7", '"text"', "[]", "{}"]
_MALFORMED_JSON = [None, "", '{"id": 1', "<html>", '{"items": [{"id": 1}]} and more']


def build_edge_case_tables() -> dict[str, list[dict]]:
    """Generate the rows of every input table from a fixed seed."""
    rng = Random(11)
    repos = [_random_stored_repo(rng, repo_id) for repo_id in rng.sample(_IDS, 120)]
    return {
        "repos": repos,
        "repos_dump": _with_duplicates(
            rng, [_random_dump_row(rng, rng.choice(repos)) for _ in range(150)]
        ),
        "repo_updates": _with_duplicates(rng, _random_updates(rng, repos)),
        "raw_records": _with_duplicates(
            rng, [_random_raw_record(rng, record_id) for record_id in range(300)]
        ),
        "api_pages": _with_duplicates(rng, _random_responses(rng)),
        "sync_runs": [_random_run(rng, run_id) for run_id in range(4, 45)],
        "sync_state": [
            {"feed": "catalog", "synced_to": "2025-03-10T02:00:00+02:00"},
            {"feed": "Catalog", "synced_to": "yesterday"},
            {"feed": "early", "synced_to": "2030-01-01T00:00:00Z"},
            {"feed": "", "synced_to": None},
            {"feed": "retired", "synced_to": "2024-01-01"},
        ],
    }


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    all_rows = [
        *rows,
        *rng.sample(rows, len(rows) // 10),
        *[rows[-1]] * (len(rows) // 3),
    ]
    return rng.sample(all_rows, len(all_rows))


def _random_id(rng: Random) -> int:
    return _HOT_ID if rng.random() < 0.3 else rng.choice(_IDS)


def _random_repo(rng: Random, repo_id: int) -> dict:
    return {
        "id": repo_id,
        **{name: rng.choice(values) for name, values in _FIELD_CHOICES.items()},
    }


def _random_arrival(rng: Random) -> dict:
    return {"run_id": rng.choice(_RUN_IDS), "fetched_at": rng.choice(_FETCH_TIMES)}


def _random_stored_repo(rng: Random, repo_id: int) -> dict:
    nullable = ["stargazers_count", "forks_count", "html_url", *TIME_FIELDS]
    return _random_repo(rng, repo_id) | {
        name: None for name in nullable if rng.random() < 0.1
    }


def _random_dump_row(rng: Random, repo: dict) -> dict:
    row = repo | {
        name: repo[name] and repo[name].isoformat(" ") for name in TIME_FIELDS
    }
    override_choices = {
        **{name: [None, *values] for name, values in _FIELD_CHOICES.items()},
        **dict.fromkeys(TIME_FIELDS, _TIME_TEXTS),
        "id": _IDS,
        "name": [None, "n" * 256, "\U0001f600" * 255],
        "language": [None, "l" * 100, "l" * 101],
    }
    changed_fields = rng.sample(sorted(override_choices), rng.randrange(3))
    return row | {name: rng.choice(override_choices[name]) for name in changed_fields}


def _random_updates(rng: Random, repos: list[dict]) -> list[dict]:
    baseline_by_id = {repo_id: _random_repo(rng, repo_id) for repo_id in _IDS}
    for repo in repos:
        baseline_by_id[repo["id"]] |= {
            name: value for name, value in repo.items() if value is not None
        }
    updates = []
    for update_id in range(500):
        changed_fields = rng.sample(VALUE_FIELDS, rng.choice([0, 1, 5]))
        changes = {name: rng.choice(_FIELD_CHOICES[name]) for name in changed_fields}
        metadata = {"update_id": update_id, **_random_arrival(rng)}
        updates.append(metadata | baseline_by_id[_random_id(rng)] | changes)
    return updates


def _random_payload(rng: Random) -> str:
    if rng.random() < 0.05:
        return rng.choice(_NON_RECORD_JSON)
    record = _random_repo(rng, _random_id(rng))
    if rng.random() < 0.4:
        record[rng.choice([*record, "owner", "ID"])] = rng.choice(_JSON_VALUES)
    if rng.random() < 0.1:
        del record[rng.choice([*record])]
    return json.dumps(
        record, default=datetime.isoformat, ensure_ascii=rng.random() < 0.5
    )


def _random_raw_record(rng: Random, record_id: int) -> dict:
    payload = (
        rng.choice(_MALFORMED_JSON) if rng.random() < 0.05 else _random_payload(rng)
    )
    return raw_record(record_id, payload, **_random_arrival(rng))


def _random_body(rng: Random, error_rate: float) -> str | None:
    records = json_array(*(_random_payload(rng) for _ in range(rng.randint(1, 3))))
    if rng.random() < error_rate:
        return rng.choice(
            [
                *_MALFORMED_JSON,
                *_NON_RECORD_JSON,
                f'{{"items": null, "data": {records}}}',
            ]
        )
    envelopes = [
        "%s",
        " %s",
        '{"items": %s}',
        '{"data": %s}',
        '{"data": [{}], "items": %s}',
    ]
    return rng.choice(envelopes) % records


def _random_responses(rng: Random) -> list[dict]:
    responses = []
    for run_id in _RUN_IDS:
        error_rate = rng.choice([0, 0.15])
        for page in range(rng.choice([0, 1, 1, 1]), rng.choice([2, 5, 10, 11, 13])):
            for _ in range(rng.choice([0, 2]) if rng.random() < error_rate else 1):
                status = (
                    rng.choice([None, 429, 502]) if rng.random() < error_rate else 200
                )
                metadata = {"status": status, "fetched_at": rng.choice(_FETCH_TIMES)}
                body = _random_body(rng, error_rate)
                responses.append(
                    response(len(responses), run_id, page, body, **metadata)
                )
    return responses


def _random_run(rng: Random, run_id: int) -> dict:
    return run(
        run_id,
        rng.choice(["catalog", "catalog", "Catalog", "early", "", "unsaved"]),
        rng.choice(["/repos", "/Search", "/search/repositories", "/research"]),
        started_at=rng.choice(_FETCH_TIMES),
        try_number=rng.randint(1, 3),
    )
