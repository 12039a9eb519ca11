"""Byte-level and round-trip tests for the CSV export."""

import csv
import io
import logging
from itertools import product
from pathlib import Path

from starmill.plans.reports.export import EXPORT_FOLDER, export_csv
from starmill.schemas import REPO_FIELDS, SCHEMAS, TIME_FIELDS
from starmill.sources.csv import read_csv, write_csv
from tests.compare import records
from tests.rows import make_input_df, repo, utc, write_source

TEXT_FRAGMENTS = [
    "",
    " ",
    "\t",
    '"',
    ",",
    "\\",
    "\n",
    "\r",
    "#",
    "\0",
    "\ufeff",
    "null",
    "\U0001f600",
]
EDGE_CASE_REPOS = [
    *(
        repo(repo_id, name=text, description=text, html_url=text)
        for repo_id, text in enumerate(map("".join, product(TEXT_FRAGMENTS, repeat=3)))
    ),
    repo(-(2**63), stargazers_count=None, created_at=None, html_url=None),
    repo(
        2**63 - 1, created_at=utc(1000, 1, 1), updated_at=utc(2025, 3, 9, 2, 30, 0, 1)
    ),
    repo(-1, description="long " * 20_000),
]


def to_quoted_csv(rows):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=csv.QUOTE_ALL).writerows(rows)
    return buffer.getvalue()


def cells(row):
    timestamps = {
        name: row[name] and f"{row[name]:%Y-%m-%d %H:%M:%S.%f}" for name in TIME_FIELDS
    }
    return [
        "" if value is None else str(value) for value in (row | timestamps).values()
    ]


def read_part_files(folder):
    return [file.read_bytes().decode() for file in sorted(Path(folder).glob("part-*"))]


def test_every_file_is_fully_quoted_and_has_a_header(spark, warehouse):
    assert write_csv(
        make_input_df(spark, "repos", EDGE_CASE_REPOS).repartition(3), warehouse
    ) == len(EDGE_CASE_REPOS)
    exported = []
    for text in read_part_files(warehouse):
        header, *rows = csv.reader(io.StringIO(text, newline=""))
        assert text == to_quoted_csv([REPO_FIELDS, *rows])
        exported += rows
    assert sorted(exported) == sorted(map(cells, EDGE_CASE_REPOS))


def test_round_trip_preserves_values_except_empty_strings(spark, warehouse):
    write_csv(make_input_df(spark, "repos", EDGE_CASE_REPOS), warehouse)
    actual_by_id = {
        row["id"]: row for row in records(read_csv(spark, warehouse, SCHEMAS["repos"]))
    }
    assert len(actual_by_id) == len(EDGE_CASE_REPOS)
    for row in EDGE_CASE_REPOS:
        expected = {name: None if value == "" else value for name, value in row.items()}
        assert actual_by_id[row["id"]] == expected


def test_export_overwrites_previous_output(
    spark, tmp_path, odd_source, warehouse, caplog
):
    caplog.set_level(logging.INFO, "starmill")
    export_csv(spark, odd_source, warehouse)
    assert "exported 120 rows" in caplog.text

    assert export_csv(spark, write_source(tmp_path), warehouse).isEmpty()
    assert read_part_files(Path(warehouse, EXPORT_FOLDER)) == [
        to_quoted_csv([REPO_FIELDS])
    ]
