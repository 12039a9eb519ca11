"""Tests comparing Spark column expressions with pure-Python equivalents."""

import sys
from fractions import Fraction
from itertools import product
from math import floor

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from starmill.functions.numbers import descending_sort_keys, rounded_mean, scaled_ratio
from starmill.functions.text import fold_case, strip
from starmill.functions.times import format_time, parse_time, utc_date, utc_hour
from tests.compare import records
from tests.rows import utc

LARGEST, SMALLEST = 2**63 - 1, -(2**63)

VALID_TIMESTAMPS = {
    "2025-03-04": utc(2025, 3, 4),
    "2025-03-04T05:06": utc(2025, 3, 4, 5, 6),
    "2025-03-04 05:06Z": utc(2025, 3, 4, 5, 6),
    "2025-03-04T05:06-00:30": utc(2025, 3, 4, 5, 36),
    "2025-03-04T05:06:07+23:59": utc(2025, 3, 3, 5, 7, 7),
    "2025-03-04T05:06:07.5": utc(2025, 3, 4, 5, 6, 7, 500_000),
    "2025-03-04T05:06:07.1234569999999Z": utc(2025, 3, 4, 5, 6, 7, 123_456),
    "2025-03-09 02:30:00": utc(2025, 3, 9, 2, 30),
    "2024-02-29": utc(2024, 2, 29),
    "1582-10-10": utc(1582, 10, 10),
    "1969-12-31T23:59:59.9999999Z": utc(1969, 12, 31, 23, 59, 59, 999_999),
    "0001-01-01": utc(1, 1, 1),
    "9999-12-31T23:59:59.999999": utc(9999, 12, 31, 23, 59, 59, 999_999),
}
INVALID_TIMESTAMPS = [
    *(
        None,
        "",
        "2025",
        "2025-03",
        "2025-3-4",
        "20250304",
        "epoch",
        "now",
        "٢٠٢٥-٠٣-٠٤",
    ),
    *(
        "2025-02-29",
        "2025-13-01",
        "0000-01-01",
        "12025-01-01",
        " 2025-03-04",
        "2025-03-04\n",
    ),
    *(
        "2025-03-04Z",
        "2025-03-04T",
        "2025-03-04T05",
        "2025-03-04t05:06",
        "2025-03-04T05:06:07.",
    ),
    *(
        "2025-03-04T24:00",
        "2025-03-04T23:59:60",
        "2025-03-04T05:06+24:00",
        "2025-03-04T05:06+0100",
    ),
    *("2025-03-04 05:06:07 UTC", "9999-12-31T23:00-02:00"),
]


def evaluate_expression(spark, expression, *columns):
    """Evaluate a column expression on lists of input values and return the results as a list."""
    table = pa.table({f"c{index}": values for index, values in enumerate(columns)})
    result = expression(*map(col, table.column_names)).alias("result")
    return [
        row["result"] for row in records(spark.createDataFrame(table).select(result))
    ]


def round_half_away_from_zero(value: Fraction) -> int:
    magnitude = floor(abs(value) + Fraction(1, 2))
    return magnitude if value > 0 else -magnitude


@pytest.mark.parametrize("digits", [2, 3])
def test_scaled_ratio_rounds_half_away_from_zero_exactly(spark, digits):
    magnitudes = [1, 3, 8, 16, 200, 201, 2000, 10**15, 10**15 + 1, 10**16 + 1, LARGEST]
    pairs = list(
        product(
            [None, 0, SMALLEST, *magnitudes, *(-value for value in magnitudes)],
            repeat=2,
        )
    )
    expected = [
        (
            round_half_away_from_zero(Fraction(num * 10**digits, denom))
            if num is not None and denom
            else None
        )
        for num, denom in pairs
    ]
    ratios = evaluate_expression(
        spark, lambda num, denom: scaled_ratio(num, denom, digits), *zip(*pairs)
    )
    assert ratios == expected


@pytest.mark.parametrize(
    ("values", "mean"),
    [
        ([1, 2], 2),
        ([-1, -2], -2),
        ([1, None], 1),
        ([None], None),
        ([LARGEST] * 3, float(LARGEST)),
    ],
)
def test_means_skip_nulls_and_do_not_overflow(spark, values, mean):
    assert evaluate_expression(spark, rounded_mean, pa.array(values, pa.int64())) == [
        mean
    ]


def test_descending_sort_handles_full_int64_range_with_nulls_last(spark):
    values = [LARGEST, 1, 0, -1, SMALLEST, None]
    df = spark.createDataFrame(pa.table({"value": values[::-1]}))
    assert [
        row.value for row in df.orderBy(descending_sort_keys(col("value"))).collect()
    ] == values


def test_strip_matches_python_str_strip(spark):
    whitespace = [
        chr(codepoint)
        for codepoint in range(sys.maxunicode)
        if chr(codepoint).isspace()
    ]
    paddings = [
        *whitespace,
        "".join(whitespace),
        "\u200b",
        "\ufeff",
        "\u180e",
        "\0",
        "\U0001f600",
    ]
    texts = [*paddings, *(f"{padding}a{padding}b{padding}" for padding in paddings)]
    assert evaluate_expression(spark, strip, texts) == [text.strip() for text in texts]


def test_fold_case_preserves_non_ascii_characters(spark):
    assert evaluate_expression(spark, fold_case, ["AbZ/ÄİK\u212a"]) == ["abz/Äİk\u212a"]


def test_timestamps_are_parsed_as_utc_and_truncated_to_microseconds(spark):
    assert (
        dict(
            zip(
                VALID_TIMESTAMPS,
                evaluate_expression(spark, parse_time, [*VALID_TIMESTAMPS]),
            )
        )
        == VALID_TIMESTAMPS
    )


def test_invalid_timestamps_parse_to_null(spark):
    parsed = evaluate_expression(spark, parse_time, INVALID_TIMESTAMPS)
    assert [
        text for text, timestamp in zip(INVALID_TIMESTAMPS, parsed) if timestamp
    ] == []


def test_timestamps_are_formatted_and_truncated_in_utc(spark):
    timestamps = [*VALID_TIMESTAMPS.values()]

    def parse_and_apply(transform):
        return evaluate_expression(
            spark, lambda text: transform(parse_time(text)), [*VALID_TIMESTAMPS]
        )

    iso_strings = [
        ts.isoformat(timespec="microseconds").replace("+00:00", "Z")
        for ts in timestamps
    ]
    hours = [ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps]
    assert parse_and_apply(format_time) == iso_strings
    assert parse_and_apply(utc_date) == [ts.date() for ts in timestamps]
    assert parse_and_apply(utc_hour) == hours
