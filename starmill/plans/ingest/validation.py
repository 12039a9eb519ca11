"""Validate, coerce and clean raw JSON records.

A valid record is a JSON object that has all ten fields, of which only description and language may
be null or absent. Numbers and timestamps are coerced as described in ``starmill.functions.json``,
text must be a string within its column's length limit, and unknown fields are ignored.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnull,
    length,
    split,
    substring,
    transform,
    when,
)

from starmill.functions import json
from starmill.functions.text import concat_matching_names, strip
from starmill.operators.sizing import repartition_if_small
from starmill.schemas import MAX_LENGTHS, NUMBER_FIELDS, REPO_FIELDS, TIME_FIELDS
from starmill.sources.inputs import read_input
from starmill.sources.warehouse import Warehouse

OPTIONAL_FIELDS = ("description", "language")
STRIPPED_FIELDS = ("name", "full_name", "description")
MAX_DESCRIPTION_LENGTH = 500

_RECORD_TYPE = "struct<" + ", ".join(f"{name}: variant" for name in REPO_FIELDS) + ">"


def check_records(records: DataFrame) -> DataFrame:
    """Add the ten cleaned fields and ``bad_fields`` to rows that have a JSON ``payload``.

    For a valid record, ``bad_fields`` and ``payload`` are set to null. Otherwise ``bad_fields``
    lists the fields that failed validation, or is ``"payload"`` if that is not a JSON object.
    """
    cleaned = (
        json.with_parsed_json(records, col("payload"))
        .withColumn("record", json.get_json_value(_RECORD_TYPE))
        .withColumns(_clean_fields())
        .withColumns(
            {name: col("numbers")[index] for index, name in enumerate(NUMBER_FIELDS)}
        )
    )
    is_invalid = col("listed") != ""
    error_columns = {
        "bad_fields": when(is_invalid, col("listed")),
        "payload": when(is_invalid, col("payload")),
    }
    validated = json.with_columns_no_pushdown(
        cleaned, listed=_invalid_fields()
    ).withColumns(error_columns)
    return validated.drop("document", "record", "numbers", "listed")


def is_valid() -> Column:
    """Return a predicate for records that passed ``check_records``."""
    return isnull("bad_fields")


def get_quarantine_records(
    validated: DataFrame, key_columns: Sequence[str] = ("record_id", "run_id")
) -> DataFrame:
    """Return the quarantine rows for records that failed validation."""
    repo_id = col("id").alias("repo_id")
    return validated.filter(~is_valid()).select(
        *key_columns, repo_id, "bad_fields", "payload"
    )


def validate_records(spark: SparkSession, source: str) -> DataFrame:
    """Parse raw JSON records into typed rows, dropping invalid records."""
    validated = _read_validated_records(spark, source)
    return validated.filter(is_valid()).select("record_id", *REPO_FIELDS).distinct()


def quarantine_records(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Quarantine every invalid raw record along with the fields that failed validation."""
    invalid_records = get_quarantine_records(
        _read_validated_records(spark, source)
    ).distinct()
    return (
        Warehouse(spark, warehouse)
        .table("quarantine/raw_records")
        .merge(invalid_records)
    )


def validation_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count valid and invalid records per run, ignoring duplicate deliveries."""
    validated = _read_validated_records(spark, source)
    results = validated.select(
        "run_id", "record_id", is_valid().alias("is_valid")
    ).distinct()
    return results.groupBy("run_id").agg(
        count_if("is_valid").alias("valid_count"),
        count_if(~col("is_valid")).alias("invalid_count"),
    )


def rejection_reasons(spark: SparkSession, source: str) -> DataFrame:
    """Report rejection counts and first and last occurrence per field, to help prioritize fixes.

    ``sole_cause_count`` counts the records in which only that field is invalid.
    """
    invalid_records = _read_validated_records(spark, source).filter(~is_valid())
    return (
        invalid_records.select("record_id", "fetched_at", "bad_fields")
        .distinct()
        .withColumn("field", explode(split("bad_fields", ",")))
        .groupBy("field")
        .agg(
            count("*").alias("record_count"),
            count_if(col("field") == col("bad_fields")).alias("sole_cause_count"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.min("record_id").alias("example_record_id"),
        )
    )


def _read_validated_records(spark: SparkSession, source: str) -> DataFrame:
    return check_records(repartition_if_small(read_input(spark, source, "raw_records")))


@cache
def _clean_fields() -> dict[str, Column]:
    """Return expressions for the cleaned fields of ``record``, each null if it cannot be parsed.

    Numeric fields are parsed as one array: the ``transform`` lambda keeps the projection out of
    whole-stage code generation, which would produce a method too large for the JVM to compile.
    """
    numbers = array(*(f"record.{name}" for name in NUMBER_FIELDS))
    other_fields = {
        name: _clean_field(name) for name in REPO_FIELDS if name not in NUMBER_FIELDS
    }

    def parse_integer(value: Column, index: Column) -> Column:
        return json.as_integer(
            value, json.get_raw_field(col("payload"), NUMBER_FIELDS, index)
        )

    return {"numbers": transform(numbers, parse_integer), **other_fields}


def _clean_field(name: str) -> Column:
    field = col(f"record.{name}")
    if name in TIME_FIELDS:
        return json.as_timestamp(field)
    text = json.as_string(field)
    if name in STRIPPED_FIELDS:
        text = strip(text)
    return substring(text, 1, MAX_DESCRIPTION_LENGTH) if name == "description" else text


@cache
def _invalid_fields() -> Column:
    invalid_names = concat_matching_names(
        {name: _is_invalid(name) for name in REPO_FIELDS}
    )
    return when(isnull("record"), "payload").otherwise(invalid_names)


def _is_invalid(name: str) -> Column:
    is_invalid = isnull(name)
    if name in OPTIONAL_FIELDS:
        is_invalid &= ~json.is_missing(col(f"record.{name}"))
    if name in MAX_LENGTHS:
        is_invalid |= length(name) > MAX_LENGTHS[name]
    return is_invalid
