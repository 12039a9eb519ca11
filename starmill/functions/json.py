"""Strict JSON parsing, and coercion of JSON values to column types.

Values are stored as ``VARIANT``. Reading JSON with a typed schema would lose the distinction
between ``7``, ``"7"`` and ``7.5``, which validation depends on.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    inline,
    is_variant_null,
    length,
    lit,
    ltrim,
    regexp_extract,
    regexp_replace,
    rpad,
    rtrim,
    schema_of_variant,
    struct,
    substring_index,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from starmill.functions.text import literal_string_map
from starmill.functions.times import epoch_to_timestamp, parse_time
from starmill.session import DUPLICATE_KEYS_SETTING

_INTEGER_PATTERN = r"\A\p{IsWhite_Space}*([+-]?[0-9]+)(?:\.0+)?\p{IsWhite_Space}*\z"

_NUMBER_PARTS_PATTERN = r"(-?)(\d+)(?:\.(\d+))?(?:[eE]([-+]?\d+))?"

# Spark's parsers may round a number that has an exponent or many digits. The first pattern is a
# cheap pre-check for such numbers. The second matches the next one after the previous match,
# skipping strings and short numbers.
_LOSSY_NUMBER_HINT_PATTERN = r"\d(?:[eE][-+\d]|\d{18}|\d{7}\.|\.\d{8})"
_NEXT_LOSSY_NUMBER_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|-?(?:\d{1,7}\.\d{1,7}|\d{1,18})(?![\d.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?)(?=\s*+[,\]}])"
)

# The only key of a number's wrapper object. The random suffix avoids collisions with source fields.
_NUMBER_WRAPPER_KEY = "number_7f3c9a51e2d84b06"

# Maps a variant's SQL type prefix to its JSON type. All other SQL types are numbers.
_JSON_TYPES = {
    "STRING": "string",
    "VOID": "null",
    "BOOLEAN": "boolean",
    "ARRAY": "array",
    "OBJECT": "object",
}


def with_parsed_json(df: DataFrame, text: Column) -> DataFrame:
    """Parse ``text`` once into a ``document`` column, which is null for invalid JSON.

    Use ``get_json_value`` to read the result. Duplicate keys resolve to the last value. This needs
    a session setting, which is enabled here and left on if ``build_session`` has not set it.
    """
    if df.sparkSession.conf.get(DUPLICATE_KEYS_SETTING) != "true":
        df.sparkSession.conf.set(DUPLICATE_KEYS_SETTING, "true")

    # Spark's parser stops after the first value and ignores trailing content. Parsing
    # [text, sentinel] instead verifies that the text contains exactly one value.
    sentinel = xxhash64(text)
    wrapped = concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    ends_at_sentinel = try_variant_get("_wrapped", "$[1]", "bigint") == sentinel
    parsed_df = df.withColumn("_wrapped", try_parse_json(wrapped))
    document = when(ends_at_sentinel, col("_wrapped"))
    return with_columns_no_pushdown(parsed_df, document=document).drop("_wrapped")


def wrap_numbers(text: Column) -> Column:
    """Wrap each JSON number that could lose precision in an object that stores it as a string."""
    wrapped = regexp_replace(
        text, _NEXT_LOSSY_NUMBER_PATTERN, f'$1{{"{_NUMBER_WRAPPER_KEY}":"$2"}}'
    )
    return when(text.rlike(_LOSSY_NUMBER_HINT_PATTERN), wrapped).otherwise(text)


def unwrap_numbers(text: Column) -> Column:
    """Reverse ``wrap_numbers``. The JSON must be serialized without whitespace."""
    unwrapped = regexp_replace(text, rf'\{{"{_NUMBER_WRAPPER_KEY}":"([^"]*)"\}}', "$1")
    return when(text.contains(_NUMBER_WRAPPER_KEY), unwrapped).otherwise(text)


def get_raw_field(text: Column, fields: Sequence[str], index: Column) -> Column:
    """Return the top-level field ``fields[index]`` as text, preserving numeric precision."""
    parsed = from_json(
        wrap_numbers(text), ", ".join(f"{name} string" for name in fields)
    )
    return unwrap_numbers(array(*(parsed[name] for name in fields))[index])


def get_json_value(sql_type: str, field: str | None = None) -> Column:
    """Return ``document``, or one top-level field, as ``sql_type``; null if the cast fails."""
    return try_variant_get("document", f"$[0].{field}" if field else "$[0]", sql_type)


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, blocking predicate pushdown so later filters reuse their values.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which would
    parse a document once per reference. It cannot push such a filter below a generator.
    """
    struct_col = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(struct_col)))


def json_type_name(value: Column) -> Column:
    """Return the JSON type name of a variant, or null if the value is absent."""
    sql_type = substring_index(schema_of_variant(value), "<", 1)
    return when(
        value.isNotNull(),
        coalesce(literal_string_map(_JSON_TYPES)[sql_type], lit("number")),
    )


def is_missing(value: Column) -> Column:
    """Return whether a field is absent or JSON null."""
    return value.isNull() | is_variant_null(value)


def as_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_integer(value: Column, written: Column) -> Column:
    """Coerce a JSON number, boolean or numeric string to bigint; null if not a 64-bit integer.

    ``written`` is the value's raw text from ``get_raw_field``. It is evaluated only for doubles.
    """
    exact = transform(array(written), _parse_exact_integer)[0]
    sql_type = schema_of_variant(value)
    truncated = value.try_cast("bigint")
    digits = regexp_extract(value.try_cast("string"), _INTEGER_PATTERN, 1)
    return (
        when(sql_type.isin("BIGINT", "BOOLEAN"), truncated)
        .when(sql_type == "DOUBLE", exact)
        .otherwise(digits.try_cast("bigint"))
    )


def as_timestamp(value: Column) -> Column:
    """Coerce an ISO 8601 string or epoch number to a timestamp; null for any other value."""
    text = value.try_cast("string")
    epoch_value = when(
        schema_of_variant(value) != "STRING", text.try_cast("decimal(30,15)")
    )
    return coalesce(parse_time(text), epoch_to_timestamp(epoch_value))


def _parse_exact_integer(written: Column) -> Column:
    """Parse a JSON number from its digits without rounding; null if not a 64-bit integer."""
    sign, integer_part, fraction, exponent = (
        regexp_extract(written, _NUMBER_PARTS_PATTERN, group) for group in range(1, 5)
    )
    digits = ltrim(concat(integer_part, fraction), lit("0"))
    power = when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("bigint")
    width = length(digits) - length(fraction) + power
    is_integer = width.between(length(rtrim(digits, lit("0"))), 19)
    value = concat(sign, rpad(digits, width.try_cast("int"), "0")).try_cast("bigint")
    return when(digits == "", 0).when(is_integer, value)
