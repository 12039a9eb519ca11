"""Parse, format and truncate timestamps in UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    greatest,
    least,
    lit,
    overlay,
    regexp_extract,
    replace,
    substring,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

# YYYY-MM-DD[(T| )HH:MM[:SS[.fraction]][Z|(+|-)HH:MM]]. Group 1 is everything before the offset.
_ISO_TIMESTAMP_PATTERN = (
    r"\A(\d{4}-\d\d-\d\d(?:\z|[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?))"
    r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
)
# Template for zero-filling the components that a shorter timestamp string omits.
_ZERO_TIME = "0000-00-00 00:00:00.000000"

# The first and last microsecond of the years 1 to 9999.
_TIMESTAMP_RANGE_MICROS = (-62_135_596_800_000_000, 253_402_300_799_999_999)

# Epoch values of greater magnitude are interpreted as milliseconds instead of seconds.
_MAX_EPOCH_SECONDS = 20_000_000_000

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 86_400


def parse_time(text: Column) -> Column:
    """Parse an ISO 8601 string, assuming UTC if it has no offset; null if it is invalid.

    A plain Spark cast would also accept zone names and partial dates such as ``2025-03``.
    """
    wall_clock = overlay(
        lit(_ZERO_TIME), regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1), 1
    )
    micros = unix_micros(concat(wall_clock, lit("Z")).try_cast("timestamp_ltz"))
    return _micros_to_timestamp(micros - _offset_minutes(text) * 60_000_000)


def epoch_to_timestamp(epoch_value: Column) -> Column:
    """Convert decimal epoch seconds or milliseconds to a timestamp; null outside years 1-9999."""
    micros_per_unit = when(F.abs(epoch_value) > _MAX_EPOCH_SECONDS, 1000).otherwise(
        1_000_000
    )
    micros = floor(epoch_value * micros_per_unit.cast("decimal(7,0)"))
    return _micros_to_timestamp(micros.try_cast("bigint"))


def format_time(instant: Column) -> Column:
    """Format a timestamp as fixed-width ISO 8601 in UTC, which round-trips with ``parse_time``."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    wall_clock = timestamp_add("MICROSECOND", unix_micros(instant), epoch).cast(
        "string"
    )
    return replace(overlay(lit(_ZERO_TIME + "Z"), wall_clock, 1), lit(" "), lit("T"))


def utc_date(instant: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: Column) -> Column:
    """Return the timestamp for midnight UTC at the start of a date."""
    return timestamp_seconds(unix_date(day).cast("bigint") * _SECONDS_PER_DAY)


def utc_hour(instant: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    hours = floor(unix_seconds(instant) / _SECONDS_PER_HOUR)
    return timestamp_seconds(hours * _SECONDS_PER_HOUR)


def _offset_minutes(text: Column) -> Column:
    sign = substring(text, -6, 1)
    hours = substring(text, -6, 3).try_cast("bigint")
    minutes = concat(sign, substring(text, -2, 2)).try_cast("bigint")
    has_offset = sign.isin("+", "-") & (substring(text, -3, 1) == ":")
    return when(has_offset, hours * 60 + minutes).otherwise(0)


def _micros_to_timestamp(micros: Column) -> Column:
    min_micros, max_micros = _TIMESTAMP_RANGE_MICROS
    clamped = least(greatest(micros, lit(min_micros)), lit(max_micros))
    return when(clamped == micros, timestamp_micros(micros))
