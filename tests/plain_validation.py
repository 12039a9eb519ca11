"""Pure-Python, row-by-row reference implementation of raw record validation for testing the jobs."""

import json
import math
import re
from datetime import datetime, timedelta, timezone
from decimal import Decimal

from starmill.schemas import MAX_LENGTHS, NUMBER_FIELDS, REPO_FIELDS, TIME_FIELDS
from tests.rows import utc

_WHITESPACE_PATTERN = r"[^\S\x1c-\x1f]*"
_HOUR_MINUTE_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]"
_TIMESTAMP_PATTERN = rf"\d{{4}}-\d\d-\d\d([T ]{_HOUR_MINUTE_PATTERN}(:\d\d(\.\d+)?)?(Z|[+-]{_HOUR_MINUTE_PATTERN})?)?"


def parse_strict_json(text: str | None) -> object:
    """Parse strict JSON without losing numeric precision. Raise ``ValueError`` on invalid input."""
    return json.loads(text or "", parse_float=Decimal, parse_constant=int)


def validate_payload(text: str | None) -> dict | str:
    """Return the ten cleaned fields of a valid payload, or the comma-separated invalid field names."""
    try:
        record = parse_strict_json(text)
    except ValueError:
        return "payload"
    if not isinstance(record, dict):
        return "payload"

    cleaned, invalid_fields = {}, []
    for name in REPO_FIELDS:
        try:
            cleaned[name] = _clean_field(name, record.get(name))
        except (ValueError, ArithmeticError):
            invalid_fields.append(name)
    return ",".join(invalid_fields) or cleaned


def _clean_field(name: str, value: object) -> object:
    if name in NUMBER_FIELDS:
        return _parse_integer(value)
    if name in TIME_FIELDS:
        return _parse_timestamp(value)
    if value is None and name in ("description", "language"):
        return None
    _require(isinstance(value, str))
    if name == "description":
        return value.strip()[:500]
    text = value.strip() if name.endswith("name") else value
    _require(len(text) <= MAX_LENGTHS[name])
    return text


def _parse_integer(value: object) -> int:
    if isinstance(value, str) and re.fullmatch(
        rf"{_WHITESPACE_PATTERN}[+-]?[0-9]+(\.0+)?{_WHITESPACE_PATTERN}", value
    ):
        value = Decimal(value)
    _require(
        isinstance(value, int | Decimal)
        and -(2**63) <= value < 2**63
        and value == int(value)
    )
    return int(value)


def _parse_timestamp(value: object) -> datetime:
    if isinstance(value, str):
        _require(re.fullmatch(_TIMESTAMP_PATTERN, value, re.ASCII))
        parsed = datetime.fromisoformat(value)
        return parsed.replace(tzinfo=parsed.tzinfo or timezone.utc).astimezone(
            timezone.utc
        )
    _require(type(value) in (int, Decimal) and abs(value) < 10**16)
    micros = value * (1000 if abs(value) > 2 * 10**10 else 1_000_000)
    return utc(1970, 1, 1) + timedelta(microseconds=math.floor(micros))


def _require(condition: object) -> None:
    if not condition:
        raise ValueError
