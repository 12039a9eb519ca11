"""Logical run time and date helpers for jobs.

Jobs never read the wall clock. Each takes its logical run time as ``as_of``, so a retry or a
backfill produces the same result as the original run.
"""

from datetime import date, datetime, timedelta, timezone
from typing import NamedTuple

# Used when the caller omits ``as_of``. The CLI passes the current time instead.
DEFAULT_AS_OF = datetime(2025, 4, 1, tzinfo=timezone.utc)

# Maximum age at which data is still considered fresh.
FRESHNESS_WINDOW = timedelta(days=7)

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def to_epoch_micros(instant: datetime) -> int:
    """Convert a datetime to microseconds since the Unix epoch. It must be timezone-aware."""
    return (instant - _EPOCH) // timedelta(microseconds=1)


def to_utc_date(instant: datetime) -> date:
    """Return the UTC calendar date of a datetime."""
    return instant.astimezone(timezone.utc).date()


class Period(NamedTuple):
    """An inclusive range of UTC dates."""

    first: date
    last: date

    @classmethod
    def month_before(cls, as_of: datetime) -> "Period":
        """Return the month-to-date period ending on the last complete day before ``as_of``."""
        end_date = to_utc_date(as_of) - timedelta(days=1)
        return cls(end_date.replace(day=1), end_date)

    @property
    def days(self) -> int:
        """The number of days in the period."""
        return (self.last - self.first).days + 1
