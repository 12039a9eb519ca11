"""Column expressions shared by several operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, lit, transform, translate


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Referencing ``value`` directly inside a lambda would re-evaluate it for each element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def null_to_empty(text: str | Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))
