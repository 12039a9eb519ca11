"""String column expressions."""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import btrim, concat_ws, create_map, lit, translate, when

# The code points with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The ASCII file, group, record and unit separators.
SEPARATORS = "\x1c\x1d\x1e\x1f"


def strip(text: Column) -> Column:
    """Strip whitespace and separators from both ends. Spark's ``trim`` removes only spaces."""
    return btrim(text, lit(WHITE_SPACE + SEPARATORS))


def fold_case(text: Column) -> Column:
    """Lowercase ASCII letters only, matching how the source compares names."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def literal_string_map(entries: Mapping[str, str]) -> Column:
    """Build a literal ``map<string, string>`` column."""
    keys_and_values = (lit(text) for entry in entries.items() for text in entry)
    return create_map(*keys_and_values).cast("map<string, string>")


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of the true conditions, in order and comma-separated; empty if none."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
