"""Fully quoted CSV in the style of RFC 4180."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    monotonically_increasing_id,
    struct,
    to_csv,
    when,
)
from pyspark.sql.types import StructType

from starmill.sources.files import Folder, RowCounter

_LINE_SEPARATOR = "\r\n"
_FORMAT_OPTIONS = {
    "quoteAll": "true",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}
_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "mode": "FAILFAST",
    # Auto-detection would also normalise line endings inside values; an explicit LF preserves them.
    "lineSep": "\n",
    # The default is NUL, which would be stripped from values.
    "charToEscapeQuoteEscaping": '"',
}

# ``monotonically_increasing_id`` stores the row index within each partition in its lower 33 bits.
_IDS_PER_PARTITION = 1 << 33


def write_csv(df: DataFrame, path: str) -> int:
    """Overwrite ``path`` with one CSV file per partition and return the row count.

    With a CRLF line separator, Spark's CSV writer also rewrites line breaks inside values. To avoid
    this, records are formatted with ``to_csv`` and written as text, with the header prepended to
    the first record of each partition.
    """
    header = ",".join(f'"{name}"' for name in df.columns) + _LINE_SEPARATOR
    is_first_row = monotonically_increasing_id() % _IDS_PER_PARTITION == 0
    record = to_csv(struct(*df.columns), _FORMAT_OPTIONS)
    counter = RowCounter()
    lines_df = counter.watch(df).select(
        concat(when(is_first_row, header).otherwise(""), record)
    )
    lines_df.write.mode("overwrite").option("maxRecordsPerFile", 0).text(
        path, lineSep=_LINE_SEPARATOR
    )

    # Spark writes a file for the first partition even if it is empty; that file needs a header too.
    output_dir = Folder(df.sparkSession, path)
    for name in output_dir.matching("part-00000-*"):
        if output_dir.size(name) == 0:
            output_dir.write_text(name, header)
    return counter["rows"]


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``write_csv`` output. Empty strings are written like nulls and read back as null."""
    return (
        spark.read.schema(schema).options(**_FORMAT_OPTIONS, **_READ_OPTIONS).csv(path)
    )
