"""The warehouse directory where jobs store their tables."""

from pyspark.sql import DataFrame, SparkSession

from starmill.schemas import TABLE_KEYS
from starmill.sources.files import scratch_path
from starmill.sources.inputs import Source, input_bytes, read_optional_input
from starmill.sources.table import Table


class Warehouse:
    """Tables stored under ``root``, which defaults to a new folder in the shared scratch space."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root) if root else scratch_path(spark, "warehouse")

    def path(self, name: str) -> str:
        """Return the path of a table or export."""
        return f"{self.root}/{name}"

    def table(self, name: str) -> Table:
        """Return a handle to a table in ``TABLE_KEYS``, whether or not it exists yet."""
        return Table(self.spark, self.path(name), TABLE_KEYS[name])

    def stored_copy(self, source: Source, name: str) -> Table:
        """Return the warehouse copy of an input table, initializing it from the source if needed.

        The copy starts empty if the source does not have the table.
        """
        table = self.table(name)
        if not table.exists():
            source_df = read_optional_input(self.spark, source, name)
            table.replace(
                source_df, expected_bytes=input_bytes(self.spark, source, name)
            )
        return table

    def overwrite(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a plain Parquet folder, readable by any tool, and return the data read back."""
        df.write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))
