"""Inspect and restore a secondary store's dump, which has string timestamps and no constraints."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    explode,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
)

from starmill.functions.text import concat_matching_names
from starmill.functions.times import parse_time
from starmill.operators.joins import join_dimension
from starmill.schemas import (
    BIGINT,
    MAX_LENGTHS,
    NOT_NULL_FIELDS,
    REPO_FIELDS,
    TIME_FIELDS,
    VALUE_FIELDS,
)
from starmill.sources.inputs import read_input, with_origin
from starmill.sources.warehouse import Warehouse


def with_parsed_times(dump: DataFrame) -> DataFrame:
    """Parse the dump's timestamp columns. Unparseable values become null."""
    return dump.withColumns({name: parse_time(col(name)) for name in TIME_FIELDS})


def violated_constraints() -> Column:
    """Return the ``repos`` constraints a row violates, comma-separated, or an empty string."""
    nulls = {f"{name} is null": isnull(name) for name in NOT_NULL_FIELDS}
    lengths = {
        f"{name} is too long": length(name) > limit
        for name, limit in MAX_LENGTHS.items()
    }
    return concat_matching_names(nulls | lengths)


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's row, null and exact distinct counts, and its min/max or max length.

    Columns are unpivoted, so profiling them all takes one scan and one shuffle of distinct values.
    """

    def to_value_struct(name: str) -> Column:
        is_numeric = df.schema[name].dataType == BIGINT
        number, text = (col(name), lit(None)) if is_numeric else (lit(None), col(name))
        return struct(
            lit(name).alias("column_name"),
            number.cast("bigint").alias("number"),
            text.cast("string").alias("text"),
        )

    unpivoted = df.select(inline(array(*map(to_value_struct, df.columns))))
    value_counts = unpivoted.groupBy("column_name", "number", "text").count()
    # Zero-count null placeholders keep every column in the report, even for an empty table.
    placeholders = df.sparkSession.range(1).select(
        explode(lit(df.columns)).alias("column_name"), lit(0).alias("count")
    )
    is_null = isnull("number") & isnull("text")
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_null, col("count"))).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
            F.max(length("text")).cast("bigint").alias("max_length"),
        )
    )


def column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile each column of the dump before it is loaded."""
    return profile_columns(read_input(spark, source, "repos_dump"))


def duplicate_ids(spark: SparkSession, source: str) -> DataFrame:
    """List duplicate ids in the dump: exact duplicates have one distinct row, conflicts more."""
    distinct_rows = (
        read_input(spark, source, "repos_dump").groupBy(*REPO_FIELDS).count()
    )
    by_id = distinct_rows.groupBy("id").agg(
        F.sum("count").alias("row_count"), count("*").alias("distinct_rows")
    )
    return by_id.filter(col("row_count") > 1)


def restore_from_dump(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Overwrite the ``repos`` table with the dump, enforcing its primary key and constraints.

    Rows that violate a constraint are quarantined. The rest are deduplicated by id, keeping the
    latest ``updated_at``; ties go to the greater value in the first field that differs.
    """
    store = Warehouse(spark, warehouse)
    dump = read_input(spark, source, "repos_dump")
    checked = dump.withColumn("broken_constraints", violated_constraints())
    is_valid = col("broken_constraints") == ""
    store.table("quarantine/dump_rows").replace(checked.filter(~is_valid))

    dedup_order = [
        "updated_at",
        *(name for name in VALUE_FIELDS if name != "updated_at"),
    ]
    valid = with_parsed_times(checked.filter(is_valid))
    deduplicated = valid.groupBy("id").agg(F.max(struct(*dedup_order)).alias("kept"))
    table = store.table("repos")
    table.replace(deduplicated.select("id", "kept.*").select(*REPO_FIELDS))
    return table.read()


def reconcile_stores(spark: SparkSession, source: str) -> DataFrame:
    """Compare the ``repos`` table with the dump, listing mismatched ids and differing fields."""
    repos = read_input(spark, source, "repos")
    dump = with_parsed_times(with_origin(read_input(spark, source, "repos_dump")))
    stored = repos.select("id", struct(*VALUE_FIELDS).alias("stored"))
    joined = join_dimension(dump, stored, ["id"], "left", spread_by=["origin"])

    diff_flags = {
        name: ~col(name).eqNullSafe(col("stored")[name]) for name in VALUE_FIELDS
    }
    compared = joined.withColumns(diff_flags).select(
        *REPO_FIELDS, lit(True).alias("in_dump")
    )
    stored_ids = repos.select("id", lit(False).alias("in_dump"))
    by_id = (
        compared.unionByName(stored_ids, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            count_if("in_dump").alias("dump_rows"),
            bool_and("in_dump").alias("only_dump"),
            concat_matching_names({name: bool_or(name) for name in VALUE_FIELDS}).alias(
                "fields"
            ),
        )
    )
    mismatch_type = (
        when(col("dump_rows") == 0, "only_table")
        .when(col("only_dump"), "only_dump")
        .when(col("fields") != "", "different")
    )
    return by_id.filter(mismatch_type.isNotNull()).select(
        "id",
        mismatch_type.alias("finding"),
        when(mismatch_type == "different", col("fields")).alias("differing_fields"),
        "dump_rows",
    )
