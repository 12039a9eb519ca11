"""Run streaming queries and write each micro-batch to its tables exactly once.

No job uses a watermark, because late data must never be dropped. State therefore grows without
bound and is kept in RocksDB instead of on the heap. Always move or drop a stream's checkpoint and
its tables together.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from starmill.session import is_local
from starmill.sources.commits import Batch
from starmill.sources.files import Folder, materialize, temporary_scratch
from starmill.sources.inputs import empty_dataframe
from starmill.sources.table import Table
from starmill.sources.warehouse import Warehouse

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Spark's micro-batch IDs start at 0.
_NO_BATCH = -1

# A query copies the session config on startup, so starts must be serialized across threads.
_START_LOCK = Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a file stream.

    Without ``every``, the stream processes all available files and stops. With an interval such as
    ``"1 minute"``, it runs until it is stopped.
    """

    files_per_batch: int = 1000
    every: str | None = None


def run_stream(
    stream_df: DataFrame,
    name: str,
    warehouse: Warehouse,
    trigger_config: TriggerConfig,
    table: Table,
    write_batch: Callable[[DataFrame, Batch], object] | None = None,
) -> None:
    """Run a stream from its checkpoint and write each micro-batch's changed rows to ``table``.

    Pass ``write_batch`` for custom write logic. It must read the batch in full and exactly once,
    since reading it is what updates the streaming state. After an interruption, the last batch is
    replayed with the same ID, so tables that already committed it can skip it.
    """
    spark = warehouse.spark
    write_batch = write_batch or (table.merge if table.key else table.append)
    checkpoint = Folder(spark, warehouse.path(f"checkpoints/{name}"))
    last_started = _last_logged_batch_id(checkpoint, "offsets")
    last_committed = _last_logged_batch_id(checkpoint, "commits")
    last_written = table.last_batch(name)
    if (
        not last_committed
        <= (_NO_BATCH if last_written is None else last_written)
        <= last_started
    ):
        raise RuntimeError(
            f"{checkpoint.path} is not the checkpoint that wrote the stream's table"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(spark):
            if batch_id == last_started:
                # Materialize a replayed batch so that state is updated even if all tables skip it.
                batch_df = materialize(batch_df, "batch")
            write_batch(batch_df, Batch(name, batch_id))

    trigger = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint.path)
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    with _START_LOCK, _temporary_conf_defaults(spark, _state_settings(spark)):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()

    if table.last_batch(name) is None:
        # No files have arrived yet; create empty tables so that readers can still query them.
        write_batch(empty_dataframe(spark, stream_df.schema), Batch(name, _NO_BATCH))


def _last_logged_batch_id(checkpoint: Folder, log_dir: str) -> int:
    batch_ids = (
        int(name) for name in checkpoint.matching(f"{log_dir}/*") if name.isdecimal()
    )
    return max(batch_ids, default=_NO_BATCH)


def _state_settings(spark: SparkSession) -> dict[str, str]:
    if not is_local(spark):
        return _STATE_SETTINGS
    # Each shuffle partition has its own state store; the default 200 are too many for one machine.
    cores = spark.sparkContext.defaultParallelism
    return _STATE_SETTINGS | {"spark.sql.shuffle.partitions": str(cores)}


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
