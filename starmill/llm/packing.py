"""Pack document pieces into training sequences using an island-model genetic algorithm.

Pieces are hash-partitioned into shards of bounded size, so each shard follows the corpus's length
distribution and wastes about half of its last sequence. Several islands evolve packings for each
shard as separate Spark groups. The shuffle between epochs migrates each island's elite packing to
the next island.
"""

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    col,
    collect_list,
    concat,
    explode,
    first,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from starmill.llm.frames import nest_columns, add_package_to_workers, unnest_columns
from starmill.llm.genetic import Island, packing_cost
from starmill.session import get_shuffle_partitions
from starmill.sources.files import RowCounter, materialize

_MESSAGE_SCHEMA = """
    shard bigint, island int, sender int, lengths array<int>, packings array<array<int>>, bins int
"""


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. An island stops early at the lower bound on sequence count."""

    shard_pieces: int = 8_192
    islands: int = 4
    population: int = 6
    epochs: int = 3
    generations: int = 60
    seed: int = 0


def pack_pieces(
    pieces: DataFrame, capacity: int, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset``, using the fewest sequences found.

    The total ``length`` of a sequence is at most ``capacity``, and its pieces are contiguous from
    offset 0. Each row is assigned once, and duplicate rows are assigned independently. Rows whose
    length is null, below 1 or above ``capacity`` cannot be packed and get nulls.
    """
    length, counter = col("length"), RowCounter()
    is_partial = length.between(1, capacity - 1)
    with_ids = nest_columns(pieces, length=length, item=monotonically_increasing_id())
    # Materialize so that the generated ids are stable across downstream reads and task retries.
    materialized = materialize(counter.watch(with_ids, partial=is_partial), "pieces")

    n_shards = max(1, -(-counter["partial"] // config.shard_pieces))
    items = sort_array(collect_list(struct(length.cast("int").alias("length"), "item")))
    shard = pmod(xxhash64("item"), n_shards).alias("shard")
    shards = materialized.filter(is_partial).groupBy(shard).agg(items.alias("items"))
    lengths = shards.select("shard", col("items.length").alias("lengths"))
    best_packings = _evolve_shards(lengths, n_shards, capacity, config)

    entries = inline(arrays_zip("items", "packing"))
    packed_items = shards.join(best_packings.hint("merge"), "shard").select(
        "shard", entries
    )
    sequence_window = Window.partitionBy("shard", "packing").orderBy("items.item")
    assignments = packed_items.select(
        "items.item",
        first("items.item").over(sequence_window).alias("sequence_id"),
        (F.sum("items.length").over(sequence_window) - col("items.length")).alias(
            "offset"
        ),
    )
    joined = materialized.join(materialize(assignments, "places"), "item", "left")
    is_full = length == capacity
    return unnest_columns(
        joined,
        when(is_full, col("item")).otherwise(col("sequence_id")).alias("sequence_id"),
        when(is_full, 0).otherwise(col("offset")).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: concatenated ``ids``, per-piece ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    sequences = (
        packed.filter(col("sequence_id").isNotNull()).groupBy("sequence_id").agg(pieces)
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _evolve_shards(
    shards: DataFrame, n_shards: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Run the genetic algorithm and return the best ``packing`` for each shard."""
    add_package_to_workers(shards.sparkSession)
    islands = explode(sequence(lit(0), lit(config.islands - 1)))
    messages = shards.withColumn("island", islands).withColumns(
        {"sender": col("island"), "packings": array().cast("array<array<int>>")}
    )
    # The rows are small but expensive to process, so AQE must not coalesce their partitions.
    n_partitions = min(
        n_shards * config.islands, get_shuffle_partitions(shards.sparkSession)
    )
    for epoch in range(config.epochs):
        groups = messages.repartition(n_partitions, "shard", "island").groupBy(
            "shard", "island"
        )
        messages = groups.applyInArrow(
            _make_epoch_fn(epoch, capacity, config), _MESSAGE_SCHEMA
        )
    elite = min_by(col("packings")[0], struct("bins", "sender"))
    return messages.groupBy("shard").agg(elite.alias("packing"))


def _make_epoch_fn(
    epoch: int, capacity: int, config: EvolutionConfig
) -> Callable[[pa.Table], pa.Table]:
    """Build the ``applyInArrow`` function that evolves one island for one epoch.

    It emits two messages: the population for the same island, and the elite for the next island.
    """

    def run_epoch(messages: pa.Table) -> pa.Table:
        shard = messages["shard"][0].as_py()
        island_id = messages["island"][0].as_py()
        lengths = messages["lengths"].drop_null()[0].values.to_numpy()
        seed = [config.seed, shard, island_id, epoch]
        island = Island(lengths, capacity, config.population, seed)
        for packings in messages.sort_by("sender")["packings"]:
            for packing in packings.values:
                island.admit(packing.values.to_numpy())
        if epoch == 0:
            island.found()
        island.evolve(config.generations)

        packings = island.packings
        int_list_type = pa.list_(pa.int32())
        return pa.table(
            {
                "shard": [shard, shard],
                "island": pa.array(
                    [island_id, (island_id + 1) % config.islands], pa.int32()
                ),
                "sender": pa.array([island_id, island_id], pa.int32()),
                "lengths": pa.array([lengths, None], int_list_type),
                "packings": pa.array([packings, packings[:1]], pa.list_(int_list_type)),
                "bins": pa.array(
                    [packing_cost(packings[0], lengths)[0]] * 2, pa.int32()
                ),
            }
        )

    return run_epoch
