"""Connected components by randomised contraction.

Each iteration maps every node to the member of its neighbourhood with the smallest hash, then
relabels the edges with those representatives. The graph shrinks by a constant factor per iteration,
even for one long chain (Bögeholz, Brand and Todor, "In-database connected component analysis",
ICDE 2020). The first iteration orders by node id instead of hash, which immediately resolves any
component that is a star centred on its smallest node.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from starmill.operators.joins import join_dimension
from starmill.sources.files import RowCounter, materialize

# Target edges per file. Iterations write fewer files as the graph shrinks, down to one per core.
_EDGES_PER_FILE = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` linked by bigint ``edges`` (a, b) to a representative, its ``component``."""
    mappings = []
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    edges, edge_count = _materialize_edges(_simplify_edges(edges))
    while edge_count:
        n_partitions = max(parallelism, edge_count // _EDGES_PER_FILE)
        mapping = materialize(
            _choose_representatives(edges, len(mappings)).coalesce(n_partitions),
            "contraction",
        )
        mappings.append(mapping)
        partly_relabelled = (
            _relabel_endpoint(edges, "a", "b", mapping)
            .distinct()
            .coalesce(n_partitions)
        )
        relabelled = _relabel_endpoint(
            materialize(partly_relabelled, "edges"), "b", "a", mapping
        )
        edges, edge_count = _materialize_edges(
            _simplify_edges(relabelled).coalesce(n_partitions)
        )

    final_mapping = (
        mappings.pop() if mappings else _choose_representatives(edges, seed=0)
    )
    components = final_mapping.withColumnRenamed("representative", "component")
    for mapping in reversed(mappings):
        component_lookup = components.withColumnRenamed("node", "representative")
        joined = join_dimension(
            mapping, component_lookup, ["representative"], "left", spread_by=["node"]
        )
        component = coalesce("component", "representative").alias("component")
        components = materialize(joined.select("node", component), "components")
    return components


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.filter(col("a") != col("b")).select(*endpoints).distinct()


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    counter = RowCounter()
    materialized = materialize(counter.watch(edges), "edges")
    return materialized, counter["rows"]


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def build_candidate(endpoint_col: str) -> Column:
        sort_key = xxhash64(endpoint_col, lit(seed)) if seed else col(endpoint_col)
        return struct(sort_key.alias("hash"), col(endpoint_col).alias("holder"))

    min_candidate = least(build_candidate("a"), build_candidate("b")).alias("ticket")
    candidates = edges.select(explode(array("a", "b")).alias("node"), min_candidate)
    representative = min_by("ticket.holder", "ticket.hash").alias("representative")
    return candidates.groupBy("node").agg(representative)


def _relabel_endpoint(
    edges: DataFrame, endpoint_col: str, other_col: str, representatives: DataFrame
) -> DataFrame:
    joined = join_dimension(
        edges,
        representatives.withColumnRenamed("node", endpoint_col),
        [endpoint_col],
        spread_by=[other_col],
    )
    return joined.select(col("representative").alias(endpoint_col), other_col)
