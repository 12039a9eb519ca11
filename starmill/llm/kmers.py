"""Find repeated edges in a corpus's De Bruijn graph, where an edge is ``k`` consecutive words.

Edges are shuffled by their minimizer, the smallest hash of the short n-grams they contain. Adjacent
edges usually share a minimizer, so a run of them is shuffled as one header plus eight bytes per
edge, and its bucket emits it as a single path fragment (Chikhi, Limasset and Medvedev,
"Compacting de Bruijn graphs from sequencing data quickly and in low memory", 2016).

Two measures limit bucket skew. Each chunk of texts is first deduplicated map-side, so a chunk emits
a given edge from only one document. Edges with a hot minimizer, one frequent enough to fill a
bucket, are partitioned by their own hashes instead.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from starmill.llm.arrays import (
    to_binary_array,
    factorize,
    from_binary_array,
    mix64,
    parent_indices,
    concat_ranges,
    find_runs,
    rolling_reduce,
)
from starmill.llm.frames import flat_map_texts, row_key
from starmill.llm.words import WHITESPACE_TABLE, Words
from starmill.session import get_shuffle_partitions

_MINIMIZER_WORDS = 8
_CHUNK_BYTES = 4 << 20

# Each bucket is processed in memory, at about 100 bytes per edge.
EDGES_PER_BUCKET = 250_000

# Fraction of texts sampled to size the buckets. It affects the shuffle but not the result.
SAMPLE_FRACTION = 0.01

# Caps the broadcast list at 8 MB. Any minimizer past the cap has under a millionth of the edges.
_MAX_HOT_MINIMIZERS = 1_000_000

_RUN_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("key", "<i8"), ("start", "<i4"), ("length", "<i4")]
)
_FRAGMENT_DTYPE = np.dtype(
    [
        ("key", "<i8"),
        ("source", "<i8"),
        ("shift", "<i4"),
        ("start", "<i4"),
        ("end", "<i4"),
    ]
)


class _Edges(NamedTuple):
    """Edge occurrences, sorted by document id and then by position within the document."""

    hashes: np.ndarray
    doc_ids: np.ndarray
    keys: np.ndarray
    positions: np.ndarray


def find_repeated_fragments(
    docs: DataFrame,
    k: int,
    edges_per_bucket: int = EDGES_PER_BUCKET,
    sample_fraction: float = SAMPLE_FRACTION,
) -> DataFrame:
    """Return path fragments covering every edge that also occurs under a smaller ``doc_id``.

    In each fragment, the edges from word ``start`` up to word ``end`` of the document ``key``
    have the same hashes as those offset by ``shift`` words in the earlier document ``source``.
    Both ``key`` and ``source`` are ``row_key`` values. Rows with a null id are ignored.
    """
    docs = docs.select("doc_id", "text").where(col("doc_id").isNotNull())
    n_buckets, hot_minimizers = _plan_buckets(
        docs, k, edges_per_bucket, sample_fraction
    )
    hot_broadcast = docs.sparkSession.sparkContext.broadcast(pd.Index(hot_minimizers))

    def partition_edges(texts: list[bytes], doc_ids: pa.Array, keys: pa.Array) -> list:
        hashes, minimizers, counts = _extract_edges(texts, k)
        text_indices = parent_indices(counts)
        positions = concat_ranges(np.zeros_like(counts), counts)
        edges = _Edges(
            hashes,
            doc_ids.to_numpy()[text_indices],
            keys.to_numpy()[text_indices],
            positions,
        )
        starts, lengths = find_runs(minimizers)
        is_hot = np.repeat(
            hot_broadcast.value.get_indexer(minimizers[starts]) >= 0, lengths
        )
        bucket_ids = mix64(np.where(is_hot, hashes, minimizers)) % np.uint64(n_buckets)
        return _build_bucket_rows(edges, bucket_ids.view(np.int64))

    bucket_schema = "bucket int, runs binary, hashes binary, fragments binary"
    keyed_docs = docs.select(
        col("doc_id").cast("bigint"), row_key().alias("key"), "text"
    )
    # Sorting also ensures that a retried task produces the same chunks and shuffle output.
    sorted_docs = keyed_docs.sortWithinPartitions("doc_id", "key")
    bucket_rows = flat_map_texts(
        sorted_docs,
        partition_edges,
        bucket_schema,
        "doc_id",
        "key",
        chunk_bytes=_CHUNK_BYTES,
    )
    fragment_schema = "key bigint, source bigint, shift int, start int, end int"
    # Hash partitioning would give some partitions twice as many buckets as others.
    partitioned = bucket_rows.repartitionById(
        get_shuffle_partitions(docs.sparkSession), "bucket"
    )
    return partitioned.groupBy("bucket").applyInArrow(
        _find_bucket_fragments, fragment_schema
    )


def _extract_edges(
    texts: list[bytes], k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash and minimizer of every edge, and the number of edges in each text."""
    words = Words.split(texts, WHITESPACE_TABLE)
    starts, counts = words.windows(k)
    width = min(_MINIMIZER_WORDS, k)
    ngram_hashes = rolling_reduce(words.hashes(), width)
    hashes = rolling_reduce(ngram_hashes, k, covered=width)
    minimizers = rolling_reduce(ngram_hashes, k - width + 1, np.minimum)
    return hashes[starts], minimizers[starts], counts


def _plan_buckets(
    docs: DataFrame, k: int, edges_per_bucket: int, sample_fraction: float
) -> tuple[int, np.ndarray]:
    """Use a sample to choose the bucket count and find hot minimizers that would cause skew."""

    def count_edges(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        minimizers = _extract_edges(texts, k)[1]
        starts, lengths = find_runs(minimizers)
        return minimizers[starts].view(np.int64), lengths

    sample_counts = flat_map_texts(
        docs.sample(sample_fraction, seed=0),
        count_edges,
        "minimizer bigint, edges bigint",
    )
    estimated_counts = sample_counts.rollup("minimizer").agg(
        (F.sum("edges") / sample_fraction).alias("edges")
    )
    hot_counts = estimated_counts.where(col("edges") > edges_per_bucket / 16).orderBy(
        desc("edges")
    )
    top_counts = hot_counts.limit(_MAX_HOT_MINIMIZERS).toArrow()
    total_edges = top_counts["edges"].to_numpy().max(initial=0)
    n_buckets = max(
        int(total_edges // edges_per_bucket),
        4 * get_shuffle_partitions(docs.sparkSession),
    )
    return n_buckets, top_counts["minimizer"].drop_null().to_numpy().view(np.uint64)


def _match_first_occurrences(edges: _Edges) -> tuple[np.ndarray, np.ndarray]:
    """Match edges to their first occurrence; return the fragments and unmatched edge indices."""
    codes, first_index_by_code = factorize(edges.hashes)
    first_indices = first_index_by_code[codes]
    is_repeat = edges.doc_ids[first_indices] < edges.doc_ids
    repeats = np.flatnonzero(is_repeat)
    keys = edges.keys[repeats]
    positions = edges.positions[repeats]
    sources = edges.keys[first_indices[repeats]]
    shifts = edges.positions[first_indices[repeats]] - positions
    starts, lengths = find_runs(
        keys, sources, shifts, positions - np.arange(len(repeats))
    )
    columns = keys[starts], sources[starts], shifts[starts], positions[starts]
    fragments = np.rec.fromarrays(
        [*columns, positions[starts] + lengths], _FRAGMENT_DTYPE
    )
    return fragments, np.flatnonzero(~is_repeat)


def _build_bucket_rows(edges: _Edges, bucket_ids: np.ndarray) -> list:
    """Build one row of unmatched edges per bucket, spreading map-side fragments evenly."""
    fragments, unmatched = _match_first_occurrences(edges)
    text_starts = unmatched - edges.positions[unmatched]
    skipped_counts = unmatched - np.arange(len(unmatched))
    starts, lengths = find_runs(bucket_ids[unmatched], text_starts, skipped_counts)
    order = np.argsort(bucket_ids[unmatched[starts]], kind="stable")
    first_edges = unmatched[starts[order]]
    lengths = lengths[order]
    run_columns = [
        edges.doc_ids[first_edges],
        edges.keys[first_edges],
        edges.positions[first_edges],
        lengths,
    ]
    buckets, run_rows = np.unique(bucket_ids[first_edges], return_inverse=True)

    def serialize_by_bucket(values: np.ndarray, row_indices: np.ndarray) -> pa.Array:
        return to_binary_array(values, np.bincount(row_indices, minlength=len(buckets)))

    return [
        buckets,
        serialize_by_bucket(np.rec.fromarrays(run_columns, _RUN_DTYPE), run_rows),
        serialize_by_bucket(
            edges.hashes[concat_ranges(first_edges, lengths)],
            np.repeat(run_rows, lengths),
        ),
        serialize_by_bucket(fragments, np.arange(len(fragments)) % len(buckets)),
    ]


def _find_bucket_fragments(parcels: pa.Table) -> pa.Table:
    runs = from_binary_array(parcels["runs"], _RUN_DTYPE)
    hashes = from_binary_array(parcels["hashes"], np.uint64)
    offsets = np.cumsum(runs["length"]) - runs["length"]
    order = np.lexsort((runs["start"], runs["key"], runs["doc_id"]))
    sorted_runs = runs[order]
    lengths = runs["length"][order]
    edges = _Edges(
        hashes[concat_ranges(offsets[order], lengths)],
        np.repeat(sorted_runs["doc_id"], lengths),
        np.repeat(sorted_runs["key"], lengths),
        concat_ranges(sorted_runs["start"], lengths),
    )
    fragments = np.concatenate(
        [
            from_binary_array(parcels["fragments"], _FRAGMENT_DTYPE),
            _match_first_occurrences(edges)[0],
        ]
    )
    return pa.table({name: fragments[name] for name in _FRAGMENT_DTYPE.names})
