"""SimHash near-duplicate detection using single-wildcard variants of fingerprint segments.

Two fingerprints within Hamming distance ``d`` differ by at most one bit in at least one of
``d // 2 + 1`` segments. Each distinct segment value is indexed under its variants with one bit
masked out. A variant matches at most two values, so the equi-join on variants has no hot keys.
Fingerprints that share a matched variant or an identical segment value form a candidate bucket.
Candidates are verified by exact Hamming distance, and each task emits only a spanning forest of the
verified edges, regardless of how many near duplicates there are.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from starmill.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from starmill.llm.frames import (
    with_kernel_columns,
    nest_columns,
    row_key,
    add_package_to_workers,
)
from starmill.llm.slice_hashes import hash_slices
from starmill.llm.words import LOWER_WHITESPACE_TABLE, Words
from starmill.operators.components import connected_components
from starmill.operators.joins import join_dimension
from starmill.sources.files import materialize

# Buckets with more fingerprints than this are split again on variants of the remaining bits. At
# distance 3 this leaves 18 free bits, which caps each sub-bucket at 262,144 members.
HOT_BUCKET_THRESHOLD = 4_096

_HASH_SEED = 42
_ALL_BITS = range(64)
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def with_simhash(docs: DataFrame, shingle_size: int = 3) -> DataFrame:
    """Add ``fingerprint``, the 64-bit SimHash of ``text``, as a signed bigint.

    Text is split on ASCII whitespace and A-Z is lowercased. Each shingle of ``shingle_size`` words
    (or all words of a shorter text) is joined with spaces and hashed with XXH64. A bit is set if it
    is set in more than half of the shingle hashes, so a tie gives 0, and a text with no words has
    fingerprint 0.
    """

    def compute_fingerprints(texts: list[bytes]) -> list[np.ndarray]:
        words = Words.split(texts, LOWER_WHITESPACE_TABLE).single_spaced()
        widths = np.minimum(words.counts, shingle_size)
        n_shingles = np.where(widths > 0, words.counts - widths + 1, 0)
        first_words = concat_ranges(words.bounds[:-1], n_shingles)
        text_ids = parent_indices(n_shingles)
        starts = words.starts[first_words]
        ends = words.ends[first_words + widths[text_ids] - 1]
        hashes = hash_slices(words.data, starts, ends, _HASH_SEED)

        offsets = text_ids * 256
        bit_counts = [
            np.bincount(offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
            @ _BYTE_TO_BITS
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
        return [np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()]

    return with_kernel_columns(docs, compute_fingerprints, "fingerprint bigint")


def near_duplicate_groups(
    docs: DataFrame, *, shingle_size: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return only ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the connected component. Texts with no words and rows
    with null ids are matched like any others. A component containing only null ids has a null
    ``component_id``.
    """
    members, representatives = _assign_groups(docs, shingle_size, max_distance)
    component_ids = representatives.select("group", col("doc_id").alias("component_id"))
    joined = join_dimension(members, component_ids, ["group"], spread_by=["key"])
    return joined.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, *, shingle_size: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one unmodified row from each group found by ``near_duplicate_groups``.

    The row with the smallest id is kept (nulls last). Exact duplicates of it are also dropped.
    """
    _, representatives = _assign_groups(docs, shingle_size, max_distance)
    # Plain, non-null key columns let the window and the join share one shuffle.
    join_keys = ["id_hash", "key"]
    id_hash = xxhash64("doc_id")
    keyed = nest_columns(docs, id_hash=id_hash, key=row_key())
    row_number = F.row_number().over(Window.partitionBy(join_keys).orderBy(join_keys))
    deduplicated = keyed.withColumn("copy", row_number).filter(col("copy") == 1)
    representative_keys = representatives.withColumn("id_hash", id_hash)
    return deduplicated.join(representative_keys, join_keys, "left_semi").select(
        "row.*"
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = 3,
    hot_bucket_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return edges ``(a, b)`` between ``fingerprint`` values.

    The edges yield the same connected components as the full set of near-duplicate pairs.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be from 0 to 31")
    segments = _split_into_segments(_ALL_BITS, max_distance)
    masks = posexplode(_to_long_array([_bit_mask(bits) for bits in segments])).alias(
        "segment", "mask"
    )
    segmented = (
        fingerprints.select("fingerprint").distinct().select("fingerprint", masks)
    )
    segmented = segmented.select(
        "fingerprint", "segment", _apply_mask("fingerprint", "mask").alias("value")
    )

    buckets = materialize(
        _build_candidate_buckets(segmented, segments), "simhash-cells"
    )
    bucketed = join_dimension(
        segmented, buckets, ["segment", "value"], spread_by=["fingerprint"]
    )
    members = bucketed.select("fingerprint", "segment", inline("cells"))

    # Near duplicates also share a variant of the bits outside the segment, so no edge is lost.
    remaining_bits = [
        [bit for bit in _ALL_BITS if bit not in bits] for bits in segments
    ]
    sub_masks = [
        _to_long_array(_variant_masks(_split_into_segments(bits, max_distance)) or [0])
        for bits in remaining_bits
    ]
    split_masks = when(
        col("size") > hot_bucket_threshold, array(sub_masks)[col("segment")]
    )
    members = members.withColumn(
        "mask", explode(split_masks.otherwise(_to_long_array([0])))
    )
    bucket_keys = (
        "segment",
        "wildcard",
        "variant",
        "mask",
        _apply_mask("fingerprint", "mask"),
    )
    candidates = members.groupBy(*bucket_keys).agg(
        sort_array(collect_list("fingerprint")).alias("members")
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _spanning_forest(batch["members"], max_distance)

    add_package_to_workers(fingerprints.sparkSession)
    # Sort to co-locate overlapping buckets in a batch and keep edges deterministic on task retry.
    sorted_candidates = candidates.select("members").sortWithinPartitions("members")
    return sorted_candidates.mapInArrow(verify_candidates, "a bigint, b bigint")


def _assign_groups(
    docs: DataFrame, shingle_size: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return all rows with their ``group``, and each representative's ``doc_id`` and ``key``."""
    hashed = with_simhash(
        docs.select("doc_id", "text", row_key().alias("key")), shingle_size
    )
    fingerprints = materialize(hashed.drop("text"), "simhash")
    components = connected_components(
        find_near_duplicate_edges(fingerprints, max_distance)
    )
    components = components.withColumnRenamed("node", "fingerprint")
    joined = join_dimension(
        fingerprints, components, ["fingerprint"], "left", spread_by=["key"]
    )
    members = joined.select(
        *fingerprints.columns, coalesce("component", "fingerprint").alias("group")
    )
    members = materialize(members, "simhash-groups")
    first_row = F.min(struct(isnull("doc_id"), "doc_id", "key")).alias("first")
    representatives = (
        members.groupBy("group")
        .agg(first_row)
        .select("group", "first.doc_id", "first.key")
    )
    return members, materialize(representatives, "simhash-leaders")


def _build_candidate_buckets(
    segmented: DataFrame, segments: Sequence[Sequence[int]]
) -> DataFrame:
    """Return the buckets for each segment value that has candidate matches.

    A value belongs to at most one bucket per bit, plus one for exact matches.
    """
    value_counts = segmented.groupBy("segment", "value").agg(F.count("*").alias("size"))
    masks = array([_to_long_array(_variant_masks([bits])) for bits in segments])[
        col("segment")
    ]
    index = value_counts.select("*", posexplode(masks).alias("wildcard", "mask"))
    index = index.withColumn("variant", _apply_mask("value", "mask"))
    # Put the highest-cardinality key first: the join's sort compares full rows only when it ties.
    join_keys = ["variant", "wildcard", "segment"]
    bit_is_zero = col("variant") == col("value")
    zeros = index.filter(bit_is_zero).select(*join_keys, col("size").alias("zeros"))
    ones = index.filter(~bit_is_zero).select(*join_keys, col("size").alias("ones"))

    wildcard_bits = array(
        [_to_long_array([1 << bit for bit in bits]) for bits in segments]
    )
    with_bit_set = col("variant").bitwiseOR(
        wildcard_bits[col("segment")][col("wildcard")]
    )
    one_bit_matches = zeros.join(ones.hint("merge"), join_keys).select(
        *join_keys,
        (col("zeros") + col("ones")).alias("size"),
        explode(array("variant", with_bit_set)).alias("value"),
    )
    exact_matches = value_counts.filter(col("size") > 1)
    exact_matches = exact_matches.withColumns(
        {"wildcard": lit(-1), "variant": col("value")}
    )
    buckets = collect_list(struct("wildcard", "variant", "size")).alias("cells")
    return (
        one_bit_matches.unionByName(exact_matches)
        .groupBy("segment", "value")
        .agg(buckets)
    )


def _spanning_forest(buckets: pa.ListArray, max_distance: int) -> pa.RecordBatch:
    """Verify the pairs in each bucket and link each fingerprint to its component's minimum."""
    members = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    nodes, node_ids = np.unique(members, return_inverse=True)
    bits = members.view(np.uint64)
    ends = np.repeat(lengths_to_offsets(sizes)[1:], sizes)
    roots = np.arange(len(nodes))
    left = np.arange(len(members))
    for offset in range(1, sizes.max(initial=0)):
        left = left[left + offset < ends[left]]
        matches = left[
            np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
        ]
        roots = _union_roots(
            roots, np.stack([node_ids[matches], node_ids[matches + offset]])
        )
    is_non_root = roots != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[is_non_root], "b": nodes[roots[is_non_root]]})


def _union_roots(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    while True:
        pairs = roots[pairs]
        pairs = pairs[:, pairs[0] != pairs[1]]
        if not pairs.size:
            return roots
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]


def _split_into_segments(bits: Sequence[int], max_distance: int) -> list[Sequence[int]]:
    """Split ``bits`` so that some segment has at most one of ``max_distance`` differing bits."""
    count = max_distance // 2 + 1
    return [
        bits[len(bits) * n // count : len(bits) * (n + 1) // count]
        for n in range(count)
    ]


def _variant_masks(segments: Sequence[Sequence[int]]) -> list[int]:
    return [_bit_mask(bits) ^ (1 << bit) for bits in segments for bit in bits]


def _bit_mask(bits: Sequence[int]) -> int:
    return sum(1 << bit for bit in bits)


def _to_long_array(masks: Sequence[int]) -> Column:
    return lit(np.array(masks, np.uint64).view(np.int64))


def _apply_mask(value_col: str, mask_col: str) -> Column:
    return col(value_col).bitwiseAND(col(mask_col))
