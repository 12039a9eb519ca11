"""Cross-document substring deduplication using a compacted De Bruijn graph.

Each sequence of ``k`` words is an edge from its first ``k - 1`` words to its last ``k - 1``. A
repeated edge and its nodes are identified by their position in an earlier (source) document.

1. ``find_repeated_fragments`` finds the repeated edges as short path fragments.
2. Joining fragment ends to fragment starts removes the pass-through nodes, leaving each
   document's maximal walks and the junctions where the graph branches.
3. The paths between adjacent junctions are the unitigs, each hashed once from its source text.
4. A unitig is removed from a document only if its SHA-256 digest matches the source's.

A 64-bit edge hash collision therefore never removes a word; at worst it hides one repeated edge.
"""

from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lead,
    sort_array,
    struct,
    substring,
    zeroifnull,
)

from starmill.llm.arrays import find_runs
from starmill.llm.frames import (
    with_kernel_columns,
    nest_columns,
    row_key,
    unnest_columns,
)
from starmill.llm.kmers import find_repeated_fragments
from starmill.llm.words import WHITESPACE_TABLE, Words
from starmill.operators.joins import join_dimension
from starmill.sources.files import materialize

_DIGEST_BYTES = 16

_RESULT_SCHEMA = """
    kept binary, n_words bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>
"""


def remove_repeated_spans(docs: DataFrame, *, min_words: int = 50) -> DataFrame:
    """Remove spans of at least ``min_words`` words that also occur under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly, always against the original input.
    Each removed word is deleted from ``text`` with its trailing whitespace; everything else,
    including null text, is preserved. Adds ``n_words``, ``n_removed`` and ``removed``, which lists
    the removed spans as zero-based, end-exclusive word offsets.

    Repeats within one text or between rows with the same id are not removed. Rows with a null id
    are left unchanged and are never used as a source.
    """
    fragments = materialize(find_repeated_fragments(docs, min_words), "fragments")
    return remove_verified_repeats(
        docs, materialize(compact_walks(fragments), "walks"), min_words
    )


def compact_walks(fragments: DataFrame) -> DataFrame:
    """Merge fragments across non-branching nodes into walks with the same columns."""
    alignment_keys = ["key", "source", "shift"]

    def count_degrees(endpoint_col: str, alias: str) -> DataFrame:
        return fragments.groupBy(*alignment_keys, col(endpoint_col).alias("node")).agg(
            count("*").alias(alias)
        )

    nodes = count_degrees("start", "leaving").join(
        count_degrees("end", "entering"), [*alignment_keys, "node"], "full"
    )
    net_degree = zeroifnull("leaving") - zeroifnull("entering")
    window = Window.partitionBy(*alignment_keys).orderBy("node")
    spans = nodes.filter(net_degree != 0).select(
        *alignment_keys,
        col("node").alias("start"),
        lead("node").over(window).alias("end"),
        F.sum(net_degree).over(window).alias("open"),
    )
    return spans.filter(col("open") > 0).drop("open")


def remove_verified_repeats(docs: DataFrame, walks: DataFrame, k: int) -> DataFrame:
    """Verify each unitig in ``walks`` against its source text and remove confirmed duplicates."""
    rows = nest_columns(docs, key=row_key())
    walk_unitigs = join_dimension(
        walks, _build_unitigs(rows, walks, k), ["source"], spread_by=["key"]
    )
    first, last = (
        array_position("junctions", col(endpoint_col) + col("shift")).cast("int")
        for endpoint_col in ("start", "end")
    )
    nodes = F.slice("junctions", first, last - first + 1)
    byte_offset = (first - 1) * _DIGEST_BYTES
    byte_length = (last - first) * _DIGEST_BYTES
    digests = substring("digests", byte_offset + 1, byte_length)
    candidate = struct("shift", nodes.alias("junctions"), digests.alias("digests"))
    candidates = walk_unitigs.groupBy("key").agg(
        collect_list(candidate).alias("claims")
    )

    def remove_batch_spans(texts: list[bytes], candidate_lists: pa.Array) -> tuple:
        results = [
            _remove_spans(text, row or [], k)
            for text, row in zip(texts, candidate_lists.to_pylist())
        ]
        return tuple(zip(*results))

    joined = rows.join(candidates.hint("merge"), "key", "left")
    deduplicated = with_kernel_columns(
        joined, remove_batch_spans, _RESULT_SCHEMA, "claims", text="row.text"
    )
    text = coalesce(col("kept").cast("string"), "row.text").alias("text")
    return unnest_columns(deduplicated, text, "n_words", "n_removed", "removed")


def _build_unitigs(rows: DataFrame, walks: DataFrame, k: int) -> DataFrame:
    """Return the sorted ``junctions`` (at most one per word) and unitig digests per ``source``."""
    endpoints = array(col("start") + col("shift"), col("end") + col("shift"))
    nodes = walks.select(col("source").alias("key"), explode(endpoints).alias("node"))
    junctions = nodes.groupBy("key").agg(
        sort_array(collect_set("node")).alias("junctions")
    )

    def hash_unitigs(texts: list[bytes], junction_lists: pa.Array, _: pa.Array) -> list:
        source_words = (
            Words.split([text], WHITESPACE_TABLE).single_spaced() for text in texts
        )
        digests = [
            b"".join(_path_digest(words, start, end, k) for start, end in pairwise(row))
            for words, row in zip(source_words, junction_lists.to_pylist())
        ]
        return [digests]

    # Prevent column pruning so that this join and the removal join share one shuffle of the texts.
    pruning_barrier = F.hash(col("row").cast("string"))
    sources = rows.join(junctions.hint("merge"), "key")
    hashed = with_kernel_columns(
        sources,
        hash_unitigs,
        "digests binary",
        "junctions",
        pruning_barrier,
        text="row.text",
    )
    return hashed.select(col("key").alias("source"), "junctions", "digests").distinct()


def _path_digest(words: Words, start: int, end: int, k: int) -> bytes:
    """Return the digest of the single-spaced words on the path between two nodes.

    Returns all zeros if the text is too short for the path, which can happen on a key collision.
    """
    if end + k - 1 > len(words):
        return bytes(_DIGEST_BYTES)
    path_bytes = words.data[words.starts[start] : words.ends[end + k - 2]]
    return sha256(path_bytes).digest()[:_DIGEST_BYTES]


def _remove_spans(
    text: bytes, candidates: list[dict], k: int
) -> tuple[bytes | None, int, int, list]:
    """Remove verified spans and return a result row; ``kept`` is null if there are no candidates."""
    if not candidates:
        return None, len(text.split()), 0, []
    words = Words.split([text], WHITESPACE_TABLE)
    normalized = words.single_spaced()
    is_repeated = np.zeros(len(words), bool)
    for candidate in candidates:
        nodes = [node - candidate["shift"] for node in candidate["junctions"]]
        for i, (start, end) in enumerate(pairwise(nodes)):
            expected = candidate["digests"][i * _DIGEST_BYTES : (i + 1) * _DIGEST_BYTES]
            if any(expected) and _path_digest(normalized, start, end, k) == expected:
                is_repeated[start : end + k - 1] = True

    runs = zip(*(part.tolist() for part in find_runs(is_repeated)))
    removed = [(start, start + length) for start, length in runs if is_repeated[start]]
    byte_offsets = np.append(words.starts - 1, len(text))
    boundaries = [
        0,
        *(byte_offsets[word_idx] for span in removed for word_idx in span),
        len(text),
    ]
    cleaned_text = b"".join(
        text[start:end] for start, end in zip(boundaries[0::2], boundaries[1::2])
    )
    return cleaned_text, len(words), int(is_repeated.sum()), removed
