"""Detect benchmark contamination with a single-scan Wu-Manber search and no document shuffle."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, pmod, struct, xxhash64

from starmill.llm.arrays import parent_indices, concat_ranges
from starmill.llm.frames import with_kernel_columns, with_struct_fields
from starmill.llm.words import LOWER_ALPHANUMERIC_TABLE, Words
from starmill.llm.wu_manber import WuManberMatcher
from starmill.sources.files import materialize

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_OVERLAP_SCHEMA = (
    f"n_words bigint, n_hit bigint, spans {_SPANS_TYPE}, item_ids array<string>"
)


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark_df: DataFrame,
    *,
    window: int = 13,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Find the spans of each document that match a ``window``-word n-gram of any benchmark item.

    ``benchmark_df`` has ``item_id`` and ``text``. Words are runs of ASCII letters, digits and
    non-ASCII characters, with ASCII letters lowercased. Items shorter than ``window`` words are
    matched in full, and items with no words are ignored. These columns are added to ``docs``:

    - ``n_words`` and ``n_hit``: the total word count and the number of words inside any match;
    - ``spans``: the matched ranges as zero-based, end-exclusive word positions;
    - ``item_ids``: the matched item ids, as sorted strings. Rows that share an id are one item.
      An item with a null id still produces matches but is not listed.

    The benchmark's size is measured first, and it is broadcast in blocks of about ``block_bytes``
    of text. Each block requires one scan of the documents.
    """
    empty_overlap = struct(
        array().cast(_SPANS_TYPE).alias("spans"),
        array().cast("array<string>").alias("item_ids"),
    )
    overlap_df = with_struct_fields(docs, empty_overlap)
    for block_idx, items in enumerate(_blocks(benchmark_df, block_bytes)):
        # Materialize the results between blocks so that a task never holds more than one block.
        overlap_df = _search_documents(
            materialize(overlap_df, "overlap") if block_idx else overlap_df,
            _BenchmarkIndex(items, window),
        )
    return overlap_df


def is_contaminated(words_per_hit: int = 20) -> Column:
    """Return whether a document has matches covering at least 1 in ``words_per_hit`` words."""
    return (col("n_hit") > 0) & (words_per_hit * col("n_hit") >= col("n_words"))


class _BenchmarkIndex:
    """An n-gram index of benchmark items, with one matcher per bucket of similar n-gram lengths."""

    def __init__(self, items: Sequence[Row], window: int):
        words = Words.split(
            [item.utf8 for item in items], LOWER_ALPHANUMERIC_TABLE
        ).single_spaced()
        ngram_counts = np.where(
            words.counts > 0, np.maximum(words.counts - window + 1, 1), 0
        )
        starts = concat_ranges(words.bounds[:-1], ngram_counts)
        item_indices = parent_indices(ngram_counts)
        lengths = np.minimum(words.counts, window)[item_indices]
        length_buckets = np.where(lengths == window, -1, np.log2(lengths).astype(int))
        self._ids = [item.item_id for item in items]
        self._searchers = [
            (
                WuManberMatcher(words, starts[mask], lengths[mask]),
                item_indices[mask].astype(np.int32),
            )
            for mask in (
                length_buckets == bucket for bucket in np.unique(length_buckets)
            )
        ]

    def occurrences(self, words: Words) -> Iterator[tuple[int, int, int, str | None]]:
        """Yield the text index, start and end within that text, and item id of each match."""
        for matcher, item_indices in self._searchers:
            for text_idx, flat_start, length, pattern_idx in matcher.find(words):
                start = flat_start - int(words.bounds[text_idx])
                yield text_idx, start, start + length, self._ids[
                    item_indices[pattern_idx]
                ]


def _blocks(benchmark_df: DataFrame, block_bytes: int) -> Iterator[list[Row]]:
    items_df = benchmark_df.filter(col("text").isNotNull()).select(
        col("item_id").cast("string"), col("text").cast("binary").alias("utf8")
    )
    items_df = items_df.distinct()
    total_bytes = items_df.agg(F.sum(F.length("utf8") + 1)).first()[0] or 1
    num_blocks = -(-total_bytes // block_bytes)
    for block_idx in range(num_blocks):
        yield items_df.filter(
            pmod(xxhash64("item_id", "utf8"), num_blocks) == block_idx
        ).collect()


def _search_documents(docs: DataFrame, index: _BenchmarkIndex) -> DataFrame:
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index)

    def search_batch(
        texts: list[bytes], previous_spans: pa.Array, previous_ids: pa.Array
    ) -> tuple:
        words = Words.split(texts, LOWER_ALPHANUMERIC_TABLE)
        hits = [
            {(hit["start"], hit["end"]) for hit in row}
            for row in previous_spans.to_pylist()
        ]
        item_ids = [set(row) for row in previous_ids.to_pylist()]
        for text_idx, start, end, item_id in broadcast_index.value.occurrences(words):
            hits[text_idx].add((start, end))
            item_ids[text_idx].add(item_id)
        spans = [_merge_spans(row) for row in hits]
        n_hit = [sum(end - start for start, end in row) for row in spans]
        return words.counts, n_hit, spans, [sorted(row - {None}) for row in item_ids]

    return with_kernel_columns(docs, search_batch, _OVERLAP_SCHEMA, "spans", "item_ids")


def _merge_spans(spans: set[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged
