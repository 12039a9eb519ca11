"""Segment concatenated names into their most likely words using a unigram model.

The vocabulary is a table of any size. All substrings of a name are joined against it to build a
lattice of candidate words, and the Viterbi algorithm finds the minimum-cost path through it.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    left,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    xxhash64,
)

from starmill.llm.frames import with_kernel_columns
from starmill.operators.joins import join_dimension
from starmill.sources.files import materialize

# Per-letter penalty for an out-of-vocabulary word, added to the cost of a word seen once.
_UNKNOWN_LETTER_COST = math.log(26)


def letter_runs(text: Column) -> Column:
    """Lowercase the text and extract all runs of the letters a-z."""
    return regexp_extract_all(lower(text), lit("[a-z]+"), 0)


def count_words(
    docs: DataFrame, lexicon: Sequence[str] = (), lexicon_count: int = 50
) -> DataFrame:
    """Count each ``word`` in ``text``, adding ``lexicon_count`` for every word in ``lexicon``."""
    corpus_words = docs.select(
        explode(letter_runs(col("text"))).alias("word"), lit(1).alias("count")
    )
    word = explode(lit(list(lexicon)).cast("array<string>"))
    lexicon_words = docs.sparkSession.range(1, numPartitions=1).select(
        word, lit(lexicon_count)
    )
    return (
        corpus_words.union(lexicon_words)
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def segment_names(
    names: DataFrame, word_counts: DataFrame, max_word_length: int = 24
) -> DataFrame:
    """Segment each distinct ``name`` of ASCII letters into ``words`` that concatenate back to it.

    Vocabulary matches are limited to ``max_word_length`` letters. A span with no cheaper split into
    known words is kept as a single word. Null and empty names are dropped.
    """
    word_counts = materialize(word_counts, "unigrams")
    total = (word_counts.agg(F.sum("count")).first()[0] or 0) + 2
    names = names.select("name").filter(F.length("name") > 0).distinct()
    truncated_suffixes = regexp_extract_all(
        "name", lit(f"(?=(.{{1,{max_word_length}}}))"), 1
    )
    hashed = names.withColumn("name_hash", xxhash64("name"))
    suffixes = hashed.select(
        "name_hash", posexplode(truncated_suffixes).alias("start", "tail")
    )
    lengths = sequence(lit(1), F.length("tail"))
    word = explode(transform(lengths, lambda length: left("tail", length))).alias(
        "word"
    )
    substrings = suffixes.select("name_hash", "start", word)
    arcs = join_dimension(
        substrings, word_counts, ["word"], spread_by=["name_hash", "start"]
    )
    arc = struct("start", "word", log(total / col("count")).alias("cost"))
    lattices = arcs.groupBy("name_hash").agg(collect_list(arc).alias("arcs"))

    def segment_batch(texts: list[bytes], arcs_per_name: pa.Array) -> list[list]:
        paths = [
            find_min_cost_split(
                name.decode(), [arc.values() for arc in row or []], math.log(total)
            )
            for name, row in zip(texts, arcs_per_name.to_pylist())
        ]
        return [paths]

    joined = hashed.join(lattices.hint("merge"), "name_hash", "left")
    segmented = with_kernel_columns(
        joined, segment_batch, "words array<string>", "arcs", text="name"
    )
    return segmented.select("name", "words")


def find_min_cost_split(
    name: str, arcs: Iterable[tuple[int, str, float]], unknown_cost: float
) -> list[str]:
    """Return the minimum-cost segmentation of ``name``, given ``(start, word, cost)`` arcs.

    Ties are broken in favour of the longer final word.
    """
    arcs_by_end = defaultdict(list)
    for start, word, cost in arcs:
        if name.startswith(word, start):
            arcs_by_end[start + len(word)].append((start, cost))

    best, best_unknown = [(0.0, 0)], (math.inf, 0)
    for end in range(1, len(name) + 1):
        path_cost, unknown_start = min(
            best_unknown, (best[-1][0] + unknown_cost, end - 1)
        )
        best_unknown = (path_cost + _UNKNOWN_LETTER_COST, unknown_start)
        known_candidates = [
            (best[start][0] + cost, start) for start, cost in arcs_by_end[end]
        ]
        best.append(min([best_unknown, *known_candidates]))

    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]
