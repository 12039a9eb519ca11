"""Bottom-k sketches of word shingles, in built-in expressions only.

A sketch is the sorted array of the ``k`` smallest different shingle hashes of a text. It is a
uniform sample of the shingles, and the sketch of a union follows from the sketches of its parts
(Broder, "On the resemblance and containment of documents", 1997). A sketch with fewer than ``k``
hashes is the whole set, and estimates from such sketches are exact. Use the same ``k`` throughout.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    array_remove,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    conv,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from starmill.llm.expressions import let, null_to_empty
from starmill.llm.frames import nest_columns, unnest_columns

SKETCH_SIZE = 128
SHINGLE_WORDS = 5

_HEX_DIGITS = 12
_HASH_BITS = 4 * _HEX_DIGITS

# A long text is sketched in parts of this many shingles, so that no sort grows with its length.
_SHINGLES_PER_CHUNK = 4_096


def build_sketch(
    text: str | Column, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """The sketch of a text's runs of ``shingle_words`` lower-case words between ASCII blanks.

    A text with fewer words is one shingle. A null text or one without words has an empty sketch.
    """

    def of_words(words: Column) -> Column:
        last = greatest(size(words) - shingle_words, lit(0))

        def shingle_hash(first: Column) -> Column:
            hashed = xxhash64(
                *(get(words, first + word) for word in range(shingle_words))
            )
            return shiftrightunsigned(hashed, 64 - _HASH_BITS)

        def add_part(so_far: Column, start: Column) -> Column:
            firsts = sequence(start, least(start + _SHINGLES_PER_CHUNK - 1, last))
            return merge(so_far, transform(firsts, shingle_hash), k)

        nothing = array().cast("array<bigint>")
        parts = sequence(lit(0), last, lit(_SHINGLES_PER_CHUNK))
        return when(size(words) > 0, aggregate(parts, nothing, add_part)).otherwise(
            nothing
        )

    return let(array_remove(split(lower(null_to_empty(text)), r"\s"), ""), of_words)


def merge(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of the union of two shingle sets."""
    return F.slice(sort_array(array_union(a, b)), 1, k)


def merge_sketches_by_key(
    parts: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """One merged ``sketch`` per key, such as a book's from its chapters or a site's from its pages.

    The hashes are ranked as rows, so a key may have any number of parts. Null sketches add nothing.
    """
    group = struct(*keys).alias("group")
    hashes = parts.select(group, explode_outer("sketch").alias("hash")).distinct()
    rank = row_number().over(
        Window.partitionBy("group").orderBy(asc_nulls_last("hash"))
    )
    smallest = hashes.withColumn("rank", rank).filter(col("rank") <= k)
    merged = smallest.groupBy("group").agg(
        sort_array(collect_list("hash")).alias("sketch")
    )
    return merged.select("group.*", "sketch")


def estimate_jaccard(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """The estimated share of either text's shingles that both have; 1 if neither has any."""
    return _overlap_ratio(a, b, k, lambda in_a, in_b, shared: in_a + in_b - shared)


def estimate_containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """The estimated share of ``a``'s shingles that ``b`` has; 1 if ``a`` has none.

    It is null if ``b`` is so much larger that its sketch says nothing about any hash of ``a``.
    """
    return when(size(a) == 0, 1.0).otherwise(
        _overlap_ratio(a, b, k, lambda in_a, *_: in_a)
    )


def estimate_distinct_shingles(a: Column, k: int = SKETCH_SIZE) -> Column:
    """The estimated number of different shingles, from how small the ``k``-th hash is."""
    estimate = (k - 1) * float(1 << _HASH_BITS) / (_sketch_threshold(a, k) + 1)
    return when(size(a) < k, size(a)).otherwise(greatest(estimate, lit(k)))


def to_hex(a: Column) -> Column:
    """A sketch as lower-case hexadecimal text, twelve digits for each hash."""
    digits = transform(
        a, lambda value: substring(F.hex(value + (1 << _HASH_BITS)), 2, 16)
    )
    return lower(array_join(digits, ""))


def from_hex(fingerprint: Column) -> Column:
    """The sketch that ``to_hex`` wrote."""
    groups = regexp_extract_all(fingerprint, lit(f".{{{_HEX_DIGITS}}}"), 0)
    return transform(groups, lambda digits: conv(digits, 16, 10).cast("bigint"))


def fingerprint_texts(
    docs: DataFrame,
    others: Sequence[str] = (),
    *,
    k: int = SKETCH_SIZE,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add the hexadecimal ``fingerprint`` of ``text``, and its estimated ``n_shingles``.

    Each text column ``NAME`` in ``others`` is compared with ``text``. That adds
    ``NAME_fingerprint``, ``NAME_resemblance`` and ``NAME_containment``, the share of ``text`` that
    is found in it. Equal texts have equal fingerprints; that of a null text or of one without words
    is empty.
    """
    compared = {f"sketch_{number}": name for number, name in enumerate(others)}
    sketches = {
        holder: build_sketch(name, k, shingle_words)
        for holder, name in compared.items()
    }
    rows = nest_columns(docs, sketch=build_sketch("text", k, shingle_words), **sketches)
    own = col("sketch")
    results = [
        to_hex(own).alias("fingerprint"),
        estimate_distinct_shingles(own, k).alias("n_shingles"),
    ]
    for holder, name in compared.items():
        results += [
            to_hex(col(holder)).alias(f"{name}_fingerprint"),
            estimate_jaccard(own, col(holder), k).alias(f"{name}_resemblance"),
            estimate_containment(own, col(holder), k).alias(f"{name}_containment"),
        ]
    return unnest_columns(rows, *results)


def _sketch_threshold(a: Column, k: int) -> Column:
    """The value up to which a sketch holds every hash of its text."""
    return coalesce(get(a, k - 1), lit(1 << _HASH_BITS))


def _overlap_ratio(
    a: Column, b: Column, k: int, whole: Callable[..., Column]
) -> Column:
    """The shared hashes over ``whole``, counting only where both sketches are complete."""

    def known_to(sample: Column, other: Column) -> Column:
        return size(
            F.filter(sample, lambda value: value <= _sketch_threshold(other, k))
        )

    def share(shared: Column) -> Column:
        return try_divide(shared, whole(known_to(a, b), known_to(b, a), shared))

    estimate = let(size(array_intersect(a, b)), share)
    return when(size(a) + size(b) == 0, 1.0).otherwise(estimate)
