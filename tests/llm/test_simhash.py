"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

from random import Random

import pytest

from starmill.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_near_duplicate_edges,
)
from tests.compare import sort_rows, records, sorted_tuples
from tests.llm import plain
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents_df,
    generate_text,
    table,
    with_colliding_columns,
)

UINT64_MODULUS = 1 << 64


def test_groups_match_brute_force(spark):
    near_duplicates = [
        f"{generate_text(300, seed % 3)} {generate_text(seed % 9, seed)}"
        for seed in range(120)
    ]
    long_text = generate_text(20_000, 5)
    texts = [
        *EDGE_CASE_TEXTS,
        *near_duplicates,
        *[generate_text(50, "hot")] * 60,
        long_text,
        long_text.upper(),
    ]
    rows = list(zip(Random(0).sample(range(-999, 999), len(texts)), texts))
    rows += [
        *rows[:20],
        (None, near_duplicates[0]),
        (None, "nameless"),
        (rows[0][0], "shares an id"),
    ]

    fingerprints = [plain.simhash(text) for _, text in rows]
    groups = plain.hamming_groups(fingerprints, 3)
    assert (
        max(map(len, groups)) > 5
    ), "the near copies should need more than equal fingerprints"
    expected = []
    for group in groups:
        members = [
            (doc_id, value)
            for (doc_id, _), value in zip(rows, fingerprints)
            if value in group
        ]
        component_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected += [(*member, component_id) for member in members]
    actual = sorted_tuples(
        near_duplicate_groups(
            with_colliding_columns(make_documents_df(spark, rows), "fingerprint")
        )
    )
    assert sort_rows(
        (a, value % UINT64_MODULUS, b) for a, value, b in actual
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    ("distance", "crowded_cell"), [(3, 4096), (3, 3), (1, 3), (5, 4096)]
)
def test_edges_form_same_components_as_brute_force(spark, distance, crowded_cell):
    rng, fingerprints = Random(distance), [0, UINT64_MODULUS - 1, 1 << 63]

    def flip_bits(value, count, bits=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(bits, count))

    for _ in range(400):
        fingerprints += [
            base := rng.getrandbits(64),
            flip_bits(base, distance + rng.randrange(2)),
        ]
    fingerprints += [
        flip_bits(fingerprints[5], rng.randrange(9), range(20, 64)) for _ in range(300)
    ]
    signed_rows = [(value - UINT64_MODULUS * (value >> 63),) for value in fingerprints]
    edges_df = find_near_duplicate_edges(
        table(spark, "fingerprint bigint", signed_rows), distance, crowded_cell
    )

    groups = {value: frozenset([value]) for value in fingerprints}
    for src, dst in sorted_tuples(edges_df):
        merged_group = groups[src % UINT64_MODULUS] | groups[dst % UINT64_MODULUS]
        groups |= dict.fromkeys(merged_group, merged_group)
    assert set(groups.values()) == plain.hamming_groups(fingerprints, distance)


def test_deduplication_keeps_one_row_per_group(spark, without_broadcasts):
    long_text = generate_text(5_000, 0)
    expected = [(1, f"{long_text} end"), (1, "same id"), (5, None), (None, "nameless")]
    rows = [*expected, *expected, (2, long_text), (None, long_text), (6, "")]
    actual = records(
        drop_near_duplicates(with_colliding_columns(make_documents_df(spark, rows)))
    )
    assert sort_rows((row["doc_id"], row["text"]) for row in actual) == sort_rows(
        expected
    )
    assert_colliding_columns_preserved(actual)
