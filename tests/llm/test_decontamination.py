"""Tests for benchmark overlap detection against a brute-force n-gram lookup."""

from random import Random

import numpy as np
import pytest

from starmill.llm.decontamination import find_benchmark_overlap, is_contaminated
from starmill.llm.words import LOWER_ALPHANUMERIC_TABLE, Words
from starmill.llm.wu_manber import WuManberMatcher
from tests.compare import records, sorted_tuples
from tests.llm import plain
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents_df,
    generate_text,
    table,
    with_colliding_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def split(text):
    return Words.split([text.encode()], LOWER_ALPHANUMERIC_TABLE)


@pytest.mark.parametrize(("window", "block_bytes"), [(13, 1 << 20), (5, 30_000)])
def test_overlaps_match_brute_force(spark, window, block_bytes):
    rng = Random(window)

    def make_text(n_words):
        return "".join(
            rng.choice("abA") + rng.choice([" ", ", ", "\n"]) for _ in range(n_words)
        )

    items = [(size, make_text(size)) for size in range(5, 25)] + [
        *enumerate(EDGE_CASE_TEXTS[4:], 100)
    ]
    items += [
        (9, generate_text(40, 0)),
        (10, generate_text(40, 0)),
        (None, "ka tu"),
        (1, None),
        (2, "..."),
    ] * 2
    texts = [make_text(rng.randrange(300)) for _ in range(60)] + EDGE_CASE_TEXTS * 2
    texts += [
        generate_text(20_000, 1) + " " + generate_text(20, 0).upper(),
        generate_text(12, 0),
        generate_text(13, 0),
        "ka",
        "tu",
    ]
    docs_df = with_colliding_columns(
        make_documents_df(spark, enumerate(texts)), "spans", "n_hit"
    )
    overlap_df = find_benchmark_overlap(
        docs_df,
        table(spark, ITEMS_SCHEMA, items),
        window=window,
        block_bytes=block_bytes,
    )

    rows = sorted(records(overlap_df), key=lambda row: row["doc_id"])
    for row, (n_words, hit_positions, ids) in zip(
        rows, plain.find_overlaps(texts, items, window), strict=True
    ):
        span_positions = [
            i for span in row["spans"] for i in range(span["start"], span["end"])
        ]
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            n_words,
            len(hit_positions),
            ids,
        )
        assert span_positions == sorted(hit_positions)
    assert_colliding_columns_preserved(rows, "spans", "n_hit")


def test_contamination_threshold_is_five_percent_of_words(spark):
    docs_df = make_documents_df(
        spark, [(1, "leak" + " x" * 19), (2, "leak" + " x" * 20), (3, None)]
    )
    for items, expected in (([(1, "Leak!")], [(1,)]), ([], [])):
        overlap_df = find_benchmark_overlap(docs_df, table(spark, ITEMS_SCHEMA, items))
        assert sorted_tuples(overlap_df.filter(is_contaminated()), "doc_id") == expected


def test_wu_manber_shifts_skip_most_words(monkeypatch):
    matcher = WuManberMatcher(
        split(generate_text(100, 0)).single_spaced(), np.arange(88), np.full(88, 13)
    )
    original_hashes = Words.hashes
    hashed_positions = []

    def spy_hashes(words, positions):
        hashed_positions.extend(positions)
        return original_hashes(words, positions)

    monkeypatch.setattr(Words, "hashes", spy_hashes)
    assert list(
        matcher.find(split(f"{generate_text(9_000, 1)} {generate_text(13, 0)}"))
    ) == [(0, 9_000, 13, 0)]
    assert len(hashed_positions) < 3_000


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        Words, "hashes", lambda words, positions: np.zeros(len(positions), np.uint64)
    )
    matcher = WuManberMatcher(
        split("a b c d").single_spaced(), np.arange(2), np.full(2, 3)
    )
    assert list(matcher.find(split("a b x b c d"))) == [(0, 3, 3, 1)]
