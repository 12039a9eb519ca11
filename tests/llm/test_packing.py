"""Tests for document tokenization and sequence packing."""

import os
import string
from collections import defaultdict
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starmill.llm import packing
from starmill.llm.genetic import Island
from starmill.llm.packing import EvolutionConfig, assemble_sequences, pack_pieces
from starmill.llm.tokens import Encoder, tokenize_into_pieces
from tests.compare import sort_rows, records, sorted_tuples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents_df,
    generate_text,
    table,
    with_colliding_columns,
)

# These fill 12 bins of size 100 exactly, but best-fit decreasing pairs the longest and needs 14.
TRIPLES = np.array([40, 30, 30] * 12)


def tokenizer_path(name="word_bpe_49k.json"):
    return Path(os.environ["TOKENIZER_DIR"], name)


def group_and_check_sequences(rows, capacity):
    """Group rows by sequence ID, asserting that each sequence is contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["offset"]):
        sequences[row["sequence_id"]].append(row)
    for pieces in sequences.values():
        *offsets, total = accumulate((row["length"] for row in pieces), initial=0)
        assert [row["offset"] for row in pieces] == offsets and total <= capacity
    return sequences


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(name):
    tokenizer_json = tokenizer_path(name).read_text("utf-8")
    encoder = Encoder(tokenizer_json, remembered_words=50)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encoder.goes_by_words == name.startswith("word")
    fragments = [*string.printable, *"ÉéİΣ\u030c\u0338\xa0", "'S", "J\u030c"]
    fragments += ["<|endoftext|>", "<|ENDOFTEXT|>"]
    for seed in range(3):
        texts = [text or "" for text in EDGE_CASE_TEXTS] + [
            generate_text(400, seed, "south")
        ]
        texts += [
            "".join(Random(1_000 * seed + n).choices(fragments, k=12))
            for n in range(1_000)
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, counts = encoder.encode([text.encode() for text in texts])
        assert [
            text_ids.tolist() for text_ids in np.split(ids, np.cumsum(counts)[:-1])
        ] == expected


def test_document_tokens_round_trip_through_packed_sequences(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, "a " * 63),
        (51, "a " * 64),
        (None, "b"),
        *[(52, "c")] * 2,
    ]
    docs_df = with_colliding_columns(make_documents_df(spark, rows), "length")
    pieces_df = tokenize_into_pieces(
        docs_df, str(tokenizer_path()), max_tokens=64, end_id=1
    )
    packed_df = spark.createDataFrame(pack_pieces(pieces_df, 64).toArrow())
    sequences = dict(sorted_tuples(assemble_sequences(packed_df), "sequence_id", "ids"))

    def unpack_piece(row):
        ids = np.frombuffer(sequences[row["sequence_id"]], "<u4")[row["offset"] :][
            : row["length"]
        ]
        return row["doc_id"], row["piece"], row["start"], ids.tolist()

    tokenizer = Tokenizer.from_file(str(tokenizer_path()))
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [
            (doc_id, pos // 64, pos, ids[pos : pos + 64])
            for pos in range(0, len(ids), 64)
        ]
    assert sort_rows(map(unpack_piece, records(packed_df))) == sort_rows(expected)
    assert group_and_check_sequences(records(packed_df), 64).keys() == sequences.keys()


def test_crossover_assigns_each_item_once_and_inherits_a_donor_bin():
    lengths = np.random.default_rng(0).integers(1, 100, 300)
    island = Island(lengths, 100, size=1, seed=[0])
    island.found()
    (donor,), singleton_bins = island.packings, np.arange(300)
    for _ in range(30):
        child = island.cross(singleton_bins, donor)
        bin_loads = np.bincount(child, lengths)
        assert 0 < bin_loads.min() and bin_loads.max() <= 100 and len(bin_loads) < 300
        assert any(
            np.array_equal(child == child[n], donor == donor[n]) for n in range(300)
        )


def test_island_model_outperforms_best_fit_decreasing(spark):
    greedy = Island(TRIPLES, 100, size=1, seed=[0])
    greedy.found()
    assert greedy.packings[0].max() + 1 == 14
    pieces_df = table(
        spark, "length bigint", [(length,) for length in TRIPLES.tolist()]
    )
    assert (
        len(group_and_check_sequences(records(pack_pieces(pieces_df, 100)), 100)) == 12
    )


def test_elite_migrant_joins_population_and_migrates_to_next_island():
    worst = list(range(36))
    optimal = [item // 3 for item in range(36)]
    resident = {"sender": 3, "lengths": TRIPLES.tolist(), "packings": [worst]}
    migrant = {"sender": 2, "lengths": None, "packings": [optimal]}
    messages = pa.Table.from_pylist(
        [{"shard": 0, "island": 3, **row} for row in (resident, migrant)]
    )
    outgoing = packing._make_epoch_fn(1, 100, EvolutionConfig(generations=0))(
        messages
    ).to_pydict()
    assert dict(zip(outgoing["island"], outgoing["packings"])) == {
        3: [optimal, worst],
        0: [optimal],
    }


def test_sharded_packing_is_near_optimal_and_leaves_invalid_lengths_unassigned(spark):
    lengths = [
        *np.random.default_rng(1).integers(1, 40, 900).tolist(),
        *[7] * 450,
        100,
        100,
    ]
    pieces_df = table(
        spark, "length bigint", [(length,) for length in [*lengths, None, 0, -1, 101]]
    )
    config = EvolutionConfig(shard_pieces=300, islands=2, epochs=2)
    rows = records(
        pack_pieces(with_colliding_columns(pieces_df, "offset"), 100, config)
    )

    packed_rows = [row for row in rows if row["sequence_id"] is not None]
    assert (
        sorted(row["length"] for row in packed_rows) == sorted(lengths)
        and len(rows) == 1356
    )
    assert len(group_and_check_sequences(packed_rows, 100)) <= sum(lengths) / 100 + 5
    assert_colliding_columns_preserved(rows, "offset")
