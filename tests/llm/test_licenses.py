"""Tests for license scanning against a brute-force search. The notices are synthetic."""

import math
import re
from random import Random

import pytest

from starmill.llm.licenses import (
    LICENSE_NAMES,
    Template,
    scan_licenses,
    compute_word_idf,
)
from tests.compare import records
from tests.llm import plain
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents_df,
    generate_text,
    with_colliding_columns,
)

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def test_finds_all_license_name_occurrences(spark):
    rng = Random(0)
    fragments = [
        *PHRASES,
        *" ".join(PHRASES).split(),
        "CC-BY",
        "MİT license",
        "cc\xa0by",
    ]
    texts = [
        rng.choice([" ", "_", ".\n"]).join(rng.choices(fragments, k=n % 30))
        for n in range(150)
    ]
    texts += [
        *EDGE_CASE_TEXTS * 2,
        f"{generate_text(20_000, 0)} MIT License",
        "cc by " * 2_000,
    ]
    docs_df = with_colliding_columns(
        make_documents_df(spark, [(None, text) for text in texts]), "matches"
    )
    rows = records(scan_licenses(docs_df))
    for row in rows:
        name_matches = [
            match for match in row["matches"] if match["template"] < len(LICENSE_NAMES)
        ]
        positions = [(match["start"], match["label"]) for match in name_matches]
        assert positions == plain.find_phrase_positions(row["text"], PHRASES)
        assert row["n_words"] == len(plain.alphanumeric_words(row["text"]))
    assert len(rows) == len(texts)
    assert_colliding_columns_preserved(rows, "matches")


def test_mandatory_phrases_must_match_and_optional_words_increase_score(spark, capsys):
    texts = [
        "Given under the Open Grant, edition 2.",
        "Lent under the Open Grant, version 2.",
        "Open Grant v 2",
        "Given under the Open Grant, edition 3.",
        "Given under the Open Grant 2.",
    ]
    template = Template("grant", "given under the {Open Grant} edition {2}")
    scanned_df = scan_licenses(make_documents_df(spark, enumerate(texts)), [template])
    exact, reworded, minimal, wrong_edition, shifted = (
        row["matches"] for row in records(scanned_df)
    )
    assert exact == [{"start": 3, "template": 0, "label": "grant", "score": 1}]
    assert 1 > reworded[0]["score"] > minimal[0]["score"] and minimal[0]["start"] == 0
    assert wrong_edition == shifted == []

    scanned_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


@pytest.mark.parametrize("copies", [1, 100])
def test_finds_notice_regardless_of_document_frequency(spark, copies):
    texts = ["Released under the Mozilla Public License."] * copies + ["the end"] * (
        300 - copies
    )
    rows = records(scan_licenses(make_documents_df(spark, enumerate(texts))))
    actual = [
        (row["doc_id"], hit["start"], hit["label"])
        for row in rows
        for hit in row["matches"]
    ]
    assert sorted(actual) == [(n, 3, "mpl") for n in range(copies)]

    # The phrase and one "the" match; the other "the" and four words absent from the corpus do not.
    matched_idf = 3 * (1 + math.log(301 / (1 + copies))) + 1
    unmatched_idf = 1 + 4 * (1 + math.log(301))
    scores = [hit["score"] for row in rows for hit in row["matches"]]
    assert scores == pytest.approx(
        [matched_idf / (matched_idf + unmatched_idf)] * copies, abs=1e-6
    )


def test_idf_uses_document_frequency_not_term_frequency(spark):
    docs_df = make_documents_df(spark, enumerate(["a a a", "A b", None]))
    expected = {"a": 1 + math.log(4 / 3), "b": 1 + math.log(2), "c": 1 + math.log(4)}
    assert compute_word_idf(docs_df, ["a", "b", "c"]) == pytest.approx(expected)


def test_rejects_template_without_mandatory_phrase(spark):
    with pytest.raises(ValueError, match="mandatory"):
        scan_licenses(make_documents_df(spark, []), [Template("loose", "some words")])
