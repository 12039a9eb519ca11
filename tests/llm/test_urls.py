"""Tests for word segmentation and URL classification. All URLs are synthetic."""

import math
from itertools import combinations, pairwise
from operator import itemgetter
from random import Random

import pytest

from starmill.llm import urls
from starmill.llm.queries import URL_RULES
from starmill.llm.segmentation import find_min_cost_split, count_words, segment_names
from tests.compare import records, sorted_tuples
from tests.llm.texts import (
    assert_colliding_columns_preserved,
    make_documents_df,
    table,
    with_colliding_columns,
)

# Each case is a URL followed by its expected host, path, rule and verdict.
CASES = [
    (
        "https://A.Example.COM/en/1?x=/de/#y",
        "a.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    ("http://example.com/en/", "example.com", "/en/", "example.com/en/", "block"),
    (
        "http://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://casino.example.com/de/", "casino.example.com", "/de/", "com/", "allow"),
    ("http://example.com?/en/", "example.com", "", None, "allow"),
    ("http://example.net/es/://x", "example.net", "/es/://x", "net/es/", "block"),
    ("http://example.net/es", "example.net", "/es", None, "allow"),
    ("http://example.net:80/fr/", "example.net:80", "/fr/", None, "allow"),
    ("http://bestcasinobonus.test/", "bestcasinobonus.test", "/", None, "block"),
    ("http://shop.test/cheappills", "shop.test", "/cheappills", None, "block"),
    ("http://essexroads.test/\n", "essexroads.test", "/\n", None, "allow"),
    ("http://É.test/" + "q" * 3000, "É.test", "/" + "q" * 3000, None, "allow"),
    ("http://long.org" + "/a" * 20_000, "long.org", "/a" * 20_000, None, "allow"),
    *(
        (invalid_url, "", "", None, "allow")
        for invalid_url in (None, "", "example.com/en/", "://")
    ),
]


def test_viterbi_finds_min_cost_split():
    rng = Random(0)
    vocabulary = ["".join(rng.choices("abc", k=rng.randint(1, 3))) for _ in range(15)]
    costs = {word: 12 * rng.random() for word in vocabulary}

    def compute_cost(parts):
        return sum(
            min(costs.get(part, math.inf), 4 + len(part) * math.log(26))
            for part in parts
        )

    for name in ("".join(rng.choices("abc", k=8)) for _ in range(50)):
        arcs = [
            (start, word, cost) for start in range(8) for word, cost in costs.items()
        ]
        splits = (
            offsets
            for count in range(8)
            for offsets in combinations(range(1, 8), count)
        )
        min_cost = min(
            compute_cost(name[a:b] for a, b in pairwise([0, *offsets, 8]))
            for offsets in splits
        )
        actual = find_min_cost_split(name, arcs, 4)
        assert "".join(actual) == name and compute_cost(actual) == pytest.approx(
            min_cost
        )


def test_segmentation_uses_corpus_word_frequencies(spark, without_broadcasts):
    corpus_df = make_documents_df(
        spark, [(1, "Pen, island. " * 9 + "now here nowhere " * 2), (2, None)]
    )
    names = ["penisland", "penisland", "nowhere", "xyzpenq", "", None]
    segmented_df = segment_names(
        table(spark, "name string", zip(names)), count_words(corpus_df)
    )
    assert dict(sorted_tuples(segmented_df)) == {
        "nowhere": ["nowhere"],
        "penisland": ["pen", "island"],
        "xyzpenq": ["xyz", "pen", "q"],
    }


def test_naive_bayes_weights_match_hand_computed_values(spark):
    rows = [(["a", "a", "b"], True), (["b"], False), (["b", "c"], False), (["a"], None)]
    model = urls.fit_url_model(
        table(spark, "words array<string>, blocked boolean", rows), 1
    )
    assert math.exp(model.prior) == pytest.approx(2 / 3)
    odds = {word: math.exp(weight) for word, weight in sorted_tuples(model.weights)}
    assert odds == pytest.approx({"a": 8 / 3, "b": 11 / 21, "c": 6 / 11})


def test_rules_take_precedence_over_model(spark):
    hot_key_case = ("http://news.test/", "news.test", "/", None, "allow")
    cases = CASES * 2 + [hot_key_case] * 20
    pages_df = with_colliding_columns(
        table(spark, "url string", cases), "host", "verdict"
    )
    lexicon_df = count_words(
        make_documents_df(spark, []), (*urls.BLOCKED_WORDS, *urls.SITE_WORDS)
    )
    words_df = urls.tokenize_urls(pages_df, lexicon_df)
    model = urls.fit_url_model(urls.label_by_words(words_df))
    rows = records(urls.classify_urls(pages_df, words_df, model, URL_RULES))

    actual = map(itemgetter("url", "host", "path", "rule", "verdict"), rows)
    assert sorted(actual, key=repr) == sorted(cases, key=repr)
    assert_colliding_columns_preserved(rows, "host", "verdict")
