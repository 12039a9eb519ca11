"""License notice detection with a positional index of rare words, using only built-in expressions.

The first pass computes the document frequency of each template word. Every template is then indexed
by its two mandatory words with the highest inverse document frequency (IDF), with their offsets.
The second pass looks up a document's words in those postings. Where both words of a template imply
the same start, the mandatory phrases are verified and the other words are scored. No text is
shuffled.
"""

import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_remove,
    coalesce,
    explode,
    flatten,
    floor,
    forall,
    get,
    lit,
    map_from_arrays,
    pmod,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from starmill.llm.expressions import ascii_lower, let, null_to_empty
from starmill.llm.frames import with_struct_fields

_SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"


class Template(NamedTuple):
    """The wording of a license notice, with its mandatory phrases in braces."""

    label: str
    wording: str

    def words(self) -> list[tuple[str, bool]]:
        """Tokenize the wording into ``(word, is_mandatory)`` pairs."""
        parts = re.split("[{}]", self.wording.encode().lower().decode())
        return [
            (word, i % 2 == 1)
            for i, part in enumerate(parts)
            for word in re.split(_SEPARATOR, part)
            if word
        ]


# Names of license families.
LICENSE_NAMES = (
    Template("gpl", "{GNU General Public License}"),
    Template("apache", "{Apache License}"),
    Template("cc-by", "{CC BY}"),
    Template("mit", "{MIT License}"),
)

# Standard notices and opening sentences of licenses.
NOTICES = (
    Template("agpl", "under the terms of the {GNU Affero General Public License}"),
    Template("all-rights-reserved", "{All rights reserved}"),
    Template("apache-2.0", "Licensed under the {Apache License}, Version {2.0}"),
    Template(
        "bsd", "{Redistribution and use} in {source and binary forms}, with or without"
    ),
    Template("cc-by", "under a {Creative Commons Attribution}"),
    Template("cc-by-nc", "Licensed under {CC BY-NC}"),
    Template("cc-by-nd", "Licensed under {CC BY-ND}"),
    Template("cc-by-sa", "Licensed under {CC BY-SA}"),
    Template("cc0", "{CC0 1.0} Universal"),
    Template("gpl-2.0", "under the {GNU General Public License, version 2}"),
    Template("gpl-3.0", "under the {GNU General Public License, version 3}"),
    Template(
        "isc",
        "{Permission to use, copy, modify, and/or distribute} this software for any",
    ),
    Template("lgpl", "under the terms of the {GNU Lesser General Public License}"),
    Template(
        "mit", "{Permission is hereby granted, free of charge}, to any person obtaining"
    ),
    Template("mpl", "subject to the terms of the {Mozilla Public License}"),
    Template(
        "unlicense", "This is {free and unencumbered software} released into the public"
    ),
)


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = (*LICENSE_NAMES, *NOTICES)
) -> DataFrame:
    """Add ``n_words`` and a ``matches`` array with every template occurrence in ``text``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    A template matches wherever its mandatory phrases occur. A match has the zero-based ``start`` of
    its first mandatory word, the ``template`` index, its ``label``, and a ``score``: the
    IDF-weighted fraction of template words found at their expected positions. IDF depends on the
    other documents, so the score never determines what matches. Matches may overlap, and are
    sorted by start and template. A null text has no words and no matches.
    """
    template_words = [template.words() for template in templates]
    if not template_words or not all(
        any(is_mandatory for _, is_mandatory in words) for words in template_words
    ):
        raise ValueError(
            "there must be templates, each with a mandatory phrase in braces"
        )
    idf = compute_word_idf(
        docs, sorted({word for words in template_words for word, _ in words})
    )
    postings_by_rank = [_build_postings(template_words, idf, rank) for rank in range(2)]
    template_structs = array(
        [_template_to_struct(template, idf) for template in templates]
    )

    def find_matches(words: Column) -> Column:
        def verify_candidate(candidate: Column) -> Column:
            template_id = pmod(candidate, len(templates)).cast("int")
            start = floor(candidate / len(templates)).cast("int")
            return _match_template(
                words, start, template_id, template_structs[template_id]
            )

        results = transform(
            _find_candidates(words, postings_by_rank, len(templates)), verify_candidate
        )
        matches = sort_array(array_compact(results))
        return struct(
            size(words).cast("bigint").alias("n_words"), matches.alias("matches")
        )

    return with_struct_fields(docs, let(_words(), find_matches))


def compute_word_idf(docs: DataFrame, vocabulary: Sequence[str]) -> dict[str, float]:
    """Compute the smoothed IDF of each word in ``vocabulary`` over all documents."""
    doc_terms = array_distinct(F.filter(_words(), lambda word: word.isin(*vocabulary)))
    # Words are never empty, so the empty string is a safe sentinel for the total document count.
    terms = docs.select(explode(array_append(doc_terms, "")).alias("word"))
    doc_counts = defaultdict(int, terms.groupBy("word").count().collect())
    return {
        word: 1 + math.log((1 + doc_counts[""]) / (1 + doc_counts[word]))
        for word in vocabulary
    }


def _words() -> Column:
    return array_remove(split(ascii_lower(null_to_empty("text")), _SEPARATOR), "")


def _build_postings(
    template_words: Sequence[Sequence[tuple[str, bool]]],
    idf: Mapping[str, float],
    rank: int,
) -> dict[str, list[tuple[int, int]]]:
    """Index each template as ``(template_id, offset)`` by its mandatory word of that IDF rank."""
    postings = defaultdict(list)
    for template_id, words in enumerate(template_words):
        offsets = [
            offset for offset, (_, is_mandatory) in enumerate(words) if is_mandatory
        ]
        offsets.sort(key=lambda offset: -idf[words[offset][0]])
        anchor_offset = offsets[min(rank, len(offsets) - 1)]
        postings[words[anchor_offset][0]].append((template_id, anchor_offset))
    return postings


def _find_candidates(
    words: Column,
    postings_by_rank: Sequence[Mapping[str, list[tuple[int, int]]]],
    n_templates: int,
) -> Column:
    """Return candidates found in both indexes, encoded as ``start * n_templates + template_id``."""
    indexed_words = sorted({word for postings in postings_by_rank for word in postings})
    positions = transform(
        words,
        lambda word, position: when(word.isin(indexed_words), position).otherwise(-1),
    )

    def lookup_candidates(
        hits: Column, postings: Mapping[str, list[tuple[int, int]]]
    ) -> Column:
        deltas = [
            [template_id - offset * n_templates for template_id, offset in posting_list]
            for posting_list in postings.values()
        ]
        index = map_from_arrays(lit(list(postings)), lit(deltas))

        def expand_hit(position: Column) -> Column:
            entries = coalesce(try_element_at(index, words[position]), array())
            return transform(
                entries, lambda delta: position.cast("bigint") * n_templates + delta
            )

        return flatten(transform(hits, expand_hit))

    def intersect_candidates(hits: Column) -> Column:
        return array_intersect(
            *(lookup_candidates(hits, postings) for postings in postings_by_rank)
        )

    return let(array_remove(positions, -1), intersect_candidates)


def _template_to_struct(template: Template, idf: Mapping[str, float]) -> Column:
    words, mandatory_flags = map(list, zip(*template.words()))
    total_idf = sum(idf[word] for word in words)
    return struct(
        lit(template.label).alias("label"),
        lit(words).alias("words"),
        lit(
            [
                offset
                for offset, is_mandatory in enumerate(mandatory_flags)
                if is_mandatory
            ]
        ).alias("mandatory"),
        lit([idf[word] / total_idf for word in words]).alias("weights"),
    )


def _match_template(
    words: Column, start: Column, template_id: Column, template: Column
) -> Column:
    """Match a template whose first word is at ``start``; null if a mandatory phrase is missing."""

    def build_match(word_matches: Column) -> Column:
        word_scores = zip_with(
            word_matches,
            template["weights"],
            lambda hit, weight: hit.cast("int") * weight,
        )
        match = struct(
            (start + template["mandatory"][0]).cast("bigint").alias("start"),
            template_id.alias("template"),
            template["label"].alias("label"),
            F.round(aggregate(word_scores, lit(0.0), lambda acc, x: acc + x), 6).alias(
                "score"
            ),
        )
        return when(
            forall(template["mandatory"], lambda offset: word_matches[offset]), match
        )

    def matches_at_offset(word: Column, offset: Column) -> Column:
        return word.eqNullSafe(get(words, start + offset))

    return let(transform(template["words"], matches_at_offset), build_match)
