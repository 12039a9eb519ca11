"""Brute-force reference implementations of the operators in plain Python."""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence

import numpy as np
from xxhash import xxh64_intdigest


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def blank_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def windows(words: Sequence[str], width: int) -> list[str]:
    return [
        " ".join(words[start : start + width])
        for start in range(len(words) - width + 1)
    ]


def shingles(words: Sequence[str], width: int) -> list[str]:
    return windows(words, min(width, len(words))) if words else []


def simhash(text: str | None) -> int:
    ngrams = shingles(blank_words(ascii_lower(text)), 3)
    hashes = np.array(
        [xxh64_intdigest(ngram.encode(), 42) for ngram in ngrams], np.uint64
    )
    bit_counts = (hashes[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)).sum(
        axis=0
    )
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(ngrams))


def hamming_groups(
    fingerprints: Iterable[int], max_distance: int
) -> set[frozenset[int]]:
    unvisited = np.array(sorted(set(fingerprints)), np.uint64)
    groups = set()
    while len(unvisited):
        group, unvisited = [unvisited[0]], unvisited[1:]
        for member in group:
            is_neighbour = np.bitwise_count(unvisited ^ member) <= max_distance
            group.extend(unvisited[is_neighbour])
            unvisited = unvisited[~is_neighbour]
        groups.add(frozenset(map(int, group)))
    return groups


def deduplicate_spans(
    docs: Sequence[tuple[int | None, str | None]], width: int
) -> list[list[str]]:
    min_doc_ids = {}
    for doc_id, text in docs:
        for window in windows(blank_words(text), width) if doc_id is not None else []:
            min_doc_ids[window] = min(min_doc_ids.get(window, doc_id), doc_id)
    deduplicated = []
    for doc_id, text in docs:
        words, removed_positions = blank_words(text), set()
        for start, window in enumerate(
            windows(words, width) if doc_id is not None else []
        ):
            if min_doc_ids[window] < doc_id:
                removed_positions.update(range(start, start + width))
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in removed_positions]
        )
    return deduplicated


def find_overlaps(
    texts: Iterable[str | None],
    items: Iterable[tuple[int | None, str | None]],
    width: int,
) -> list[tuple[int, set[int], list[str]]]:
    """Return the word count, matched word positions and matched item IDs for each text."""
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        for window in shingles(alphanumeric_words(text), width):
            item_ids_by_window[window].add(item_id)
    widths = {window.count(" ") + 1 for window in item_ids_by_window}
    results = []
    for text in texts:
        words = alphanumeric_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in widths:
            for start, window in enumerate(windows(words, size)):
                if window in item_ids_by_window:
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_window[window]
        results.append(
            (len(words), hit_positions, sorted(map(str, matched_ids - {None})))
        )
    return results


def find_phrase_positions(
    text: str | None, phrases: dict[str, str]
) -> list[tuple[int, str]]:
    words = alphanumeric_words(text)
    return sorted(
        (start, label)
        for phrase, label in phrases.items()
        for start, window in enumerate(windows(words, phrase.count(" ") + 1))
        if window == phrase
    )
