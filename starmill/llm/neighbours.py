"""Exact nearest-neighbour search over sparse vectors using a block-max inverted index.

Examples are ordered so that similar ones are close together, then split into blocks. Each posting
list stores its maximum weight per block, which gives an upper bound on a query's similarity to any
example in that block. Blocks are scored in descending order of upper bound, and pruned once the
bound falls below the ``k``-th best result (Ding and Suel, "Faster top-k document retrieval using
block-max indexes", 2011).
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from starmill.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    batch_slices,
    concat_ranges,
    find_runs,
)

# Quantize similarities to multiples of 2**-32 so that floating-point noise does not break ties.
_QUANTIZATION_SCALE = float(1 << 32)

# Queries are batched until their worst-case number of postings and scores reaches this limit.
_MAX_BATCH_COST = 2_000_000


class Vectors(NamedTuple):
    """Sparse row vectors: row ``r`` holds the next ``lengths[r]`` terms, with positive weights."""

    lengths: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def take(self, rows: np.ndarray) -> "Vectors":
        """Return the rows at the given indices."""
        entries = concat_ranges(
            lengths_to_offsets(self.lengths)[rows], self.lengths[rows]
        )
        return Vectors(self.lengths[rows], self.terms[entries], self.weights[entries])

    def first_equal_rows(self) -> np.ndarray:
        """For each row, return the index of the first row with identical terms and weights."""
        spans = pairwise(lengths_to_offsets(self.lengths).tolist())
        seen = {}
        keys = (
            (self.terms[a:b].tobytes(), self.weights[a:b].tobytes()) for a, b in spans
        )
        return np.array(
            [seen.setdefault(key, row) for row, key in enumerate(keys)], np.int64
        )


class BlockMaxIndex:
    """Block-max inverted index over unit vectors, whose dot products are cosine similarities.

    A "part" is the slice of one term's posting list that falls within one block.
    """

    def __init__(self, examples: Vectors, n_terms: int, block_size: int = 32):
        self._block_size = block_size
        self._blocks = max(1, -(-np.count_nonzero(examples.lengths) // block_size))
        self._count = max(1, len(examples.lengths))
        self._term_postings = np.bincount(examples.terms, minlength=n_terms)

        rows = parent_indices(examples.lengths)
        rarest = np.lexsort((self._term_postings[examples.terms], rows))[
            find_runs(rows)[0]
        ]
        sorted_rows = rows[rarest][
            np.lexsort((examples.weights[rarest], examples.terms[rarest]))
        ]
        self._example_at = np.zeros((self._blocks, block_size), np.int64)
        self._example_at.flat[: len(sorted_rows)] = sorted_rows
        positions = np.zeros(self._count, np.int64)
        positions[sorted_rows] = np.arange(len(sorted_rows))

        postings = np.lexsort((positions[rows], examples.terms))
        terms = examples.terms[postings]
        self._weights = examples.weights[postings]
        blocks, self._slots = np.divmod(positions[rows[postings]], block_size)
        self._part_start, self._part_length = find_runs(terms, blocks)
        self._part_block = blocks[self._part_start]
        self._part_max = np.maximum.reduceat(self._weights, self._part_start)
        self._term_parts = np.searchsorted(
            terms[self._part_start], np.arange(n_terms + 1)
        )

    def search(self, queries: Vectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and cosine similarities of each query's ``k`` nearest examples.

        Results are sorted nearest first, with ties broken by the lower index. If fewer than ``k``
        examples share a term with a query, the remaining similarities are 0 and their indices are
        undefined.
        """
        top_k = np.zeros((len(queries.lengths), k), np.int64)
        canonical_rows = queries.first_equal_rows()
        unique_rows = np.unique(canonical_rows[queries.lengths > 0])
        n_postings = np.bincount(
            parent_indices(queries.lengths), self._term_postings[queries.terms]
        )[unique_rows]
        for batch in batch_slices(n_postings + self._example_at.size, _MAX_BATCH_COST):
            top_k[unique_rows[batch]] = self._best_ranks(
                queries.take(unique_rows[batch]), k
            )
        quantized_scores, reversed_ids = np.divmod(top_k[canonical_rows], self._count)
        return self._count - 1 - reversed_ids, quantized_scores / _QUANTIZATION_SCALE

    def _best_ranks(self, queries: Vectors, k: int) -> np.ndarray:
        """Return the top ``k`` ranking keys for each query.

        Each key is ``quantized similarity * example count + reversed example index``.
        """
        starts = self._term_parts[queries.terms]
        counts = self._term_parts[queries.terms + 1] - starts
        parts = concat_ranges(starts, counts)
        weights = np.repeat(queries.weights, counts)
        query_ids = np.repeat(parent_indices(queries.lengths), counts)
        n_queries = len(queries.lengths)
        query_blocks = query_ids * self._blocks + self._part_block[parts]
        block_bounds = np.bincount(
            query_blocks, weights * self._part_max[parts], n_queries * self._blocks
        )
        block_order = np.argsort(-block_bounds.reshape(n_queries, -1), axis=1)
        block_ranks = np.argsort(block_order, axis=1).ravel()[query_blocks]
        bounds = block_bounds[query_blocks] * _QUANTIZATION_SCALE + 1

        top_k = np.zeros((n_queries, k), np.int64)
        n_visited = 0
        while n_visited < self._blocks:
            width = min(n_visited + 2, self._blocks - n_visited)
            candidates = np.flatnonzero(
                (block_ranks >= n_visited) & (block_ranks < n_visited + width)
            )
            candidates = candidates[
                bounds[candidates] >= top_k[query_ids[candidates], -1] // self._count
            ]
            if not len(candidates):
                break
            active, active_rows = np.unique(query_ids[candidates], return_inverse=True)
            output_blocks = active_rows * width + block_ranks[candidates] - n_visited
            scores = self._score(
                parts[candidates],
                weights[candidates],
                output_blocks,
                len(active) * width,
            )
            example_ids = self._example_at[
                block_order[active, n_visited : n_visited + width]
            ].ravel()
            rank_keys = (
                np.rint(scores * _QUANTIZATION_SCALE).astype(np.int64) * self._count
            )
            rank_keys = (rank_keys + self._count - 1 - example_ids).reshape(
                len(active), -1
            )
            unsorted_top_k = np.partition(
                np.hstack([top_k[active], rank_keys]), -k, axis=1
            )[:, -k:]
            top_k[active] = np.sort(unsorted_top_k, axis=1)[:, ::-1]
            n_visited += width
        return top_k

    def _score(
        self,
        parts: np.ndarray,
        weights: np.ndarray,
        output_blocks: np.ndarray,
        n_blocks: int,
    ) -> np.ndarray:
        """Accumulate each part's weighted postings into the score block in ``output_blocks``."""
        lengths = self._part_length[parts]
        postings = concat_ranges(self._part_start[parts], lengths)
        targets = (
            np.repeat(output_blocks * self._block_size, lengths) + self._slots[postings]
        )
        products = np.repeat(weights, lengths) * self._weights[postings]
        return np.bincount(targets, products, n_blocks * self._block_size)
