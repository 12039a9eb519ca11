"""A single island of an island-model grouping genetic algorithm for bin packing.

A packing is an array that maps each item to its bin, and its genes are whole bins (Falkenauer,
"A hybrid grouping genetic algorithm for bin packing", 1996).
"""

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np

_UNPLACED = -1
_MAX_INJECTED_BINS = 12
_MUTATION_RATE = 0.5
_MUTATED_BINS = 4

# Relative noise added to item lengths before the best-fit decreasing sort, to increase diversity.
_ORDER_NOISE = 0.2


class Island:
    """A population of packings of the same items, sorted by ascending cost."""

    def __init__(
        self, lengths: np.ndarray, capacity: int, size: int, seed: Sequence[int]
    ):
        self._lengths = lengths
        self._capacity = capacity
        self._size = size
        self._random = np.random.default_rng(seed)
        self._fewest_bins = max(
            -(-lengths.sum() // capacity), (2 * lengths > capacity).sum()
        )
        self._ranked: list[tuple[tuple[int, float], np.ndarray]] = []

    @property
    def packings(self) -> list[np.ndarray]:
        """The packings in the population, best first."""
        return [packing for _, packing in self._ranked]

    def admit(self, packing: np.ndarray) -> None:
        """Insert a packing unless one has the same cost, then truncate to the population size."""
        cost = packing_cost(packing, self._lengths)
        if all(cost != other_cost for other_cost, _ in self._ranked):
            insort(self._ranked, (cost, packing), key=lambda entry: entry[0])
            del self._ranked[self._size :]

    def found(self) -> None:
        """Initialize the population with best-fit decreasing and randomized variants of it.

        This guarantees that the result is never worse than best-fit decreasing.
        """
        for i in range(self._size):
            if not self._is_optimal():
                empty_packing = np.full(len(self._lengths), _UNPLACED)
                self.admit(self._best_fit(empty_packing, _ORDER_NOISE if i else 0))

    def evolve(self, generations: int) -> None:
        """Breed one child per generation, stopping early at the lower bound on the bin count."""
        for _ in range(generations):
            if self._is_optimal():
                return
            child = self.cross(self._tournament(), self._tournament())
            self.admit(
                self._mutate(child) if self._random.random() < _MUTATION_RATE else child
            )

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover: inject some of the donor's fuller bins and repack displaced items."""
        loads = np.bincount(donor, self._lengths)
        candidate_bins = self._random.permutation(
            np.flatnonzero(loads >= np.median(loads))
        )
        is_injected = np.isin(
            donor, candidate_bins[: self._random.integers(1, _MAX_INJECTED_BINS + 1)]
        )
        # Remove every receiver bin that contains an injected item, to avoid duplicating the item.
        child = np.where(np.isin(receiver, receiver[is_injected]), _UNPLACED, receiver)
        child[is_injected] = donor[is_injected] + receiver.max() + 1
        return self._best_fit(child, _ORDER_NOISE * self._random.random())

    def _mutate(self, packing: np.ndarray) -> np.ndarray:
        """Empty and repack a few random bins, sampled with weights based on their free space."""
        free_space = self._capacity - np.bincount(packing, self._lengths)
        sampled_bins = np.argsort(
            self._random.exponential(size=len(free_space)) / (free_space + 0.1)
        )[:_MUTATED_BINS]
        return self._best_fit(
            np.where(np.isin(packing, sampled_bins), _UNPLACED, packing), _ORDER_NOISE
        )

    def _best_fit(self, packing: np.ndarray, noise: float) -> np.ndarray:
        """Assign each unplaced item to the fullest bin it fits in, and renumber the bins."""
        is_placed = packing != _UNPLACED
        items = np.flatnonzero(packing == _UNPLACED)
        noisy_lengths = self._lengths[items] * (
            1 + noise * self._random.standard_normal(len(items))
        )
        items = items[np.argsort(-noisy_lengths, kind="stable")]
        free_space = self._capacity - np.bincount(
            packing[is_placed], self._lengths[is_placed]
        ).astype(int)
        usable_bins = np.flatnonzero(
            (free_space >= self._lengths.min()) & (free_space < self._capacity)
        )
        open_bins = sorted(zip(free_space[usable_bins].tolist(), usable_bins.tolist()))
        next_bin_id = len(free_space)

        assignments = []
        for length in self._lengths[items].tolist():
            best_index = bisect_left(open_bins, (length, 0))
            if best_index == len(open_bins):
                open_bins.append((self._capacity, next_bin_id))
                next_bin_id += 1
            remaining, bin_id = open_bins.pop(best_index)
            assignments.append(bin_id)
            insort(open_bins, (remaining - length, bin_id))
        packing[items] = assignments
        return (np.cumsum(np.bincount(packing) > 0, dtype=np.int32) - 1)[packing]

    def _tournament(self) -> np.ndarray:
        return self._ranked[self._random.integers(len(self._ranked), size=2).min()][1]

    def _is_optimal(self) -> bool:
        return bool(self._ranked) and self._ranked[0][0][0] <= self._fewest_bins


def packing_cost(packing: np.ndarray, lengths: np.ndarray) -> tuple[int, float]:
    """Return the cost to minimize: the bin count, then the negated sum of squared bin loads.

    The tiebreaker prefers uneven loads, which bring a bin closer to being empty.
    """
    loads = np.bincount(packing, lengths)
    return len(loads), -float(np.square(loads).sum())
