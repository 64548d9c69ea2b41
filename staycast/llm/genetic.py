"""Per-island operations of the grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing is an array that maps each item to its bin id. Bin ids are contiguous and start at 0.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass
from functools import cached_property

import numpy as np

_UNPLACED = -1
_INJECTED_BINS = 12
_DISSOLVED_BINS = 3


@dataclass(frozen=True)
class Island:
    """Evolves a population of packings for items of the given lengths."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    @cached_property
    def fewest_bins(self) -> int:
        """Martello-Toth lower bound: an item longer than ``capacity - k`` cannot share a bin with one of ``k`` or more."""
        lengths = np.sort(self.lengths)
        prefix_sums = np.concatenate([[0], np.cumsum(lengths)])
        k = np.unique(np.append(lengths[2 * lengths <= self.capacity], 0))
        low = np.searchsorted(lengths, k)
        high = np.searchsorted(lengths, self.capacity - k, side="right")
        bounds = (
            len(lengths)
            - high
            - (prefix_sums[low] - prefix_sums[high]) // self.capacity
        )
        return max(bounds.max(), np.count_nonzero(2 * lengths > self.capacity))

    def loads(self, packing: np.ndarray) -> np.ndarray:
        is_placed = packing != _UNPLACED
        return np.bincount(packing[is_placed], self.lengths[is_placed]).astype(np.int64)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a sort key that favors fewer bins, then more uneven loads, which are closer to freeing a bin."""
        loads = self.loads(packing)
        return len(loads), -int(loads @ loads)

    def best_fit(self, packing: np.ndarray, jitter: float) -> np.ndarray:
        """Assign unplaced items by best-fit decreasing, perturbing the sort order with relative noise ``jitter``."""
        loads = self.loads(packing)
        unplaced = np.flatnonzero(packing == _UNPLACED)
        priority = self.lengths[unplaced] * (
            1 + jitter * self.random.standard_normal(len(unplaced))
        )
        unplaced = unplaced[np.argsort(-priority, kind="stable")]
        open_bin_ids = np.flatnonzero((loads > 0) & (loads < self.capacity))
        # Pack remaining capacity into the high bits and bin id into the low bits, so binary search finds the best fit.
        open_bins = np.sort(
            (self.capacity - loads[open_bin_ids]) << 32 | open_bin_ids
        ).tolist()
        num_bins, assignments = len(loads), []
        for length in self.lengths[unplaced].tolist():
            position = bisect_left(open_bins, length << 32)
            if position < len(open_bins):
                entry = open_bins.pop(position) - (length << 32)
            else:
                entry = (self.capacity - length) << 32 | num_bins
                num_bins = num_bins + 1
            if entry >> 32:
                insort(open_bins, entry)
            assignments.append(entry & 0xFFFFFFFF)
        packing = packing.copy()
        packing[unplaced] = assignments
        return (np.cumsum(np.bincount(packing) > 0, dtype=np.int32) - 1)[packing]

    def founders(self, count: int) -> list[np.ndarray]:
        """Build the initial population using best-fit decreasing, with jitter increasing from zero."""
        empty_packing = np.full(len(self.lengths), _UNPLACED, np.int32)
        return [self.best_fit(empty_packing, 0.03 * i) for i in range(count)]

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled donor bins, remove receiver bins that hold the same items, and repack the displaced items.

        Donor bins whose items are in emptier receiver bins are preferred. As a mutation, a few of the receiver's
        least loaded bins are also removed.
        """
        receiver_loads = self.loads(receiver)
        donor_loads = self.loads(donor)
        gain = (
            donor_loads
            - np.bincount(donor, receiver_loads[receiver] * self.lengths) / donor_loads
        )
        scores = (
            (donor_loads >= np.median(donor_loads))
            * (1 + np.maximum(gain, 0))
            * self.random.random(len(donor_loads))
        )
        injected = np.isin(
            donor,
            np.argsort(-scores)[
                : self.random.integers(1, _INJECTED_BINS, endpoint=True)
            ],
        )
        emptiest = np.argsort(
            (receiver_loads - self.capacity) * self.random.random(len(receiver_loads))
        )[:_DISSOLVED_BINS]
        child = np.where(
            np.isin(receiver, np.append(receiver[injected], emptiest)),
            _UNPLACED,
            receiver,
        )
        child[injected] = len(receiver_loads) + donor[injected]
        return self.best_fit(child, jitter=self.random.choice([0, 0.3]))

    def evolve(
        self, population: list[np.ndarray], population_size: int, num_offspring: int
    ) -> list[np.ndarray]:
        """Return the best ``population_size`` packings with distinct costs, best first.

        Stops after generating ``num_offspring`` children or on reaching the lower bound.
        """
        packings_by_cost = {self.cost(packing): packing for packing in population}
        for _ in range(num_offspring):
            ranked = sorted(packings_by_cost)[:population_size]
            if ranked[0][0] <= self.fewest_bins:
                break
            rank_a, rank_b, donor_rank = self.random.integers(len(ranked), size=3)
            child = self.crossover(
                packings_by_cost[ranked[min(rank_a, rank_b)]],
                packings_by_cost[ranked[donor_rank]],
            )
            packings_by_cost = {cost: packings_by_cost[cost] for cost in ranked} | {
                self.cost(child): child
            }
        return [
            packings_by_cost[cost]
            for cost in sorted(packings_by_cost)[:population_size]
        ]
