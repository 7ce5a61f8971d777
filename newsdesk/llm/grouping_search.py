"""Bin packing with a grouping genetic algorithm (Falkenauer, 1996), where each gene is a bin."""

import random
from bisect import bisect_left, insort
from collections.abc import Iterable

import numpy as np

from newsdesk.llm.batches import lengths_to_offsets

MAX_EMPTIED_BINS = 12
MAX_INJECTED_SHARE = 0.1


class BinPacking:
    """A bin packing problem with `sizes` in descending order.

    A packing is an array that maps each item to its bin index.
    """

    def __init__(self, sizes: Iterable[int], capacity: int) -> None:
        self.sizes = np.asarray(sizes, np.int64)
        self.capacity = capacity
        self.fewest_possible = self._lower_bound()

    def loads(self, packing: np.ndarray) -> np.ndarray:
        """Return the total size of the items in each bin."""
        return np.bincount(packing, self.sizes).astype(np.int64)

    def cost(self, packing: np.ndarray) -> float:
        """Score a packing, favouring fewer bins and then more uneven fill; lower is better."""
        fill_ratios = self.loads(packing) / self.capacity
        return len(fill_ratios) - float(np.mean(fill_ratios**2))

    def offsets(self, packing: np.ndarray) -> np.ndarray:
        """Return each item's offset within its bin, with items laid out contiguously."""
        order = np.argsort(packing, kind="stable")
        global_offsets = np.empty(len(order), np.int64)
        global_offsets[order] = lengths_to_offsets(self.sizes[order])[:-1]
        return global_offsets - lengths_to_offsets(self.loads(packing))[packing]

    def first_population(
        self, population_size: int, rng: random.Random
    ) -> list[np.ndarray]:
        """Build the initial population by best-fit decreasing with increasing noise in the order."""
        noise_rng = np.random.default_rng(rng.getrandbits(64))
        empty_packing = np.full(len(self.sizes), -1)
        noisy_sizes = (
            self.sizes * noise_rng.lognormal(0, 0.1 * n, len(self.sizes))
            for n in range(population_size)
        )
        return [
            self.best_fit(empty_packing, np.argsort(-sizes, kind="stable"))
            for sizes in noisy_sizes
        ]

    def evolve(
        self,
        population: list[np.ndarray],
        population_size: int,
        num_children: int,
        rng: random.Random,
    ) -> list[np.ndarray]:
        """Evolve the population and return the best `population_size` packings, lowest cost first.

        Offspring replace the worst packings. The search stops early once a packing reaches the
        lower bound on the number of bins.
        """
        by_cost = {self.cost(packing): packing for packing in population}
        for _ in range(num_children):
            costs = sorted(by_cost)[:population_size]
            if costs[0] < self.fewest_possible:
                break
            recipient, donor = (by_cost[min(rng.choices(costs, k=2))] for _ in range(2))
            child = self.mutate(self.crossover(recipient, donor, rng), rng)
            by_cost = {cost: by_cost[cost] for cost in costs} | {
                self.cost(child): child
            }
        return [by_cost[cost] for cost in sorted(by_cost)[:population_size]]

    def crossover(
        self, recipient: np.ndarray, donor: np.ndarray, rng: random.Random
    ) -> np.ndarray:
        """Inject well-filled bins from `donor` into `recipient` and repack the bins they overlap."""
        loads = self.loads(donor)
        well_filled = np.flatnonzero(loads >= np.median(loads)).tolist()
        count = rng.randint(1, max(1, int(MAX_INJECTED_SHARE * len(well_filled))))
        is_injected = np.isin(donor, rng.sample(well_filled, count))
        partial_packing = np.where(
            np.isin(recipient, recipient[is_injected]), -1, recipient
        )
        return self._refill(
            np.where(is_injected, recipient.max() + 1 + donor, partial_packing)
        )

    def mutate(self, packing: np.ndarray, rng: random.Random) -> np.ndarray:
        """Repack the emptiest bin and a few others, sampled with weights based on free space."""
        free_space = self.capacity - self.loads(packing)
        count = rng.randint(1, MAX_EMPTIED_BINS)
        emptied_bins = [
            free_space.argmax(),
            *rng.choices(range(len(free_space)), (free_space + 1).tolist(), k=count),
        ]
        return self._refill(np.where(np.isin(packing, emptied_bins), -1, packing))

    def best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Place the unassigned `items` (bin -1) in order, each in the tightest-fitting bin."""
        packing, assigned = packing.copy(), packing >= 0
        packing[assigned] = (np.cumsum(np.bincount(packing[assigned]) > 0) - 1)[
            packing[assigned]
        ]
        free_by_bin = self.capacity - np.bincount(
            packing[assigned], self.sizes[assigned]
        ).astype(np.int64)
        sorted_bins = sorted(zip(free_by_bin.tolist(), range(len(free_by_bin))))
        num_bins = len(free_by_bin)
        assignments = []
        for size in self.sizes[items].tolist():
            index = bisect_left(sorted_bins, (size, 0))
            if index < len(sorted_bins):
                free_space, target_bin = sorted_bins.pop(index)
            else:
                free_space = self.capacity
                target_bin = num_bins
                num_bins = num_bins + 1
            insort(sorted_bins, (free_space - size, target_bin))
            assignments.append(target_bin)
        packing[items] = assignments
        return packing

    def _refill(self, packing: np.ndarray) -> np.ndarray:
        """Swap unassigned items for smaller ones where that improves fill, then apply best-fit."""
        for item in np.flatnonzero(packing < 0):
            free_space = (
                self.capacity - np.bincount(packing + 1, self.sizes)[packing + 1]
            )
            gain = self.sizes[item] - self.sizes
            candidates = np.flatnonzero(
                (packing >= 0) & (gain > 0) & (gain <= free_space)
            )
            if len(candidates):
                smaller_item = candidates[(free_space - gain)[candidates].argmin()]
                packing[item], packing[smaller_item] = packing[smaller_item], -1
        return self.best_fit(packing, np.flatnonzero(packing < 0))

    def _lower_bound(self) -> int:
        """Return the Martello-Toth lower bound on the number of bins.

        An item too large to share a bin wastes that bin's remaining capacity.
        """
        ascending = self.sizes[::-1]
        prefix_sums = lengths_to_offsets(ascending)
        thresholds = np.append(ascending[2 * ascending <= self.capacity], 0)
        first, last = np.searchsorted(
            ascending, [thresholds, self.capacity - thresholds + 1]
        )
        bounds = (
            len(ascending)
            - last
            - (prefix_sums[first] - prefix_sums[last]) // self.capacity
        )
        return int(max(bounds.max(), np.count_nonzero(2 * ascending > self.capacity)))
