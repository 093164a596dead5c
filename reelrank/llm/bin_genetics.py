"""A grouping genetic algorithm for bin packing (Falkenauer 1996), for one island of an island model.

A packing is an array that maps each item to its bin. Genes are whole bins, so a child inherits
groups of items that fit together well.
"""

from bisect import bisect_left, insort

import numpy as np

# The fraction of a donor's fuller bins injected by crossover, and the number of bins emptied by mutation.
INJECTION_RATE = 0.02
MUTATED_BINS = 8

_UNPLACED = -1


class Island:
    """Evolves packings of items into equal-capacity bins. Item lengths must be in descending order."""

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        self._lengths = lengths
        self._capacity = capacity
        self._random = rng

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Create the initial population: one best-fit decreasing packing plus randomized greedy packings."""
        best_fit = self._completed(np.full(len(self._lengths), _UNPLACED))
        return [best_fit, *(self._tightly_filled() for _ in range(population_size - 1))]

    def evolve(
        self, population: list[np.ndarray], population_size: int, n_children: int
    ) -> list[np.ndarray]:
        """Evolve the population and return the fittest packings, best first. The best is always retained."""
        ranked = sorted(
            ((self.cost(packing), packing) for packing in population), key=_get_fitness
        )
        for _ in range(n_children):
            receiver, donor = (
                ranked[self._random.integers(len(ranked), size=2).min()][1]
                for _ in range(2)
            )
            child = self._completed(self._mutated(self.crossed(receiver, donor)))
            cost = self.cost(child)
            if cost not in map(_get_fitness, ranked):
                insort(ranked, (cost, child), key=_get_fitness)
                del ranked[population_size:]
        return [packing for _, packing in ranked[:population_size]]

    def cost(self, packing: np.ndarray) -> float:
        """Return the bin count minus a fraction that rewards concentrating free space in few bins."""
        fill_ratios = self._fills(packing) / self._capacity
        return len(fill_ratios) - float(np.mean(fill_ratios**2)) / 2

    def crossed(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover: inject some well-filled donor bins and remove receiver bins that share their items."""
        loads = self._fills(donor)
        is_injected = (
            (loads >= np.median(loads))
            & (self._random.random(len(loads)) < INJECTION_RATE)
        )[donor]
        child = np.where(np.isin(receiver, receiver[is_injected]), _UNPLACED, receiver)
        return np.where(is_injected, receiver.max() + 1 + donor, child)

    def _mutated(self, packing: np.ndarray) -> np.ndarray:
        """Apply mutation: empty a few randomly sampled bins, weighted by free space."""
        loads = self._fills(packing)
        sample_keys = (
            (loads > 0)
            * (self._capacity + 1 - loads)
            / self._random.exponential(size=len(loads))
        )
        return np.where(
            np.isin(packing, np.argsort(sample_keys)[-MUTATED_BINS:]),
            _UNPLACED,
            packing,
        )

    def _completed(self, packing: np.ndarray) -> np.ndarray:
        """Assign unplaced items by best-fit decreasing: longest first, into the fullest bin with enough space."""
        loads = self._fills(packing)
        unplaced = np.flatnonzero(packing == _UNPLACED)
        n_bins = len(loads)
        scale = len(loads) + len(unplaced)
        # Encode each open bin's free space and index in a single sort key.
        bin_keys = (self._capacity - loads) * scale + np.arange(n_bins)
        bin_keys = np.sort(bin_keys[(loads > 0) & (loads < self._capacity)]).tolist()
        assigned_bins = []
        for scaled_length in (self._lengths[unplaced] * scale).tolist():
            index = bisect_left(bin_keys, scaled_length)
            if index == len(bin_keys):
                bin_keys.append(self._capacity * scale + n_bins)
                n_bins += 1
            bin_key = bin_keys.pop(index) - scaled_length
            insort(bin_keys, bin_key)
            assigned_bins.append(bin_key % scale)
        packing = packing.copy()
        packing[unplaced] = assigned_bins
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]

    def _tightly_filled(self) -> np.ndarray:
        """Pack each bin with the longest remaining item, then one or two items that fill it exactly, if available."""
        items_by_length = [[] for _ in range(self._capacity + 1)]
        for item, length in enumerate(self._lengths.tolist()):
            items_by_length[length].append(item)
        length_counts = np.bincount(self._lengths, minlength=self._capacity + 1)
        lengths = self._lengths[::-1].tolist()
        packing = np.empty(len(self._lengths), np.int64)
        weights = self._random.uniform(0.5, 1, self._capacity + 1)
        bin_id, free_space = -1, 0
        while lengths:
            if free_space < lengths[0]:
                bin_id, free_space = bin_id + 1, self._capacity
            length = lengths[bisect_left(lengths, free_space + 1) - 1]
            if length < free_space < self._capacity:
                half = (free_space + 1) // 2
                pair_scores = (
                    length_counts[:half]
                    * length_counts[free_space : free_space - half : -1]
                    * weights[:half]
                )
                shorter_length = int(pair_scores.argmax())
                length = free_space - shorter_length if shorter_length else length
            del lengths[bisect_left(lengths, length)]
            length_counts[length] -= 1
            packing[items_by_length[length].pop()] = bin_id
            free_space -= length
        return packing

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self._lengths)[1:].astype(np.int64)


def _get_fitness(entry: tuple) -> float:
    return entry[0]
