"""A compressed FM-index (Ferragina and Manzini 2000) with search vectorized across query strings.

Matching statistics follow Ohlebusch, Gog and Kügel (2010): backward search extends a match to the left,
and on a mismatch the match is shortened on the right by widening its suffix array interval.
"""

import numpy as np

from reelrank.llm.batches import sizes_to_offsets, sizes_to_parent_indices

_LEAF = -1
_ONE = np.uint64(1)


class RankBitVector:
    """A packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        self._words = np.packbits(
            np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
        ).view("<u8")
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._words)).astype(
            np.int32
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        low_mask = (_ONE << (positions & 63).view(np.uint64)) - _ONE
        return self._ones_before.take(word_idx) + np.bitwise_count(
            self._words.take(word_idx) & low_mask
        )


class WaveletTree:
    """A wavelet tree that stores a symbol sequence in space close to its entropy.

    Each node splits its symbol range at the frequency-weighted median, so frequent symbols
    get short paths. All nodes share a single bit vector.
    """

    def __init__(self, symbols: np.ndarray, n_smaller: np.ndarray):
        """``n_smaller[s]`` counts the symbols less than ``s``, for ``s`` up to the alphabet size (at least 2)."""
        low = np.array([0])
        high = np.array([len(n_smaller) - 1])
        levels, n_nodes = [], 1
        while len(low):
            sizes = n_smaller[high] - n_smaller[low]
            pivots = np.searchsorted(n_smaller, n_smaller[low] + sizes // 2).clip(
                low + 1, high - 1
            )
            is_right = symbols >= np.repeat(pivots, sizes)
            low = np.concatenate([low, pivots])
            high = np.concatenate([pivots, high])
            is_internal = high - low > 1
            children = np.where(
                is_internal, n_nodes + np.cumsum(is_internal) - 1, _LEAF
            )
            levels.append((is_right, sizes, pivots, children.reshape(2, -1).T.ravel()))
            in_internal_child = np.repeat(is_internal, n_smaller[high] - n_smaller[low])
            symbols = np.concatenate([symbols[~is_right], symbols[is_right]])[
                in_internal_child
            ]
            low = low[is_internal]
            high = high[is_internal]
            n_nodes = n_nodes + is_internal.sum()
        bits, sizes, self._pivots, self._children = map(np.concatenate, zip(*levels))
        self._bits = RankBitVector(bits)
        self._starts = sizes_to_offsets(sizes)
        self.n_bits = len(bits)
        self._ones_before = self._bits.rank(self._starts)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``symbols[i]`` before each position in ``positions[:, i]``."""
        ranks = np.empty_like(positions)
        query_idx = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        while len(query_idx):
            ones = self._bits.rank(
                positions + self._starts.take(nodes)
            ) - self._ones_before.take(nodes)
            is_right = symbols >= self._pivots.take(nodes)
            positions = np.where(is_right, ones, positions - ones)
            nodes = self._children.take(2 * nodes + is_right)
            done = np.flatnonzero(nodes == _LEAF)
            active = np.flatnonzero(nodes != _LEAF)
            if len(done):
                ranks[:, query_idx[done]] = positions[:, done]
                query_idx = query_idx[active]
                nodes = nodes[active]
                symbols = symbols[active]
                positions = positions.take(active, axis=1)
        return ranks


class MinSegmentTree:
    """A min segment tree over small integers, for finding the nearest value below a threshold."""

    def __init__(self, values: np.ndarray):
        self._n_leaves = 1 << len(values).bit_length()
        levels = [np.pad(values, (0, self._n_leaves - len(values)))]
        while len(levels[-1]) > 1:
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        self._minima = np.concatenate([levels[-1], *reversed(levels)])
        self.values = self._minima[self._n_leaves :]

    def nearest_below(
        self, positions: np.ndarray, thresholds: np.ndarray, step: int
    ) -> np.ndarray:
        """Locate the first value below the threshold, starting at each position in direction ``step``. One must exist."""
        nodes = positions + self._n_leaves
        near_side = int(step < 0)
        active = np.flatnonzero(self._minima[nodes] >= thresholds)
        while len(active):
            adjacent = nodes[active] + step
            nodes[active] = np.where(adjacent & 1 == near_side, adjacent >> 1, adjacent)
            active = active[self._minima[nodes[active]] >= thresholds[active]]
        active = np.flatnonzero(nodes < self._n_leaves)
        while len(active):
            near_child = 2 * nodes[active] + near_side
            nodes[active] = np.where(
                self._minima[near_child] < thresholds[active],
                near_child,
                near_child + step,
            )
            active = active[nodes[active] < self._n_leaves]
        return nodes - self._n_leaves


class FMIndex:
    """An FM-index over symbol strings that finds matches of up to ``depth`` symbols.

    The strings and their suffix array are not stored. The index holds only the Burrows-Wheeler
    transform as a wavelet tree, the longest common prefix (LCP) array, and the first position of
    each distinct substring of length ``depth``.
    """

    def __init__(self, symbols: np.ndarray, sizes: np.ndarray, depth: int):
        """``symbols`` is the concatenation of one or more non-empty strings with lengths ``sizes``."""
        self._depth = depth
        self._alphabet, codes = np.unique(symbols, return_inverse=True)
        # Terminate each string with code 0 so that matches cannot cross string boundaries.
        string_idx = sizes_to_parent_indices(sizes)
        positions = np.arange(len(symbols))
        text = np.zeros(len(symbols) + len(sizes), np.int32)
        text[positions + string_idx] = codes + 1
        suffix_array = _build_suffix_array(text, depth)
        self._n_smaller = sizes_to_offsets(np.bincount(text))
        self._transform = WaveletTree(text[suffix_array - 1], self._n_smaller)
        lcp = _build_lcp_array(text, suffix_array, depth)
        self._shared = MinSegmentTree(lcp)

        in_bounds = positions + depth <= np.cumsum(sizes)[string_idx]
        source_positions = np.full(len(text), len(symbols), np.int32)
        source_positions[(positions + string_idx)[in_bounds]] = positions[in_bounds]
        is_group_start = lcp[:-1] < depth
        first_positions = np.minimum.reduceat(
            source_positions[suffix_array], np.flatnonzero(is_group_start)
        )
        self._sampled = RankBitVector(
            is_group_start & (source_positions[suffix_array] < len(symbols))
        )
        self._first_places = first_positions[first_positions < len(symbols)]

    def matching_statistics(
        self, symbols: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length of the longest match starting at each query position, capped at ``depth``.

        Also return the first position of each full-depth match in the indexed symbols, or -1 for shorter matches.
        """
        alphabet_idx = np.searchsorted(self._alphabet, symbols).clip(
            max=len(self._alphabet) - 1
        )
        codes = alphabet_idx + 1
        in_alphabet = self._alphabet[alphabet_idx] == symbols
        lengths, interval_starts = np.zeros((2, len(symbols)), np.int64)

        offsets = sizes_to_offsets(sizes[sizes > 0])
        start, position = offsets[:-1], offsets[1:] - 1
        length = np.zeros(len(position), np.int64)
        intervals = np.stack([length, length + self._n_smaller[-1]])
        while len(position):
            extended = self._n_smaller[codes[position]] + self._transform.rank(
                codes[position], intervals
            )
            matched = in_alphabet[position] & (extended[0] < extended[1])
            can_advance = matched | (length == 0) | ~in_alphabet[position]
            intervals = np.where(matched, extended, intervals)
            parent_lcp = self._shared.values[intervals].max(axis=0)
            length = np.where(matched, length + 1, np.where(can_advance, 0, parent_lcp))
            lengths[position], interval_starts[position] = length, intervals[0]

            position = position - can_advance
            active = np.flatnonzero(position >= start)
            start = start[active]
            position = position[active]
            length = np.minimum(length[active], self._depth - 1)
            intervals = self._rows_sharing(intervals.take(active, axis=1), length)

        is_full_match = lengths == self._depth
        first_positions = np.full(len(symbols), -1)
        first_positions[is_full_match] = self._first_places[
            self._sampled.rank(interval_starts[is_full_match])
        ]
        return lengths, first_positions

    def _rows_sharing(self, intervals: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Widen each suffix array interval to all suffixes that share its first ``length`` symbols."""
        intervals = np.where(length == 0, [[0], [self._n_smaller[-1]]], intervals)
        thresholds = np.maximum(length, 1)
        return np.stack(
            [
                self._shared.nearest_below(bounds, thresholds, step)
                for bounds, step in zip(intervals, (-1, 1))
            ]
        )


def _build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Sort the suffixes by their first ``depth`` symbols using prefix doubling."""
    keys, prefix_length = text.astype(np.int64), 1
    while prefix_length < depth:
        ranks = np.unique(keys, return_inverse=True)[1] if prefix_length > 1 else keys
        step = min(prefix_length, depth - prefix_length)
        keys = ranks * len(text) + np.pad(ranks, (0, step))[step:]
        prefix_length += step
    return np.argsort(keys)


def _build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's common prefix length with its predecessor, capped at ``depth``, with 0 at both ends."""
    padded = np.pad(text, (0, depth))
    lcp = np.zeros(len(text) + 1, np.min_scalar_type(depth))
    active = np.arange(1, len(text))
    for offset in range(depth):
        next_symbols = padded[suffix_array[active] + offset]
        active = active[
            (next_symbols == padded[suffix_array[active - 1] + offset])
            & (next_symbols != 0)
        ]
        lcp[active] = offset + 1
    return lcp
