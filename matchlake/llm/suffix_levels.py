"""One shard of an incremental suffix index, organized in levels of doubling size.

A sorted array is cheap to search but costly to insert into, so the index keeps levels of
1, 2, 4, ... batches, at most one of each size, like the digits of a binary counter. A suffix
is merged only a logarithmic number of times (Bentley and Saxe, 1980).

The suffix arrays are sparse. An *entry* is a text fragment with one indexed suffix, at byte offset
``lead``. Matches are found between suffixes and then extended left into the preceding bytes.
"""

from collections.abc import Sequence

import numpy as np

from matchlake.llm.arrays import bounds_to_row_indices, row_sums

# This byte never occurs in valid UTF-8.
_PADDING = b"\xff"


class _PaddedStrings:
    """Byte strings padded to a fixed width so that NumPy can sort and compare them."""

    def __init__(self, values: Sequence[bytes]) -> None:
        self.lengths = np.array([len(value) for value in values])
        width = self.lengths.max() + 1
        padded = b"".join(value.ljust(width, _PADDING) for value in values)
        self.keys = np.frombuffer(padded, f"S{width}")
        self.bytes = self.keys.view(np.uint8).reshape(-1, width)

    def common_prefixes(self, order: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each adjacent pair in ``order``."""
        strings = self.bytes[order]
        lengths = self.lengths[order]
        mismatches = strings[:-1] != strings[1:]
        mismatches[:, -1] = True
        return np.minimum(
            mismatches.argmax(axis=1), np.minimum(lengths[:-1], lengths[1:])
        )


class SuffixArrayLevels:
    """Leveled suffix arrays over a shard's entries, tracking matches of at least ``min_bytes``."""

    def __init__(
        self, fragments: Sequence[bytes], suffix_offsets: np.ndarray, min_bytes: int
    ) -> None:
        self.levels: dict[int, np.ndarray] = {}
        self._min_bytes = min_bytes
        self._leads = suffix_offsets
        self._suffixes = _PaddedStrings(
            [text[offset:] for text, offset in zip(fragments, suffix_offsets)]
        )
        self._backwards = _PaddedStrings(
            [text[:offset][::-1] for text, offset in zip(fragments, suffix_offsets)]
        )
        self._backward_ranks = np.argsort(np.argsort(self._backwards.keys))
        self._ahead, self._behind = np.zeros((2, len(suffix_offsets)), np.int64)

    def restore(self, n_batches: int, entries: np.ndarray) -> None:
        """Restore a level from a previous run, whose internal matches are already known."""
        self.levels[n_batches] = self._suffix_array(entries)

    def add(self, entries: np.ndarray) -> None:
        """Find matches within a batch and against each level, then add the batch to the index."""
        suffix_array = self._suffix_array(entries)
        self._scan(suffix_array)
        for level in self.levels.values():
            self._scan(*self._merge(level, suffix_array))
        n_batches = 1
        while n_batches in self.levels:
            suffix_array, _ = self._merge(self.levels.pop(n_batches), suffix_array)
            n_batches *= 2
        self.levels[n_batches] = suffix_array

    def matches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of matched entries and the matched span within each fragment."""
        matched = np.flatnonzero(self._ahead)
        return (
            matched,
            (self._leads - self._behind)[matched],
            (self._leads + self._ahead)[matched],
        )

    def _suffix_array(self, entries: np.ndarray) -> np.ndarray:
        return entries[np.argsort(self._suffixes.keys[entries], kind="stable")]

    def _merge(
        self, level: np.ndarray, suffix_array: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge two suffix arrays, also returning a mask of the entries from the second."""
        positions = np.searchsorted(
            self._suffixes.keys[level], self._suffixes.keys[suffix_array]
        )
        return np.insert(level, positions, suffix_array), np.insert(
            np.zeros(len(level), bool), positions, True
        )

    def _scan(self, suffix_array: np.ndarray, is_new: np.ndarray | None = None) -> None:
        """Traverse the LCP intervals with a sufficiently long common prefix, top-down.

        In a merged array, only intervals that contain both old and new entries are visited.
        """
        lcp = np.append(self._suffixes.common_prefixes(suffix_array), 0)
        lcp[lcp < self._min_bytes - self._leads.max()] = 0
        while len(suffix_array):
            bounds = np.append(0, np.flatnonzero(lcp == 0) + 1)
            sizes = np.diff(bounds)
            n_new = 1 if is_new is None else row_sums(is_new, bounds)
            is_active = np.repeat((n_new > 0) & (n_new < sizes), sizes)
            depths = np.minimum.reduceat(
                np.where(lcp, lcp, self._min_bytes), bounds[:-1]
            )
            suffix_array = suffix_array[is_active]
            lcp = lcp[is_active]
            intervals = bounds_to_row_indices(bounds)[is_active]
            is_new = None if is_new is None else is_new[is_active]
            self._extend(suffix_array, intervals, depths[intervals])
            lcp[lcp == depths[intervals]] = 0

    def _extend(
        self, entries: np.ndarray, intervals: np.ndarray, depths: np.ndarray
    ) -> None:
        """Extend each interval's common prefix to the left and record the matches.

        With entries sorted by their reversed preceding bytes, an entry's longest left extension is
        with one of its two neighbours, so no other pairs need to be compared.
        """
        entries = entries[np.lexsort((self._backward_ranks[entries], intervals))]
        left_lengths = self._backwards.common_prefixes(entries)
        is_match = (intervals[1:] == intervals[:-1]) & (
            left_lengths + depths[1:] >= self._min_bytes
        )
        for side in (entries[:-1], entries[1:]):
            np.maximum.at(self._ahead, side[is_match], depths[1:][is_match])
            np.maximum.at(self._behind, side[is_match], left_lengths[is_match])
