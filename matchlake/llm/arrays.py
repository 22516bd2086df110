"""NumPy utilities for ragged arrays: variable-length rows stored in one flat array.

*Bounds* are the n + 1 offsets that delimit n consecutive rows. *Spans* are half-open ranges, given
as an array of starts and an array of stops.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to uniformly distributed 64-bit hashes using SplitMix64."""
    hashes = values.astype(np.uint64)
    hashes += GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= multiplier
    hashes ^= hashes >> np.uint64(31)
    return hashes


def combine_hashes(columns) -> np.ndarray:
    """Combine equal-length integer columns into one hash per row. Column order matters."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes += column.astype(np.uint64, copy=False)
        hashes *= GOLDEN_GAMMA
        hashes ^= hashes >> np.uint64(29)
    return mix64(hashes)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` values at each position, zero-padding past the end."""
    padded = np.concatenate([hashes, np.zeros(width, hashes.dtype)])
    return combine_hashes(
        [padded[shift : shift + len(hashes)] for shift in range(width)]
    )


def sequence_hashes(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return an order-sensitive hash of each row of 64-bit values."""
    positions = positions_in_rows(np.diff(bounds)).view(np.uint64)
    return row_sums(mix64(values + positions * GOLDEN_GAMMA), bounds)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Return the bounds of consecutive rows with the given lengths."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def positions_in_rows(lengths: np.ndarray) -> np.ndarray:
    """Return the position of each element within its row."""
    return concat_ranges(0, lengths)


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each row, returning 0 for empty rows. The rows must cover all of ``values``."""
    sums = np.zeros(len(bounds) - 1, values[:0].sum().dtype)
    nonempty_rows = np.flatnonzero(np.diff(bounds))
    sums[nonempty_rows] = np.add.reduceat(
        values, bounds[nonempty_rows], dtype=sums.dtype
    )
    return sums


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of runs of consecutive elements that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Compute a stable ``argsort``, several times faster for uniformly distributed 64-bit hashes.

    Packing each index into the low bits of its hash lets a plain sort produce a nearly sorted
    order, leaving little work for the final exact sort.
    """
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    packed = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    order = (packed & index_mask).view(np.int64)
    return order[np.argsort(hashes[order], kind="stable")]


def distinct_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and the inverse indices that reconstruct the input."""
    order = argsort_hashes(hashes)
    sorted_hashes = hashes.take(order)
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    inverse = np.empty_like(order)
    inverse[order] = np.cumsum(is_first) - 1
    return sorted_hashes[is_first], inverse


def argsort_groups(groups: np.ndarray) -> np.ndarray:
    """Compute a stable ``argsort`` of small non-negative integers, using radix sort if possible."""
    return np.argsort(
        groups.astype(np.min_scalar_type(groups.max(initial=0))), kind="stable"
    )


def find_duplicate_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks of duplicated hashes: all occurrences, and all but the first of each."""
    order = argsort_hashes(hashes)
    sorted_hashes = hashes[order]
    duplicate_indices = np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1])
    seen_before = np.zeros(len(hashes), bool)
    seen_before[order[duplicate_indices + 1]] = True
    has_duplicate = seen_before.copy()
    has_duplicate[order[duplicate_indices]] = True
    return has_duplicate, seen_before


class HashFilter:
    """A single-probe Bloom filter that avoids most lookups of hashes missing from a table."""

    def __init__(self, hashes: np.ndarray) -> None:
        bits = len(hashes).bit_length() + 3
        self._shift = np.uint64(64 - bits)
        self._taken = np.zeros(2**bits, bool)
        self._taken[hashes >> self._shift] = True

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the table."""
        return np.flatnonzero(self._taken.take((hashes >> self._shift).view(np.int64)))


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return each sliding window's argmin by the upper 32 bits, taking the leftmost on ties."""
    index_mask = np.uint64(2**32 - 1)
    minima = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    minima &= index_mask
    return minima.view(np.int64)


def merge_spans(
    rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans in each row. Return sorted rows, starts and stops."""
    row_offsets = rows.astype(np.int64) << 32
    starts = np.sort(row_offsets + starts)
    stops = np.sort(row_offsets + stops)
    gaps = np.ones(len(starts) + 1, bool)
    gaps[1:-1] = starts[1:] > stops[:-1]
    starts, stops = starts[gaps[:-1]], stops[gaps[1:]]
    return starts >> 32, starts & (2**32 - 1), stops & (2**32 - 1)


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive row slices with total weight at most ``limit``, or one oversized row."""
    bounds = lengths_to_bounds(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def column_to_numpy(batch: pa.RecordBatch | pa.Table, name: str) -> np.ndarray:
    """Convert an Arrow column that contains no nulls to a NumPy array."""
    return batch[name].to_numpy(zero_copy_only=False)
