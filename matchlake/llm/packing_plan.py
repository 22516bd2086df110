"""Compute sequence packing patterns and their repeat counts from a histogram of chunk sizes.

The cost depends on the sequence capacity, not on the number of documents. See Krell et al.,
"Efficient sequence packing without cross-contamination" (2021).
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """Chunk counts by size for one sequence, and the number of sequences packed that way."""

    sizes: Mapping[int, int]
    repeats: int


class CombinationMatrix(NamedTuple):
    """A sparse matrix with three entries per column, stored as row indices and values."""

    rows: np.ndarray
    values: np.ndarray

    def dense(self, columns: np.ndarray, n_rows: int) -> np.ndarray:
        """Return the selected columns as a dense matrix."""
        matrix = np.zeros((n_rows, len(columns)))
        np.add.at(
            matrix,
            (self.rows[:, columns], np.arange(len(columns))),
            self.values[:, columns],
        )
        return matrix


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that cover exactly the chunks counted in ``histogram``.

    Repeat counts for the combinations of up to three sizes that exactly fill a sequence are fitted
    to the histogram and rounded. Any remaining chunks are packed greedily.
    """
    remaining = +Counter(histogram)
    candidates = list(_enumerate_exact_packings(sorted(remaining), capacity))
    sizes, counts = np.array(candidates, np.int64).reshape(-1, 2, 3).transpose(1, 2, 0)
    target_counts = np.array([remaining[size] for size in range(capacity + 1)], float)
    # A small leftover chunk wastes less space than a large one, so its residual gets less weight.
    weights = np.sqrt(np.arange(capacity + 1))
    matrix = CombinationMatrix(sizes, counts * weights[sizes])
    fitted_repeats = nonnegative_least_squares(matrix, target_counts * weights)

    patterns = []

    def add_pattern(size_counts: Counter, max_repeats: int) -> None:
        if repeats := min(
            max_repeats,
            *(remaining[size] // count for size, count in size_counts.items()),
        ):
            patterns.append(PackingPattern(dict(size_counts), repeats))
            remaining.subtract(
                {size: count * repeats for size, count in size_counts.items()}
            )

    for column in sorted(
        np.flatnonzero(fitted_repeats), key=lambda column: -fitted_repeats[column]
    ):
        size_counts = Counter(np.repeat(sizes[:, column], counts[:, column]).tolist())
        add_pattern(size_counts, round(fitted_repeats[column]))
    while remaining.total():
        add_pattern(_pack_largest_first(remaining, capacity), remaining.total())
    return patterns


def nonnegative_least_squares(
    matrix: CombinationMatrix, target: np.ndarray
) -> np.ndarray:
    """Find the x >= 0 that minimizes ``||matrix @ x - target||`` with the Lawson-Hanson method.

    The solution has at most ``len(target)`` nonzero entries.
    """
    passive_set = np.zeros(0, np.int64)
    coefs = np.zeros(0)
    norms = np.sqrt((matrix.values**2).sum(axis=0))
    tolerance = 1e-7 * np.linalg.norm(target)
    for _ in range(4 * len(target)):
        residual = target - matrix.dense(passive_set, len(target)) @ coefs
        gains = (residual[matrix.rows] * matrix.values).sum(axis=0) / norms
        gains[passive_set] = 0
        if gains.max(initial=0) <= tolerance:
            break
        passive_set = np.append(passive_set, gains.argmax())
        coefs = np.append(coefs, 0)
        while (
            (
                unconstrained := _least_squares(
                    matrix.dense(passive_set, len(target)), target
                )
            )
            < 0
        ).any():
            infeasible = np.flatnonzero(unconstrained < 0)
            step_sizes = coefs[infeasible] / (
                coefs[infeasible] - unconstrained[infeasible]
            )
            coefs += step_sizes.min() * (unconstrained - coefs)
            blocking_index = infeasible[step_sizes.argmin()]
            passive_set = np.delete(passive_set, blocking_index)
            coefs = np.delete(coefs, blocking_index)
        coefs = unconstrained
    solution = np.zeros(matrix.rows.shape[1])
    solution[passive_set] = coefs
    return solution


def _least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    gram = matrix.T @ matrix + 1e-9 * np.eye(matrix.shape[1])
    return np.linalg.solve(gram, matrix.T @ target)


def _enumerate_exact_packings(
    sizes: list[int], capacity: int
) -> Iterator[tuple[tuple, tuple]]:
    """Yield (sizes, counts) for each exact packing of equal chunks plus up to two larger ones."""
    available_sizes = set(sizes)
    for small in sizes:
        for count in range(1, capacity // small + 1):
            remainder = capacity - small * count
            if remainder == 0:
                yield (small, 0, 0), (count, 0, 0)
            elif remainder > small and remainder in available_sizes:
                yield (small, remainder, 0), (count, 1, 0)
            for middle in range(small + 1, remainder // 2 + 1):
                if middle in available_sizes and remainder - middle in available_sizes:
                    yield (small, middle, remainder - middle), (count, 1, 1)


def _pack_largest_first(remaining: Counter, free_capacity: int) -> Counter:
    size_counts = Counter()
    for size in sorted(remaining, reverse=True):
        size_counts[size] = min(remaining[size], free_capacity // size)
        free_capacity -= size * size_counts[size]
    return +size_counts
