"""Locality-sensitive hashing for edit distance, and exact edit distance for verifying matches."""

from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np

# Mask for the low bits that are always zero in a hash.
SPARE_BITS = np.uint64(2**16 - 1)

_ALPHABET_SIZE = 256


class CgkHash(NamedTuple):
    """A hash function that samples positions from a CGK embedding of ``width``-byte strings.

    The embedding is a random walk over a string. Each step outputs the current symbol, and a random
    bit for that step and symbol decides whether to advance. After an edit, the walks over two
    strings drift randomly until they realign, so a small edit distance becomes a small Hamming
    distance (Chakraborty, Goldenberg and Koucký, STOC 2016). Samples of the two outputs are then
    likely to be equal (Zhang and Zhang, "EmbedJoin", KDD 2017).

    The embedding is never materialized. For a symbol first read at a given step, the ``table``
    entry stores the number of steps spent on it in the second byte, and the hash of its output at
    sampled positions in the higher bytes. One addition both advances the walk and updates the hash.
    """

    width: int
    table: np.ndarray

    @classmethod
    def draw(cls, width: int, n_samples: int, rng: np.random.Generator) -> Self:
        """Generate a random embedding with three steps per symbol and sample its positions."""
        n_steps = 3 * width
        if n_steps >= _ALPHABET_SIZE:
            raise ValueError(f"Strings of {width} symbols are too long for one walk")
        should_advance = rng.random((n_steps, _ALPHABET_SIZE)) < 0.5
        output_hashes = np.zeros((n_steps, _ALPHABET_SIZE), np.uint64)
        # A walk takes two steps per symbol on average, so later positions are mostly padding.
        sampled = rng.choice(2 * width, min(n_samples, 2 * width), replace=False)
        output_hashes[sampled] = rng.integers(
            2**64, size=(len(sampled), _ALPHABET_SIZE), dtype=np.uint64
        )

        table = np.zeros((n_steps + 1, _ALPHABET_SIZE), np.uint64)
        for step in reversed(range(n_steps)):
            continuation = np.where(should_advance[step], np.uint64(0), table[step + 1])
            table[step] = (
                (output_hashes[step] & ~SPARE_BITS)
                + np.uint64(_ALPHABET_SIZE)
                + continuation
            )
        return cls(width, table.view(np.int64).ravel())

    def of(self, columns: np.ndarray) -> np.ndarray:
        """Hash a batch of strings. Row i of ``columns`` holds the i-th symbol of each string."""
        states = np.zeros(columns.shape[1], np.int64)
        table_indices = np.empty_like(states)
        increments = np.empty_like(states)
        for symbols in columns:
            np.bitwise_and(states, 0xFF00, out=table_indices)
            table_indices += symbols
            states += self.table.take(table_indices, out=increments, mode="wrap")
        return states.view(np.uint64) & ~SPARE_BITS


def symbol_columns(
    code_points: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Arrange the substrings at ``starts`` for ``CgkHash.of``, using each code point's low byte."""
    symbols = code_points.astype(np.uint8)
    return np.array([symbols[shift:].take(starts) for shift in range(width)])


def bounded_edit_distance(pattern: str, text: str, max_distance: int) -> int | None:
    """Return the ``substring_edit_distance`` if it is at most ``max_distance``, otherwise None.

    An edit affects at most one of the pattern's non-overlapping trigrams, so counting missing
    trigrams filters out most texts early.
    """
    if pattern in text:
        return 0
    if (
        sum(pattern[pos : pos + 3] not in text for pos in range(0, len(pattern), 3))
        > max_distance
    ):
        return None
    distance = substring_edit_distance(pattern, text)
    return distance if distance <= max_distance else None


def substring_edit_distance(pattern: Sequence, text: Sequence) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``.

    Uses Myers' bit-vector algorithm (JACM 1999), where each bit vector is one arbitrary-precision
    integer covering a full column of the dynamic programming matrix.
    """
    symbol_masks: dict = {}
    for index, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << index
    column_mask = (1 << len(pattern)) - 1
    last_bit = 1 << len(pattern) >> 1
    vert_plus, vert_minus = column_mask, 0
    distance = min_distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0) | vert_minus
        diag_zero = (((match_mask & vert_plus) + vert_plus) ^ vert_plus) | match_mask
        horiz_plus = vert_minus | ~(diag_zero | vert_plus)
        horiz_minus = vert_plus & diag_zero
        if horiz_plus & last_bit:
            distance += 1
        elif horiz_minus & last_bit:
            distance -= 1
            min_distance = min(min_distance, distance)
        vert_minus = horiz_plus << 1 & diag_zero & column_mask
        vert_plus = (horiz_minus << 1 | ~(diag_zero | horiz_plus << 1)) & column_mask
    return min_distance
