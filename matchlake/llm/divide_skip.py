"""DivideSkip set similarity search over an inverted index of a few thousand sets.

See Li, Lu and Lu, "Efficient merging and filtering algorithms for approximate string searches"
(ICDE 2008).
"""

from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from heapq import heapify, heappop, heappush
from math import log2

import numpy as np

from matchlake.llm.arrays import mix64, bounds_to_row_indices, row_sums, run_bounds

# Cost of a binary search probe relative to a heap operation, as measured in the paper.
_PROBE_COST = 0.0085

# A posting list (sorted IDs of the sets containing a token) and the number of tokens sharing it.
Postings = tuple[list[int], int]


class InvertedIndex:
    """Posting lists for the tokens that occur in two or more sets.

    Near-duplicates share long runs of tokens, so identical lists are stored once with a weight.
    """

    def __init__(self, tokens: np.ndarray, bounds: np.ndarray) -> None:
        self.sizes: list[int] = np.diff(bounds).tolist()
        self._smallest = min(self.sizes)
        order = np.argsort(tokens, kind="stable")
        postings = bounds_to_row_indices(bounds)[order]
        runs = run_bounds(tokens[order])
        shared_runs = np.flatnonzero(np.diff(runs) > 1)
        signatures = row_sums(mix64(postings), runs)[shared_runs]
        _, first_indices, weights = np.unique(
            signatures, return_index=True, return_counts=True
        )
        posting_lists = [
            postings[runs[run] : runs[run + 1]].tolist()
            for run in shared_runs[first_indices]
        ]

        self._lists_of: list[list[Postings]] = [[] for _ in self.sizes]
        for entry in sorted(
            zip(posting_lists, weights.tolist()), key=lambda entry: len(entry[0])
        ):
            for set_id in entry[0]:
                self._lists_of[set_id].append(entry)

    def similar(
        self, query: int, min_jaccard_pct: int, skip: Callable[[int], int] = int
    ) -> Iterator[int]:
        """Yield set IDs below ``query`` with at least ``min_jaccard_pct`` percent similarity to it.

        ``skip`` maps a set ID to the first ID at or after it that should still be considered.
        """
        query_size = self.sizes[query]

        def get_min_overlap(other_size: int) -> int:
            return -(
                -min_jaccard_pct * (query_size + other_size) // (100 + min_jaccard_pct)
            )

        threshold = max(
            -(-min_jaccard_pct * query_size // 100), get_min_overlap(self._smallest)
        )
        short_lists = [entry for entry in self._lists_of[query] if entry[0][0] < query]
        if sum(weight for _, weight in short_lists) < threshold:
            return
        long_lists, long_weight = [], 0
        max_long_weight = threshold / (_PROBE_COST * log2(len(short_lists[-1][0])) + 1)
        while long_weight + short_lists[-1][1] <= max_long_weight:
            long_lists.append(short_lists.pop())
            long_weight += long_lists[-1][1]

        for candidate, overlap in _merge_skip(
            short_lists, threshold - long_weight, query, skip
        ):
            slack = overlap + long_weight - get_min_overlap(self.sizes[candidate])
            for set_ids, weight in reversed(long_lists):
                if slack < 0:
                    break
                if set_ids[bisect_left(set_ids, candidate)] != candidate:
                    slack -= weight
            if slack >= 0:
                yield candidate


def _merge_skip(
    posting_lists: Sequence[Postings],
    threshold: int,
    stop: int,
    skip: Callable[[int], int],
) -> Iterator[tuple[int, int]]:
    """Yield (set ID, total weight) for IDs below ``stop`` whose weight reaches ``threshold``."""
    heap = [
        (set_ids[0], list_index)
        for list_index, (set_ids, _) in enumerate(posting_lists)
    ]
    heapify(heap)
    while heap and (candidate := heap[0][0]) < stop:
        next_id, popped, weight = skip(candidate), [], 0
        while heap and heap[0][0] < max(next_id, candidate + 1):
            popped.append(heappop(heap)[1])
            weight += posting_lists[popped[-1]][1]
        if next_id == candidate and weight >= threshold:
            yield candidate, weight
            next_id = skip(candidate + 1)
        elif next_id == candidate:
            # Lists with a combined weight below the threshold cannot match before the next head.
            while heap and weight + posting_lists[heap[0][1]][1] < threshold:
                popped.append(heappop(heap)[1])
                weight += posting_lists[popped[-1]][1]
            next_id = heap[0][0] if heap else stop
        if next_id >= stop:
            return
        for list_index in popped:
            set_ids = posting_lists[list_index][0]
            if (pos := bisect_left(set_ids, next_id)) < len(set_ids):
                heappush(heap, (set_ids[pos], list_index))


def find_similar_pairs(
    index: InvertedIndex, min_jaccard_pct: int
) -> Iterator[tuple[int, int]]:
    """Yield all pairs of sets with Jaccard similarity of at least ``min_jaccard_pct`` percent."""
    for query in range(len(index.sizes)):
        yield from ((other, query) for other in index.similar(query, min_jaccard_pct))


def find_spanning_pairs(
    index: InvertedIndex, min_jaccard_pct: int, component_labels: Sequence[int]
) -> Iterator[tuple[int, int]]:
    """Yield a minimal set of pairs spanning the connected components of ``find_similar_pairs``.

    Sets with equal ``component_labels`` are already connected. Each search skips runs of sets in
    the query's own component, so a cluster of near-duplicates takes roughly linear time.
    """
    root_by_label: dict[int, int] = {}
    parents = [
        root_by_label.setdefault(label, set_id)
        for set_id, label in enumerate(component_labels)
    ]
    run_ends = list(range(1, len(parents) + 1))

    def find_root(set_id: int) -> int:
        while parents[set_id] != set_id:
            parents[set_id] = parents[parents[set_id]]
            set_id = parents[set_id]
        return set_id

    def find_next_unconnected(start: int) -> int:
        set_id, query_root = start, find_root(query)
        while set_id < query and find_root(set_id) == query_root:
            set_id = run_ends[start] = run_ends[set_id]
        return set_id

    for query in range(len(parents)):
        if find_next_unconnected(0) < query:
            for other in index.similar(query, min_jaccard_pct, find_next_unconnected):
                parents[find_root(query)] = find_root(other)
                yield other, query
