"""Distributed random forest, trained level by level from label histograms aggregated by Spark.

Features are discretized into bins. Examples with the same bins and label form a cell. No tree can
distinguish them, so each cell is processed once, weighted by its example count. At each level,
every task builds histograms of its cells by node, bin and label; a shuffle merges them per tree
and selects the best splits. Only the splits are collected to the driver to plan the next level.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import arrow_udf, col, collect_list, lit, pmod, xxhash64

from matchlake import filesystem
from matchlake.functions.matches import RESULTS

_N_LABELS = len(RESULTS)

# A cell is packed into one integer, with this many bits for the label and then for each feature bin.
_BITS_PER_FEATURE = 5
_N_BINS = 2**_BITS_PER_FEATURE

# As in MLlib, bin edges are computed from a sample of about this size. Training uses all examples.
_BINNING_SAMPLE_SIZE = 10_000

_TREES_PER_RECORD = 20
# Sized so that a batch's working arrays stay in the CPU cache while iterating over the trees.
_CELLS_PER_BATCH = 16_384

# Below these sizes, task startup costs more than building or merging the histograms.
_MIN_EXAMPLES_PER_TASK = 50_000
_MIN_COUNTS_PER_TASK = 4_000_000

# A cell's path through this many levels fits in a byte. Deeper levels have too many nodes for bitsets.
_SET_LEVELS = 8

# A tree is an array of nodes in level order. Cells whose ``feature`` exceeds ``bin`` go to the right
# child, at ``left + 1``. A leaf has ``left`` set to its own index and ``bin`` set to the maximum.
_NODE_DTYPE = np.dtype(
    [("feature", "i1"), ("bin", "i1"), ("left", "i4"), ("counts", "i8", _N_LABELS)]
)


@dataclass(frozen=True, eq=False)
class Forest:
    """A fitted random forest with the bin edges for each feature."""

    edges: list[np.ndarray]
    trees: list[np.ndarray]
    depth: int

    def getMaxDepth(self) -> int:
        """Return the maximum tree depth. Named to match the MLlib API."""
        return self.depth

    def chances(self, features: Column) -> Column:
        """Predict class probabilities by averaging leaf label distributions over all trees."""
        predictors = [
            (
                _build_routing_arrays(tree),
                tree["counts"] / np.maximum(tree["counts"].sum(axis=1)[:, None], 1),
            )
            for tree in self.trees
        ]
        edges, depth = self.edges, self.depth

        @arrow_udf("array<double>")
        def predict_proba(rows: pa.Array) -> pa.Array:
            cells, inverse = np.unique(_bin_features(rows, edges), return_inverse=True)
            batch = _CellBatch(cells, len(edges))
            votes = np.zeros((len(cells), _N_LABELS))
            for routes, probabilities in predictors:
                end_nodes, paths = batch.descend(routes, depth)
                votes += probabilities[end_nodes].take(paths, axis=0)
            probabilities = (votes / votes.sum(axis=1, keepdims=True))[inverse].ravel()
            return pa.ListArray.from_arrays(
                np.arange(len(rows) + 1) * _N_LABELS, probabilities
            )

        return predict_proba(features)

    def importances(self) -> list[float]:
        """Return each feature's normalized Gini importance, averaged over the trees."""
        total = np.zeros(len(self.edges))
        for tree in self.trees:
            split_nodes = np.flatnonzero(~_is_leaf(tree))
            purity = _weighted_purity(tree["counts"].T)
            left = tree["left"][split_nodes]
            gains = purity[left] + purity[left + 1] - purity[split_nodes]
            total += np.bincount(tree["feature"][split_nodes], gains, len(total)) / (
                gains.sum() or 1
            )
        return (total / (total.sum() or 1)).tolist()

    def save(self, path: str) -> None:
        """Write the trees and bin edges as two Parquet tables in a new directory."""
        trees = [
            {"number": tree_id, "depth": self.depth}
            | {name: tree[name].ravel() for name in _NODE_DTYPE.names}
            for tree_id, tree in enumerate(self.trees)
        ]
        edges = [
            {"number": feature, "edges": edges}
            for feature, edges in enumerate(self.edges)
        ]
        for name, rows in (("trees", trees), ("edges", edges)):
            df = SparkSession.active().createDataFrame(pa.Table.from_pylist(rows))
            df.write.parquet(filesystem.join(path, name))

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a saved forest from ``path``."""
        tree_rows, edge_rows = (
            SparkSession.active()
            .read.parquet(filesystem.join(path, name))
            .sort("number")
            .collect()
            for name in ("trees", "edges")
        )
        trees = [np.zeros(len(row.left), _NODE_DTYPE) for row in tree_rows]
        for tree, row in zip(trees, tree_rows):
            for name in _NODE_DTYPE.names:
                tree[name] = np.reshape(row[name], tree[name].shape)
        return cls(
            [np.array(row.edges) for row in edge_rows], trees, tree_rows[0].depth
        )


def grow_forest(
    examples: DataFrame, count: int, n_trees: int, depth: int, seed: int, n_tasks: int
) -> Forest:
    """Fit trees to bootstrap samples of ``count`` rows of ``row_no``, ``features`` and ``label``.

    Each node uses the best Gini split among sqrt(n_features) randomly sampled features. The result
    is deterministic for the given arguments, regardless of the cluster or input partitioning.
    """
    edges = _compute_bin_edges(examples, count)
    n_map_tasks = min(n_tasks, 1 + count // _MIN_EXAMPLES_PER_TASK)
    cell_buckets = (
        _cells(examples, edges)
        .withColumn("part", pmod(xxhash64("cell"), lit(n_tasks)).cast("int"))
        .repartitionById(n_map_tasks, "part")
        .groupBy("part")
        .agg(collect_list("cell").alias("cells"), collect_list("count").alias("sizes"))
    )
    samples = cell_buckets.rdd.flatMap(partial(_bootstrap, n_trees, seed))
    samples.persist(StorageLevel.MEMORY_AND_DISK)
    trees = [_make_leaf_nodes(0, np.zeros((1, _N_LABELS))) for _ in range(n_trees)]
    frontier_sizes = dict.fromkeys(range(n_trees), 1)
    try:
        for level in range(max(depth, 1)):
            candidates_by_tree = {
                i: _sample_candidate_features([seed, 1, i, level], n, len(edges))
                for i, n in frontier_sizes.items()
            }
            plans = {
                i: (_build_routing_arrays(trees[i]), candidates)
                for i, candidates in candidates_by_tree.items()
            }
            histogram_size = (
                sum(candidates.size for candidates in candidates_by_tree.values())
                * _N_BINS
                * _N_LABELS
            )
            n_reduce_tasks = min(
                n_map_tasks,
                n_trees,
                1 + histogram_size * n_tasks // _MIN_COUNTS_PER_TASK,
            )
            splits = (
                samples.flatMap(partial(_count_labels, plans, level, len(edges)))
                .reduceByKey(partial(np.add, dtype=np.int64), n_reduce_tasks)
                .mapValues(_find_best_splits)
            )
            frontier_sizes = {}
            for tree_id, (
                totals,
                nodes,
                candidate_indices,
                bins,
                child_counts,
            ) in splits.collect():
                tree, candidates = trees[tree_id], candidates_by_tree[tree_id]
                frontier = tree[-len(candidates) :]
                frontier["counts"] = totals
                if len(nodes) and level < depth:
                    frontier["feature"][nodes] = candidates[nodes, candidate_indices]
                    frontier["bin"][nodes] = bins
                    frontier["left"][nodes] = len(tree) + 2 * np.arange(len(nodes))
                    trees[tree_id] = np.concatenate(
                        [tree, _make_leaf_nodes(len(tree), child_counts)]
                    )
                    frontier_sizes[tree_id] = len(child_counts)
            if not frontier_sizes:
                break
    finally:
        samples.unpersist()
    return Forest(edges, [_prune_tree(tree, depth) for tree in trees], depth)


def _compute_bin_edges(examples: DataFrame, count: int) -> list[np.ndarray]:
    """Return each feature's midpoints between distinct values, at quantiles if there are too many."""
    sample = examples.filter(
        pmod(xxhash64("row_no"), lit(count)) < _BINNING_SAMPLE_SIZE
    )
    rows = sample.select("features").toArrow()["features"].combine_chunks()
    edges = []
    for column in rows.flatten().to_numpy().reshape(len(rows), -1).T:
        values, counts = np.unique(column, return_counts=True)
        midpoints = (values[:-1] + values[1:]) / 2
        if len(values) > _N_BINS:
            quantiles = np.arange(1, _N_BINS) * len(column) / _N_BINS
            # Shift quantiles that fall on the same frequent value to the next unused midpoints.
            steps = np.arange(_N_BINS - 1)
            offsets = np.maximum.accumulate(
                np.searchsorted(counts.cumsum(), quantiles) - steps
            )
            midpoints = midpoints[
                np.minimum(offsets, len(midpoints) - len(steps)) + steps
            ]
        edges.append(midpoints)
    return edges


def _bin_features(rows: pa.Array, edges: list[np.ndarray]) -> np.ndarray:
    """Bin each feature array and pack it into a cell, leaving the label bits unset."""
    columns = rows.flatten().to_numpy().reshape(len(rows), len(edges)).T
    return sum(
        edges[i].searchsorted(column) << _shift(i) for i, column in enumerate(columns)
    )


def _shift(feature: int | np.ndarray) -> np.ndarray:
    return (np.asarray(feature, np.int64) + 1) * _BITS_PER_FEATURE


def _cells(examples: DataFrame, edges: list[np.ndarray]) -> DataFrame:
    @arrow_udf("long")
    def encode_features(rows: pa.Array) -> pa.Array:
        return pa.array(_bin_features(rows, edges))

    cell = encode_features("features") + col("label").cast("long")
    return examples.select(cell.alias("cell")).groupBy("cell").count()


def _bootstrap(n_trees: int, seed: int, part: Row) -> Iterator[tuple]:
    """Yield a bucket's cells with their bootstrap weights per tree, in batches of trees.

    Each example has a Poisson(1) weight, so a cell of n examples has a Poisson(n) weight.
    """
    cells, sizes = (
        np.fromiter(values, np.int64) for values in (part.cells, part.sizes)
    )
    order = cells.argsort()
    cells, sizes = cells[order], sizes[order]
    rng = np.random.default_rng([seed, 0, part.part])
    for start in range(0, n_trees, _TREES_PER_RECORD):
        tree_ids = range(start, min(start + _TREES_PER_RECORD, n_trees))
        yield cells, {
            tree_id: _downcast_counts(rng.poisson(sizes)) for tree_id in tree_ids
        }


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(-int(counts.max()) - 1))


def _sample_candidate_features(
    seed: Iterable[int], n_nodes: int, n_features: int
) -> np.ndarray:
    """Sample the candidate split features for each node."""
    shuffled = np.random.default_rng(seed).random((n_nodes, n_features)).argsort(axis=1)
    return shuffled[:, : math.ceil(math.sqrt(n_features))].astype(np.int8)


def _make_leaf_nodes(start_index: int, counts: np.ndarray) -> np.ndarray:
    nodes = np.zeros(len(counts), _NODE_DTYPE)
    nodes["bin"], nodes["counts"] = _N_BINS - 1, counts
    nodes["left"] = start_index + np.arange(len(counts))
    return nodes


def _is_leaf(tree: np.ndarray) -> np.ndarray:
    return tree["left"] == np.arange(len(tree))


def _build_routing_arrays(tree: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each node's left child, split feature and threshold (the highest bin routed left)."""
    return tuple(tree[name].copy() for name in ("left", "feature", "bin"))


class _CellBatch:
    """A batch of cells with a precomputed bitset for every possible split, shared by all trees."""

    def __init__(self, cells: np.ndarray, n_features: int) -> None:
        self._bins = (cells >> _shift(np.arange(n_features))[:, None]).astype(
            np.uint8
        ) % _N_BINS
        padded = np.pad(self._bins, [(0, 0), (0, -len(cells) % 64)])
        thresholds = np.arange(_N_BINS, dtype=np.uint8)[:, None]
        split_masks = [np.packbits(bins > thresholds, axis=-1) for bins in padded]
        self._above = np.concatenate(split_masks).view(np.uint64)
        self._members = np.empty((2**_SET_LEVELS, self._above.shape[1]), np.uint64)

    def descend(
        self, routes: tuple[np.ndarray, ...], n_levels: int
    ) -> tuple[np.ndarray, ...]:
        """Traverse a tree and return the end node of each path and the path index of each cell.

        Near the root, all cells in a node are routed at once using bitset operations.
        """
        left, feature, threshold = routes
        end_nodes = np.zeros(1, np.int64)
        paths = np.zeros(self._bins.shape[1], np.uint8)
        split_indices = feature.astype(np.int64) * _N_BINS + threshold
        children = np.array([left, left + (left != np.arange(len(left)))], np.int64)
        self._members[0] = np.iinfo(np.uint64).max
        for level in range(min(n_levels, _SET_LEVELS)):
            members = self._members[: len(end_nodes)]
            right = self._members[len(end_nodes) : 2 * len(end_nodes)]
            self._above.take(split_indices[end_nodes], axis=0, out=right, mode="wrap")
            right &= members
            members ^= right
            branch_bits = np.bitwise_or.reduce(right).view(np.uint8)
            paths += np.unpackbits(branch_bits, count=len(paths)) * 2**level
            end_nodes = children.take(end_nodes, axis=1).ravel()
        if n_levels <= _SET_LEVELS:
            return end_nodes, paths.astype(np.int64)
        nodes = end_nodes[paths]
        cell_indices = np.arange(len(paths))
        for _ in range(_SET_LEVELS, n_levels):
            goes_right = self._bins[feature[nodes], cell_indices] > threshold[nodes]
            nodes = np.add(left[nodes], goes_right, dtype=np.int64)
        return np.arange(len(left)), nodes


def _count_labels(
    plans: dict, level: int, n_features: int, sample: tuple
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each active tree's weighted histogram by bin, label, frontier node and candidate feature."""
    all_cells, weights_by_tree = sample
    # Leaves from earlier levels are counted under a dummy node, which is dropped from the output.
    histograms = {
        tree_id: np.zeros(
            (candidates.shape[1], len(candidates) + 1, _N_LABELS, _N_BINS), np.int64
        )
        for tree_id, (_, candidates) in plans.items()
        if tree_id in weights_by_tree
    }
    batch_size = math.ceil(
        len(all_cells) / math.ceil(len(all_cells) / _CELLS_PER_BATCH)
    )
    for start in range(0, len(all_cells), batch_size):
        cells = all_cells[start : start + batch_size]
        label_offsets = (cells & (_N_BINS - 1)) * _N_BINS
        batch = _CellBatch(cells, n_features)
        offsets, indices, weights = np.empty((3, len(cells)), np.int64)
        for tree_id, histogram in histograms.items():
            routes, candidates = plans[tree_id]
            end_nodes, paths = batch.descend(routes, level)
            nodes = np.maximum(end_nodes - (len(routes[0]) - len(candidates)), -1)
            weights[:] = weights_by_tree[tree_id][start : start + batch_size]
            ((nodes + 1) * (_N_LABELS * _N_BINS)).take(paths, out=offsets, mode="wrap")
            offsets += label_offsets
            for feature_histogram, shifts in zip(
                histogram, _shift(candidates[nodes]).T
            ):
                shifts.take(paths, out=indices, mode="wrap")
                np.right_shift(cells, indices, out=indices)
                indices &= _N_BINS - 1
                indices += offsets
                np.add.at(feature_histogram.ravel(), indices, weights)
    for tree_id, histogram in histograms.items():
        yield tree_id, _downcast_counts(histogram[:, 1:]).transpose().copy()


def _weighted_purity(counts: np.ndarray) -> np.ndarray:
    """Return size * (1 - Gini impurity) for each group, with labels along the first axis."""
    return np.square(counts, dtype=float).sum(axis=0) / np.maximum(
        counts.sum(axis=0), 1
    )


def _find_best_splits(counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Find the best Gini split for each node.

    Return the label counts of all nodes, then the nodes with a positive gain and their candidate
    feature indices, threshold bins and child label counts.
    """
    left_counts = counts.cumsum(axis=0, dtype=np.int64).swapaxes(0, 1)
    right_counts = left_counts[:, -1:] - left_counts
    totals = left_counts[:, -1, :, 0]
    purity = (
        (_weighted_purity(left_counts) + _weighted_purity(right_counts))
        .transpose(1, 2, 0)
        .reshape(totals.shape[1], -1)
    )
    # The tolerance prevents floating-point error from being treated as a gain.
    nodes = np.flatnonzero(purity.max(axis=1) > _weighted_purity(totals) * (1 + 1e-14))
    candidate_indices, bins = np.divmod(purity.argmax(axis=1)[nodes], _N_BINS)
    child_counts = np.stack(
        [
            side[:, bins, nodes, candidate_indices].T
            for side in (left_counts, right_counts)
        ],
        axis=1,
    )
    return totals.T, nodes, candidate_indices, bins, child_counts.reshape(-1, _N_LABELS)


def _prune_tree(tree: np.ndarray, depth: int) -> np.ndarray:
    """Collapse subtrees whose leaves all predict the same label, as MLlib does."""
    majority_label = tree["counts"].argmax(axis=1)
    keep_mask = np.ones(len(tree), bool)
    for _ in range(depth):
        is_leaf = _is_leaf(tree)
        split_nodes = np.flatnonzero(~is_leaf)
        left = tree["left"][split_nodes]
        prunable = (
            is_leaf[left]
            & is_leaf[left + 1]
            & (majority_label[left] == majority_label[left + 1])
        )
        tree["left"][split_nodes[prunable]], tree["bin"][split_nodes[prunable]] = (
            split_nodes[prunable],
            _N_BINS - 1,
        )
        keep_mask[left[prunable]] = keep_mask[left[prunable] + 1] = False
    tree["left"] = (keep_mask.cumsum() - 1)[tree["left"]]
    return tree[keep_mask]
