"""Tests for random forest correctness against brute force, and for its compute and memory cost."""

import tracemalloc
from itertools import product

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier

from matchlake.features.form import FEATURES
from matchlake.models import forest, queries
from matchlake.models.classifiers import (
    FOREST,
    PROBABILITIES,
    OutcomeModel,
    feature_vector,
    fit_forest,
)
from tests.building import START, write_data_folder, build_three_team_season
from tests.comparing import assert_same_rows, records


def generate_examples(spark, n_rows: int, n_values: int):
    """Generate synthetic examples whose label is determined by the first two features."""
    feature_exprs = [
        f"pmod(hash(id, {i}), {n_values}) / {n_values}D AS {name}"
        for i, name in enumerate(FEATURES)
    ]
    features_df = spark.range(n_rows).selectExpr("id AS row_no", *feature_exprs)
    return features_df.selectExpr(
        "*", "int(home_form >= 0.5) + int(away_form >= 0.5) AS label"
    )


@pytest.fixture(scope="module")
def examples(spark):
    return generate_examples(spark, 2_000, 50)


@pytest.fixture(scope="module")
def model(examples) -> OutcomeModel:
    return fit_forest(examples, 2_000, depth=12)


def test_duplicate_examples_are_aggregated_and_weighted_by_count(spark):
    n_rows = 300_000
    examples_df = generate_examples(spark, n_rows, 2)
    fitted = fit_forest(examples_df, n_rows, depth=12).fitted
    train_df = examples_df.selectExpr(
        f"array({', '.join(FEATURES)}) AS features", "label"
    )
    assert forest._cells(train_df, fitted.edges).count() == 2 ** len(FEATURES)
    bootstrap_sizes = np.array([tree["counts"][0].sum() for tree in fitted.trees])
    assert len(bootstrap_sizes) == 100 and bootstrap_sizes.mean() == pytest.approx(
        n_rows, rel=1e-3
    )
    assert bootstrap_sizes.std() == pytest.approx(n_rows**0.5, rel=0.25)


def test_best_splits_minimize_gini_impurity():
    def weighted_gini(*groups: np.ndarray) -> float:
        return sum(
            g.sum() * (1 - ((g / g.sum()) ** 2).sum()) for g in groups if g.sum()
        )

    def get_child_counts(node: int, candidate: int, split_bin: int) -> list[np.ndarray]:
        return [
            side.sum(axis=0)
            for side in np.split(counts[:, :, node, candidate], [split_bin + 1])
        ]

    rng = np.random.default_rng(1)
    counts = np.zeros((32, 3, 4, 3), np.int8)
    for node, n_labels in enumerate([3, 1, 2, 3]):
        for label in rng.integers(n_labels, size=500):
            counts[rng.integers(32, size=3), label, node, range(3)] += 1
    _, nodes, best_candidates, split_bins, children = forest._find_best_splits(counts)
    assert nodes.tolist() == [0, 2, 3]
    for node, candidate, split_bin, child_counts in zip(
        nodes, best_candidates, split_bins, children.reshape(-1, 2, 3)
    ):
        min_impurity = min(
            weighted_gini(*get_child_counts(node, *split))
            for split in product(range(3), range(32))
        )
        assert np.array_equal(
            child_counts, get_child_counts(node, candidate, split_bin)
        )
        assert weighted_gini(*child_counts) == pytest.approx(min_impurity)


@pytest.mark.parametrize("n_levels", [0, 1, 8, 9, 12])
def test_batched_traversal_matches_per_cell_traversal(model, n_levels):
    def traverse(tree: np.ndarray, cell_bins: np.ndarray) -> int:
        node = 0
        for _ in range(n_levels):
            feature, split_bin, left, _ = tree[node]
            node = left + (cell_bins[feature] > split_bin)
        return node

    bins = np.random.default_rng(2).integers(32, size=(101, len(FEATURES)))
    cells = (bins << forest._shift(np.arange(len(FEATURES)))).sum(axis=1)
    batch = forest._CellBatch(cells, len(FEATURES))
    for tree in sorted(model.fitted.trees, key=len)[9::10]:
        end_nodes, paths = batch.descend(forest._build_routing_arrays(tree), n_levels)
        assert end_nodes[paths].tolist() == [
            traverse(tree, cell_bins) for cell_bins in bins
        ]


def test_label_counts_are_exact_with_bounded_memory():
    rng = np.random.default_rng(3)
    bins = rng.integers(32, size=(500_001, 7))
    labels = rng.integers(3, size=500_001)
    cells = (bins << forest._shift(np.arange(7))).sum(axis=1) + labels
    bootstrap_weights = rng.poisson(1, len(cells)).astype(np.int8)
    routes = np.array([1, 1, 2]), np.array([4, 0, 0]), np.array([9, 31, 31])
    candidate_features = np.array([[0, 4, 6], [5, 1, 2]])
    tracemalloc.start()
    ((_, counts),) = forest._count_labels(
        {0: (routes, candidate_features)}, 1, 7, (cells, {0: bootstrap_weights})
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < cells.nbytes * 1.5
    nodes = (bins[:, 4] > 9).astype(int)
    expected = np.zeros((32, 3, 2, 3), int)
    for candidate, candidate_bins in enumerate(
        np.take_along_axis(bins, candidate_features[nodes], axis=1).T
    ):
        np.add.at(
            expected, (candidate_bins, labels, nodes, candidate), bootstrap_weights
        )
    assert np.array_equal(counts, expected)


def test_trees_are_independent_of_task_size(model, examples, monkeypatch):
    monkeypatch.setattr(forest, "_MIN_EXAMPLES_PER_TASK", 1)
    monkeypatch.setattr(forest, "_MIN_COUNTS_PER_TASK", 1)
    refit_model = fit_forest(examples, 2_000, depth=12)
    assert all(map(np.array_equal, refit_model.fitted.trees, model.fitted.trees))


def test_probabilities_equal_mean_of_leaf_probabilities(model, examples):
    def get_leaf_probs(tree: np.ndarray, row: dict, node: int = 0) -> np.ndarray:
        feature, split_bin, left, counts = tree[node]
        if left == node:
            return counts / counts.sum()
        assert np.array_equal(counts, tree["counts"][left : left + 2].sum(axis=0))
        return get_leaf_probs(
            tree,
            row,
            left + (row[FEATURES[feature]] > model.fitted.edges[feature][split_bin]),
        )

    for row in records(model.score(examples.filter("row_no < 20"))):
        expected = np.mean(
            [get_leaf_probs(tree, row) for tree in model.fitted.trees], axis=0
        )
        assert [row[name] for name in PROBABILITIES] == pytest.approx(expected)
        assert row["predicted"] == "HDA"[row["label"]]


def test_feature_importances_match_mllib_and_saved_mllib_models_load(
    spark, examples, tmp_path
):
    estimator = RandomForestClassifier(numTrees=100, maxDepth=4, seed=42)
    mllib_model = OutcomeModel(
        FOREST, estimator.fit(examples.withColumn("features", feature_vector()))
    )
    custom_model = fit_forest(examples, 2_000, depth=4)
    expected = mllib_model.fitted.featureImportances.toArray()
    assert custom_model.fitted.importances() == pytest.approx(expected, abs=0.05)
    mllib_model.save(str(tmp_path))
    loaded_model = OutcomeModel.load(spark, str(tmp_path))
    assert_same_rows(loaded_model.score(examples), mllib_model.score(examples), 1e-12)


@pytest.mark.parametrize(
    "query",
    [
        queries.train_forest,
        queries.feature_importance,
        queries.confusion_matrix,
        queries.saved_model_scoring,
        queries.pooled_prediction_job,
        queries.select_model,
        queries.league_model_report,
        queries.predict_fixtures,
    ],
)
def test_query_aggregates_all_training_examples_once(
    spark, monkeypatch, tmp_path, query
):
    def cells_spy(*args):
        cells_df = original_cells(*args)
        example_counts.append(cells_df.groupBy().sum("count").first()[0])
        return cells_df

    original_cells, example_counts = forest._cells, []
    monkeypatch.setattr(forest, "_cells", cells_spy)
    pairing = {"league_code": "PL", "home_team": "Ash", "away_team": "Birch"}
    requests = [{"request_id": 1, "requested_at": START, **pairing}]
    data_dir = write_data_folder(
        tmp_path, curated_matches=build_three_team_season(), fixture_requests=requests
    )
    query(spark, data_dir).collect()
    assert example_counts == [10]
