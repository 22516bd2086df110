"""Training, scoring and persistence for the two match outcome (home/draw/away) classifiers."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when, xxhash64

from matchlake import filesystem
from matchlake.features.form import FEATURES
from matchlake.functions.matches import RESULTS
from matchlake.models.forest import Forest, grow_forest
from matchlake.schemas import STRING, build_schema
from matchlake.sources.literals import create_small_df
from matchlake.sources.tables import store_report

LOGISTIC = "logistic_regression"
FOREST = "random_forest"

# Probability column names, in the same order as RESULTS.
PROBABILITIES = ("p_home", "p_draw", "p_away")

FOREST_DEPTH = 8

_MLLIB_CLASSES = {
    LOGISTIC: LogisticRegressionModel,
    FOREST: RandomForestClassificationModel,
}
_CURRENT_MODEL_DIR = "current_model"
_METADATA_SCHEMA = build_schema(algorithm=STRING)

# Training uses _BASE_TASKS tasks, plus one for every _EXAMPLES_PER_TASK examples.
_BASE_TASKS = 4
_EXAMPLES_PER_TASK = 250_000
# Each forest task emits counts for every node, so fewer, larger tasks shuffle less data.
_EXAMPLES_PER_FOREST_TASK = 1_000_000

# Below this many examples, there are too few duplicates to justify the shuffle that merges them.
_MIN_EXAMPLES_TO_MERGE = 2_000_000


@dataclass(frozen=True)
class OutcomeModel:
    """A fitted classifier over ``FEATURES``."""

    algorithm: str
    fitted: Forest | LogisticRegressionModel | RandomForestClassificationModel

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``PROBABILITIES`` columns and ``predicted``, the most likely result.

        Ties are broken in ``RESULTS`` order. All four columns are null if any feature is null.
        """
        has_all_features = expr(
            " AND ".join(f"{name} IS NOT NULL" for name in FEATURES)
        )
        if isinstance(self.fitted, Forest):
            scored = df
            probabilities = self.fitted.chances(_feature_array())
        else:
            scored = self.fitted.transform(df.withColumn("features", feature_vector()))
            probabilities = vector_to_array(col("probability"))
        when_clauses = [
            f"WHEN chances[{i}] THEN '{name}'" for i, name in enumerate(RESULTS)
        ]
        return scored.withColumn(
            "chances", when(has_all_features, probabilities)
        ).selectExpr(
            *df.columns,
            *[f"chances[{i}] AS {name}" for i, name in enumerate(PROBABILITIES)],
            f"CASE array_max(chances) {' '.join(when_clauses)} END AS predicted",
        )

    def save(self, folder: str) -> str:
        """Save the model under its algorithm name, replacing any previous model; return its path.

        The model is fully written to a staging path before the current model is overwritten.
        """
        spark = SparkSession.active()
        staging_path = filesystem.join(folder, f"_draft-{uuid.uuid4().hex}")
        self.fitted.save(staging_path)
        metadata = create_small_df(
            spark, [{"algorithm": self.algorithm}], _METADATA_SCHEMA
        )
        store_report(metadata, folder, _CURRENT_MODEL_DIR)
        filesystem.move(spark, staging_path, _model_path(folder, self.algorithm))
        return _model_path(folder, self.algorithm)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "OutcomeModel":
        """Load the latest model saved in ``folder``. Also supports forests in MLlib format."""
        for algorithm, model_class in _MLLIB_CLASSES.items():
            if names := filesystem.list_directory(
                spark, path := _model_path(folder, algorithm)
            ):
                return cls(
                    algorithm,
                    (model_class if "metadata" in names else Forest).load(path),
                )
        raise FileNotFoundError(f"No model has been saved in {folder}")


def _model_path(folder: str, algorithm: str) -> str:
    return filesystem.join(folder, _CURRENT_MODEL_DIR, f"{algorithm}_outcome_model")


def feature_vector(names: tuple[str, ...] = FEATURES) -> Column:
    """Assemble the named features into an MLlib vector, filling nulls with 0."""
    return array_to_vector(_feature_array(names))


def _feature_array(names: tuple[str, ...] = FEATURES) -> Column:
    return expr(f"array({', '.join(f'coalesce({name}, 0D)' for name in names)})")


def fit_logistic(examples: DataFrame, count: int) -> OutcomeModel:
    """Fit a multinomial logistic regression on ``count`` examples with unscaled features.

    The objective is total log loss plus an L2 penalty of half the sum of squared weights. MLlib
    averages the loss, so the penalty is divided by ``count`` to reach the same optimum.
    """
    estimator = LogisticRegression(
        family="multinomial",
        regParam=1 / count,
        standardization=False,
        maxIter=1000,
        weightCol="weight",
    )
    with _prepare_training_data(examples, count) as training_data:
        return OutcomeModel(LOGISTIC, estimator.fit(training_data))


def fit_forest(
    examples: DataFrame, count: int, depth: int = FOREST_DEPTH
) -> OutcomeModel:
    """Fit a random forest of 100 trees, at most ``depth`` deep, on ``count`` examples."""
    training_data = examples.select(
        "row_no", _feature_array().alias("features"), "label"
    )
    n_tasks = _BASE_TASKS + count // _EXAMPLES_PER_FOREST_TASK
    forest = grow_forest(
        training_data, count, n_trees=100, depth=depth, seed=42, n_tasks=n_tasks
    )
    return OutcomeModel(FOREST, forest)


def aggregate_weighted_examples(
    examples: DataFrame, count: int, outcome: str
) -> DataFrame:
    """Return the features, ``outcome`` and ``weight``, the number of examples each row represents.

    Averages over a few matches have low cardinality, so larger datasets contain more duplicates.
    When ``count`` is large enough, these are merged, then deterministically partitioned and sorted.
    """
    if count < _MIN_EXAMPLES_TO_MERGE:
        return examples.selectExpr(*FEATURES, outcome, "1L AS weight")
    aggregated = examples.groupBy(*FEATURES, outcome).agg(F.count("*").alias("weight"))
    partition_key = xxhash64(*FEATURES)
    repartitioned = aggregated.repartition(
        _BASE_TASKS + count // _EXAMPLES_PER_TASK, partition_key
    )
    return repartitioned.sortWithinPartitions(partition_key, *FEATURES, outcome)


@contextmanager
def _prepare_training_data(examples: DataFrame, count: int) -> Iterator[DataFrame]:
    """Yield feature vectors, labels and weights with deterministic partitioning and row order.

    Both depend only on the examples and ``count``, so training is reproducible across clusters,
    settings and task retries. The label metadata declares all three classes so that the model
    includes any that are absent from the data. The DataFrame is cached for the duration of the
    block, because MLlib would otherwise repeat the shuffle on every pass.
    """
    label_metadata = {"ml_attr": {"type": "nominal", "vals": list(RESULTS)}}
    if count < _MIN_EXAMPLES_TO_MERGE:
        repartitioned = examples.repartition(
            _BASE_TASKS + count // _EXAMPLES_PER_TASK, "row_no"
        )
        examples = repartitioned.sortWithinPartitions("row_no")
    weighted_examples = aggregate_weighted_examples(examples, count, "label").persist()
    label = expr("double(label)").alias("label", metadata=label_metadata)
    try:
        yield weighted_examples.select(
            feature_vector().alias("features"), label, "weight"
        )
    finally:
        weighted_examples.unpersist()
