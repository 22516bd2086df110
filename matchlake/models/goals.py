"""Poisson regression models for expected home and away goals."""

from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame

from matchlake.features.form import FORM_FEATURES
from matchlake.features.training import TimeSplit
from matchlake.models.classifiers import feature_vector
from matchlake.session import run_concurrently

TARGETS = ("home_goals", "away_goals")


def predict_expected_goals(split: TimeSplit) -> DataFrame:
    """Fit a Poisson regression per side and return actual and expected goals for the test set.

    Each model is trained only on examples where its target is non-null and non-negative.
    """
    train, test = (
        df.withColumn("features", feature_vector(FORM_FEATURES))
        for df in (split.train, split.test)
    )

    def fit(target: str) -> GeneralizedLinearRegressionModel:
        estimator = GeneralizedLinearRegression(
            family="poisson",
            link="log",
            labelCol=target,
            predictionCol=f"expected_{target}",
            maxIter=100,
        )
        return estimator.fit(train.filter(f"{target} >= 0"))

    for model in run_concurrently(train.sparkSession, fit, TARGETS):
        test = model.transform(test)
    return test.select(
        "row_no", "match_id", *TARGETS, *[f"expected_{name}" for name in TARGETS]
    )
