"""Model training and prediction queries over the tables in a data directory.

Queries that save a model write it to ``model_folder``, which defaults to a new path in the shared
scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from matchlake.features.form import build_model_features
from matchlake.features.training import TimeSplit, temporal_split
from matchlake.models import (
    diagnostics,
    goals,
    monitoring,
    predictions,
    seasons,
    selection,
)
from matchlake.models.classifiers import OutcomeModel, fit_forest, fit_logistic
from matchlake.models.predictions import History
from matchlake.schemas import FIXTURE_REQUESTS_SCHEMA
from matchlake.scratch import new_scratch_path
from matchlake.sources.literals import create_small_df
from matchlake.sources.tables import read_matches, read_table


def _load_pooled_split(spark: SparkSession, data_dir: str) -> TimeSplit:
    return temporal_split(build_model_features(read_matches(spark, data_dir)))


def _load_season_state(spark: SparkSession, data_dir: str) -> seasons.SeasonState:
    matches = read_matches(spark, data_dir)
    history = History.of(matches)
    return seasons.SeasonState.of(matches, history, history.logistic_model())


def baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of always predicting a home win, per league and overall."""
    return selection.compute_baselines_by_scope(read_matches(spark, data_dir))


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic regression on all leagues and return its test set predictions."""
    split = _load_pooled_split(spark, data_dir)
    return diagnostics.predict_test_set(fit_logistic(split.train, split.n_train), split)


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on all leagues and return its test set predictions."""
    split = _load_pooled_split(spark, data_dir)
    return diagnostics.predict_test_set(fit_forest(split.train, split.n_train), split)


def select_model(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Compare the two classifiers on the test set and save the more accurate one."""
    trials = selection.run_trials(_load_pooled_split(spark, data_dir))
    selection.select_best_trial(trials).model.save(
        model_folder or new_scratch_path(spark, "models")
    )
    return selection.compare_trials(trials, read_matches(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the best model's test set predictions by actual and predicted result."""
    return selection.train_and_select_best(
        _load_pooled_split(spark, data_dir)
    ).confusion_matrix()


def league_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one model per league and report its accuracy and gain over the baseline."""
    return selection.league_model_report(read_matches(spark, data_dir))


def walk_forward_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the logistic model on each season, training on earlier seasons only."""
    return diagnostics.run_walk_forward_validation(
        build_model_features(read_matches(spark, data_dir))
    )


def forest_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forest depths on a validation period and report the best depth's test accuracy."""
    return diagnostics.tune_forest(_load_pooled_split(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's feature importances."""
    return diagnostics.feature_importance(_load_pooled_split(spark, data_dir))


def model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the logistic model's predicted probabilities with observed result frequencies."""
    return diagnostics.calibration_curve(train_logistic(spark, data_dir))


def expected_goals_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict expected home and away goals for the test set."""
    return goals.predict_expected_goals(_load_pooled_split(spark, data_dir))


def predict_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict probabilities for each requested pairing using its league's best model."""
    requests = read_table(spark, data_dir, "fixture_requests")
    return predictions.score_requests(requests, read_matches(spark, data_dir))


def pooled_prediction_job(
    spark: SparkSession,
    data_dir: str,
    home_team: str | None = None,
    away_team: str | None = None,
) -> DataFrame:
    """Score one pairing, or all requested pairings, with the best model trained on all leagues."""
    if home_team is None and away_team is None:
        requests = read_table(spark, data_dir, "fixture_requests")
    else:
        request = {"request_id": 0, "home_team": home_team, "away_team": away_team}
        requests = create_small_df(spark, [request], FIXTURE_REQUESTS_SCHEMA)
    return predictions.score_requests_pooled(
        requests, read_matches(spark, data_dir)
    ).table


def served_prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate served predictions against subsequent match results."""
    served = read_table(spark, data_dir, "served_predictions")
    return monitoring.served_accuracy(served, read_matches(spark, data_dir))


def saved_model_scoring(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Save the best model, reload it and predict upcoming matches."""
    matches = read_matches(spark, data_dir)
    history = History.of(matches)
    model_folder = model_folder or new_scratch_path(spark, "models")
    selection.train_and_select_best(history.split).model.save(model_folder)
    loaded_model = OutcomeModel.load(spark, model_folder)
    return predictions.predict_upcoming(matches, history.form, loaded_model)


def predict_all_pairings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict probabilities for every pairing that a user could select in the current season."""
    matches = read_matches(spark, data_dir)
    history = History.of(matches)
    return predictions.predict_pairings(matches, history.form, history.logistic_model())


def projected_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each team's final points and position from its remaining matches."""
    return seasons.projected_standings(_load_season_state(spark, data_dir))


def title_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each team's probability of winning its competition this season."""
    return seasons.title_odds(_load_season_state(spark, data_dir))
