"""Classifier selection on held-out matches, overall or per league."""

from collections import Counter
from collections.abc import Callable, Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count_if, isnull, lit, try_divide

from matchlake.features.form import FEATURES, get_form_sort_keys, build_model_features
from matchlake.features.training import (
    MIN_EXAMPLES,
    TimeSplit,
    example_sort_position,
    with_label,
)
from matchlake.functions.matches import RESULTS, is_finished, result_is
from matchlake.functions.numbers import null_to_zero
from matchlake.models.classifiers import (
    OutcomeModel,
    fit_forest,
    fit_logistic,
    aggregate_weighted_examples,
)
from matchlake.operators.ordered import compute_range_bounds, add_row_numbers
from matchlake.operators.scopes import totals_by_scope
from matchlake.operators.selection import filter_not_null
from matchlake.schemas import BOOLEAN, DOUBLE, LONG, STRING, build_schema
from matchlake.session import run_concurrently
from matchlake.sources.literals import create_small_df

FitFunction = Callable[[DataFrame, int], OutcomeModel]

_COMPARISON_SCHEMA = build_schema(
    model=STRING,
    n_train=LONG,
    n_test=LONG,
    accuracy=DOUBLE,
    selected=BOOLEAN,
    baseline=DOUBLE,
    test_baseline=DOUBLE,
)
_CONFUSION_MATRIX_SCHEMA = build_schema(
    actual=STRING, predicted=STRING, n_matches=LONG, actual_total=LONG
)
_LEAGUE_MODEL_SCHEMA = build_schema(
    league_code=STRING,
    n_complete=LONG,
    n_train=LONG,
    n_test=LONG,
    test_baseline=DOUBLE,
    model=STRING,
    accuracy=DOUBLE,
)


class Trial(NamedTuple):
    """A model fitted on a split's training set, with its results on the test set."""

    model: OutcomeModel
    split: TimeSplit
    confusion: Counter[tuple[str, str]]
    """Test example counts keyed by (actual, predicted) result."""

    @classmethod
    def run(cls, fit_fn: FitFunction, split: TimeSplit) -> "Trial":
        """Fit a model on the training set and evaluate it on the test set."""
        model = fit_fn(split.train, split.n_train)
        predictions = model.score(
            aggregate_weighted_examples(split.test, split.n_test, "result")
        )
        counts = predictions.groupBy("result", "predicted").sum("weight").collect()
        return cls(
            model,
            split,
            Counter({(actual, predicted): n for actual, predicted, n in counts}),
        )

    @property
    def accuracy(self) -> float:
        """The fraction of test examples predicted correctly."""
        return (
            sum(self.confusion[result, result] for result in RESULTS)
            / self.split.n_test
        )

    @property
    def test_baseline(self) -> float:
        """The test set accuracy of always predicting a home win."""
        return self._occurrences("H") / self.split.n_test

    def metrics(self) -> dict:
        """Return the trial's metrics, keyed by report column name."""
        return {
            "model": self.model.algorithm,
            "n_train": self.split.n_train,
            "n_test": self.split.n_test,
            "accuracy": self.accuracy,
            "test_baseline": self.test_baseline,
        }

    def confusion_matrix(self) -> DataFrame:
        """Return all nine cells of the confusion matrix, including zero counts."""
        cells = [
            {
                "actual": actual,
                "predicted": predicted,
                "n_matches": self.confusion[actual, predicted],
                "actual_total": self._occurrences(actual),
            }
            for actual, predicted in product(RESULTS, RESULTS)
        ]
        return create_small_df(
            self.split.examples.sparkSession, cells, _CONFUSION_MATRIX_SCHEMA
        )

    def _occurrences(self, actual: str) -> int:
        return sum(self.confusion[actual, predicted] for predicted in RESULTS)


def run_trials(
    split: TimeSplit, fit_fns: Sequence[FitFunction] = (fit_logistic, fit_forest)
) -> list[Trial]:
    """Run one trial per fit function, concurrently and on the same split."""
    return run_concurrently(
        split.examples.sparkSession, lambda fit_fn: Trial.run(fit_fn, split), fit_fns
    )


def select_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the highest test accuracy. Ties go to the first."""
    return max(trials, key=lambda trial: trial.accuracy)


def train_and_select_best(split: TimeSplit) -> Trial:
    """Train logistic regression and a random forest, and return the more accurate trial.

    Ties go to logistic regression.
    """
    return select_best_trial(run_trials(split))


def compute_baselines(matches: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_finished`` and ``baseline``, the accuracy of always predicting a home win.

    Only finished matches are scored, and those without a result count as incorrect. The baseline
    is 0 if there are no finished matches.
    """
    return _with_baseline(_count_home_wins(matches, group_cols))


def compute_baselines_by_scope(matches: DataFrame) -> DataFrame:
    """Compute baselines per league and overall. The overall row exists even for empty input."""
    per_league = _count_home_wins(matches, ["league_code"])
    return _with_baseline(totals_by_scope(per_league, ["n_finished", "home_wins"]))


def _count_home_wins(matches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return matches.groupBy(*group_cols).agg(
        count_if(is_finished()).alias("n_finished"),
        count_if(is_finished() & result_is("H")).alias("home_wins"),
    )


def _with_baseline(counts: DataFrame) -> DataFrame:
    home_win_rate = null_to_zero(try_divide("home_wins", "n_finished"))
    return counts.withColumn("baseline", home_win_rate).drop("home_wins")


def compare_trials(trials: Sequence[Trial], matches: DataFrame) -> DataFrame:
    """Return one row per trial with the overall and test baselines, flagging the best trial."""
    baseline = compute_baselines(matches).first().baseline
    best_trial = select_best_trial(trials)
    rows = [
        {**trial.metrics(), "selected": trial is best_trial, "baseline": baseline}
        for trial in trials
    ]
    return create_small_df(matches.sparkSession, rows, _COMPARISON_SCHEMA)


def league_form(matches: DataFrame) -> DataFrame:
    """Apply ``build_model_features`` to each league independently."""
    return build_model_features(matches, by=["league_code"])


def number_league_form(
    features_df: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Number ``league_form`` rows like ``number_feature_rows``, ordering by league first.

    All leagues are numbered in one sort and written partitioned by league, so each fit reads only
    its own files.
    """
    output_cols = [*FEATURES, "result", "label", *extra_cols, "league_code"]
    leagues = features_df.select("league_code").distinct().sort("league_code").collect()
    league_index = array_position(
        lit([league for (league,) in leagues]), col("league_code")
    )
    position = 4 * null_to_zero(league_index) + example_sort_position(features_df)
    order_by = [isnull("result"), *get_form_sort_keys(features_df)]
    bounds = compute_range_bounds(features_df, position)
    return add_row_numbers(
        with_label(features_df),
        order_by,
        "row_no",
        output_cols,
        bounds,
        ["league_code"],
    )


def build_league_splits(features_df: DataFrame) -> dict[str, TimeSplit]:
    """Build a time-based train/test split for each league with labelled ``league_form`` rows."""
    return split_numbered_leagues(number_league_form(features_df))


def split_numbered_leagues(numbered_df: DataFrame) -> dict[str, TimeSplit]:
    """Build per-league train/test splits from the materialized ``number_league_form`` output."""

    def get_league_examples(league: str, first_row_no: int) -> DataFrame:
        row_no = (col("row_no") - first_row_no + 1).alias("row_no")
        return examples.filter(col("league_code") == league).select(
            row_no, *output_cols
        )

    output_cols = [*FEATURES, "result", "label", "league_code"]
    examples = filter_not_null(numbered_df, ["label"])
    league_ranges = examples.groupBy("league_code").agg(
        F.min("row_no"), F.count("*").alias("count")
    )
    return {
        league: TimeSplit(get_league_examples(league, first_row_no), count)
        for league, first_row_no, count in sorted(
            league_ranges.collect(), key=lambda row: -row["count"]
        )
    }


def league_model_report(matches: DataFrame) -> DataFrame:
    """Report each league's best model accuracy and its gain over the home-win baseline.

    Each fit runs as a separate distributed job. A league with too little data gets only a baseline.
    """

    def evaluate_league(league: str) -> dict:
        split = splits[league]
        row = {"league_code": league, "n_complete": split.count}
        return (
            row | train_and_select_best(split).metrics()
            if split.count >= MIN_EXAMPLES
            else row
        )

    splits = build_league_splits(league_form(matches))
    return with_baseline_gain(
        matches, run_concurrently(matches.sparkSession, evaluate_league, splits)
    )


def with_baseline_gain(matches: DataFrame, league_metrics: Sequence[dict]) -> DataFrame:
    """Left-join each league's baseline to its model metrics and add the accuracy ``gain``."""
    metrics_df = create_small_df(
        matches.sparkSession, league_metrics, _LEAGUE_MODEL_SCHEMA
    )
    return (
        compute_baselines(matches, ["league_code"])
        .join(metrics_df, "league_code", "left")
        .withColumn("n_complete", null_to_zero("n_complete"))
        .withColumn("gain", col("accuracy") - col("baseline"))
    )
