"""Classifier diagnostics: walk-forward validation, tuning, feature importance and calibration."""

from collections import Counter
from functools import partial
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, expr

from matchlake.features.form import FEATURES
from matchlake.features.training import MIN_EXAMPLES, TimeSplit, number_examples
from matchlake.functions.matches import RESULTS
from matchlake.models.classifiers import (
    PROBABILITIES,
    OutcomeModel,
    fit_forest,
    fit_logistic,
)
from matchlake.models.selection import Trial, select_best_trial, run_trials
from matchlake.schemas import BOOLEAN, DOUBLE, INT, LONG, STRING, build_schema
from matchlake.session import run_concurrently
from matchlake.sources.literals import create_small_df

_FOLD_METRICS_SCHEMA = build_schema(
    season=LONG,
    n_train=LONG,
    n_test=LONG,
    log_loss=DOUBLE,
    accuracy=DOUBLE,
    test_baseline=DOUBLE,
)
_DEPTH_TUNING_SCHEMA = build_schema(
    max_depth=INT,
    n_fit=LONG,
    n_valid=LONG,
    n_test=LONG,
    valid_accuracy=DOUBLE,
    selected=BOOLEAN,
    test_accuracy=DOUBLE,
)
_FEATURE_IMPORTANCE_SCHEMA = build_schema(
    feature=STRING, feature_no=INT, importance=DOUBLE, rank=LONG
)
_CALIBRATION_SCHEMA = build_schema(
    outcome=STRING,
    bin=INT,
    n_matches=LONG,
    n_happened=LONG,
    mean_probability=DOUBLE,
    n_test=LONG,
    outcome_total=LONG,
)


def predict_test_set(model: OutcomeModel, split: TimeSplit) -> DataFrame:
    """Return the model's predictions and the ``actual`` result for each test example."""
    return model.score(split.test).selectExpr(
        "row_no", "match_id", "result AS actual", *PROBABILITIES, "predicted"
    )


def run_walk_forward_validation(match_features: DataFrame) -> DataFrame:
    """Evaluate logistic regression on each season after training on all previous seasons.

    A season is evaluated only if the previous ones contain enough examples and all three results.
    """
    spark = match_features.sparkSession
    examples = number_examples(match_features.filter("season IS NOT NULL"))
    season_counts = examples.groupBy("season").agg(
        *[count_if(col("result") == result) for result in RESULTS]
    )
    train_sizes, cumulative_counts = {}, Counter()
    for season, *counts in sorted(season_counts.collect()):
        if cumulative_counts.total() >= MIN_EXAMPLES and all(
            cumulative_counts[result] for result in RESULTS
        ):
            train_sizes[season] = cumulative_counts.total()
        cumulative_counts.update(dict(zip(RESULTS, counts)))

    def evaluate_fold(season: int) -> dict:
        model = fit_logistic(
            examples.filter(col("season") < season), train_sizes[season]
        )
        metrics = model.score(examples.filter(col("season") == season)).selectExpr(
            "count(*) AS n_test",
            f"-avg(ln(array({', '.join(PROBABILITIES)})[label])) AS log_loss",
            "avg(int(predicted = result)) AS accuracy",
            "avg(int(result = 'H')) AS test_baseline",
        )
        return {
            "season": season,
            "n_train": train_sizes[season],
            **metrics.first().asDict(),
        }

    return create_small_df(
        spark, run_concurrently(spark, evaluate_fold, train_sizes), _FOLD_METRICS_SCHEMA
    )


def tune_forest(split: TimeSplit, depths: tuple[int, ...] = (4, 8, 12)) -> DataFrame:
    """Tune forest depth by validating on the end of the training period, then test the best depth.

    The test set is not used for selection. Ties go to the smaller depth.
    """
    fit_funcs = {depth: partial(fit_forest, depth=depth) for depth in sorted(depths)}
    validation_split = TimeSplit(split.train, split.n_train, split.share)
    trials = run_trials(validation_split, list(fit_funcs.values()))
    best_trial = select_best_trial(trials)
    rows = [
        {
            "max_depth": depth,
            "n_fit": validation_split.n_train,
            "n_valid": validation_split.n_test,
            "n_test": split.n_test,
            "valid_accuracy": trial.accuracy,
            "selected": trial is best_trial,
            "test_accuracy": (
                Trial.run(fit_func, split).accuracy if trial is best_trial else None
            ),
        }
        for (depth, fit_func), trial in zip(fit_funcs.items(), trials)
    ]
    return create_small_df(split.examples.sparkSession, rows, _DEPTH_TUNING_SCHEMA)


def feature_importance(split: TimeSplit) -> DataFrame:
    """Fit a random forest and rank the features by normalized Gini importance."""
    importances = fit_forest(split.train, split.n_train).fitted.importances()
    ranked_indices = sorted(range(len(FEATURES)), key=lambda i: -importances[i])
    rows = [
        {
            "feature": FEATURES[i],
            "feature_no": i,
            "importance": importances[i],
            "rank": rank,
        }
        for rank, i in enumerate(ranked_indices, start=1)
    ]
    return create_small_df(
        split.examples.sparkSession, rows, _FEATURE_IMPORTANCE_SCHEMA
    )


def calibration_curve(predictions: DataFrame, n_bins: int = 10) -> DataFrame:
    """Count how often each outcome occurred in each bin of predicted probability.

    ``predictions`` is the output of ``predict_test_set``. Empty bins are included.
    """
    stack_args = ", ".join(
        f"'{result}', {name}" for result, name in zip(RESULTS, PROBABILITIES)
    )
    bin_col = expr(f"least(int(floor(probability * {n_bins})), {n_bins - 1}) AS bin")
    nonempty_bins = (
        predictions.selectExpr(
            "actual", f"stack({len(RESULTS)}, {stack_args}) AS (outcome, probability)"
        )
        .groupBy("outcome", bin_col)
        .agg(
            count("*").alias("n_matches"),
            expr("count_if(actual = outcome) AS n_happened"),
            avg("probability").alias("mean_probability"),
        )
        .collect()
    )
    bin_stats = {(row.outcome, row.bin): row.asDict() for row in nonempty_bins}
    outcome_totals = {
        r: sum(row.n_happened for row in nonempty_bins if row.outcome == r)
        for r in RESULTS
    }
    rows = [
        {"outcome": outcome, "bin": bin_index, "n_matches": 0, "n_happened": 0}
        | bin_stats.get((outcome, bin_index), {})
        | {
            "n_test": sum(outcome_totals.values()),
            "outcome_total": outcome_totals[outcome],
        }
        for outcome, bin_index in product(RESULTS, range(n_bins))
    ]
    return create_small_df(predictions.sparkSession, rows, _CALIBRATION_SCHEMA)
