"""Predictions for fixture requests and upcoming matches."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from matchlake import filesystem
from matchlake.features import fixtures
from matchlake.features.fixtures import FIXTURE_KEYS, with_stored_form
from matchlake.features.form import (
    CAREER_COLUMNS,
    get_latest_form,
    build_model_features,
)
from matchlake.features.training import (
    MIN_EXAMPLES,
    NotEnoughDataError,
    TimeSplit,
    number_feature_rows,
    split_numbered,
)
from matchlake.functions.matches import has_two_teams
from matchlake.models.classifiers import PROBABILITIES, OutcomeModel, fit_logistic
from matchlake.models.selection import (
    compute_baselines,
    train_and_select_best,
    league_form,
    number_league_form,
    split_numbered_leagues,
)
from matchlake.operators.selection import finished
from matchlake.plans.results import JobResult, collect_and_log_summary
from matchlake.scratch import materialize, create_temp_folder
from matchlake.session import run_concurrently

PREDICTION_COLUMNS = (*PROBABILITIES, "predicted")


class History(NamedTuple):
    """The train/test split and team form from past matches, pooled across all leagues."""

    split: TimeSplit
    form: DataFrame
    """Each team's latest form, from ``get_latest_form``."""

    @classmethod
    def of(cls, matches: DataFrame) -> "History":
        """Materialize rolling form once, for both the training set and the lookup table."""
        numbered = number_feature_rows(build_model_features(matches), CAREER_COLUMNS)
        split = split_numbered(numbered.drop(*CAREER_COLUMNS))
        return cls(split, materialize(get_latest_form(numbered)))

    def logistic_model(self) -> OutcomeModel:
        """Fit a logistic regression on the training set."""
        return fit_logistic(self.split.train, self.split.n_train)


def score_requests(requests: DataFrame, matches: DataFrame) -> DataFrame:
    """Score each request using its league's best model and team form.

    ``answer`` is 'ok' or the reason there is no prediction: 'invalid' for an invalid pairing,
    'no_model' if the league has no model, or 'no_history' if a team has no history on its side
    (home or away). Each league is trained once, and only if a request needs it.
    """
    league_keys = ["league_code"]
    numbered = number_league_form(
        league_form(matches), ["match_id", "match_date", *CAREER_COLUMNS]
    )
    splits = split_numbered_leagues(numbered)
    trainable_leagues = [
        league for league, split in splits.items() if split.count >= MIN_EXAMPLES
    ]
    status = _answer_status(has_model=col("league_code").isin(trainable_leagues))
    form = materialize(get_latest_form(numbered, league_keys))
    enriched = with_stored_form(
        fixtures.deduplicate_requests(requests), form, league_keys, True
    )
    enriched = materialize(
        enriched.withColumn("answer", status), partition_by=league_keys
    )
    scorable = enriched.filter("answer = 'ok'")
    requested_leagues = {
        league for (league,) in scorable.select("league_code").distinct().collect()
    }
    columns = [
        "request_id",
        "league_code",
        *FIXTURE_KEYS,
        "answer",
        *PREDICTION_COLUMNS,
    ]
    staging_dir = create_temp_folder(matches.sparkSession, "answers")

    def score_league(league: str) -> None:
        model = train_and_select_best(splits[league]).model
        scored = model.score(scorable.filter(col("league_code") == league))
        scored.select(*columns).write.parquet(filesystem.join(staging_dir, league))

    run_concurrently(
        matches.sparkSession,
        score_league,
        [league for league in trainable_leagues if league in requested_leagues],
    )
    rejected = _with_null_predictions(enriched.filter("answer <> 'ok'")).select(
        *columns
    )
    reader = matches.sparkSession.read.schema(rejected.schema).option(
        "recursiveFileLookup", True
    )
    return rejected.union(reader.parquet(staging_dir))


def score_requests_pooled(requests: DataFrame, matches: DataFrame) -> JobResult:
    """Score each request using the best model and team form pooled across all leagues.

    The two teams may come from different leagues. ``answer`` is as in ``score_requests``. The
    summary contains the model's test accuracy, the home-win baseline and the gain over it. It is
    empty if there are too few matches to train a model.
    """
    pairings = requests.select("request_id", *FIXTURE_KEYS).distinct()
    columns = ["request_id", *FIXTURE_KEYS, "answer", "model", *PREDICTION_COLUMNS]
    try:
        history = History.of(matches)
    except NotEnoughDataError:
        always_false = lit(False)
        rejection_columns = {
            "answer": _answer_status(always_false, always_false),
            "model": lit(None).cast("string"),
        }
        return JobResult(
            _with_null_predictions(pairings)
            .withColumns(rejection_columns)
            .select(*columns),
            [],
        )

    best_trial = train_and_select_best(history.split)
    scored = best_trial.model.score(
        with_stored_form(pairings, history.form, keep_unknown=True)
    )
    metadata = {
        "answer": _answer_status(has_model=lit(True)),
        "model": lit(best_trial.model.algorithm),
    }
    masked_predictions = {
        name: when(has_two_teams(), col(name)) for name in PREDICTION_COLUMNS
    }
    metrics = compute_baselines(matches).select(
        metadata["model"].alias("model"),
        lit(best_trial.accuracy).alias("accuracy"),
        "baseline",
        (best_trial.accuracy - col("baseline")).alias("gain"),
    )
    predictions = scored.withColumns(metadata | masked_predictions).select(*columns)
    return JobResult(
        predictions, collect_and_log_summary("Trained on all leagues", metrics)
    )


def _answer_status(has_model: Column, has_history: Column | None = None) -> Column:
    if has_history is None:
        has_history = isnotnull("home_form") & isnotnull("away_form")
    return (
        when(~coalesce(has_two_teams(), lit(False)), "invalid")
        .when(~has_model, "no_model")
        .when(~has_history, "no_history")
        .otherwise("ok")
    )


def _with_null_predictions(requests: DataFrame) -> DataFrame:
    null_probabilities = {name: lit(None).cast("double") for name in PROBABILITIES}
    return requests.withColumns(
        null_probabilities | {"predicted": lit(None).cast("string")}
    )


def predict_upcoming(
    matches: DataFrame, form: DataFrame, model: OutcomeModel
) -> DataFrame:
    """Predict every scheduled match whose teams both have stored ``form``."""
    return model.score(with_stored_form(fixtures.unplayed(matches), form)).select(
        "match_id",
        *FIXTURE_KEYS,
        lit(model.algorithm).alias("model"),
        *PREDICTION_COLUMNS
    )


def predict_pairings(
    matches: DataFrame, form: DataFrame, model: OutcomeModel
) -> DataFrame:
    """Predict every pairing that a user could select in the latest season with results."""
    season = get_latest_season(finished(matches))
    pairings = fixtures.candidate_fixtures(matches.filter(col("season") == season))
    return model.score(with_stored_form(pairings, form)).select(
        "league_code", "competition", *FIXTURE_KEYS, *PREDICTION_COLUMNS
    )


def get_latest_season(matches: DataFrame) -> int | None:
    """Collect the latest season eagerly, so that downstream scans can prune all other seasons."""
    return matches.agg(F.max("season")).first()[0]
