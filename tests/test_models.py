"""Test linear models against exact reference solutions and random forests on known patterns."""

import json
from collections import Counter, defaultdict
from functools import partial
from random import Random

import numpy as np
import pytest

from matchlake.definitions import render_definition
from matchlake.features.form import FEATURES, MEASURES, with_form
from matchlake.features.training import NotEnoughDataError, TimeSplit, temporal_split
from matchlake.models import classifiers, queries, seasons, selection
from matchlake.models.classifiers import (
    FOREST,
    LOGISTIC,
    PROBABILITIES,
    OutcomeModel,
    fit_forest,
    fit_logistic,
)
from matchlake.operators.reshape import unpivot_sides
from matchlake.plans import queries as jobs
from matchlake.session import using_shuffle_partitions
from matchlake.sources.tables import read_matches
from matchlake.streaming.queries import stream_fixture_scoring
from tests import optima
from tests.building import (
    START,
    write_data_folder,
    entry,
    match,
    sighting,
    build_three_team_season,
)
from tests.comparing import assert_same_rows, records, run_sql, values


class ReferenceModel:
    """Compute a dataset's examples, latest team form and optimal logistic model without Spark."""

    def __init__(self, data_dir: str):
        self.folder = data_dir
        self.examples = sorted(
            self.rows("labelled_examples"), key=lambda row: row["row_no"]
        )
        self.train = [row for row in self.examples if row["split"] == "train"]
        self.test = self.examples[len(self.train) :]
        self.predict = optima.fit_logistic_regression(self.train)
        self.form = {
            (row["team"], row["side"]): row for row in self.rows("latest_team_form")
        }

    def rows(self, definition_name: str) -> list[dict]:
        return records(run_sql(self.folder, render_definition(definition_name)))

    def chances(self, fixture: dict) -> np.ndarray | None:
        forms = {
            side: self.form.get((fixture[f"{side}_team"], side))
            for side in ("home", "away")
        }
        if not all(forms.values()):
            return None
        features = {
            f"{side}_{name}": forms[side][name] for side in forms for name in MEASURES
        }
        return self.predict([features])[0]

    def unplayed(self, *statuses: str) -> list[dict]:
        excluded_ids = {row["match_id"] for row in self.rows("finished_matches")} | {
            None
        }
        return [
            row
            for row in records(run_sql(self.folder, "FROM curated_matches"))
            if row["status"] in statuses
            and row["match_id"] not in excluded_ids
            and None not in (row["home_team"], row["away_team"])
        ]


def close_to(expected):
    return pytest.approx(expected, rel=1e-3)


def extract_validated_probabilities(rows: list[dict]) -> np.ndarray:
    """Return class probabilities, asserting that they sum to 1 and agree with ``predicted``."""
    probs = np.array([[row[name] for name in PROBABILITIES] for row in rows])
    assert probs.min() >= 0 and probs.sum(axis=1) == pytest.approx(1)
    assert [row["predicted"] for row in rows] == [
        "HDA"[label] for label in probs.argmax(axis=1)
    ]
    return probs


def build_lopsided_league(
    league_code: str, n_matches: int, ranked_teams: str
) -> list[dict]:
    """Generate matches that the team earlier in ``ranked_teams`` nearly always wins."""
    rng, rows = Random(league_code), []
    for match_id in range(1, n_matches + 1):
        teams = rng.sample(ranked_teams, 2)
        goals = [9 - ranked_teams.index(team) + rng.randrange(2) for team in teams]
        rows.append(match(match_id, *teams, *goals, league_code=league_code))
    return rows


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def exact(request) -> ReferenceModel:
    return ReferenceModel(request.getfixturevalue(request.param))


@pytest.fixture(scope="module")
def learnable_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("learnable")
    return write_data_folder(
        data_dir, curated_matches=build_lopsided_league("PL", 400, "ABCDEF")
    )


@pytest.fixture(scope="module")
def learnable(spark, learnable_dir):
    return temporal_split(with_form(read_matches(spark, learnable_dir)))


@pytest.fixture(scope="module")
def trials(learnable) -> list[selection.Trial]:
    return selection.run_trials(learnable)


def test_logistic_probabilities_and_calibration(spark, exact):
    holdout_df = queries.train_logistic(spark, exact.folder)
    rows = records(holdout_df.orderBy("row_no"))
    assert [(row["row_no"], row["match_id"], row["actual"]) for row in rows] == [
        (row["row_no"], row["match_id"], row["result"]) for row in exact.test
    ]
    probs = extract_validated_probabilities(rows)
    assert probs == close_to(exact.predict(exact.test))

    bins = records(queries.model_calibration(spark, exact.folder))
    assert (
        len({(bin_row["outcome"], bin_row["bin"]) for bin_row in bins})
        == len(bins)
        == 30
    )
    for bin_row in bins:
        outcome_probs = probs[:, "HDA".index(bin_row["outcome"])]
        observed = np.array([row["actual"] == bin_row["outcome"] for row in rows])
        in_bin = np.minimum(np.floor(outcome_probs * 10), 9) == bin_row["bin"]
        assert (bin_row["n_matches"], bin_row["n_happened"]) == (
            in_bin.sum(),
            observed[in_bin].sum(),
        )
        assert (bin_row["n_test"], bin_row["outcome_total"]) == (
            len(rows),
            observed.sum(),
        )
        expected_mean = close_to(outcome_probs[in_bin].mean()) if in_bin.any() else None
        assert bin_row["mean_probability"] == expected_mean


def test_expected_goals(spark, exact):
    rows = records(queries.expected_goals_model(spark, exact.folder).orderBy("row_no"))
    for target in ("home_goals", "away_goals"):
        assert [row[target] for row in rows] == [row[target] for row in exact.test]
        means = optima.poisson(exact.train, target)(exact.test)
        assert [row[f"expected_{target}"] for row in rows] == pytest.approx(means)


def test_walk_forward_folds(spark, exact):
    examples = [row for row in exact.examples if row["season"] is not None]
    expected = []
    for season in sorted({row["season"] for row in examples}):
        train = [row for row in examples if row["season"] < season]
        test = [row for row in examples if row["season"] == season]
        if len(train) >= 10 and len({row["label"] for row in train}) == 3:
            labels = np.array([row["label"] for row in test])
            probs = optima.fit_logistic_regression(train)(test)
            log_loss = close_to(-np.log(probs[range(len(test)), labels]).mean())
            accuracy = pytest.approx((probs.argmax(axis=1) == labels).mean(), abs=0.01)
            baseline = pytest.approx((labels == 0).mean())
            expected.append(
                (season, len(train), len(test), log_loss, accuracy, baseline)
            )
    folds_df = queries.walk_forward_validation(spark, exact.folder)
    assert expected and values(folds_df, *folds_df.columns) == expected


def test_predicts_all_pairings_for_latest_season(spark, exact):
    key_cols = ("league_code", "competition", "home_team", "away_team")
    latest_season = max(row["season"] or 0 for row in exact.rows("finished_matches"))
    expected = {
        tuple(row[name] for name in key_cols)
        for row in exact.rows("candidate_fixtures")
        if row["season"] == latest_season and exact.chances(row) is not None
    }
    rows = records(queries.predict_all_pairings(spark, exact.folder))
    assert sorted(tuple(row[name] for name in key_cols) for row in rows) == sorted(
        expected
    )
    assert extract_validated_probabilities(rows) == close_to(
        np.array([exact.chances(row) for row in rows])
    )


def test_streaming_predictions_match_reference(spark, exact):
    requests = records(
        run_sql(exact.folder, "SELECT DISTINCT * FROM fixture_requests ORDER BY 1")
    )
    predictions = records(
        stream_fixture_scoring(spark, exact.folder).orderBy("request_id")
    )
    for request, prediction in zip(requests, predictions, strict=True):
        probs = exact.chances(request)
        assert prediction["request_id"] == request["request_id"]
        assert (
            prediction["scored"]
            == (probs is not None)
            == (prediction["p_home"] is not None)
        )
        assert probs is None or extract_validated_probabilities([prediction])[
            0
        ] == close_to(probs)


def test_projected_standings(spark, exact):
    standings = exact.rows("season_standings")
    latest_season = max(row["season"] for row in standings)
    class_priors = np.bincount([row["label"] for row in exact.train]) / len(exact.train)
    fixtures = {
        (row["league_code"], row["competition"], row["match_id"], home, away): row
        for row in exact.unplayed("SCHEDULED", "TIMED", "POSTPONED")
        if row["season"] == latest_season
        and (home := row["home_team"]) != (away := row["away_team"])
    }
    expected_points = defaultdict(list)
    for (league, competition, _, home, away), fixture in fixtures.items():
        probs = exact.chances(fixture)
        p_home, p_draw, p_away = class_priors if probs is None else probs
        expected_points[league, competition, home].append(3 * p_home + p_draw)
        expected_points[league, competition, away].append(3 * p_away + p_draw)
    current_points = {
        (row["league_code"], row["competition"], row["team"]): row["points"]
        for row in standings
        if row["season"] == latest_season
    }
    expected = [
        (
            *team,
            points,
            len(expected_points[team]),
            close_to(points + sum(expected_points[team])),
        )
        for team, points in sorted(current_points.items())
    ]

    projected_df = queries.projected_standings(spark, exact.folder)
    assert values(projected_df, *projected_df.columns[:-1]) == expected
    ranks = Counter()
    for row in sorted(
        records(projected_df), key=lambda row: (-row["projected_points"], row["team"])
    ):
        ranks[row["league_code"], row["competition"]] += 1
        assert row["projected_rank"] == ranks[row["league_code"], row["competition"]]


def test_title_odds_match_analytical_solution(spark):
    team_ddl = "league_code string, competition string, team string"
    standings = [
        ("Top", "A", 10, 1),
        ("Top", "B", 10, 2),
        ("Top", "C", 3, 0),
        ("Low", "D", 5, 0),
        ("Low", "E", 5, 0),
    ]
    remaining_df = spark.sql("""SELECT 'PL' AS league_code, 'Top' AS competition, *
        FROM VALUES (1, 'A', 'B', 0.5D, 0.3D, 0.2D), (2, 'Guest', 'B', 0.5D, 0.1D, 0.4D)
        AS (match_id, home_team, away_team, p_home, p_draw, p_away)""")
    state = seasons.SeasonState(
        spark.createDataFrame(
            [("PL", *row) for row in standings],
            f"{team_ddl}, points long, remaining long",
        ),
        unpivot_sides(
            remaining_df, team=("home_team", "away_team"), p_win=("p_home", "p_away")
        ),
    )
    # Either A beats B and B can at best tie on points, or they draw and B loses its other match.
    expected_prob = 0.5 * (0.6 + 0.4 / 2) + 0.3 * 0.5 / 2
    odds = dict(values(seasons.title_odds(state), "team", "p_title"))
    assert odds["A"] == pytest.approx(expected_prob, abs=0.02)
    assert odds["A"] + odds["B"] == pytest.approx(1)
    assert (odds["C"], odds["D"], odds["E"]) == (0, 0.5, 0.5)


def test_title_odds_do_not_persist_simulations_or_vary_by_block_size(
    spark, monkeypatch, tmp_path
):
    competition_exprs = "'PL' AS league_code", "'Top' AS competition"
    standings_df = spark.range(12).selectExpr(
        *competition_exprs,
        "string(id) AS team",
        "id % 3 AS points",
        "if(id < 11, 4L, 0L) AS remaining",
    )
    remaining_df = spark.range(22).selectExpr(
        *(
            *competition_exprs,
            "id AS match_id",
            "0.5D AS p_home",
            "0.2D AS p_draw",
            "0.3D AS p_away",
        ),
        *("string(id % 11) AS home_team", "string((id + 1) % 11) AS away_team"),
    )
    state = seasons.SeasonState(
        standings_df,
        unpivot_sides(
            remaining_df, team=("home_team", "away_team"), p_win=("p_home", "p_away")
        ),
    )
    monkeypatch.setattr("matchlake.scratch.shared_folder", lambda _: str(tmp_path))
    odds_df = seasons.title_odds(state, n_endings=100_000)
    assert sum(values(odds_df, "p_title")) == pytest.approx(1)
    assert sum(path.stat().st_size for path in tmp_path.rglob("part-*")) < 100_000
    assert_same_rows(
        seasons.title_odds(state, 100_000, teams_per_block=3), odds_df, tolerance=0
    )


def test_title_odds_sum_to_one_per_competition(spark, awkward_dir):
    odds_df = queries.title_odds(spark, awkward_dir)
    totals_df = odds_df.groupBy("league_code", "competition").sum("p_title")
    totals = [total for _, _, total in totals_df.collect()]
    assert totals and totals == pytest.approx([1] * len(totals))


def test_upcoming_matches_are_scored_exactly_once(spark, exact, tmp_path):
    scored_df = queries.saved_model_scoring(spark, exact.folder, str(tmp_path))
    key_cols = ("match_id", "home_team", "away_team")
    expected = {
        tuple(row[name] for name in key_cols)
        for row in exact.unplayed("SCHEDULED", "TIMED")
        if exact.chances(row) is not None
    }
    assert values(scored_df, *key_cols) == sorted(expected)
    extract_validated_probabilities(records(scored_df))
    (algorithm,) = set(values(scored_df, "model"))
    assert [path.name for path in tmp_path.rglob("*_outcome_model")] == [
        f"{algorithm}_outcome_model"
    ]


def test_both_models_outperform_baseline(trials):
    assert [trial.model.algorithm for trial in trials] == [LOGISTIC, FOREST]
    assert all(trial.accuracy > trial.test_baseline + 0.25 for trial in trials)


def test_identical_examples_are_deduplicated_and_weighted(learnable, monkeypatch):
    monkeypatch.setattr(classifiers, "_MIN_EXAMPLES_TO_MERGE", 1, raising=False)
    duplicated_df = learnable.examples.selectExpr(
        "explode(sequence(3 * row_no - 2, 3 * row_no)) AS row_no",
        *FEATURES,
        "result",
        "label",
    )
    split = TimeSplit(duplicated_df, 3 * learnable.count)
    with classifiers._prepare_training_data(split.train, split.n_train) as weighted_df:
        assert (
            weighted_df.count()
            == split.train.select(*FEATURES, "label").distinct().count()
        )
        assert sum(values(weighted_df, "weight")) == split.n_train
    trial = selection.Trial.run(fit_logistic, split)
    scored = records(trial.model.score(split.test))
    assert extract_validated_probabilities(scored) == close_to(
        optima.fit_logistic_regression(records(split.train))(scored)
    )
    assert trial.confusion == Counter(
        (row["result"], row["predicted"]) for row in scored
    )


def test_selects_most_accurate_model_and_prefers_logistic_on_tie(trials, matches_of):
    logistic, forest = trials
    tied_forest = forest._replace(confusion=logistic.confusion)
    perfect_forest = forest._replace(
        confusion=Counter({("H", "H"): forest.split.n_test})
    )
    assert selection.select_best_trial([logistic, tied_forest]) is logistic
    report_df = selection.compare_trials(
        [logistic, perfect_forest], matches_of(build_three_team_season())
    )
    assert values(report_df, "model", "selected", "baseline") == [
        (LOGISTIC, False, 7 / 16),
        (FOREST, True, 7 / 16),
    ]


def test_selected_model_is_reported_and_saved(
    spark, learnable_dir, trials, learnable, tmp_path
):
    report = records(queries.select_model(spark, learnable_dir, str(tmp_path)))
    for row, trial in zip(report, trials, strict=True):
        n_correct = (
            trial.model.score(learnable.test).filter("predicted = result").count()
        )
        assert (row["model"], row["accuracy"]) == (
            trial.model.algorithm,
            n_correct / row["n_test"],
        )
        assert (
            row["n_train"]
            == learnable.count * 4 // 5
            == learnable.count - row["n_test"]
        )
    best_algorithm = (
        FOREST if report[1]["accuracy"] > report[0]["accuracy"] else LOGISTIC
    )
    assert [row["model"] for row in report if row["selected"]] == [best_algorithm]
    assert OutcomeModel.load(spark, str(tmp_path)).algorithm == best_algorithm


def test_forest_scores_every_holdout_match(spark, learnable_dir, learnable):
    scored_df = queries.train_forest(spark, learnable_dir)
    expected = values(learnable.test, "row_no", "match_id", "result")
    assert values(scored_df, "row_no", "match_id", "actual") == expected
    rows = records(scored_df)
    p_home = extract_validated_probabilities(rows)[:, 0]
    actual = np.array([row["actual"] for row in rows])
    assert p_home[actual == "H"].mean() > p_home[actual == "A"].mean() + 0.5


def test_confusion_matrix_has_all_nine_cells(spark, learnable_dir, trials, learnable):
    best_trial = selection.select_best_trial(trials)
    counts = Counter(
        values(best_trial.model.score(learnable.test), "result", "predicted")
    )
    support = Counter(values(learnable.test, "result"))
    expected = [
        (actual, pred, counts[actual, pred], support[actual])
        for actual in "ADH"
        for pred in "ADH"
    ]
    matrix_df = queries.confusion_matrix(spark, learnable_dir)
    assert values(matrix_df, *matrix_df.columns) == expected


def test_load_returns_last_saved_model(spark, trials, learnable, tmp_path):
    for trial in [*trials, trials[0]]:
        assert trial.model.algorithm in trial.model.save(str(tmp_path))
        assert (
            len(list(tmp_path.rglob("*_outcome_model")))
            == len(list(tmp_path.iterdir()))
            == 1
        )
        loaded = OutcomeModel.load(spark, str(tmp_path))
        assert_same_rows(
            loaded.score(learnable.test), trial.model.score(learnable.test), 1e-12
        )


def test_forest_is_independent_of_input_partitioning(trials, learnable):
    refitted = fit_forest(learnable.train.repartition(5), learnable.n_train)
    assert_same_rows(
        refitted.score(learnable.test), trials[1].model.score(learnable.test), 0
    )


def test_large_forest_is_deep_and_independent_of_shuffle_partitions(spark):
    feature_exprs = [
        f"hash(id, {i}) % 4 / 1D AS {name}" for i, name in enumerate(FEATURES)
    ]
    examples_df = spark.range(12_000).selectExpr(
        "id AS row_no", "id % 3 AS label", *feature_exprs
    )
    scored_dfs = []
    for n_partitions in (1, 4):
        with using_shuffle_partitions(spark, n_partitions):
            model = fit_forest(examples_df, 12_000)
        assert model.fitted.getMaxDepth() == 8
        scored_dfs.append(model.score(examples_df.filter("row_no < 200")))
    assert_same_rows(*scored_dfs, tolerance=0)


@pytest.mark.parametrize("results", ["HA", "HD", "H", "A"])
def test_unseen_classes_get_negligible_probability(learnable, results):
    train_df = learnable.train.filter(learnable.examples.result.isin(*results))
    unseen_labels = [
        label for label, result in enumerate("HDA") if result not in results
    ]
    for fit, max_prob in ((fit_logistic, 1e-3), (fit_forest, 0)):
        scored_df = fit(train_df, train_df.count()).score(learnable.test)
        assert (
            extract_validated_probabilities(records(scored_df))[:, unseen_labels].max()
            <= max_prob
        )


def test_importances_sum_to_one_and_are_zero_for_constant_feature(spark, learnable_dir):
    importance_df = queries.feature_importance(spark, learnable_dir)
    ranked = values(importance_df, "rank", "feature", "importance")
    importances = [importance for _, _, importance in ranked]
    assert sum(importances) == pytest.approx(1) and importances == sorted(
        importances, reverse=True
    )
    assert {ranked[0][1], ranked[1][1]} == {"home_goals_avg", "away_goals_avg"}
    assert ranked[-1] == (7, "home_advantage", 0.0)


def test_tuning_evaluates_only_best_depth_on_test_set(spark, learnable_dir, learnable):
    rows = records(queries.forest_tuning(spark, learnable_dir).orderBy("max_depth"))
    best = max(rows, key=lambda row: row["valid_accuracy"])
    assert [row["max_depth"] for row in rows] == [4, 8, 12]
    for row in rows:
        assert row["selected"] == (row is best) == (row["test_accuracy"] is not None)
        assert (
            row["n_fit"]
            == learnable.n_train * 4 // 5
            == learnable.n_train - row["n_valid"]
        )
    refitted = fit_forest(learnable.train, learnable.n_train, best["max_depth"])
    n_correct = refitted.score(learnable.test).filter("predicted = result").count()
    assert best["test_accuracy"] == n_correct / best["n_test"]


@pytest.fixture(scope="module")
def leagues_dir(tmp_path_factory) -> str:
    """Write two leagues with the same teams ranked in reverse, and two too small to train on."""
    matches = [
        *build_lopsided_league("PL", 120, "ABCD"),
        *build_lopsided_league("007", 120, "DCBA"),
        *build_lopsided_league("FEW", 8, "AB"),
        match(1, "A", "B", status="TIMED", league_code="NEW"),
    ]
    request_specs = [
        "PL A D",
        "007 A D",
        "PL A A",
        "PL A",
        "FEW A B",
        "XX A B",
        "PL A Z",
    ]
    requests = [
        dict(zip(("league_code", "home_team", "away_team"), spec.split()))
        | {"request_id": request_id, "requested_at": START}
        for request_id, spec in enumerate(request_specs)
    ]
    data_dir = tmp_path_factory.mktemp("leagues")
    return write_data_folder(
        data_dir, curated_matches=matches, fixture_requests=requests * 2
    )


def test_league_models_are_trained_independently(spark, leagues_dir):
    rows = records(queries.league_model_report(spark, leagues_dir))
    report = {row["league_code"]: row for row in rows}
    league_df = read_matches(spark, leagues_dir).filter("league_code = '007'")
    expected = selection.train_and_select_best(
        temporal_split(with_form(league_df))
    ).metrics()
    assert expected.items() <= report["007"].items()
    assert (
        report["PL"]["gain"]
        == report["PL"]["accuracy"] - report["PL"]["baseline"]
        > 0.2
    )
    assert (report["FEW"]["n_finished"], report["FEW"]["n_complete"]) == (8, 6)
    assert (
        report["FEW"]["model"]
        is report["FEW"]["n_train"]
        is report["FEW"]["gain"]
        is None
    )
    assert (report["NEW"]["baseline"], report["NEW"]["n_complete"]) == (0, 0)


def test_requests_are_scored_by_their_league_model(spark, leagues_dir):
    predictions_df = queries.predict_fixtures(spark, leagues_dir)
    assert values(predictions_df, "request_id", "answer", "predicted") == [
        (0, "ok", "H"),
        (1, "ok", "A"),
        (2, "invalid", None),
        (3, "invalid", None),
        (4, "no_model", None),
        (5, "no_model", None),
        (6, "no_history", None),
    ]


def test_pooled_model_scores_requests_regardless_of_league(spark, leagues_dir):
    predictions = (
        queries.pooled_prediction_job(spark, leagues_dir)
        .orderBy("request_id")
        .collect()
    )
    assert [
        row.answer for row in predictions
    ] == "ok ok invalid invalid ok ok no_history".split()
    assert all((row.answer == "ok") == (row.p_home is not None) for row in predictions)
    assert (
        predictions[0][1:] == predictions[1][1:]
        and len({row.model for row in predictions}) == 1
    )


def test_single_pairing_is_scored_by_best_model_if_available(
    spark, learnable_dir, trials, tmp_path
):
    (prediction,) = queries.pooled_prediction_job(
        spark, learnable_dir, "F", "A"
    ).collect()
    best_model = selection.select_best_trial(trials).model
    assert (prediction.model, prediction.predicted) == (best_model.algorithm, "A")
    small_data_dir = write_data_folder(
        tmp_path, curated_matches=build_three_team_season()[:12]
    )
    (prediction,) = queries.pooled_prediction_job(
        spark, small_data_dir, "Ash", "Birch"
    ).collect()
    assert (prediction.answer, prediction.model, prediction.p_home) == (
        "no_model",
        None,
        None,
    )


def to_provider_payloads(
    build_payload, matches: list[dict], date_field: str
) -> list[dict]:
    return [
        build_payload(
            row["match_id"],
            (str(row["home_goals"]), str(row["away_goals"])),
            (row["home_team"], row["away_team"]),
            **{date_field: row["match_date"].isoformat()},
        )
        for row in matches
    ]


def test_training_from_snapshots(spark, tmp_path):
    def run_training(matches: list[dict], league: str = "PL"):
        snapshots = [
            to_provider_payloads(partial(sighting, snapshot), matches, "utc_date")
            for snapshot in (1, 2)
        ]
        data_dir = write_data_folder(
            tmp_path / f"{league}-{len(matches)}", raw_matches=sum(snapshots, [])
        )
        return jobs.model_training_job(spark, data_dir, str(tmp_path), league)

    report_df = run_training(build_three_team_season())
    metrics = values(
        report_df, "n_finished", "n_train", "n_test", "baseline", "test_baseline"
    )
    assert metrics == [(16, 10, 3, 7 / 16, 2 / 3)]
    assert OutcomeModel.load(spark, str(tmp_path)).algorithm == report_df.first().model
    assert (
        sum(values(spark.read.parquet(f"{tmp_path}/confusion_matrix"), "n_matches"))
        == 3
    )
    for n_matches, league in ((16, "SA"), (12, "PL")):
        with pytest.raises(NotEnoughDataError):
            run_training(build_three_team_season()[:n_matches], league)


def test_training_from_single_league_files(spark, tmp_path):
    entries = to_provider_payloads(entry, build_three_team_season(), "utcDate")
    # The other league's JSON file is deliberately truncated.
    bodies = {
        "raw/PL/a.json": json.dumps([*entries, entries[-1], None]),
        "raw/SA/a.json": "[",
    }
    files = [{"object_key": key, "body": body} for key, body in bodies.items()]
    data_dir = write_data_folder(tmp_path, raw_files=files)
    report_df = jobs.raw_folder_training_job(
        spark, data_dir, str(tmp_path), strict=True
    )
    metrics = values(
        report_df, "n_entries", "n_finished", "n_train", "n_test", "baseline"
    )
    assert metrics == [(18, 17, 11, 3, 8 / 17)]
    with pytest.raises(NotEnoughDataError):
        jobs.raw_folder_training_job(spark, data_dir, str(tmp_path), "SA")
