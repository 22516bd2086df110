"""Tests that a single sort over all leagues numbers each league's examples independently."""

from matchlake.features.form import build_model_features
from matchlake.features.training import temporal_split
from matchlake.models.predictions import score_requests
from matchlake.models.selection import league_form, build_league_splits
from tests.building import match
from tests.comparing import assert_same_rows, values


def test_large_leagues_are_materialized_once(
    matches_of, max_group_rows, monkeypatch, tmp_path
):
    leagues = ["PL", "PL", "007", "SA"]
    rows = [
        match(
            i,
            "ABCDEFG"[i % 7],
            "VWXYZ"[i % 5],
            i % 3,
            i % 2,
            league_code=leagues[i % 4],
        )
        for i in range(1, 401)
    ]
    df = matches_of(
        rows + rows[::9] + [row | {"match_date": None} for row in rows[::11]]
    )
    max_group_rows(80)
    monkeypatch.setattr("matchlake.scratch.shared_folder", lambda _: str(tmp_path))
    splits = build_league_splits(league_form(df))
    assert len(list(tmp_path.glob("*/step-*"))) == 1
    assert splits.keys() == set(leagues)
    for league, split in splits.items():
        expected = temporal_split(
            build_model_features(df.filter(df.league_code == league))
        )
        assert split.count == expected.count
        assert_same_rows(
            split.examples, expected.examples.select(split.examples.columns), 0
        )


def test_scoring_materializes_matches_once_and_includes_null_results(
    spark, matches_of, max_group_rows, monkeypatch, tmp_path
):
    rows = [
        match(i, "ABCDEFG"[i % 7], "VWXYZ"[i % 5], i % 3, i % 2, league_code=league)
        | ({} if i % 9 else {"result": None})
        for league in ("PL", "SA")
        for i in range(1, 121)
    ]
    first_match, second_match = (
        match(i, "New", "V", 1, 0, league_code="PL") for i in (121, 122)
    )
    matches_df = matches_of([*rows, first_match, second_match | {"result": None}])
    requests_df = spark.createDataFrame(
        [(1, "PL", "New", "V"), (2, "SA", "New", "V")],
        "request_id long, league_code string, home_team string, away_team string",
    )
    max_group_rows(60)
    monkeypatch.setattr("matchlake.scratch.shared_folder", lambda _: str(tmp_path))
    predictions_df = score_requests(requests_df, matches_df)
    assert values(predictions_df, "request_id", "answer") == [
        (1, "ok"),
        (2, "no_history"),
    ]
    # Three datasets are materialized: the matches, each team's latest form and the requests.
    assert len(list(tmp_path.glob("*/step-*"))) == 3
    for league, split in build_league_splits(league_form(matches_df)).items():
        expected = temporal_split(
            build_model_features(matches_df.filter(matches_df.league_code == league))
        )
        assert_same_rows(
            split.examples, expected.examples.select(split.examples.columns), 0
        )
