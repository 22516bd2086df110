"""Test reports and features with hand-calculated cases and empty inputs."""

import pytest

from matchlake.cli import discover_queries
from matchlake.features import fixtures, form, training
from matchlake.reports import goals, leagues, standings
from matchlake.schemas import LEAGUE_NAMES_SCHEMA, TABLE_SCHEMAS
from matchlake.sources.literals import create_small_df
from tests.building import write_data_folder, match, build_three_team_season
from tests.comparing import assert_same_rows, values

STANDINGS_COLUMNS = (
    "played",
    "won",
    "drawn",
    "lost",
    "goals_for",
    "goals_against",
    "goal_diff",
    "points",
)


@pytest.fixture(scope="module")
def season(matches_of):
    return matches_of(
        [*build_three_team_season(), match(17, "Ash", "Birch", status="SCHEDULED")]
    )


def test_standings_for_three_team_season(season):
    assert values(standings.standings(season), "rank", "team", *STANDINGS_COLUMNS) == [
        (1, "Ash", 12, 5, 3, 4, 21, 19, 2, 18),
        (2, "Birch", 10, 4, 4, 2, 17, 13, 4, 16),
        (3, "Cedar", 10, 3, 1, 6, 12, 18, -6, 10),
    ]


def test_partial_score_counts_toward_goals_but_not_matches_played(matches_of):
    standings_df = standings.standings(matches_of([match(1, "A", "B", 2, None)]))
    assert values(standings_df, "team", "played", "goal_diff") == [
        ("A", 0, 2),
        ("B", 0, -2),
    ]


def test_away_only_team_has_empty_home_record(matches_of):
    rates_df = standings.standings_per_90(matches_of([match(1, "A", "B", 2, 1)]))
    away_team_df = rates_df.filter("scope = 'PL' AND team = 'B'")
    assert values(away_team_df, "side", "played", "goals_for_per_90") == [
        ("away", 1, 1.0),
        ("both", 1, 1.0),
        ("home", 0, None),
    ]


def test_top_scorers_breaks_ties_by_team_name(matches_of):
    df = matches_of([match(1, "B", None, 2, 2), match(2, "C", "A", 5, 2)])
    assert values(goals.top_scorers(df, 3), "rank", "team") == [
        (1, "C"),
        (2, "A"),
        (3, "B"),
    ]


def test_dashboard_lists_leagues_in_fixed_order(spark, matches_of):
    rows = [
        match(1, "A", "B", 1, 0, league_code=code) for code in ("SA", "XX", "FL1", "PL")
    ]
    names_df = create_small_df(
        spark, [{"league_code": "SA", "league_name": "South"}], LEAGUE_NAMES_SCHEMA
    )
    sorted_df = leagues.sort_for_dashboard(
        leagues.league_summary(matches_of(rows), names_df)
    )
    assert [row.league_name for row in sorted_df.collect()] == ["PL", "FL1", "South"]


def test_kpis_are_zero_when_serving_table_is_missing(spark, tmp_path):
    kpis_df = discover_queries()["overview_kpis"](spark, str(tmp_path))
    assert values(kpis_df, *kpis_df.columns) == [("All", 0, 0, 0.0, 0.0)]


def test_form_uses_earlier_matches_on_the_same_side(season):
    actual = values(form.with_form(season), "match_id", "home_form", "away_form")
    assert len(actual) == 16
    assert [actual[0], actual[4]] == [(1, None, None), (5, 1.5, 3)]
    # Ash's earliest home matches are now outside the rolling window.
    assert [actual[13], actual[15]] == [(14, 1.6, 2), (16, 1.6, 0.8)]


def test_match_with_null_score_counts_toward_window_size(matches_of):
    home_goals = [9, 1, None, 1, 1, 1, 0]
    rows = [
        match(i, "A", "B", count, 0, season=i)
        for i, count in enumerate(home_goals, start=1)
    ]
    actual = values(form.with_form(matches_of(rows)), "match_id", "home_goals_avg")
    assert actual[-2:] == [(6, 3.0), (7, 1.0)]


def test_form_features_do_not_leak_future_matches(season):
    early_df = form.form_features(season.filter("match_id <= 9"))
    assert_same_rows(
        early_df, form.form_features(season.repartition(4)).filter("match_id <= 9")
    )


def test_temporal_split_is_chronological_and_requires_ten_examples(season):
    split = training.temporal_split(form.with_form(season))
    assert values(split.train, "match_id") == list(range(4, 14))
    assert values(split.test, "match_id", "label") == [(14, 0), (15, 2), (16, 0)]
    with pytest.raises(training.NotEnoughDataError, match="found 9"):
        training.temporal_split(form.with_form(season.filter("match_id <= 12")))


def test_candidate_fixtures_lists_each_pairing_once_across_blocks(matches_of):
    teams = "ABCDEFGHIJK"
    df = matches_of([match(1, team, "Guest", 0, 0) for team in teams * 2])
    actual = values(
        fixtures.candidate_fixtures(df, teams_per_block=2), *fixtures.FIXTURE_KEYS
    )
    assert actual == [(home, away) for home in teams for away in teams if home != away]


@pytest.mark.parametrize(
    "name",
    [
        "approx_result_delay",
        "connected_team_groups",
        "curated_upsert",
        "daily_ingest_job",
        "division_moves",
        "elo_match_features",
        "elo_ratings",
        "form_features",
        "full_refresh_job",
        "league_model_report",
        "pooled_prediction_job",
        "predict_fixtures",
        "raw_json_scan",
        "raw_schema_census",
        "schedule_adjusted_ratings",
        "season_ingest_job",
        "standings_progression",
        "stream_live_standings",
        "team_results",
        "walk_forward_validation",
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, name):
    folder = write_data_folder(tmp_path, **dict.fromkeys(TABLE_SCHEMAS, []))
    assert discover_queries()[name](spark, folder).collect() == []


@pytest.mark.parametrize("name", ["approx_dataset_counts", "baseline_accuracy"])
def test_all_leagues_rollup_is_zero_for_empty_tables(spark, tmp_path, name):
    folder = write_data_folder(tmp_path, **dict.fromkeys(TABLE_SCHEMAS, []))
    ((scope, *metrics),) = discover_queries()[name](spark, folder).collect()
    assert scope == "All" and set(metrics) == {0}
