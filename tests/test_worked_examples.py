"""Test named queries on small inputs against hand-calculated results."""

import json
from datetime import date

import pytest

from matchlake.cli import discover_queries
from matchlake.schemas import TABLE_SCHEMAS
from tests.building import (
    write_data_folder,
    entry,
    utc_timestamp,
    match,
    make_response,
    sighting,
    build_three_team_season,
)
from tests.comparing import values

DIVISION = ("PL", "First Division", 2023)

# Query name -> (filter condition, expected rows) for the three-team season.
SEASON_CASES = {
    "home_advantage": ("true", [("First Division", 16, 7, 5, 4, 43.8, 31.3, 25.0, 1)]),
    "baseline_accuracy": ("true", [("All", 16, 7 / 16), ("PL", 16, 7 / 16)]),
    "peak_week": ("scope = 'PL'", [("PL", 2024, 13, "2024-W13", 1, 6.0)]),
    "season_phase_goals": ("true", [(*DIVISION, 16, 8, 8, 27 / 8, 23 / 8)]),
    "season_champions": ("true", [(*DIVISION, "Ash", 18, "Birch", 2, 1)]),
    "picker_options": (
        "true",
        [("PL", "Ash", 1), ("PL", "Birch", 2), ("PL", "Cedar", 3)],
    ),
    "top_attacks": (
        "scope = 'PL' AND side = 'home'",
        [
            ("PL", "home", 1, "Ash", 15, 1),
            ("PL", "home", 2, "Cedar", 7, 2),
            ("PL", "home", 3, "Birch", 6, 3),
        ],
    ),
    "standings_progression": (
        "round_week = '2024-01-15'",
        [
            (*DIVISION, date(2024, 1, 15), "Ash", 2, 0, 1, -6, 3, 0),
            (*DIVISION, date(2024, 1, 15), "Birch", 2, 4, 5, 3, 2, -1),
            (*DIVISION, date(2024, 1, 15), "Cedar", 2, 4, 6, 3, 1, 1),
        ],
    ),
    "head_to_head": (
        "true",
        [
            ("Ash", "Birch", 6, 2, 3, 1, 10, 10, utc_timestamp("2024-04-01")),
            ("Ash", "Cedar", 6, 3, 0, 3, 11, 9, utc_timestamp("2024-04-15")),
            ("Birch", "Cedar", 4, 3, 1, 0, 7, 3, utc_timestamp("2024-04-08")),
        ],
    ),
    "team_streaks": (
        "true",
        [
            ("Ash", 12, 2, 5, 2, 2, "LLDWW"),
            ("Birch", 10, 2, 4, 1, 1, "WDDLW"),
            ("Cedar", 10, 2, 2, 4, 2, "LWWLL"),
        ],
    ),
}


@pytest.fixture
def ask(spark, tmp_path_factory):
    """Return a function that runs a query on the given tables and returns its sorted rows."""

    def run_query(
        name: str, condition: str = "true", **tables: list[dict]
    ) -> list[tuple]:
        folder = write_data_folder(
            tmp_path_factory.mktemp(name), **dict.fromkeys(TABLE_SCHEMAS, []) | tables
        )
        result_df = discover_queries()[name](spark, folder).filter(condition)
        return values(result_df, *result_df.columns)

    return run_query


@pytest.mark.parametrize("name", SEASON_CASES)
def test_query_results_for_three_team_season(ask, name):
    condition, expected = SEASON_CASES[name]
    assert ask(name, condition, curated_matches=build_three_team_season()) == expected


def test_weekly_aggregates_and_calendar_gaps(ask):
    rows = [
        match(1, "A", "B", 1, 0),
        match(1, "C", "D", 0, 0),
        match(1, "E", "F", 2, 2, match_date=utc_timestamp("2024-01-07T23:59")),
        match(4, "A", "C"),
    ]
    first_week = ("First Division", "2023", utc_timestamp("2024-01-01"))
    assert ask("goals_per_round", curated_matches=rows) == [
        (*first_week, 3, 5, 1.67, 4, 0)
    ]
    assert ask("weekly_goals", "scope = 'All'", curated_matches=rows) == [
        ("All", 2024, 1, "2024-W01", 3, 5 / 3),
        ("All", 2024, 4, "2024-W04", 0, None),
    ]
    expected_gap = (*DIVISION, date(2024, 1, 8), date(2024, 1, 15), 2)
    assert ask("calendar_gaps", curated_matches=rows) == [expected_gap]


def test_referee_report_compares_with_league_averages(ask):
    rows = [
        game | {"referee": "Ona" if game["match_id"] in (3, 5) else None}
        for game in build_three_team_season()
    ]
    assert ask("referee_report", curated_matches=rows) == [
        ("PL", "Ona", 2, 50, 4.5, 43.75, 3.125)
    ]


def test_point_in_time_form_excludes_match_starting_at_request_time(ask):
    pairing = {"league_code": "PL", "home_team": "Ash", "away_team": "Birch"}
    request = pairing | {"request_id": 1, "requested_at": utc_timestamp("2024-01-29")}
    actual = ask(
        "point_in_time_fixture_form",
        curated_matches=build_three_team_season(),
        fixture_requests=[request],
    )
    assert actual == [(1, 2, 1, 1.5, 3, 0.5, 3, 1.5, 0)]


def test_served_prediction_joins_to_next_result_for_same_pairing(ask):
    pairing = {
        "league_code": "PL",
        "home_team": "Ash",
        "away_team": "Birch",
        "model": "m",
    }
    predictions = [
        pairing
        | {"prediction_id": prediction_id, "served_at": utc_timestamp("2024-01-01")}
        | {"p_home": 0.25, "p_draw": p_draw, "p_away": 0.25}
        for prediction_id, p_draw in [(1, 0.5), (1, 0.5), (2, 50.0)]
    ]
    actual = ask(
        "served_prediction_accuracy",
        curated_matches=build_three_team_season(),
        served_predictions=predictions,
    )
    assert actual == [("PL", "m", date(2024, 1, 1), 2, 1, 1, 1.0, 0.0, 0.375)]


def test_moves_between_divisions(ask):
    history = [
        (2020, "Low"),
        (2021, "Top"),
        (2021, "Top"),
        (2021, "Cup"),
        (2022, "Cup"),
        (2024, "Low"),
    ]
    rows = [
        match(1, "A", None, season=season, competition=name) for season, name in history
    ]
    tiers = [
        {"competition": name, "league_code": "PL", "tier": tier}
        for name, tier in (("Top", 1), ("Low", 2))
    ]
    assert ask("division_moves", curated_matches=rows, competition_tiers=tiers) == [
        ("PL", "A", 2021, "Low", "Top", 2, 1, "promoted"),
        ("PL", "A", 2022, "Top", "Cup", 1, None, "unknown"),
    ]


def test_serving_table_audits(ask):
    rows = [
        match(1, "Ash", "B", 1, 0),
        match(1, "Ash", "B", 1, 1),
        match(None, "ash ", None),
    ]
    assert ask("conflicting_results", curated_matches=rows) == [(1, 2, 2, True)]
    assert ask("team_name_variants", curated_matches=rows) == [
        ("PL", "ash ", 1, "Ash", 2)
    ]
    assert ask("field_coverage", curated_matches=rows) == [
        ("PL", 2023, 3, 1, 0, 0, 1, 3, 3, 1, 1)
    ]
    assert ask("dataset_counts", "scope = 'All'", curated_matches=rows) == [
        ("All", 3, 3, 2, 1, 1)
    ]


def test_snapshot_audits(ask):
    comeback_score = {
        "full_time": {"home": "2", "away": "1"},
        "half_time": {"home": 0, "away": 1},
    }
    rows = [
        sighting(1, 1, status="IN_PLAY"),
        sighting(3, 1) | {"score": comeback_score},
        sighting(3, 2, (None, None)),
        sighting(3, 3, status="TIMED", utc_date="2025-03-02T23:59Z"),
        sighting(3, 4, status="TIMED", utc_date="2025-03-03"),
        sighting(3, 5, status="CANCELLED"),
    ]
    assert ask("half_time_turnarounds", raw_matches=rows) == [("PL", "A", "H", 1, 100)]
    expected_refetch = ("PL", 1, 2024, date(2025, 3, 1), date(2025, 3, 2), 2, [2, 3])
    assert ask("refetch_plan", raw_matches=rows) == [expected_refetch]


def test_api_response_audits(ask):
    rows = [
        make_response(1, http_status=429),
        make_response(2, [entry(1), entry(2, year=2025)], attempt=2, season_sent=False),
        make_response(3, competition_id=2, body="{}"),
        make_response(4, competition_id=3, http_status=None, body=None),
    ]
    assert ask("fetch_outcome_report", api_responses=rows) == [
        ("PL", 4, 1, 1, 1, 1, 1, 1, 1)
    ]
    assert ask("season_mismatch_audit", api_responses=rows) == [
        (2, 2025, "PL", 2024, False, 1, 2)
    ]


def test_raw_file_audits(ask):
    # Intentional edge cases: a lone surrogate as a key, a huge integer and trailing garbage.
    nested_entry = {"a": {"b": {"c": {"d": {"e": {"f": [{"g": 1}]}}}}}}
    bodies = [
        '[{"id":1,"\\ud83d":2}, 7]',
        json.dumps([{"id": 10**1200, "\ud83d": None}, {"id": "x"}]),
        json.dumps([nested_entry, nested_entry]),
        '[{"id":1}],"end of document"] junk',
    ]
    files = [
        {
            "object_key": f"raw/PL/{index}.json",
            "landed_at": utc_timestamp("2025-03-01"),
            "body": body,
        }
        for index, body in enumerate(bodies)
    ]
    verdicts = [row[2:4] for row in ask("raw_file_audit", raw_files=files)]
    assert verdicts == [("loaded", 2)] * 3 + [("malformed", 0)]
    assert [row[:4] for row in ask("raw_schema_census", raw_files=files)] == [
        ("?", "null", 1, 1),
        ("?", "number", 1, 1),
        *[("a.b.c.d.e"[:length], "object", 2, 1) for length in (1, 3, 5, 7, 9)],
        ("a.b.c.d.e.f", "array", 2, 1),
        ("id", "number", 2, 2),
        ("id", "string", 1, 1),
    ]
