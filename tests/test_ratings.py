"""Compare ratings and team groups with single-machine reference implementations."""

from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from matchlake.definitions import render_definition
from matchlake.ratings import queries
from tests.building import write_data_folder, match
from tests.comparing import assert_same_rows, records, run_sql


@pytest.fixture(scope="module")
def pools_dir(tmp_path_factory) -> str:
    """Write a skewed league (one large pool, three small) and a small league reusing team names."""
    rng = Random(5)
    pools = [
        ("PL", "ABCDEFGH", 1500),
        ("PL", "IJK", 20),
        ("PL", "LM", 9),
        ("PL", "NO", 1),
    ]
    rows = [
        match(
            rng.randrange(1, 60),
            *rng.sample(teams, 2),
            *rng.choices(range(3), k=2),
            league_code=league,
        )
        for league, teams, n_matches in [*pools, ("SA", "ABI", 12)]
        for _ in range(n_matches)
    ]
    return write_data_folder(tmp_path_factory.mktemp("pools"), curated_matches=rows)


@pytest.fixture(
    params=[("sample_dir", 50_000), ("awkward_dir", 50_000), ("pools_dir", 25)]
)
def folder(request, max_group_rows) -> str:
    """Set the row limit per group and return the data folder for each case.

    The last case splits a league into pools, one of which is still too large for a single task.
    """
    fixture_name, row_limit = request.param
    max_group_rows(row_limit)
    return request.getfixturevalue(fixture_name)


def read_valid_games(folder: str, *extra_required: str) -> list[dict]:
    rows = records(run_sql(folder, render_definition("finished_matches")))
    required = ("home_team", "away_team", *extra_required)
    return [
        row
        for row in sorted(rows, key=lambda row: row["finished_no"])
        if row["home_team"] != row["away_team"]
        and all(row[name] is not None for name in required)
    ]


def compute_elo_histories(folder: str) -> dict[tuple[str, str], list[tuple]]:
    """Return the (kick-off time, post-game rating) history for each (league, team)."""
    ratings = defaultdict(lambda: 1500.0)
    histories = defaultdict(list)
    for game in read_valid_games(folder, "result", "match_date"):
        home, away = (
            (game["league_code"], game[side]) for side in ("home_team", "away_team")
        )
        expected_score = 1 / (1 + 10 ** ((ratings[away] - ratings[home] - 60) / 400))
        delta = 20 * ("ADH".index(game["result"]) / 2 - expected_score)
        ratings[home], ratings[away] = ratings[home] + delta, ratings[away] - delta
        for team in (home, away):
            histories[team].append((game["match_date"], ratings[team]))
    return histories


def test_elo_ratings_match_sequential_reference(spark, folder):
    rows = [
        {
            "league_code": league,
            "team": team,
            "played": len(history),
            "rating": history[-1][1],
        }
        for (league, team), history in compute_elo_histories(folder).items()
    ]
    assert_same_rows(
        queries.elo_ratings(spark, folder), pa.Table.from_pylist(rows), 1e-11
    )


def test_match_features_use_only_games_before_kick_off(spark, folder):
    histories = compute_elo_histories(folder)
    actual = queries.elo_match_features(spark, folder).toArrow()
    rows = records(run_sql(folder, "FROM curated_matches"))
    for row in rows:
        for side in ("home", "away"):
            if None not in (team := row[f"{side}_team"], row["match_date"]):
                history = histories[row["league_code"], team]
                prior_ratings = [1500.0] + [
                    elo for ts, elo in history if ts < row["match_date"]
                ]
                row |= {
                    f"{side}_played": len(prior_ratings) - 1,
                    f"{side}_elo": prior_ratings[-1],
                }
        if "home_elo" in row and "away_elo" in row:
            rating_diff = row["away_elo"] - row["home_elo"] - 60
            row["home_expectation"] = 1 / (1 + 10 ** (rating_diff / 400))
    assert_same_rows(actual, pa.Table.from_pylist(rows, actual.schema), 1e-10)


def test_adjusted_ratings_match_direct_linear_solve(spark, folder):
    games_by_season, rows = defaultdict(list), []
    for game in read_valid_games(folder, "result", "season"):
        games_by_season[game["league_code"], game["season"]].append(game)
    for (league, season), games in games_by_season.items():
        teams = sorted(
            {game[side] for game in games for side in ("home_team", "away_team")}
        )
        game_counts, win_counts = np.zeros((2, len(teams), len(teams)), dtype=int)
        for game in games:
            home = teams.index(game["home_team"])
            away = teams.index(game["away_team"])
            game_counts[[home, away], [away, home]] += 1
            win_counts[[home, away], [away, home]] += [
                game["result"] == "H",
                game["result"] == "A",
            ]
        played = game_counts.sum(1)
        won = win_counts.sum(1)
        lost = win_counts.sum(0)
        ratings = np.linalg.solve(
            np.diag(2 + played) - game_counts, 1 + (won - lost) / 2
        )
        metrics = {"played": played, "won": won, "lost": lost, "rating": ratings}
        metrics["opponent_rating"] = game_counts @ ratings / played
        rows += [
            {"league_code": league, "season": season, "team": team}
            | {name: column[index].item() for name, column in metrics.items()}
            for index, team in enumerate(teams)
        ]
    assert_same_rows(
        queries.schedule_adjusted_ratings(spark, folder), pa.Table.from_pylist(rows)
    )


def test_team_groups_match_reference_connected_components(spark, folder):
    games = read_valid_games(folder)
    group_by_team = {}
    for game in games:
        home, away = game["home_team"], game["away_team"]
        merged = group_by_team.get(home, {home}) | group_by_team.get(away, {away})
        group_by_team.update(dict.fromkeys(merged, merged))
    rows = [
        {
            "team": team,
            "group_name": min(group),
            "group_size": len(group),
            "n_leagues": len(
                {game["league_code"] for game in games if game["home_team"] in group}
            ),
        }
        for team, group in group_by_team.items()
    ]
    assert_same_rows(
        queries.connected_team_groups(spark, folder), pa.Table.from_pylist(rows)
    )
