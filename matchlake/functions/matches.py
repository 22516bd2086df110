"""Constants and column expressions for match statuses, results, points and sort order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc_nulls_first,
    expr,
    lit,
    when,
)

from matchlake.schemas import MATCH_COLUMNS

FINISHED = "FINISHED"
SIDES = ("home", "away")
OTHER_SIDE = {"home": "away", "away": "home"}

# Home win, draw and away win. The index of each result is its class label in the models.
RESULTS = ("H", "D", "A")

POINTS_FOR_WIN = 3
POINTS_FOR_DRAW = 1

# Key columns that identify a season of a competition.
COMPETITION_SEASON = ("league_code", "competition", "season")


def is_finished() -> Column:
    """Return whether the status is exactly FINISHED."""
    return col("status") == FINISHED


def has_two_teams() -> Column:
    """Return whether the home and away teams differ, or null if either is null."""
    return col("home_team") != col("away_team")


def result_is(result: str) -> Column:
    """Return whether the match result equals ``result``, one of ``RESULTS``."""
    return col("result") == result


def result_of(home_goals: Column, away_goals: Column) -> Column:
    """Derive 'H', 'D' or 'A' from the goal counts alone; null if either is null."""
    return (
        when(home_goals > away_goals, "H")
        .when(home_goals == away_goals, "D")
        .when(home_goals < away_goals, "A")
    )


def _map_result(side: str, win: str | int, draw: str | int, loss: str | int) -> Column:
    home_win, away_win = (win, loss) if side == "home" else (loss, win)
    return expr(
        f"CASE result WHEN 'H' THEN {home_win!r} WHEN 'D' THEN {draw!r} "
        f"WHEN 'A' THEN {away_win!r} END"
    )


def outcome_for(side: str) -> Column:
    """Return the outcome for ``side`` as 'W', 'D' or 'L', or null if there is no result."""
    return _map_result(side, "W", "D", "L")


def points_for(side: str) -> Column:
    """Return the points earned by ``side``, or null if there is no result."""
    return _map_result(side, POINTS_FOR_WIN, POINTS_FOR_DRAW, 0).cast("bigint")


def time_order(matches: DataFrame, newest_first: bool = False) -> list[Column]:
    """Return deterministic sort keys: kick-off time, match ID, then the other match columns.

    Nulls sort last in ascending order, and only identical rows tie. Columns missing from
    ``matches`` are skipped.
    """
    available_columns = set(matches.columns)
    sort_columns = dict.fromkeys(["match_date", "match_id", *MATCH_COLUMNS])
    direction = desc_nulls_first if newest_first else asc_nulls_last
    return [direction(name) for name in sort_columns if name in available_columns]


def time_position(matches: DataFrame) -> Column:
    """Scale the kick-off time to a value in [-1, 1] that is non-decreasing in ``time_order``."""
    kick_off = col("match_date") if "match_date" in matches.columns else lit(None)
    return coalesce(kick_off.cast("timestamp").cast("double") / 2**44, lit(1.0))
