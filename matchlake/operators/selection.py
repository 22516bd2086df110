"""Filters and projections on the match table. All are pushed down to the Parquet scan."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from matchlake.functions.dates import utc_midnight
from matchlake.functions.matches import SIDES, is_finished
from matchlake.operators.scopes import ALL_LEAGUES


def filter_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows where all ``cols`` are non-null. Unlike ``dropna``, this is pushed down."""
    if not cols:
        return df
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in cols))


def finished(matches: DataFrame, required_cols: Sequence[str] = ()) -> DataFrame:
    """Keep finished matches where all ``required_cols`` are non-null."""
    return filter_not_null(matches.filter(is_finished()), required_cols)


def drop_detail_columns(matches: DataFrame) -> DataFrame:
    """Drop the referee and venue to reduce row size before sorting matches chronologically.

    They only break ties between rows with the same kick-off, ID, teams, goals and result, so
    calculations on those columns are unaffected.
    """
    return matches.drop("referee", "venue")


def filter_by_league(matches: DataFrame, league_code: str | None) -> DataFrame:
    """Keep one league's matches. No-op for None, ``ALL_LEAGUES`` or a missing league column."""
    if league_code in (None, ALL_LEAGUES) or "league_code" not in matches.columns:
        return matches
    return matches.filter(col("league_code") == league_code)


def filter_by_scope(df: DataFrame, league_code: str | None) -> DataFrame:
    """Keep rows scoped to one league or to ``ALL_LEAGUES``. None keeps every scope."""
    return df if league_code is None else df.filter(col("scope") == league_code)


def filter_by_team(matches: DataFrame, team: str, side: str | None = None) -> DataFrame:
    """Keep a team's 'home' or 'away' matches, or all its matches if ``side`` is 'both' or None."""
    if side in (None, "both"):
        return matches.filter((col("home_team") == team) | (col("away_team") == team))
    if side not in SIDES:
        raise ValueError(f"side must be 'both' or one of {SIDES}, not {side!r}")
    return matches.filter(col(f"{side}_team") == team)


def filter_by_competition_dates(
    matches: DataFrame, competition_code: str, start_date: date, end_date: date
) -> DataFrame:
    """Keep one competition's matches from ``start_date`` to ``end_date`` (UTC, inclusive)."""
    kick_off = col("match_date")
    return matches.filter(
        (col("competition_code") == competition_code)
        & (kick_off >= utc_midnight(lit(start_date)))
        & (kick_off < utc_midnight(lit(end_date + timedelta(days=1))))
    )
