"""Report queries over the tables in a data directory.

Stored reports are written to ``result_folder``, which defaults to a new path in the shared scratch
directory. Passing ``league`` restricts a query's input and output to that league; 'All' returns
only the cross-league aggregates.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from matchlake.functions.matches import SIDES
from matchlake.operators.selection import (
    filter_by_competition_dates,
    filter_by_league,
    filter_by_scope,
)
from matchlake.reports import goals, leagues, outcomes, schedule, standings, teams
from matchlake.scratch import new_scratch_path
from matchlake.sources.tables import read_matches, read_table, store_report


def top_scorers(
    spark: SparkSession, data_dir: str, result_folder: str | None = None
) -> DataFrame:
    """Write and return the report of the ten highest-scoring teams."""
    report = goals.top_scorers(read_matches(spark, data_dir))
    return store_report(
        report, result_folder or new_scratch_path(spark, "reports"), "top_scorers"
    )


def home_advantage(
    spark: SparkSession, data_dir: str, result_folder: str | None = None
) -> DataFrame:
    """Write and return the report of result percentages per competition."""
    report = outcomes.home_advantage(read_matches(spark, data_dir))
    return store_report(
        report, result_folder or new_scratch_path(spark, "reports"), "home_advantage"
    )


def goals_per_round(
    spark: SparkSession, data_dir: str, result_folder: str | None = None
) -> DataFrame:
    """Write and return the goals report, grouped and sorted by competition, season and week."""
    report = goals.goals_per_round(read_matches(spark, data_dir))
    output_dir = result_folder or new_scratch_path(spark, "reports")
    return store_report(report, output_dir, "goals_per_round", goals.ROUND_ORDER)


def goals_per_matchday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return goals per provider matchday, using the current version of each raw match."""
    return goals.goals_per_matchday(read_table(spark, data_dir, "raw_matches"))


def weekly_goals(
    spark: SparkSession, data_dir: str, league: str | None = None
) -> DataFrame:
    """Return goals per match by ISO week, per league and overall."""
    matches = filter_by_league(read_matches(spark, data_dir), league)
    return filter_by_scope(goals.weekly_goals(matches), league)


def peak_week(
    spark: SparkSession, data_dir: str, league: str | None = None
) -> DataFrame:
    """Return the week with the most goals per match, for each league and overall."""
    matches = filter_by_league(read_matches(spark, data_dir), league)
    return filter_by_scope(goals.peak_week(matches), league)


def season_phase_goals(
    spark: SparkSession, data_dir: str, league: str | None = None
) -> DataFrame:
    """Compare scoring in the first and second half of each season."""
    return goals.season_phase_goals(
        filter_by_league(read_matches(spark, data_dir), league)
    )


def overview_kpis(
    spark: SparkSession, data_dir: str, league: str | None = None
) -> DataFrame:
    """Return the dashboard KPIs, which are all zero if no matches have been exported yet."""
    matches = filter_by_league(read_matches(spark, data_dir, missing_ok=True), league)
    return filter_by_scope(leagues.overview_kpis(matches), league)


def league_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return match and goal totals per league, with league names and dashboard order."""
    league_names = read_table(spark, data_dir, "league_names")
    return leagues.league_summary(read_matches(spark, data_dir), league_names)


def home_advantage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return home advantage by league and season, with subtotals."""
    return outcomes.home_advantage_rollup(read_matches(spark, data_dir))


def referee_report(
    spark: SparkSession, data_dir: str, league: str | None = None
) -> DataFrame:
    """Compare each referee's metrics with the league averages."""
    return outcomes.referee_report(
        filter_by_league(read_matches(spark, data_dir), league)
    )


def half_time_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of full-time results per league and half-time result."""
    return outcomes.half_time_turnarounds(read_table(spark, data_dir, "raw_matches"))


def standings_board(
    spark: SparkSession, data_dir: str, league: str | None = None
) -> DataFrame:
    """Return ranked standings with crests, per league and overall."""
    crests = read_table(spark, data_dir, "team_crests")
    matches = filter_by_league(read_matches(spark, data_dir), league)
    return filter_by_scope(standings.standings_board(matches, crests), league)


def standings_home_away(
    spark: SparkSession, data_dir: str, league: str | None = None
) -> DataFrame:
    """Return ranked home-only and away-only standings, per league and overall."""
    matches = filter_by_league(read_matches(spark, data_dir), league)
    return filter_by_scope(standings.scoped_standings(matches, SIDES), league)


def standings_per_90(
    spark: SparkSession, data_dir: str, league: str | None = None
) -> DataFrame:
    """Return each team's goals per match played, for all, home and away matches."""
    matches = filter_by_league(read_matches(spark, data_dir), league)
    return filter_by_scope(standings.standings_per_90(matches), league)


def top_attacks(
    spark: SparkSession, data_dir: str, league: str | None = None
) -> DataFrame:
    """Return the ten highest-scoring teams in each standings view."""
    matches = filter_by_league(read_matches(spark, data_dir), league)
    return filter_by_scope(standings.top_attacks(matches), league)


def season_standings(
    spark: SparkSession, data_dir: str, league: str | None = None
) -> DataFrame:
    """Return the standings for each competition and season."""
    return standings.season_standings(
        filter_by_league(read_matches(spark, data_dir), league)
    )


def season_champions(
    spark: SparkSession, data_dir: str, league: str | None = None
) -> DataFrame:
    """Return the champion or current leader of each competition and season."""
    return standings.season_champions(
        filter_by_league(read_matches(spark, data_dir), league)
    )


def standings_progression(
    spark: SparkSession, data_dir: str, league: str | None = None
) -> DataFrame:
    """Return each season's standings after every playing week."""
    return standings.standings_progression(
        filter_by_league(read_matches(spark, data_dir), league)
    )


def team_appearances(
    spark: SparkSession, data_dir: str, league: str | None = None
) -> DataFrame:
    """Return each team's log of finished matches."""
    return teams.build_match_log(
        filter_by_league(read_matches(spark, data_dir), league)
    )


def team_results(
    spark: SparkSession,
    data_dir: str,
    league: str = "PL",
    team: str | None = None,
    side: str = "both",
) -> DataFrame:
    """Return a team's home or away results with cumulative points; defaults to the league leader."""
    matches = filter_by_league(read_matches(spark, data_dir), league)
    return teams.team_results(
        matches, standings.get_leader(matches) if team is None else team, side
    )


def division_moves(
    spark: SparkSession, data_dir: str, league: str | None = None
) -> DataFrame:
    """Return promotions and relegations between consecutive seasons."""
    tiers = read_table(spark, data_dir, "competition_tiers")
    return teams.division_moves(
        filter_by_league(read_matches(spark, data_dir), league), tiers
    )


def team_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per team, with its leagues, seasons and crest."""
    crests = read_table(spark, data_dir, "team_crests")
    return teams.team_directory(read_matches(spark, data_dir), crests)


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time record for each pair of teams that have played each other."""
    return teams.head_to_head(read_matches(spark, data_dir))


def team_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's longest and current result streaks."""
    return teams.team_streaks(read_matches(spark, data_dir))


def match_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all matches with row numbers in chronological order."""
    return schedule.build_timeline(read_matches(spark, data_dir))


def calendar_gaps(
    spark: SparkSession, data_dir: str, league: str | None = None
) -> DataFrame:
    """Return the ranges of consecutive weeks in which a competition played no matches."""
    return schedule.calendar_gaps(
        filter_by_league(read_matches(spark, data_dir), league)
    )


def matches_in_date_range(
    spark: SparkSession,
    data_dir: str,
    competition_code: str = "PL",
    start_date: date = date(2024, 8, 10),
    end_date: date = date(2024, 12, 28),
) -> DataFrame:
    """Return the matches for a competition code between two UTC dates, inclusive."""
    return filter_by_competition_dates(
        read_matches(spark, data_dir), competition_code, start_date, end_date
    )
