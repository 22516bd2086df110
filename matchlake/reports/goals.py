"""Top-scoring teams and scoring trends by week and season."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count_distinct,
    desc,
    ntile,
    row_number,
    try_divide,
    when,
)

from matchlake.curation.versions import get_current_matches
from matchlake.functions.dates import iso_week_columns, utc_midnight, week_monday
from matchlake.functions.matches import COMPETITION_SEASON
from matchlake.functions.numbers import round_half_away, total, totals
from matchlake.operators.reshape import appearances
from matchlake.operators.scopes import expand_scopes
from matchlake.operators.selection import finished
from matchlake.operators.top import top_n_per_group

ROUND_ORDER = ("competition", "season", "round_week")


def top_scorers(matches: DataFrame, count: int = 10) -> DataFrame:
    """Return the teams with the most goals, home and away, across all leagues and seasons.

    Appearances with null goals are excluded. Null team names are grouped as a single team.
    """
    order = [desc("total_goals_scored"), asc_nulls_last("team")]
    top_teams = (
        appearances(finished(matches))
        .filter("goals_for IS NOT NULL")
        .groupBy("team")
        .agg(
            F.sum("goals_for").cast("double").alias("total_goals_scored"),
            F.count("*").alias("matches_played"),
            round_half_away(F.sum("goals_for") / F.count("*"), 2).alias(
                "goals_per_game"
            ),
        )
        .orderBy(*order)
        .limit(count)
    )
    rank = row_number().over(Window.orderBy(*order)).cast("bigint")
    return top_teams.select(rank.alias("rank"), "*")


def goals_per_round(matches: DataFrame) -> DataFrame:
    """Aggregate goals by competition, season and round, using calendar weeks as a proxy for rounds."""
    return (
        finished(matches, ["total_goals"])
        .groupBy("competition", "season", week_monday("match_date").alias("round_week"))
        .agg(
            F.count("*").alias("matches_in_round"),
            F.sum("total_goals").alias("goals_in_round"),
            round_half_away(F.sum("total_goals") / F.count("*"), 2).alias(
                "avg_goals_per_match"
            ),
            F.max("total_goals").alias("max_goals_in_match"),
            F.min("total_goals").alias("min_goals_in_match"),
        )
        .withColumn("season", col("season").cast("string"))
        .withColumn("round_week", utc_midnight("round_week"))
    )


def goals_per_matchday(raw_matches: DataFrame) -> DataFrame:
    """Aggregate goals by the provider's matchday, so postponed matches count in their original round."""
    group_keys = ["competition_id", "season", "matchday"]
    current_matches = get_current_matches(
        raw_matches.withColumn("competition_id", col("competition.id")),
        ["competition_id", "matchday"],
    )
    return (
        finished(current_matches, [*group_keys, "total_goals"])
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("n_matches"),
            F.sum("total_goals").alias("goals"),
            avg("total_goals").alias("avg_goals"),
            F.max("total_goals").alias("max_goals"),
            F.min("total_goals").alias("min_goals"),
            count_distinct(week_monday("match_date")).alias("n_weeks"),
        )
    )


def weekly_goals(matches: DataFrame) -> DataFrame:
    """Count finished matches with a score and average their goals, per scope and ISO week."""
    per_league = _goals_by_week(finished(matches, ["match_date"]), ["league_code"])
    return (
        expand_scopes(per_league)
        .groupBy("scope", "week")
        .agg(*totals("n_matches", "goals"))
        .select(
            "scope",
            *iso_week_columns("week"),
            "n_matches",
            try_divide("goals", "n_matches").alias("avg_goals"),
        )
    )


def peak_week(matches: DataFrame) -> DataFrame:
    """Return the week with the most goals per match in each scope; ties go to the earliest week."""
    scored_weeks = weekly_goals(matches.filter("total_goals IS NOT NULL"))
    return top_n_per_group(
        scored_weeks, ["scope"], [desc("avg_goals"), "iso_year", "iso_week"], 1
    )


def season_phase_goals(matches: DataFrame) -> DataFrame:
    """Compare scoring in the first half (rounded up) of each season's playing weeks with the rest."""
    scored_matches = finished(
        matches, [*COMPETITION_SEASON, "match_date", "total_goals"]
    )
    # Window partitions stay small: one row per week, regardless of the number of matches.
    season_window = Window.partitionBy(*COMPETITION_SEASON).orderBy("week")
    phases = {"early": col("half") == 1, "late": col("half") == 2}
    match_counts = {
        phase: total(when(condition, col("n_matches")))
        for phase, condition in phases.items()
    }
    goal_totals = {
        phase: F.sum(when(condition, col("goals")))
        for phase, condition in phases.items()
    }
    return (
        _goals_by_week(scored_matches, list(COMPETITION_SEASON))
        .withColumn("half", ntile(2).over(season_window))
        .groupBy(*COMPETITION_SEASON)
        .agg(
            F.count("*").alias("n_weeks"),
            *[match_counts[phase].alias(f"{phase}_matches") for phase in phases],
            *[
                try_divide(goal_totals[phase], match_counts[phase]).alias(
                    f"{phase}_avg_goals"
                )
                for phase in phases
            ],
        )
    )


def _goals_by_week(matches: DataFrame, group_keys: list[str]) -> DataFrame:
    return matches.groupBy(*group_keys, week_monday("match_date").alias("week")).agg(
        F.count("total_goals").alias("n_matches"), F.sum("total_goals").alias("goals")
    )
