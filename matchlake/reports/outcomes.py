"""Home-win rates by competition, season and referee."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    get,
    grouping_id,
    lit,
    try_divide,
)

from matchlake.curation.versions import get_current_matches
from matchlake.functions.matches import result_is, result_of
from matchlake.functions.numbers import percentage, round_half_away, totals
from matchlake.operators.ordered import add_row_numbers
from matchlake.operators.selection import finished
from matchlake.scratch import materialize


def _result_counts(total_alias: str) -> list[Column]:
    return [
        count("*").alias(total_alias),
        count_if(result_is("H")).alias("home_wins"),
        count_if(result_is("A")).alias("away_wins"),
        count_if(result_is("D")).alias("draws"),
    ]


def home_advantage(matches: DataFrame) -> DataFrame:
    """Compute result counts and percentages per competition, ranked by home-win percentage."""
    pct_to_count_column = {
        "home_win_pct": "home_wins",
        "away_win_pct": "away_wins",
        "draw_pct": "draws",
    }
    percentages = {
        pct_column: round_half_away(percentage(count_column, "total_matches"), 1)
        for pct_column, count_column in pct_to_count_column.items()
    }
    report = (
        finished(matches, ["result"])
        .groupBy("competition")
        .agg(*_result_counts("total_matches"))
        .withColumns(percentages)
    )
    return add_row_numbers(
        report, [desc("home_win_pct"), asc_nulls_last("competition")], "rank"
    )


def home_advantage_rollup(matches: DataFrame) -> DataFrame:
    """Compute result percentages by league and season, with totals; ``level`` is the grouping level."""
    levels = lit(["league_season", "league", "season", "total"])
    return (
        finished(matches, ["result"])
        .groupBy("league_code", "season")
        .agg(*_result_counts("n_matches"))
        .cube("league_code", "season")
        .agg(
            get(levels, grouping_id().cast("int")).alias("level"),
            *totals("n_matches", "home_wins", "draws", "away_wins"),
        )
        .select(
            "level",
            "league_code",
            "season",
            "n_matches",
            percentage("home_wins", "n_matches").alias("home_win_pct"),
            percentage("draws", "n_matches").alias("draw_pct"),
            percentage("away_wins", "n_matches").alias("away_win_pct"),
        )
    )


def referee_report(matches: DataFrame) -> DataFrame:
    """Compare each referee's home-win percentage and goals per match with the league averages."""

    def build_rate_columns(prefix: str) -> list[Column]:
        return [
            percentage("home_wins", "n_matches").alias(f"{prefix}home_win_pct"),
            try_divide("goals", "n_scored").alias(f"{prefix}avg_goals"),
        ]

    per_referee = materialize(
        finished(matches, ["result"])
        .groupBy("league_code", "referee")
        .agg(
            count("*").alias("n_matches"),
            count_if(result_is("H")).alias("home_wins"),
            F.sum("total_goals").alias("goals"),
            count("total_goals").alias("n_scored"),
        )
    )
    per_league = (
        per_referee.groupBy("league_code")
        .agg(*totals("n_matches", "home_wins", "goals", "n_scored"))
        .select("league_code", *build_rate_columns("league_"))
    )
    return (
        per_referee.filter("referee IS NOT NULL")
        .select("league_code", "referee", "n_matches", *build_rate_columns(""))
        .join(per_league, "league_code")
    )


def half_time_turnarounds(raw_matches: DataFrame) -> DataFrame:
    """Compute the distribution of full-time results per league and half-time result.

    The match table omits the half-time score, so this uses the current version of each raw match.
    ``share_pct`` sums to 100 within each league and half-time result.
    """
    half_time_result = result_of(
        col("score.half_time.home"), col("score.half_time.away")
    )
    current_matches = get_current_matches(
        raw_matches.withColumn("half_time_result", half_time_result),
        ["half_time_result"],
    )
    # Each window partition has at most three rows, one per full-time result.
    half_time_window = Window.partitionBy("league_code", "half_time_result")
    return (
        finished(current_matches, ["half_time_result", "result"])
        .groupBy("league_code", "half_time_result", "result")
        .agg(count("*").alias("n_matches"))
        .withColumn(
            "share_pct",
            col("n_matches") * 100.0 / F.sum("n_matches").over(half_time_window),
        )
    )
