"""Team-level and head-to-head reports."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    greatest,
    lag,
    lit,
    max_by,
    sort_array,
    struct,
)

from matchlake.functions.matches import has_two_teams, time_order
from matchlake.functions.numbers import null_to_zero, total
from matchlake.operators.ordered import OrderedGroups
from matchlake.operators.reshape import appearances
from matchlake.operators.selection import (
    finished,
    filter_by_team,
    filter_not_null,
    drop_detail_columns,
)


def build_match_log(matches: DataFrame) -> DataFrame:
    """Return two rows per finished match, one from each team's perspective."""
    return appearances(finished(matches)).select(
        "match_id",
        "match_date",
        "league_code",
        "season",
        "side",
        "team",
        "opponent",
        "goals_for",
        "goals_against",
        "outcome",
        "points",
    )


def team_results(matches: DataFrame, team: str | None, side: str = "both") -> DataFrame:
    """Return a team's finished matches with chronological numbers and running points per side."""
    match_log = appearances(
        finished(filter_by_team(drop_detail_columns(matches), team, side))
    )
    team_log = match_log.filter(
        (col("team") == team) & lit(side).isin("both", col("side"))
    )
    return (
        OrderedGroups.of(team_log, ["side"], time_order(team_log))
        .numbered("match_no")
        .running(F.sum, points_so_far=null_to_zero("points"))
        .rows()
        .select(
            *(
                "team",
                "side",
                "match_no",
                "match_id",
                "match_date",
                "competition",
                "season",
            ),
            *("opponent", "goals_for", "goals_against", "outcome", "points_so_far"),
        )
    )


def division_moves(matches: DataFrame, tiers: DataFrame) -> DataFrame:
    """Return division changes between consecutive seasons, excluding known same-tier moves.

    A team's division is the competition in which it has the most matches that season, played or
    not, with ties broken alphabetically. Each move is labeled 'promoted', 'relegated' or, if
    either tier is missing, 'unknown'.
    """
    team_keys = ["league_code", "team"]
    divisions = (
        filter_not_null(appearances(matches), ["team", "competition", "season"])
        .groupBy(*team_keys, "season", "competition")
        .count()
        .groupBy(*team_keys, "season")
        .agg(
            F.min(struct(-col("count"), "competition"))["competition"].alias(
                "competition"
            )
        )
        .join(tiers, ["league_code", "competition"], "left")
    )
    # Each window partition has only one row per season.
    previous_division = lag(struct("season", "competition", "tier")).over(
        Window.partitionBy(*team_keys).orderBy("season")
    )
    return (
        divisions.withColumn("before", previous_division)
        .filter(
            "try_add(before.season, 1) = season AND before.competition <> competition"
        )
        .filter("(before.tier = tier) IS NOT TRUE")
        .selectExpr(
            *team_keys,
            "season",
            "before.competition AS from_competition",
            "competition AS to_competition",
            "before.tier AS from_tier",
            "tier AS to_tier",
            "CASE WHEN tier < before.tier THEN 'promoted' WHEN tier > before.tier THEN 'relegated'"
            " ELSE 'unknown' END AS move",
        )
    )


def team_directory(matches: DataFrame, crests: DataFrame) -> DataFrame:
    """Return one row per team with its leagues, season range and crest.

    Only teams with ``has_home_match`` can be selected for a prediction.
    """
    return (
        appearances(finished(matches))
        .filter("team IS NOT NULL")
        .groupBy("team", "league_code")
        .agg(
            F.min("season").alias("first_season"),
            F.max("season").alias("last_season"),
            bool_or(col("side") == "home").alias("has_home_match"),
        )
        .groupBy("team")
        .agg(
            sort_array(collect_list("league_code")).alias("leagues"),
            F.min("first_season").alias("first_season"),
            F.max("last_season").alias("last_season"),
            bool_or("has_home_match").alias("has_home_match"),
        )
        .join(crests, "team", "left")
    )


def head_to_head(matches: DataFrame) -> DataFrame:
    """Return the all-time record of each pair of teams that have met; ``team_a`` sorts first."""
    return (
        appearances(finished(matches, ["result"]))
        .filter("team < opponent")
        .groupBy(col("team").alias("team_a"), col("opponent").alias("team_b"))
        .agg(
            count("*").alias("meetings"),
            expr("count_if(outcome = 'W') AS wins_a"),
            expr("count_if(outcome = 'D') AS draws"),
            expr("count_if(outcome = 'L') AS wins_b"),
            total("goals_for").alias("goals_a"),
            total("goals_against").alias("goals_b"),
            F.max("match_date").alias("last_meeting"),
        )
    )


def team_streaks(matches: DataFrame) -> DataFrame:
    """Return each team's longest win, unbeaten and loss streaks, current streak and recent form.

    The streak length at any match is the number of games since the last streak-breaking result,
    so it can be computed from running maxima alone.
    """

    def build_form_columns(window: WindowSpec) -> dict[str, Column]:
        previous_outcomes = [
            lag("outcome", offset).over(window) for offset in (4, 3, 2, 1)
        ]
        return {"last_five": concat_ws("", *previous_outcomes, "outcome")}

    valid_matches = finished(matches, ["result", "match_date"]).filter(has_two_teams())
    match_log = appearances(drop_detail_columns(valid_matches))
    outcome_game_numbers = {
        f"last_{name}": expr(f"if(outcome = '{outcome}', game_no, 0)")
        for name, outcome in (("win", "W"), ("draw", "D"), ("loss", "L"))
    }
    streaks = (
        OrderedGroups.of(match_log, ["team"], time_order(match_log))
        .numbered("game_no")
        .looking_back(4, build_form_columns)
        .running(F.max, **outcome_game_numbers)
        .rows()
        .selectExpr(
            "*",
            "game_no - greatest(last_draw, last_loss) AS wins",
            "game_no - greatest(last_win, last_loss) AS draws",
            "game_no - greatest(last_win, last_draw) AS losses",
            "game_no - last_loss AS unbeaten",
        )
    )
    return streaks.groupBy("team").agg(
        count("*").alias("played"),
        F.max("wins").alias("longest_wins"),
        F.max("unbeaten").alias("longest_unbeaten"),
        F.max("losses").alias("longest_losses"),
        max_by(greatest("wins", "draws", "losses"), "game_no").alias("current_run"),
        max_by("last_five", "game_no").alias("last_five"),
    )
