"""League standings for any grouping of matches.

A match counts once for each side. A match with a null result does not count as played, but any
non-null goals are still included.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lag,
    lit,
    map_from_entries,
    row_number,
    struct,
    try_divide,
    when,
)

from matchlake.functions.dates import week_monday
from matchlake.functions.matches import (
    COMPETITION_SEASON,
    POINTS_FOR_DRAW,
    POINTS_FOR_WIN,
)
from matchlake.functions.numbers import null_to_zero, round_half_even, totals
from matchlake.operators.ordered import rank_within
from matchlake.operators.reshape import appearances
from matchlake.operators.scopes import expand_scopes
from matchlake.operators.selection import finished, filter_by_scope, filter_not_null
from matchlake.operators.sizing import split_by_group_size
from matchlake.operators.top import top_n_per_group
from matchlake.scratch import materialize
from matchlake.session import shuffle_partitions

# Standings can cover all of a team's matches, home matches only or away matches only.
VIEWS = ("both", "home", "away")

# Additive metrics, from which the other standings columns are derived.
TALLY_COLUMNS = ("won", "drawn", "lost", "goals_for", "goals_against")

N_TOP_ATTACKS = 10

_SEASON_WEEK_KEYS = (*COMPETITION_SEASON, "round_week")
_PROGRESS_COLUMNS = ("played", "points", "goals_for", "goal_diff")


def standings_sort_order() -> list[Column]:
    """Return the sort order: points, goal difference and goals scored descending, then team name."""
    return [desc("points"), desc("goal_diff"), desc("goals_for"), asc("team")]


def aggregate_tallies(
    matches: DataFrame, group_keys: Sequence[Column | str]
) -> DataFrame:
    """Aggregate ``TALLY_COLUMNS`` of finished matches by ``group_keys`` and team, keeping null teams."""
    return (
        appearances(finished(matches))
        .groupBy(*group_keys, "team")
        .agg(
            expr("count_if(outcome = 'W') AS won"),
            expr("count_if(outcome = 'D') AS drawn"),
            expr("count_if(outcome = 'L') AS lost"),
            *totals("goals_for", "goals_against"),
            F.count("*").alias("appearances"),
        )
    )


def standings_from_tallies(tallies: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Derive the standard standings columns from ``TALLY_COLUMNS``."""
    return tallies.selectExpr(
        *group_keys,
        "team",
        "won + drawn + lost AS played",
        *TALLY_COLUMNS,
        "goals_for - goals_against AS goal_diff",
        f"{POINTS_FOR_WIN} * won + {POINTS_FOR_DRAW} * drawn AS points",
    )


def unranked_standings(matches: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Return one standings row per ``group_keys`` group and non-null team."""
    return standings_from_tallies(
        aggregate_tallies(matches, group_keys), group_keys
    ).filter("team IS NOT NULL")


def standings(matches: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Compute ranked standings per ``group_keys`` group, or over all matches if no keys are given."""
    return _rank_standings(unranked_standings(matches, group_keys), group_keys)


def _rank_standings(standings_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    metric_columns = standings_df.columns[len(group_keys) + 1 :]
    return rank_within(standings_df, group_keys, standings_sort_order()).select(
        *group_keys, "team", "rank", *metric_columns
    )


def season_standings(matches: DataFrame) -> DataFrame:
    """Compute ranked standings for each competition and season."""
    return standings(filter_not_null(matches, COMPETITION_SEASON), COMPETITION_SEASON)


def unranked_scoped_standings(
    matches: DataFrame, views: Sequence[str] = VIEWS
) -> DataFrame:
    """Compute unranked standings by scope and view (the ``side`` column), across all seasons.

    Every team in a scope appears in each view, with zeros if it never played on that side.
    """
    per_side = aggregate_tallies(
        matches, ["league_code", col("side").alias("played_at")]
    )
    in_view = expr("side IN ('both', played_at)")
    tallies = (
        expand_scopes(per_side.filter("team IS NOT NULL"))
        .withColumn("side", explode(lit(list(views))))
        .groupBy("scope", "side", "team")
        .agg(
            *[
                F.sum(when(in_view, col(name)).otherwise(0)).alias(name)
                for name in TALLY_COLUMNS
            ]
        )
    )
    return standings_from_tallies(tallies, ["scope", "side"])


def scoped_standings(matches: DataFrame, views: Sequence[str] = VIEWS) -> DataFrame:
    """Rank ``unranked_scoped_standings`` within each scope and view."""
    return _rank_standings(unranked_scoped_standings(matches, views), ["scope", "side"])


def standings_board(matches: DataFrame, crests: DataFrame) -> DataFrame:
    """Build the dashboard standings, per league and overall, with team crests."""
    standings_df = scoped_standings(matches, ["both"]).drop("side")
    leading_columns = standings_df.columns[:3]
    metric_columns = standings_df.columns[3:]
    return standings_df.join(crests, "team", "left").select(
        *leading_columns, "crest_url", *metric_columns
    )


def standings_per_90(matches: DataFrame) -> DataFrame:
    """Compute goals for, goals against and goal difference per match played, by scope and view."""
    return unranked_scoped_standings(matches).select(
        "scope", "side", "team", "played", "points", *_per_90_rates()
    )


def _per_90_rates() -> list[Column]:
    return [
        round_half_even(try_divide(name, "played"), 2).alias(f"{name}_per_90")
        for name in ("goals_for", "goals_against", "goal_diff")
    ]


def top_attacks(matches: DataFrame, count: int = N_TOP_ATTACKS) -> DataFrame:
    """Return the highest-scoring teams per scope and view, breaking ties by standings rank."""
    return _top_attacks(scoped_standings(matches), count).selectExpr(
        "scope", "side", "attack_rank", "team", "goals_for", "rank AS table_rank"
    )


def _top_attacks(standings_df: DataFrame, count: int) -> DataFrame:
    order = [desc("goals_for"), "rank"]
    return top_n_per_group(standings_df, ["scope", "side"], order, count, "attack_rank")


def standings_page(matches: DataFrame, crests: DataFrame, scope: str) -> DataFrame:
    """Build one scope's ranked standings for each view, with crests, rates and top attack ranks."""
    team_keys = ["scope", "side", "team"]
    standings_df = _rank_standings(
        filter_by_scope(unranked_scoped_standings(matches), scope), ["scope", "side"]
    )
    attack_ranks = _top_attacks(standings_df, N_TOP_ATTACKS).select(
        *team_keys, "attack_rank"
    )
    return (
        standings_df.join(attack_ranks, team_keys, "left")
        .join(crests, "team", "left")
        .select(
            *team_keys,
            "rank",
            "crest_url",
            *standings_df.columns[4:],
            *_per_90_rates(),
            "attack_rank",
        )
    )


def get_leader(matches: DataFrame) -> str | None:
    """Return the top-ranked team across the given matches, or None if the standings are empty."""
    top_row = unranked_standings(matches).orderBy(*standings_sort_order()).first()
    return top_row and top_row.team


def season_champions(matches: DataFrame) -> DataFrame:
    """Return each season's champion or leader, with runner-up, points margin and titles to date."""
    standings_df = unranked_standings(
        filter_not_null(matches, COMPETITION_SEASON), COMPETITION_SEASON
    )
    # Each window partition has at most one row per season.
    champion_window = Window.partitionBy(
        "league_code", "competition", "champion"
    ).orderBy("season")
    return (
        top_n_per_group(
            standings_df, COMPETITION_SEASON, standings_sort_order(), 2, "rank"
        )
        .groupBy(*COMPETITION_SEASON)
        .agg(
            expr("min_by(team, rank) AS champion"),
            expr("max(points) AS points"),
            expr("max(team) FILTER (WHERE rank = 2) AS runner_up"),
            expr("max(points) - max(points) FILTER (WHERE rank = 2) AS margin"),
        )
        .withColumn("titles_so_far", F.count("*").over(champion_window))
    )


def standings_progression(matches: DataFrame) -> DataFrame:
    """Compute each season's standings after every playing week, with weekly rank changes.

    A team appears from the season's first week, even before it has played. A season that passes
    the size check is processed in one partition; a larger one is partitioned by team and by week.
    """
    season_keys = list(COMPETITION_SEASON)
    n_partitions = shuffle_partitions(matches.sparkSession)
    dated_matches = finished(matches, [*season_keys, "match_date"])
    small, large, _ = split_by_group_size(
        dated_matches.withColumn("round_week", week_monday("match_date")), season_keys
    )

    rank = row_number().over(
        Window.partitionBy(*_SEASON_WEEK_KEYS).orderBy(*standings_sort_order())
    )
    team_stats = _collect_team_weekly_stats(
        small.repartition(n_partitions, *season_keys)
    ).join(_collect_season_weeks(small), season_keys)
    ranked_dfs = [
        _running_totals_by_week(team_stats).withColumn("rank", rank.cast("bigint"))
    ]
    if large is not None:
        team_stats = _collect_team_weekly_stats(large).join(
            materialize(_collect_season_weeks(large)), season_keys
        )
        running_totals = _running_totals_by_week(
            team_stats.repartition(n_partitions, *season_keys, "team")
        )
        ranked_dfs.append(
            rank_within(running_totals, _SEASON_WEEK_KEYS, standings_sort_order())
        )
    places_gained = lag("rank").over(_team_week_window()) - col("rank")
    return reduce(
        DataFrame.union,
        [df.withColumn("places_gained", places_gained) for df in ranked_dfs],
    )


def _collect_season_weeks(matches: DataFrame) -> DataFrame:
    """Collect each season's playing weeks into a ``weeks`` array, bounded by the season's length."""
    weeks = matches.select(*_SEASON_WEEK_KEYS).distinct()
    return weeks.groupBy(*COMPETITION_SEASON).agg(
        collect_list("round_week").alias("weeks")
    )


def _collect_team_weekly_stats(matches: DataFrame) -> DataFrame:
    """Build a map (``diary``) from each week played to that week's stats, per season and team."""
    weekly_stats = unranked_standings(matches, _SEASON_WEEK_KEYS)
    stats_map = map_from_entries(
        collect_list(struct("round_week", struct(*_PROGRESS_COLUMNS)))
    )
    return weekly_stats.groupBy(*COMPETITION_SEASON, "team").agg(
        stats_map.alias("diary")
    )


def _team_week_window() -> WindowSpec:
    return Window.partitionBy(*COMPETITION_SEASON, "team").orderBy("round_week")


def _running_totals_by_week(team_stats: DataFrame) -> DataFrame:
    """Compute each team's running totals for all ``weeks`` of its season, whether it played or not."""
    explode_weeks_expr = "inline(transform(weeks, week -> struct(week AS round_week, diary[week] AS gain)))"
    running_totals = [
        null_to_zero(F.sum(f"gain.{name}").over(_team_week_window())).alias(name)
        for name in _PROGRESS_COLUMNS
    ]
    return team_stats.selectExpr("*", explode_weeks_expr).select(
        *_SEASON_WEEK_KEYS, "team", *running_totals
    )
