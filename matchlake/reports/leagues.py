"""League-level KPIs and summaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    lit,
    try_divide,
    when,
)

from matchlake.functions.matches import is_finished, result_is
from matchlake.functions.numbers import null_to_zero, percentage, round_half_even, total
from matchlake.operators.scopes import totals_by_scope
from matchlake.operators.selection import finished

# Leagues shown on the dashboard, in display order.
DASHBOARD_LEAGUES = ("PL", "FL1", "BL1", "SA", "PD")


def with_league_name(df: DataFrame, league_names: DataFrame) -> DataFrame:
    """Add ``league_name`` after ``league_code``, falling back to the code if the name is missing."""
    league_name = coalesce("league_name", "league_code").alias("league_name")
    other_columns = [column for column in df.columns if column != "league_code"]
    return df.join(league_names, "league_code", "left").select(
        "league_code", league_name, *other_columns
    )


def overview_kpis(matches: DataFrame) -> DataFrame:
    """Compute finished match count, goals, home-win percentage and goals per match for each scope.

    Finished matches without a score count in the denominators. A scope with no finished matches
    reports zeros.
    """
    per_league = matches.groupBy("league_code").agg(
        count_if(is_finished()).alias("n_matches"),
        F.sum(when(is_finished(), col("total_goals"))).alias("goals"),
        count_if(is_finished() & result_is("H")).alias("home_wins"),
    )
    return totals_by_scope(per_league, ["n_matches", "goals", "home_wins"]).select(
        "scope",
        "n_matches",
        "goals",
        null_to_zero(percentage("home_wins", "n_matches")).alias("home_win_pct"),
        null_to_zero(try_divide("goals", "n_matches")).alias("goals_per_match"),
    )


def league_summary(
    matches: DataFrame,
    league_names: DataFrame,
    display_leagues: Sequence[str] = DASHBOARD_LEAGUES,
) -> DataFrame:
    """Summarize finished matches and goals per league, with its position in ``display_leagues``.

    Matches with a null ``match_id`` are excluded from the match count, but their goals still count.
    """
    position = array_position(
        lit(list(display_leagues)).cast("array<string>"), col("league_code")
    )
    summary = (
        finished(matches)
        .groupBy("league_code")
        .agg(count("match_id").alias("n_matches"), total("total_goals").alias("goals"))
        .withColumn("avg_goals", round_half_even(try_divide("goals", "n_matches"), 2))
        .withColumn("display_order", when(position > 0, position).cast("int"))
    )
    return with_league_name(summary, league_names)


def sort_for_dashboard(summary: DataFrame) -> DataFrame:
    """Filter a ``league_summary`` to the displayed leagues and sort it by display order."""
    return summary.filter("display_order IS NOT NULL").orderBy("display_order")
