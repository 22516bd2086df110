"""Completeness and consistency checks for the serving table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collate,
    count,
    count_distinct,
    count_if,
    desc,
    isnull,
    lit,
    signum,
    trim,
)

from matchlake.functions.matches import is_finished
from matchlake.operators.reshape import appearances
from matchlake.operators.scopes import totals_by_scope
from matchlake.operators.selection import finished
from matchlake.operators.top import top_n_per_group
from matchlake.scratch import materialize


def dataset_counts(matches: DataFrame) -> DataFrame:
    """Count rows, finished rows, rows with and without a home score, and leagues per scope."""
    per_league = matches.groupBy("league_code").agg(
        count("*").alias("n_rows"),
        count_if(is_finished()).alias("n_finished"),
        count("home_goals").alias("with_score"),
        count_if(isnull("home_goals")).alias("without_score"),
        lit(1).alias("n_leagues"),
    )
    return totals_by_scope(per_league, per_league.columns[1:])


def field_coverage(matches: DataFrame) -> DataFrame:
    """Count nulls by field and extra rows from duplicate match IDs, per league and season."""
    null_checks = {
        "no_id": isnull("match_id"),
        "no_date": isnull("match_date"),
        "no_code": isnull("competition_code"),
        "no_team": isnull("home_team") | isnull("away_team"),
        "no_referee": isnull("referee"),
        "no_venue": isnull("venue"),
        "finished_no_score": is_finished()
        & (isnull("home_goals") | isnull("away_goals")),
    }
    return matches.groupBy("league_code", "season").agg(
        count("*").alias("n_rows"),
        *[count_if(condition).alias(name) for name, condition in null_checks.items()],
        (count("match_id") - count_distinct("match_id")).alias("surplus_rows"),
    )


def find_name_variants(matches: DataFrame) -> DataFrame:
    """Find team names that differ from a more frequent one only in case, padding or Unicode form.

    Teams are keyed by name, so each variant takes matches away from a club's standings and form.
    ``usual_name`` is the league's most frequent spelling, with ties broken by ascending name.
    """
    club_keys = ["league_code", "club"]
    name_counts = materialize(
        appearances(matches)
        .filter("team IS NOT NULL")
        .groupBy("league_code", "team")
        .agg(count("*").alias("appearances"))
    ).withColumn("club", collate(trim("team"), "UNICODE_CI"))
    canonical_names = top_n_per_group(
        name_counts, club_keys, [desc("appearances"), "team"], 1
    ).selectExpr(*club_keys, "team AS usual_name", "appearances AS usual_appearances")
    return (
        name_counts.join(canonical_names, club_keys)
        .filter("team <> usual_name")
        .drop("club")
    )


def conflicting_results(matches: DataFrame) -> DataFrame:
    """Find finished matches with conflicting scores, all of which are counted in reports."""
    return (
        finished(matches, ["match_id", "home_goals", "away_goals"])
        .groupBy("match_id", "home_goals", "away_goals")
        .count()
        .withColumn("winner", signum(col("home_goals") - col("away_goals")))
        .groupBy("match_id")
        .agg(
            F.sum("count").alias("n_rows"),
            count("*").alias("n_scores"),
            (F.min("winner") != F.max("winner")).alias("outcome_differs"),
        )
        .filter("n_scores > 1")
    )
