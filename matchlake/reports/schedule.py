"""Match timeline and calendar gap reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import lead

from matchlake.functions.dates import week_monday
from matchlake.functions.matches import COMPETITION_SEASON, time_order
from matchlake.operators.ordered import add_row_numbers
from matchlake.operators.selection import finished


def build_timeline(matches: DataFrame) -> DataFrame:
    """Add a chronological ``row_no`` to each row, independent of input order."""
    return add_row_numbers(matches, time_order(matches), "row_no").select(
        "row_no", *matches.columns
    )


def calendar_gaps(matches: DataFrame) -> DataFrame:
    """Find each season's gaps: consecutive weeks without matches between two playing weeks."""
    playing_weeks = (
        finished(matches, [*COMPETITION_SEASON, "match_date"])
        .select(*COMPETITION_SEASON, week_monday("match_date").alias("week"))
        .distinct()
    )
    # Window partitions stay small: one row per week, regardless of the number of matches.
    season_window = Window.partitionBy(*COMPETITION_SEASON).orderBy("week")
    return (
        playing_weeks.withColumn("next_week", lead("week").over(season_window))
        .selectExpr(
            *COMPETITION_SEASON,
            "date_add(week, 7) AS first_week",
            "date_sub(next_week, 7) AS last_week",
            "datediff(next_week, week) div 7 - 1 AS n_weeks",
        )
        .filter("n_weeks > 0")
    )
