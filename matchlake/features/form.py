"""Rolling form: mean points, goals scored and goals conceded over a team's recent matches.

A match with a null value counts towards the window size but is excluded from the average. Windows
span seasons and competitions.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    datediff,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    when,
    xxhash64,
)

from matchlake.functions.dates import utc_day
from matchlake.functions.matches import (
    FINISHED,
    OTHER_SIDE,
    SIDES,
    has_two_teams,
    points_for,
    time_order,
    time_position,
)
from matchlake.operators.ordered import (
    OrderedGroups,
    compute_range_bounds,
    add_row_numbers,
)
from matchlake.operators.reshape import appearances, unpivot_sides, quoted
from matchlake.operators.selection import finished, filter_not_null, drop_detail_columns
from matchlake.operators.sizing import split_by_group_size

FORM_WINDOW_SIZE = 5

# Maps each form measure to the appearances column it averages.
MEASURES = {"form": "points", "goals_avg": "goals_for", "conceded_avg": "goals_against"}

# Model features in feature vector order. The last, home_advantage, is always 1.
FORM_FEATURES = tuple(f"{side}_{measure}" for measure in MEASURES for side in SIDES)
FEATURES = (*FORM_FEATURES, "home_advantage")

# Each side's team and match sequence number, used by ``get_latest_form`` to find the latest row.
CAREER_COLUMNS = tuple(f"{side}_{name}" for name in ("team", "no") for side in SIDES)


def with_form(
    matches: DataFrame, by: Sequence[str] = (), window: int = FORM_WINDOW_SIZE
) -> DataFrame:
    """Return finished matches with ``FEATURES`` computed from earlier matches only.

    Home form comes from the home team's earlier home matches, and away form from the away team's
    earlier away matches, within each ``by`` group. ``home_no`` and ``away_no`` are the match's
    row numbers in those sequences.
    """
    # Status is constant after filtering, so drop it to reduce shuffle size.
    df = finished(matches).drop("status")
    sort_keys = time_order(df)
    appearances_df = appearances(df).withColumn(
        "_career", _career(by, "team", "opponent")
    )
    all_groups_small = (
        split_by_group_size(appearances_df, ["_career", "side"]).large is None
    )
    for side in SIDES:
        team_column = f"{side}_team"
        opponent_column = f"{OTHER_SIDE[side]}_team"
        # Precompute points so the row number and the averages share one window pass.
        temp_columns = {
            "_career": _career(by, team_column, opponent_column),
            "_points": points_for(side),
        }
        df = df.withColumns(temp_columns)
        groups = OrderedGroups(
            ["_career", *by, team_column], sort_keys, whole=df, sliced=None
        )
        if not all_groups_small:
            groups = OrderedGroups.of(df, groups.keys, sort_keys, costly=side == "away")
        df = (
            groups.numbered(f"{side}_no")
            .looking_back(window, partial(_build_side_form_columns, side, window))
            .rows()
            .drop(*temp_columns)
        )
        sort_keys = get_form_sort_keys(df)
    df = df.withColumns({"status": lit(FINISHED), "home_advantage": lit(1)})
    output_columns = dict.fromkeys([*matches.columns, *df.columns])
    return df.select(*map(quoted, output_columns))


def _career(by: Sequence[str], team_column: str, opponent_column: str) -> Column:
    """Return a hashed partition key for a team, which sorts much faster than similar team names.

    Null teams have no form, so their rows are hashed by opponent to avoid one skewed partition.
    """
    return xxhash64(*by, isnull(team_column), coalesce(team_column, opponent_column))


def build_model_features(matches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Drop the columns that no model uses, then apply ``with_form``."""
    return with_form(drop_detail_columns(matches), by)


def _build_side_form_columns(
    side: str, size: int, window: WindowSpec
) -> dict[str, Column]:
    preceding_window = window.rowsBetween(-size, -1)
    source_columns = ("_points", f"{side}_goals", f"{OTHER_SIDE[side]}_goals")
    return {
        f"{side}_{measure}": when(
            isnotnull(f"{side}_team"), avg(column).over(preceding_window)
        )
        for measure, column in zip(MEASURES, source_columns)
    }


def get_form_sort_keys(features_df: DataFrame) -> list[Column]:
    """Return chronological sort keys for ``with_form`` rows. Duplicates keep their window order."""
    return [*time_order(features_df), asc("home_no")]


def form_features(matches: DataFrame, window: int = FORM_WINDOW_SIZE) -> DataFrame:
    """Compute features for each finished match, numbered chronologically as ``finished_no``."""
    features_df = with_form(matches, window=window)
    match_columns = [
        "match_id",
        "match_date",
        "league_code",
        "home_team",
        "away_team",
        "result",
    ]
    output_columns = [*match_columns, *FEATURES]
    range_bounds = compute_range_bounds(features_df, time_position(features_df))
    numbered_df = add_row_numbers(
        features_df,
        get_form_sort_keys(features_df),
        "finished_no",
        output_columns,
        range_bounds,
    )
    return numbered_df.select("finished_no", *output_columns)


def get_latest_form(features_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the form per team and side from its latest ``with_form`` row with no null features.

    This is the lookup table used for predictions. Stored form is always pre-match, so it excludes
    the match on that row.
    """
    side_columns = {
        name: (f"home_{name}", f"away_{name}") for name in ("team", "no", *MEASURES)
    }
    value_columns = ("match_id", "match_date", *MEASURES)
    return (
        unpivot_sides(filter_not_null(features_df, FORM_FEATURES), **side_columns)
        .groupBy(*by, "team", "side")
        .agg(*[max_by(name, "no").alias(name) for name in value_columns])
    )


def compute_overall_form(
    matches: DataFrame, window: int = FORM_WINDOW_SIZE
) -> DataFrame:
    """Compute each team's pre-match form and rest days, combining home and away matches."""

    def build_pre_match_columns(window_spec: WindowSpec) -> dict[str, Column]:
        preceding_window = window_spec.rowsBetween(-window, -1)
        averages = {
            measure: avg(column).over(preceding_window)
            for measure, column in MEASURES.items()
        }
        match_day = utc_day("match_date")
        return {
            **averages,
            "rest_days": datediff(match_day, lag(match_day).over(window_spec)).cast(
                "bigint"
            ),
        }

    appearances_df = appearances(
        finished(drop_detail_columns(matches), ["match_date"]).filter(has_two_teams())
    )
    return (
        OrderedGroups.of(appearances_df, ["team"], time_order(appearances_df))
        .numbered("appearance_no")
        .looking_back(window, build_pre_match_columns)
        .rows()
        .select(
            "team",
            "appearance_no",
            "match_id",
            "match_date",
            "side",
            *MEASURES,
            "rest_days",
        )
    )
