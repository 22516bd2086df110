"""Deduplicate matches across snapshots and track their change history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from matchlake.curation.normalize import normalize
from matchlake.curation.validate import filter_valid_matches
from matchlake.operators.ordered import OrderedGroups
from matchlake.operators.selection import finished
from matchlake.operators.top import latest_per_group
from matchlake.schemas import MATCH_COLUMNS

# Sort key for the raw records of a match: the greatest value is the latest. Arrival time is
# ignored because snapshots can arrive weeks late.
VERSION_COLUMNS = ("run_date", "snapshot_id", "entry_no")

# A change in any of these columns starts a new version in the match's history.
TRACKED_COLUMNS = ("status", "match_date", "home_goals", "away_goals")


def get_latest_valid_records(
    matches: DataFrame, version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest valid record per match across leagues, ranked by ``version_columns``.

    Validation runs first, so a newer invalid record never replaces an older valid one.
    """
    return latest_per_group(
        filter_valid_matches(matches), ["match_id"], version_columns
    )


def get_current_matches(
    raw_df: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Normalize raw matches and return the latest valid version of each.

    The output also includes ``VERSION_COLUMNS`` and ``extra_columns``.
    """
    return get_latest_valid_records(
        normalize(raw_df, [*VERSION_COLUMNS, *extra_columns]), VERSION_COLUMNS
    )


def get_latest_records(raw_df: DataFrame) -> DataFrame:
    """Return the latest record per match, valid or not, with its record count in ``sightings``.

    Rows with a null id cannot be deduplicated, so all of them are kept.
    """
    normalized_df = normalize(raw_df, VERSION_COLUMNS).select(
        *MATCH_COLUMNS, *VERSION_COLUMNS
    )
    value_columns = [name for name in normalized_df.columns if name != "match_id"]
    deduplicated_df = (
        normalized_df.filter("match_id IS NOT NULL")
        .groupBy("match_id")
        .agg(
            max_by(struct(*value_columns), struct(*VERSION_COLUMNS)).alias("newest"),
            count("*").alias("sightings"),
        )
        .select("match_id", "newest.*", "sightings")
    )
    return deduplicated_df.unionByName(
        normalized_df.filter("match_id IS NULL").withColumn("sightings", lit(1))
    )


def build_change_history(raw_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of ``TRACKED_COLUMNS`` per match, with run date validity ranges.

    Reverting to an earlier state starts a new version. Duplicate raw rows are counted once.
    """

    def build_change_flags(window_spec: WindowSpec) -> dict[str, Column]:
        def has_changed(columns: Sequence[str]) -> Column:
            return ~struct(*columns).eqNullSafe(lag(struct(*columns)).over(window_spec))

        return {
            "opens_version": has_changed(TRACKED_COLUMNS),
            "is_original": has_changed(VERSION_COLUMNS),
        }

    normalized_df = normalize(raw_df, VERSION_COLUMNS).filter("match_id IS NOT NULL")
    versioned_df = (
        OrderedGroups.of(
            normalized_df.select("match_id", *TRACKED_COLUMNS, *VERSION_COLUMNS),
            ["match_id"],
            VERSION_COLUMNS,
        )
        .looking_back(1, build_change_flags)
        .running(F.sum, version_no=col("opens_version").cast("int"))
        .rows()
    )
    # Copy each version's first row into the previous version's group to supply its valid_to.
    close_flags_expr = (
        "if(opens_version AND version_no > 1, array(false, true), array(false))"
    )
    return (
        versioned_df.filter("is_original")
        .selectExpr("*", f"explode({close_flags_expr}) AS closes")
        .groupBy("match_id", expr("version_no - int(closes) AS version_no"))
        .agg(
            *[
                expr(f"min({name}) FILTER (WHERE NOT closes) AS {name}")
                for name in TRACKED_COLUMNS
            ],
            expr("min(run_date) AS valid_from"),
            expr("min(run_date) FILTER (WHERE closes) AS valid_to"),
            expr("count_if(NOT closes) AS sightings"),
        )
    )


def score_corrections(raw_df: DataFrame) -> DataFrame:
    """Return matches whose latest final score differs from the first, ignoring reverted changes."""
    finished_df = finished(normalize(raw_df, VERSION_COLUMNS), ["match_id"]).filter(
        "home_goals >= 0 AND away_goals >= 0"
    )
    versioned_score = struct(
        *VERSION_COLUMNS, "home_goals", "away_goals", "result", "league_code"
    )
    return (
        finished_df.groupBy("match_id")
        .agg(
            F.min(versioned_score).alias("oldest"),
            F.max(versioned_score).alias("newest"),
        )
        .filter(
            "oldest.home_goals <> newest.home_goals OR oldest.away_goals <> newest.away_goals"
        )
        .selectExpr(
            "match_id",
            "newest.league_code",
            "oldest.home_goals AS first_home",
            "oldest.away_goals AS first_away",
            "oldest.run_date AS first_run_date",
            "newest.home_goals AS last_home",
            "newest.away_goals AS last_away",
            "newest.run_date AS last_run_date",
            "oldest.result <> newest.result AS result_changed",
        )
    )


def build_competition_catalog(raw_df: DataFrame) -> DataFrame:
    """Return each competition id with its latest non-null name and code and distinct name count."""
    competitions = raw_df.filter("competition.id IS NOT NULL").select(
        "competition.*", *VERSION_COLUMNS
    )
    per_snapshot_df = competitions.groupBy(
        "id", "name", "code", "run_date", "snapshot_id"
    ).agg(F.max("entry_no").alias("entry_no"))

    def get_latest_non_null(name: str) -> Column:
        return max_by(name, when(isnotnull(name), struct(*VERSION_COLUMNS)))

    return per_snapshot_df.groupBy(col("id").alias("competition_id")).agg(
        get_latest_non_null("name").alias("competition"),
        get_latest_non_null("code").alias("competition_code"),
        F.min("run_date").alias("first_seen"),
        F.max("run_date").alias("last_seen"),
        count_distinct("name").alias("n_names"),
    )
