"""Volume and result latency metrics for the raw snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    sort_array,
    when,
    xxhash64,
)

from matchlake.curation.normalize import normalize
from matchlake.curation.versions import get_current_matches
from matchlake.functions.dates import seconds_between, utc_day, utc_midnight
from matchlake.functions.numbers import totals
from matchlake.operators.scopes import group_by_scope
from matchlake.operators.selection import finished
from matchlake.reports.leagues import with_league_name

DEFAULT_SEASONS = (2024, 2025)

# HyperLogLog (HLL) sketches with 2**14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14


def ingest_summary(
    raw: DataFrame, league_names: DataFrame, seasons: Sequence[int] = DEFAULT_SEASONS
) -> DataFrame:
    """Count current matches by league, with one column per season.

    Every league in ``league_names`` or ``raw`` gets a row, so leagues with no matches are visible.
    """
    season_conditions = {
        f"season_{season}": col("season") == season for season in seasons
    }
    leagues = (
        league_names.select("league_code").union(raw.select("league_code")).distinct()
    )
    counts = (
        get_current_matches(raw)
        .select("league_code", "season")
        .unionByName(leagues, allowMissingColumns=True)
        .groupBy("league_code")
        .agg(
            *[
                count_if(condition).alias(name)
                for name, condition in season_conditions.items()
            ]
        )
    )
    return with_league_name(counts, league_names)


def find_overdue_results(raw: DataFrame) -> DataFrame:
    """Return the date range and match IDs to refetch per league, competition and season.

    A match is overdue if it was scheduled before the latest run date and its current version is
    neither cancelled nor finished or awarded with a result.
    """
    last_run_date = raw.select(F.max("run_date")).scalar()
    is_final = "status = 'CANCELLED' OR status IN ('FINISHED', 'AWARDED') AND result IS NOT NULL"
    kickoff_date = utc_day("match_date")
    return (
        get_current_matches(
            raw.selectExpr("*", "competition.id AS competition_id"), ["competition_id"]
        )
        .filter(expr(f"({is_final}) IS NOT TRUE") & (kickoff_date < last_run_date))
        .groupBy("league_code", "competition_id", "season")
        .agg(
            F.min(kickoff_date).alias("date_from"),
            F.max(kickoff_date).alias("date_to"),
            count("*").alias("n_overdue"),
            sort_array(collect_list("match_id")).alias("match_ids"),
        )
    )


def estimate_distinct_counts(raw: DataFrame) -> DataFrame:
    """Count rows and estimate distinct matches, teams, referees and venues per scope.

    Per-league HLL sketches are built in one pass, then merged for the overall estimates.
    """
    sketch_cols = ("match_id", "home_team", "away_team", "referee", "venue")
    # Hash values first because the sketch ignores empty strings.
    sketches = [
        hll_sketch_agg(when(isnotnull(name), xxhash64(name)), _SKETCH_BITS).alias(name)
        for name in sketch_cols
    ]
    per_league = (
        normalize(raw).groupBy("league_code").agg(count("*").alias("n_rows"), *sketches)
    )
    team_sketch = hll_union(hll_union_agg("home_team"), hll_union_agg("away_team"))
    return group_by_scope(per_league).agg(
        *totals("n_rows"),
        hll_sketch_estimate(hll_union_agg("match_id")).alias("n_matches"),
        hll_sketch_estimate(team_sketch).alias("n_teams"),
        hll_sketch_estimate(hll_union_agg("referee")).alias("n_referees"),
        hll_sketch_estimate(hll_union_agg("venue")).alias("n_venues"),
    )


def estimate_result_latency(raw: DataFrame) -> DataFrame:
    """Estimate per-league latency percentiles, in seconds from kick-off until a result first lands.

    These indicate how long to wait for late-arriving data. Matches played before ingestion began
    are excluded as backfill.
    """
    ingestion_start = raw.select(utc_midnight(F.min("run_date"))).scalar()
    latencies = (
        finished(normalize(raw, ["landed_at"]), ["match_id"])
        .filter(col("match_date") >= ingestion_start)
        .groupBy("league_code", "match_id")
        .agg(F.min(seconds_between("match_date", "landed_at")).alias("delay"))
    )
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "delay", [percentile / 100 for percentile in percentiles]
    )
    return latencies.groupBy("league_code").agg(
        count("*").alias("n_matches"),
        *[
            quantiles[index].alias(f"p{percentile}_seconds")
            for index, percentile in enumerate(percentiles)
        ],
        F.max("delay").alias("max_seconds"),
    )
