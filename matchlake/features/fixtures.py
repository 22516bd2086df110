"""Candidate fixtures and their prediction features."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    last,
    struct,
)

from matchlake.features.form import FORM_FEATURES, MEASURES, FORM_WINDOW_SIZE
from matchlake.functions.matches import (
    COMPETITION_SEASON,
    SIDES,
    has_two_teams,
    time_order,
)
from matchlake.functions.numbers import null_to_zero
from matchlake.operators.ordered import OrderedGroups, rank_within
from matchlake.operators.reshape import appearances, unpivot_sides
from matchlake.operators.selection import finished, filter_not_null, drop_detail_columns
from matchlake.scratch import materialize
from matchlake.session import shuffle_partitions

FIXTURE_KEYS = ("home_team", "away_team")

# Statuses of matches that have a date and are still to be played.
UPCOMING_STATUSES = ("SCHEDULED", "TIMED")

_TEAMS_PER_BLOCK = 200


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Return distinct prediction requests with their league and teams."""
    return requests.select("request_id", "league_code", *FIXTURE_KEYS).distinct()


def unplayed(
    matches: DataFrame,
    statuses: Sequence[str] = UPCOMING_STATUSES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return distinct fixtures in ``statuses`` with an id, both teams and no finished record."""
    fixture_columns = ["match_id", *FIXTURE_KEYS]
    pending_df = filter_not_null(
        matches.filter(col("status").isin(*statuses)), fixture_columns
    )
    finished_ids = finished(matches).select("match_id").distinct()
    return (
        pending_df.select(*fixture_columns, *by)
        .distinct()
        .join(finished_ids, "match_id", "left_anti")
    )


def get_eligible_teams(
    matches: DataFrame, by: Sequence[str] = ("league_code",)
) -> DataFrame:
    """Return the teams eligible for prediction in each group: those with a finished home match."""
    return (
        finished(matches, [*by, "home_team"])
        .selectExpr(*by, "home_team AS team")
        .distinct()
    )


def picker_options(matches: DataFrame) -> DataFrame:
    """Return each league's eligible teams with their alphabetical rank as ``position``."""
    return rank_within(
        get_eligible_teams(matches), ["league_code"], ["team"], "position"
    )


def candidate_fixtures(
    matches: DataFrame, teams_per_block: int = _TEAMS_PER_BLOCK
) -> DataFrame:
    """Generate all home/away pairs of eligible teams within each competition and season.

    The output is inherently quadratic: 380 pairs for a 20-team division. Pairs are built from
    distinct teams rather than match rows. Large divisions are hashed into several blocks of teams,
    so that block pairs can be exploded in parallel tasks.
    """
    season_keys = list(COMPETITION_SEASON)
    teams = materialize(get_eligible_teams(matches, season_keys))
    block_counts = teams.groupBy(*season_keys).agg(
        ceil(count("*") / teams_per_block).alias("n_blocks")
    )
    blocks = (
        teams.join(materialize(block_counts), season_keys)
        .groupBy(
            *season_keys, "n_blocks", expr("pmod(xxhash64(team), n_blocks) AS block")
        )
        .agg(collect_list("team").alias("teams"))
        .selectExpr(
            *season_keys,
            "teams",
            "block",
            "explode(sequence(0, n_blocks - 1)) AS facing",
        )
    )
    home_blocks = blocks.toDF(*season_keys, "hosts", "host_block", "guest_block")
    away_blocks = blocks.toDF(*season_keys, "guests", "guest_block", "host_block")
    join_keys = [*season_keys, "host_block", "guest_block"]
    return (
        home_blocks.repartition(shuffle_partitions(matches.sparkSession), *join_keys)
        .join(away_blocks, join_keys)
        .select(*season_keys, explode("hosts").alias("home_team"), "guests")
        .select(*season_keys, "home_team", explode("guests").alias("away_team"))
        .filter(has_two_teams())
    )


def with_stored_form(
    fixtures: DataFrame,
    form: DataFrame,
    by: Sequence[str] = (),
    keep_unknown: bool = False,
) -> DataFrame:
    """Join fixtures to their features in ``form``, the lookup table from ``get_latest_form``.

    If a team has no stored form for its side, the fixture is dropped, or kept with nulls for that
    side if ``keep_unknown`` is set. Spark's adaptive skew join handles very popular teams.
    """
    input_columns = fixtures.columns
    for side in SIDES:
        side_form = form.filter(col("side") == side).selectExpr(
            *by, *[f"{name} AS {side}_{name}" for name in ("team", *MEASURES)]
        )
        fixtures = fixtures.join(
            side_form, [*by, f"{side}_team"], "left" if keep_unknown else "inner"
        )
    return fixtures.selectExpr(*input_columns, *FORM_FEATURES, "1 AS home_advantage")


def get_point_in_time_features(
    requests: DataFrame, matches: DataFrame, window: int = FORM_WINDOW_SIZE
) -> DataFrame:
    """Compute each request's features within its league as of the request time, for backtesting.

    This as-of join unions requests and matches into one timeline per team and side, then
    forward-fills form from the previous match. It avoids joining requests to a team's full history.
    """

    def build_post_match_state(window_spec: WindowSpec) -> dict[str, Column]:
        trailing_window = window_spec.rowsBetween(1 - window, 0)
        averages = [
            avg(column).over(trailing_window).alias(name)
            for name, column in MEASURES.items()
        ]
        return {
            "state": struct(
                count("*").over(trailing_window).alias("matches"), *averages
            )
        }

    partition_keys = ["league_code", "team", "side"]
    appearances_df = appearances(
        finished(drop_detail_columns(matches), ["match_date"])
    ).filter("team IS NOT NULL")
    form_history = (
        OrderedGroups.of(appearances_df, partition_keys, time_order(appearances_df))
        .numbered("game_no")
        .looking_back(window - 1, build_post_match_state)
        .rows()
        .selectExpr(*partition_keys, "match_date AS moment", "game_no", "state")
    )
    team_requests = unpivot_sides(requests, team=FIXTURE_KEYS).selectExpr(
        *partition_keys, "requested_at AS moment", "request_id"
    )
    # Requests have a null game_no, so they sort before matches with the same timestamp.
    timeline = form_history.unionByName(
        team_requests.filter("team IS NOT NULL"), allowMissingColumns=True
    )
    request_states = (
        OrderedGroups.of(
            timeline,
            partition_keys,
            ["moment", asc_nulls_first("game_no")],
            costly=True,
        )
        .running(partial(last, ignorenulls=True), state=col("state"))
        .rows()
        .filter("request_id IS NOT NULL")
        .unionByName(team_requests.filter("team IS NULL"), allowMissingColumns=True)
    )

    def get_side_value(side: str, name: str) -> Column:
        return expr(f"max(state.{name}) FILTER (WHERE side = '{side}')")

    return request_states.groupBy("request_id").agg(
        *[
            null_to_zero(get_side_value(side, "matches")).alias(f"{side}_matches")
            for side in SIDES
        ],
        *[
            get_side_value(side, name).alias(f"{side}_{name}")
            for name in MEASURES
            for side in SIDES
        ],
    )
