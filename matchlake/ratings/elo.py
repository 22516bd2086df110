"""Elo ratings: each result, in chronological order, transfers points between the two teams."""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from math import log

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    isnotnull,
    last,
    lit,
    max_by,
    row_number,
    unix_micros,
)
from pyspark.sql.types import StructType

from matchlake.functions.matches import SIDES, has_two_teams, time_order
from matchlake.operators.ordered import (
    SORT_INDEX,
    SLICE_ID,
    OrderedGroups,
    assign_slices,
)
from matchlake.operators.reshape import unpivot_sides
from matchlake.operators.selection import finished, filter_not_null, drop_detail_columns
from matchlake.operators.sizing import max_group_rows
from matchlake.ratings.groups import assign_independent_pools
from matchlake.schemas import DOUBLE, LONG, STRING, build_schema
from matchlake.scratch import IterationCheckpoint, materialize
from matchlake.sources.literals import create_empty_df

# The home side's score for each result.
_HOME_SCORE = {"H": 1.0, "D": 0.5, "A": 0.0}

# Replays a sequence of games from the given opening ratings.
ReplayFunction = Callable[[pd.DataFrame, dict[str, float]], pd.DataFrame]

_POOL_KEYS = ["league_code", "pool"]
_SLICE_KEYS = ["league_code", SLICE_ID]
_GAME_COLUMNS = (
    "league_code",
    SORT_INDEX,
    "moment",
    "home_team",
    "away_team",
    "result",
)
_MATCH_INFO_COLUMNS = (
    "match_id",
    "match_date",
    "league_code",
    "home_team",
    "away_team",
    "status",
    "result",
)
_HISTORY_SCHEMA = build_schema(
    league_code=STRING, team=STRING, moment=LONG, line=LONG, rating=DOUBLE
)
_REPLAY_SCHEMA = build_schema(
    league_code=STRING,
    team=STRING,
    played=LONG,
    rating=DOUBLE,
    opening=DOUBLE,
    retained=DOUBLE,
)
_SLICE_REPLAY_SCHEMA = build_schema(_REPLAY_SCHEMA, **{SLICE_ID: LONG})
_CHAINED_SLICE_SCHEMA = build_schema(_SLICE_REPLAY_SCHEMA, next_opening=DOUBLE)

# Slice size as a multiple of the group size limit, since more slices can mean more iterations.
_SLICE_FACTOR = 10

# Convergence tolerance: the maximum rating difference allowed between consecutive slices.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class EloConfig:
    """Elo parameters: initial rating, maximum rating change per match and home advantage."""

    start: float = 1500.0
    k_factor: float = 20.0
    home_bonus: float = 60.0

    def expectation(
        self, home_rating: float | Column, away_rating: float | Column
    ) -> float | Column:
        """Return the home side's expected score, from 0 to 1, given the two ratings."""
        return 1 / (1 + 10 ** ((away_rating - home_rating - self.home_bonus) / 400))

    def play(
        self, games: pd.DataFrame, opening_ratings: dict[str, float]
    ) -> pd.DataFrame:
        """Rate a bounded batch of one league's games in order, returning a row per game and team.

        ``damping`` approximates the sensitivity of a team's post-game rating to its pre-game rating.
        """
        ratings = defaultdict(lambda: self.start, opening_ratings)
        records = []
        games = games.sort_values(SORT_INDEX)
        for league, _, kickoff, home, away, result in zip(
            *(games[name] for name in _GAME_COLUMNS)
        ):
            expected = self.expectation(ratings[home], ratings[away])
            home_delta = self.k_factor * (_HOME_SCORE[result] - expected)
            damping = 1 - self.k_factor * expected * (1 - expected) * log(10) / 400
            for team, delta in ((home, home_delta), (away, -home_delta)):
                ratings[team] += delta
                records.append((league, team, kickoff, ratings[team], damping))
        history = pd.DataFrame(
            records, columns=["league_code", "team", "moment", "rating", "damping"]
        )
        return history.assign(line=games[SORT_INDEX].to_numpy().repeat(2))

    def replay(
        self, games: pd.DataFrame, opening_ratings: dict[str, float]
    ) -> pd.DataFrame:
        """Return each team's opening rating, closing rating and cumulative damping (``retained``)."""
        by_team = self.play(games, opening_ratings).groupby(
            ["league_code", "team"], as_index=False
        )
        teams = by_team.agg(
            played=("rating", "size"),
            rating=("rating", "last"),
            retained=("damping", "prod"),
        )
        return teams.assign(
            opening=[opening_ratings.get(team, self.start) for team in teams["team"]]
        )


def elo_ratings(matches: DataFrame, config: EloConfig = EloConfig()) -> DataFrame:
    """Compute each team's final rating in each league, with no reset between seasons.

    Pools of teams with no direct or indirect matches between them are independent, so they are
    replayed in parallel. A pool that is too large for one task is replayed in time slices.
    """
    pools, slices = _split_games_by_pool_size(matches)
    ratings = _apply_per_pool(pools, config.replay, _REPLAY_SCHEMA).drop(
        "opening", "retained"
    )
    if slices is None:
        return ratings
    by_team = _replay_until_converged(slices, config).groupBy("league_code", "team")
    final_aggs = F.sum("played").alias("played"), max_by("rating", SLICE_ID).alias(
        "rating"
    )
    return ratings.unionByName(by_team.agg(*final_aggs))


def compute_pre_match_ratings(
    matches: DataFrame, config: EloConfig = EloConfig()
) -> DataFrame:
    """Return each match with both teams' prior ratings and game counts, and the expected home score.

    Only results strictly before kick-off count, so the features are free of look-ahead bias.
    A side's values are null if its team or the kick-off time is null.
    """

    def compute_history(
        games: pd.DataFrame, opening_ratings: dict[str, float]
    ) -> pd.DataFrame:
        return config.play(games, opening_ratings)[_HISTORY_SCHEMA.names]

    pools, slices = _split_games_by_pool_size(matches)
    history = _apply_per_pool(pools, compute_history, _HISTORY_SCHEMA)
    if slices is not None:
        opening_ratings = _replay_until_converged(slices, config)
        history = history.union(
            _apply_per_slice(slices, opening_ratings, compute_history, _HISTORY_SCHEMA)
        )

    team_keys = ["league_code", "team"]
    match_rows = matches.select(
        *_MATCH_INFO_COLUMNS, unix_micros("match_date").alias("moment")
    )
    sides = unpivot_sides(match_rows, team=("home_team", "away_team"))
    lookups = (
        filter_not_null(sides, ["team", "moment"])
        .select(*team_keys, "moment")
        .distinct()
    )
    # As-of lookup rows have a null `line`, so they sort before games with the same kick-off time.
    timeline = materialize(history.unionByName(lookups, allowMissingColumns=True))
    pre_match_ratings = materialize(
        OrderedGroups.of(timeline, team_keys, ["moment", asc_nulls_first("line")])
        .running(F.sum, played=isnotnull("line").cast("bigint"))
        .running(partial(last, ignorenulls=True), elo=col("rating"))
        .rows()
        .where("line IS NULL")
        .select(
            *team_keys,
            "moment",
            "played",
            coalesce("elo", lit(config.start)).alias("elo"),
        )
    )
    for side in SIDES:
        join_keys = ["league_code", f"{side}_team", "moment"]
        match_rows = match_rows.join(
            pre_match_ratings.toDF(*join_keys, f"{side}_played", f"{side}_elo"),
            join_keys,
            "left",
        )
    expectation = config.expectation(col("home_elo"), col("away_elo")).alias(
        "home_expectation"
    )
    feature_columns = "home_played", "away_played", "home_elo", "away_elo"
    return match_rows.select(*_MATCH_INFO_COLUMNS, *feature_columns, expectation)


def _split_games_by_pool_size(matches: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Index rated games by time and split them into pools that fit in a task and slices of the rest."""
    games = drop_detail_columns(
        finished(matches, ["result", "match_date"]).where(has_two_teams())
    )
    order = time_order(games)
    games = games.withColumn("moment", unix_micros("match_date"))
    small, large, slice_rows = assign_independent_pools(
        games, ["league_code"], ("home_team", "away_team")
    )
    sort_index = row_number().over(Window.partitionBy(*_POOL_KEYS).orderBy(*order))
    pools = small.withColumn(SORT_INDEX, sort_index).select(*_GAME_COLUMNS, "pool")
    if large is None:
        return pools, None
    slice_size = max(slice_rows, _SLICE_FACTOR * max_group_rows(matches.sparkSession))
    return pools, assign_slices(large, [*_POOL_KEYS, *order], slice_size).select(
        *_GAME_COLUMNS, SLICE_ID
    )


def _apply_per_pool(
    pools: DataFrame, replay_fn: ReplayFunction, schema: StructType
) -> DataFrame:
    return pools.groupBy(*_POOL_KEYS).applyInPandas(
        lambda games: replay_fn(games, {}), schema
    )


def _apply_per_slice(
    slices: DataFrame,
    opening_ratings: DataFrame,
    replay_fn: ReplayFunction,
    schema: StructType,
) -> DataFrame:
    def apply_to_slice(games: pd.DataFrame, teams: pd.DataFrame) -> pd.DataFrame:
        return replay_fn(games, dict(zip(teams["team"], teams["next_opening"])))

    cogrouped = slices.groupBy(*_SLICE_KEYS).cogroup(
        opening_ratings.groupBy(*_SLICE_KEYS)
    )
    return cogrouped.applyInPandas(apply_to_slice, schema)


def _replay_until_converged(slices: DataFrame, config: EloConfig) -> DataFrame:
    """Replay slices in parallel from estimated opening ratings, iterating until they converge.

    This is the multiple shooting method. Once each slice's opening ratings match the previous
    slice's closing ratings, the result equals a sequential replay. At least one more slice
    converges per iteration, and usually many do, because the effect of initial Elo ratings decays.
    Converged slices are not replayed.
    """

    def replay_slice(
        games: pd.DataFrame, opening_ratings: dict[str, float]
    ) -> pd.DataFrame:
        return config.replay(games, opening_ratings).assign(
            **{SLICE_ID: games[SLICE_ID].iloc[0]}
        )

    checkpoint = IterationCheckpoint()
    pending_games = slices
    converged = estimates = create_empty_df(slices.sparkSession, _CHAINED_SLICE_SCHEMA)
    while True:
        slice_ratings = checkpoint.advance(
            _apply_per_slice(
                pending_games, estimates, replay_slice, _SLICE_REPLAY_SCHEMA
            )
            .unionByName(converged.drop("next_opening"))
            .repartition("league_code", "team")
            .sortWithinPartitions("league_code", "team", SLICE_ID)
            .mapInPandas(_propagate_slice_ratings, _CHAINED_SLICE_SCHEMA)
        )
        mismatches = slice_ratings.where(f"abs(next_opening - opening) > {_TOLERANCE}")
        if mismatches.isEmpty():
            return slice_ratings
        unconverged_keys = mismatches.select(*_SLICE_KEYS).distinct()
        pending_games = slices.join(unconverged_keys, _SLICE_KEYS, "left_semi")
        estimates = slice_ratings.join(unconverged_keys, _SLICE_KEYS, "left_semi")
        converged = slice_ratings.join(unconverged_keys, _SLICE_KEYS, "left_anti")


def _propagate_slice_ratings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Propagate each team's closing rating to its next slice, adjusted for the updated opening rating."""
    previous_key, previous_closing = None, None
    for batch in batches:
        next_openings = []
        for row in batch.itertuples():
            team_key = (row.league_code, row.team)
            next_openings.append(
                previous_closing if team_key == previous_key else row.opening
            )
            previous_key = team_key
            previous_closing = row.rating + row.retained * (
                next_openings[-1] - row.opening
            )
        yield batch.assign(next_opening=next_openings)
