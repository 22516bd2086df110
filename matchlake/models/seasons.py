"""Projected final standings and title probabilities for the latest season."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    desc,
    expr,
    isnotnull,
    md5,
    struct,
    to_json,
    unhex,
)

from matchlake.features import fixtures
from matchlake.features.fixtures import FIXTURE_KEYS, with_stored_form
from matchlake.functions.matches import (
    POINTS_FOR_DRAW,
    POINTS_FOR_WIN,
    RESULTS,
    has_two_teams,
    result_is,
)
from matchlake.functions.numbers import null_to_zero
from matchlake.models.classifiers import PROBABILITIES, OutcomeModel
from matchlake.models.predictions import History, get_latest_season
from matchlake.operators.ordered import rank_within
from matchlake.operators.reshape import unpivot_sides
from matchlake.operators.selection import finished
from matchlake.reports.standings import unranked_standings
from matchlake.scratch import materialize
from matchlake.session import shuffle_partitions

# Enough simulations to keep the standard error of each probability at or below 0.005.
N_SIMULATIONS = 10_000

# Approximate limit on the number of teams whose simulated points a task holds in memory.
_TEAMS_PER_BLOCK = 200

_DIVISION_KEYS = ["league_code", "competition"]
_TEAM_KEYS = [*_DIVISION_KEYS, "team"]


class SeasonState(NamedTuple):
    """Current standings and remaining matches for the latest season."""

    table: DataFrame
    """Each team's ``points``, ``remaining`` match count and expected additional points (``gain``)."""
    remaining: DataFrame
    """Remaining matches with their probabilities, one row per ``side`` and its ``team``."""

    @classmethod
    def of(cls, matches: DataFrame, history: History, model: OutcomeModel) -> Self:
        """Build the season state by predicting unplayed matches, including postponed ones.

        If a team has no stored form, fall back to the result frequencies in the training set.
        """
        valid_matches = finished(matches, _DIVISION_KEYS).where(
            isnotnull(coalesce(*FIXTURE_KEYS))
        )
        in_season = (col("season") == get_latest_season(valid_matches)) & isnotnull(
            "competition"
        )
        statuses = (*fixtures.UPCOMING_STATUSES, "POSTPONED")
        unplayed = fixtures.unplayed(matches, statuses, by=[*_DIVISION_KEYS, "season"])
        season_fixtures = unplayed.where(in_season & has_two_teams())
        class_priors = history.split.train.agg(
            *[avg(result_is(r).cast("int")) for r in RESULTS]
        )
        scored = model.score(
            with_stored_form(season_fixtures, history.form, keep_unknown=True)
        )
        remaining = unpivot_sides(
            materialize(scored.fillna(dict(zip(PROBABILITIES, class_priors.first())))),
            team=FIXTURE_KEYS,
            p_win=("p_home", "p_away"),
        )

        # Sum exact decimals so that equal projections tie regardless of summation order.
        expected_points = expr(f"{POINTS_FOR_WIN} * p_win + {POINTS_FOR_DRAW} * p_draw")
        remaining_totals = remaining.groupBy(*_TEAM_KEYS).agg(
            count("*").alias("remaining"),
            F.sum(expected_points.cast("decimal(28, 15)")).alias("gain"),
        )
        standings = unranked_standings(matches.where(in_season), _DIVISION_KEYS).join(
            remaining_totals, _TEAM_KEYS, "left"
        )
        metrics = null_to_zero("remaining").alias("remaining"), null_to_zero(
            "gain"
        ).alias("gain")
        return cls(standings.select(*_TEAM_KEYS, "points", *metrics), remaining)


def projected_standings(state: SeasonState) -> DataFrame:
    """Project final standings by adding the expected points from each remaining match."""
    projected_points = col("points") + col("gain").cast("double")
    standings = state.table.withColumn("projected_points", projected_points).drop(
        "gain"
    )
    order = [desc("projected_points"), "team"]
    return rank_within(standings, _DIVISION_KEYS, order, "projected_rank")


def title_odds(
    state: SeasonState,
    n_endings: int = N_SIMULATIONS,
    teams_per_block: int = _TEAMS_PER_BLOCK,
) -> DataFrame:
    """Estimate each team's title probability from ``n_endings`` Monte Carlo simulations.

    Teams tied for the most points share the title. Teams that can no longer catch the leader are
    not simulated. Simulations are evaluated in the task that runs them, so matches are shuffled
    rather than simulated results.

    A division too large for one block of teams is split into several, and a first pass computes the
    maximum points and number of leaders per simulation across blocks. Random draws are seeded per
    match, so they are identical across tasks and recomputations.
    """

    def compute_block_maxima(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        final_points = {}
        for batch in batches:
            _simulate_games(batch, final_points, n_endings)
        max_points, n_leaders = _merge_top_points(
            (points, 1) for points in final_points.values()
        )
        yield batch[division_columns].head(1).assign(
            best=[max_points], level=[n_leaders]
        )

    def merge_block_maxima(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        max_points = n_leaders = 0
        for batch in batches:
            max_points, n_leaders = _merge_top_points(
                [(max_points, n_leaders), *zip(batch["best"], batch["level"])]
            )
        yield batch[division_columns].head(1).assign(
            best=[max_points], level=[n_leaders]
        )

    def compute_title_probabilities(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        final_points, merged_maxima = {}, []
        for batch in batches:
            _simulate_games(batch, final_points, n_endings)
            merged_maxima += [
                pair
                for pair in zip(batch["best"], batch["level"])
                if pair[0] is not None
            ]
        if final_points:
            max_points, n_leaders = _merge_top_points(
                merged_maxima or [(points, 1) for points in final_points.values()]
            )
            probabilities = [
                ((points == max_points) / n_leaders).mean()
                for points in final_points.values()
            ]
            key_values = {name: batch[name].iloc[0] for name in _DIVISION_KEYS}
            yield pd.DataFrame(
                {**key_values, "team": list(final_points), "p_title": probabilities}
            )

    standings = materialize(state.table.drop("gain"))
    division_stats = standings.groupBy(*_DIVISION_KEYS).agg(
        F.max("points").alias("lead"),
        ceil(count("*") / teams_per_block).alias("n_blocks"),
    )
    seed = unhex(
        md5(to_json(struct(*_DIVISION_KEYS, "match_id", *FIXTURE_KEYS)))
    ).alias("seed")
    games = materialize(
        standings.join(division_stats, _DIVISION_KEYS)
        .where(f"points + {POINTS_FOR_WIN} * remaining >= lead")
        .selectExpr(
            *_TEAM_KEYS, "points", "n_blocks", "pmod(xxhash64(team), n_blocks) AS block"
        )
        .join(
            state.remaining.select(*_TEAM_KEYS, "side", "p_win", "p_draw", seed),
            _TEAM_KEYS,
            "left",
        )
    )
    division_columns = [*_DIVISION_KEYS, "n_blocks"]
    key_schema = "league_code string, competition string"
    maxima_schema = f"{key_schema}, n_blocks long, best array<long>, level array<long>"
    division_maxima = (
        games.where("n_blocks > 1")
        .groupBy(*_DIVISION_KEYS, "block")
        .applyInPandas(compute_block_maxima, maxima_schema)
        .groupBy(*_DIVISION_KEYS)
        .applyInPandas(merge_block_maxima, maxima_schema)
        .selectExpr("*", "explode(sequence(0, n_blocks - 1)) AS block")
    )
    title_probabilities = (
        games.unionByName(division_maxima, allowMissingColumns=True)
        .repartition(
            shuffle_partitions(standings.sparkSession), *_DIVISION_KEYS, "block"
        )
        .groupBy(*_DIVISION_KEYS, "block")
        .applyInPandas(
            compute_title_probabilities, f"{key_schema}, team string, p_title double"
        )
    )
    return standings.join(materialize(title_probabilities), _TEAM_KEYS, "left").fillna(
        {"p_title": 0.0}
    )


def _simulate_games(
    games: pd.DataFrame, final_points: dict[str, np.ndarray], n_endings: int
) -> None:
    """Simulate each game ``n_endings`` times and add its team's points to ``final_points`` in place."""
    columns = (
        games[name] for name in ("team", "points", "side", "p_win", "p_draw", "seed")
    )
    for team, points, side, p_win, p_draw, seed in zip(*columns):
        if pd.notna(team) and team not in final_points:
            final_points[team] = np.full(n_endings, int(points))
        if pd.notna(side):
            samples = np.random.default_rng(list(seed)).random(n_endings)
            samples = samples if side == "home" else 1 - samples
            is_win = samples < p_win
            is_draw = (samples >= p_win) & (samples < p_win + p_draw)
            final_points[team] += is_win * np.int8(POINTS_FOR_WIN) + is_draw * np.int8(
                POINTS_FOR_DRAW
            )


def _merge_top_points(groups: Iterable[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """Merge (points, team count) pairs into the maximum points and leader count per simulation."""
    max_points = n_leaders = 0
    for points, n_teams in groups:
        n_leaders = n_leaders * (max_points >= points) + n_teams * (
            points >= max_points
        )
        max_points = np.maximum(max_points, points)
    return max_points, n_leaders
