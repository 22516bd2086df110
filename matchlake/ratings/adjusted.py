"""Team ratings adjusted for strength of schedule (Colley's method).

Within a league and season there is one equation per team:

    (2 + played) * rating = 1 + (won - lost) / 2 + the sum of its opponents' ratings

The system is symmetric and diagonally dominant, so it can be solved with the conjugate gradient
method, and each rating's error is bounded by half the maximum absolute residual.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from matchlake.functions.matches import has_two_teams
from matchlake.functions.numbers import totals
from matchlake.operators.reshape import appearances
from matchlake.operators.selection import finished
from matchlake.ratings.groups import assign_independent_pools
from matchlake.schemas import DOUBLE, LONG, STRING, build_schema
from matchlake.scratch import IterationCheckpoint, materialize

_SEASON_KEYS = ["league_code", "season"]
_TEAM_KEYS = [*_SEASON_KEYS, "team"]
_COUNT_COLUMNS = ["played", "won", "lost"]
_RATINGS_SCHEMA = build_schema(
    league_code=STRING,
    season=LONG,
    team=STRING,
    played=LONG,
    won=LONG,
    lost=LONG,
    rating=DOUBLE,
)

_MAX_RESIDUAL = 1e-10


def schedule_adjusted_ratings(matches: DataFrame) -> DataFrame:
    """Compute each team's rating (centered on 0.5) and mean opponent rating per league and season.

    Matches are first aggregated to one row per team and opponent. Team pools within the size limit
    are solved in parallel, one per task; larger pools use the distributed solver.
    """
    meetings = materialize(
        appearances(finished(matches, ["result", "season"]).where(has_two_teams()))
        .groupBy(*_TEAM_KEYS, "opponent")
        .agg(
            count("*").alias("played"),
            expr("count_if(outcome = 'W') AS won"),
            expr("count_if(outcome = 'L') AS lost"),
        )
    )
    small_pools, large_pools, _ = assign_independent_pools(
        meetings, _SEASON_KEYS, ("team", "opponent")
    )
    ratings = small_pools.groupBy(*_SEASON_KEYS, "pool").applyInPandas(
        _solve_in_task, _RATINGS_SCHEMA
    )
    if large_pools is not None:
        ratings = ratings.unionByName(_solve_distributed(large_pools))
    opponent_rating_expr = (
        "((2 + played) * rating - 1 - (won - lost) / 2) / played AS opponent_rating"
    )
    return ratings.selectExpr("*", opponent_rating_expr)


def _solve_in_task(meetings: pd.DataFrame) -> pd.DataFrame:
    team_idx, team_names = pd.factorize(meetings["team"])
    opponent_idx = team_names.get_indexer(meetings["opponent"])
    weights = meetings["played"].to_numpy()
    played, won, lost = (
        np.bincount(team_idx, meetings[name]).astype("int64") for name in _COUNT_COLUMNS
    )

    diagonal = 2 + played
    rating = np.full(len(team_names), 0.5)
    residual = (won - lost) / 2
    direction = residual / diagonal
    while np.abs(residual).max() > _MAX_RESIDUAL:
        matvec = diagonal * direction - np.bincount(
            team_idx, weights * direction[opponent_idx]
        )
        rho = residual @ (residual / diagonal)
        step = rho / (direction @ matvec)
        rating = rating + step * direction
        residual = residual - step * matvec
        direction = (
            residual / diagonal + residual @ (residual / diagonal) / rho * direction
        )

    values = (*meetings[_SEASON_KEYS].iloc[0], team_names, played, won, lost, rating)
    return pd.DataFrame(dict(zip(_RATINGS_SCHEMA.names, values)))


def _solve_distributed(meetings: DataFrame) -> DataFrame:
    """Run the preconditioned conjugate gradient iteration of ``_solve_in_task`` on DataFrames.

    Each iteration computes the matrix-vector product with a join, then collects five aggregates to
    check convergence and derive the step size and next search direction.
    """
    checkpoint = IterationCheckpoint()
    teams = checkpoint.advance(
        meetings.groupBy(*_TEAM_KEYS)
        .agg(*totals(*_COUNT_COLUMNS))
        .selectExpr(
            "*",
            "2 + played AS diagonal",
            "0.5D AS rating",
            "(won - lost) / 2 AS residual",
        )
        .selectExpr("*", "residual / diagonal AS direction")
    )
    while True:
        opponent_sums = (
            meetings.join(
                teams.selectExpr(*_SEASON_KEYS, "team AS opponent", "direction"),
                [*_SEASON_KEYS, "opponent"],
            )
            .groupBy(*_TEAM_KEYS)
            .agg(expr("sum(played * direction) AS pull"))
        )
        teams = checkpoint.advance(
            teams.join(opponent_sums, _TEAM_KEYS)
            .withColumn("effect", expr("diagonal * direction - pull"))
            .drop("pull")
        )
        max_residual, rho, curvature, cross_term, quadratic_term = teams.selectExpr(
            "max(abs(residual))",
            "sum(residual * residual / diagonal)",
            "sum(direction * effect)",
            "sum(residual * effect / diagonal)",
            "sum(effect * effect / diagonal)",
        ).first()
        if max_residual <= _MAX_RESIDUAL:
            return teams.select(*_RATINGS_SCHEMA.names)

        step = rho / curvature
        next_rho = rho - 2 * step * cross_term + step * step * quadratic_term
        direction = col("direction")
        residual = col("residual") - step * col("effect")
        teams = teams.withColumns(
            {
                "rating": col("rating") + step * direction,
                "residual": residual,
                "direction": residual / col("diagonal") + next_rho / rho * direction,
            }
        )
