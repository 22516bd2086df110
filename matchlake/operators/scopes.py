"""Per-league aggregates with a rollup across all leagues."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import array, explode, lit

from matchlake.functions.numbers import totals

ALL_LEAGUES = "All"


def expand_scopes(per_league: DataFrame) -> DataFrame:
    """Emit each row twice, with ``scope`` set to its ``league_code`` and to ``ALL_LEAGUES``.

    Apply it after aggregating by league, so that only the aggregates are duplicated.
    """
    scopes = explode(array("league_code", lit(ALL_LEAGUES)))
    return per_league.withColumn("scope", scopes).drop("league_code")


def group_by_scope(per_league: DataFrame) -> GroupedData:
    """Group per-league rows by scope.

    A placeholder row of nulls ensures the ``ALL_LEAGUES`` group exists even for empty input.
    """
    placeholder_df = per_league.sparkSession.range(1, numPartitions=1).select(
        lit(ALL_LEAGUES).alias("scope")
    )
    scoped_df = expand_scopes(per_league).unionByName(
        placeholder_df, allowMissingColumns=True
    )
    return scoped_df.groupBy("scope")


def totals_by_scope(per_league: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum per-league ``measures`` by scope."""
    return group_by_scope(per_league).agg(*totals(*measures))
