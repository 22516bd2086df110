"""Connected components of the graph of teams linked by matches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, lit, xxhash64

from matchlake.functions.matches import has_two_teams
from matchlake.operators.components import connected_components
from matchlake.operators.selection import finished
from matchlake.operators.sizing import SizeSplit, split_by_group_size
from matchlake.scratch import materialize


def find_team_groups(matches: DataFrame) -> DataFrame:
    """Return each team's connected group, with the group's size and number of leagues.

    A group is named after the team that sorts first. Standings are comparable only within a group.
    A group that spans leagues suggests clubs that share a name, or matches with the wrong league.
    """
    edges = materialize(
        finished(matches)
        .filter(has_two_teams())
        .select("league_code", "home_team", "away_team")
        .distinct()
    )
    components = connected_components(edges.drop("league_code"))
    teams = materialize(components.toDF("team", "component"))
    group_sizes = teams.groupBy("component").agg(
        F.min("team").alias("group_name"), count("*").alias("group_size")
    )
    league_counts = (
        edges.selectExpr("home_team AS team", "league_code")
        .distinct()
        .join(teams, "team")
        .groupBy("component")
        .agg(count_distinct("league_code").alias("n_leagues"))
    )
    return teams.join(
        materialize(group_sizes.join(league_counts, "component")), "component"
    ).drop("component")


def assign_independent_pools(
    games: DataFrame, keys: Sequence[str], team_columns: tuple[str, str]
) -> SizeSplit:
    """Add a ``pool`` column such that, within each ``keys`` group, no two pools share a team.

    Pools can be rated independently. A group that passes the size check is a single pool. A larger
    one is split into connected components, typically the division pyramids in a league. Pools that
    are still too large are returned separately.
    """
    key_split = split_by_group_size(games, keys)
    single_pool_games = key_split.small.withColumn("pool", lit(0).cast("bigint"))
    if key_split.large is None:
        return key_split._replace(small=single_pool_games)

    # Hashing keeps node IDs compact. A collision only merges two pools, which changes no rating.
    src_node, dst_node = (xxhash64(*keys, column) for column in team_columns)
    components = connected_components(key_split.large.select(src_node, dst_node))
    component_games = (
        key_split.large.withColumn("node", src_node)
        .join(materialize(components), "node", "left")
        .select(*games.columns, coalesce("component", "node").alias("pool"))
    )
    pool_split = split_by_group_size(materialize(component_games), [*keys, "pool"])
    return pool_split._replace(small=single_pool_games.unionByName(pool_split.small))
