"""Team rating queries over the match table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.ratings import adjusted, elo, groups
from matchlake.sources.tables import read_matches


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's Elo rating after all results in its league."""
    return elo.elo_ratings(read_matches(spark, data_dir))


def elo_match_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match with both teams' pre-match Elo ratings."""
    return elo.compute_pre_match_ratings(read_matches(spark, data_dir))


def schedule_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return team ratings per season, adjusted for strength of schedule."""
    return adjusted.schedule_adjusted_ratings(read_matches(spark, data_dir))


def connected_team_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of teams connected directly or indirectly by matches."""
    return groups.find_team_groups(read_matches(spark, data_dir))
